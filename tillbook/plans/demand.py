"""Named queries for demand forecasting and demand-based pricing from sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.price_rules import DEFAULT_POLICY, PricingPolicy
from tillbook.operators import elasticity, forecast, margins
from tillbook.plans import inputs
from tillbook.plans.pricing import recommend_price
from tillbook.sources.scratch import materialize


def _monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.monthly_margin_detail(inputs.clean_lines(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, last_month: str = "2025-02", horizon: int = 3
) -> DataFrame:
    """Forecast monthly units per product after ``last_month``, with actuals for comparison."""
    monthly_sales = materialize(_monthly_sales(spark, data_dir), "monthly-sales")
    forecasts = forecast.forecast_units(monthly_sales, last_month, horizon)
    return forecast.with_actuals_and_baseline(forecasts, monthly_sales, last_month)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from monthly sales."""
    return elasticity.estimate_price_elasticity(_monthly_sales(spark, data_dir))


def demand_based_prices(
    spark: SparkSession,
    data_dir: str,
    last_month: str = "2025-05",
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find profit-maximizing product prices for the month after ``last_month``, within guardrails.

    The competitor average and the rule-based recommended price are included for comparison.
    """
    monthly_sales = materialize(_monthly_sales(spark, data_dir), "monthly-sales")
    forecasts = forecast.forecast_units(
        monthly_sales, last_month, horizon=1, typical=False
    )
    products = (
        recommend_price(spark, data_dir, policy)
        .join(
            forecasts.withColumnRenamed("fk_item", "product_id"), "product_id", "left"
        )
        .select(
            "product_id",
            "price",
            "unit_cost",
            "competitor_avg",
            F.col("recommended_price").alias("rule_price"),
            F.zeroifnull("forecast_units").alias("forecast_units"),
        )
    )
    history = monthly_sales.filter(F.col("month") <= last_month)
    products_with_elasticity = elasticity.with_shrunk_elasticity(products, history)
    return elasticity.optimize_prices(products_with_elasticity, policy)
