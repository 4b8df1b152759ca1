"""Price elasticity estimation and profit-maximizing price optimization."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.money import CENTS_TYPE, safe_divide
from tillbook.functions.price_rules import DEFAULT_POLICY, PricingPolicy
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

MIN_OBSERVATIONS = 6

# A month is down-weighted the further its unit price is from the product's median. These are the
# ratios at which its weight is 60%. Promotions cut prices deeply and are the most informative
# observations, whereas a steep rise usually comes from an order with a wrong exchange rate.
_MAX_PRICE_CUT_RATIO = 2.0
_MAX_PRICE_RISE_RATIO = 1.25

_UNIT_PRICE_TYPE = DecimalType(22, 2)


def _select_observations(monthly_sales: DataFrame) -> DataFrame:
    """Select the product-months with a non-null month, units sold and a positive ``unit_price``."""
    unit_price = safe_divide(
        F.col("total_revenue_eur"), F.col("total_qty"), _UNIT_PRICE_TYPE
    )
    valid_sales = monthly_sales.filter(F.isnotnull("month") & (F.col("total_qty") > 0))
    return valid_sales.withColumn("unit_price", unit_price).filter(
        F.col("unit_price") > 0
    )


def _fit_per_product(
    observations: DataFrame, min_observations: int, *sums: Column
) -> DataFrame:
    """Aggregate per product, keeping those with enough months and at least two distinct prices."""
    fits = observations.groupBy("fk_item").agg(
        F.count("*").alias("months_observed"),
        (F.min("unit_price") < F.max("unit_price")).alias("price_moved"),
        *sums,
    )
    has_enough_data = F.col("price_moved") & (
        F.col("months_observed") >= min_observations
    )
    return fits.filter(has_enough_data).drop("price_moved")


def estimate_price_elasticity(
    monthly_sales: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Estimate each product's elasticity (% change in units per % of price) by log-log OLS."""
    y, x = F.log("total_qty"), F.log("unit_price")
    return _fit_per_product(
        _select_observations(monthly_sales),
        min_observations,
        F.round(F.regr_slope(y, x), 6).alias("elasticity"),
        F.round(F.regr_intercept(y, x), 6).alias("intercept"),
    )


def _fit_weighted_regressions(monthly_sales: DataFrame) -> DataFrame:
    """Fit a weighted log-log regression of demand on price over all months of each product.

    Demand is normalized by the month's total orders to remove seasonality. Returns the ``slope``
    and the weighted sums of squares of log price (``evidence``) and of the residuals
    (``residual``), both scaled by the product's mean order count.
    """
    observations = _select_observations(monthly_sales)
    monthly_orders = observations.groupBy("month").agg(
        F.sum("order_count").alias("activity")
    )
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")
    median_price = F.median("unit_price").over(Window.partitionBy("fk_item"))
    bandwidth = F.when(x < 0, math.log(_MAX_PRICE_CUT_RATIO)).otherwise(
        math.log(_MAX_PRICE_RISE_RATIO)
    )
    weighted_observations = (
        lookup(observations, monthly_orders, ["month"])
        .withColumn("x", F.log(F.col("unit_price") / median_price))
        .withColumn("y", F.log("total_qty") - F.log(F.greatest("activity", F.lit(1))))
        .withColumn("weight", F.exp(-((x / bandwidth) ** 2) / 2))
    )

    def sum_cross_products(a: Column, b: Column) -> Column:
        mean_correction = F.try_divide(
            F.sum(weight * a) * F.sum(weight * b), F.sum(weight)
        )
        return (F.sum(weight * a * b) - mean_correction) * F.avg("order_count")

    slope = F.try_divide(sum_cross_products(x, y), sum_cross_products(x, x))
    return _fit_per_product(
        weighted_observations,
        MIN_OBSERVATIONS,
        slope.alias("slope"),
        sum_cross_products(x, x).alias("evidence"),
        (sum_cross_products(y, y) - slope * sum_cross_products(x, y)).alias("residual"),
    ).filter(F.col("evidence") > 0)


def _estimate_prior(fits: DataFrame) -> tuple[float, float, float]:
    """Estimate the mean elasticity, the between-product variance and the noise variance.

    The between-product variance is the variance of the slopes in excess of their noise
    (DerSimonian and Laird, 1986). Noisy slopes cannot establish that products are homogeneous, so
    it is floored at one standard error above zero.
    """
    slope = F.col("slope")
    evidence = F.col("evidence")
    total_evidence = F.sum(evidence)
    noise_var = F.sum("residual") / F.sum(F.col("months_observed") - 2)
    sum_squares = (
        F.sum(evidence * slope * slope) - F.sum(evidence * slope) ** 2 / total_evidence
    )
    dof = F.count("*") - 1
    excess_sum_squares = F.greatest(
        sum_squares - noise_var * dof, noise_var * F.sqrt(2 * dof)
    )
    excess_var = F.try_divide(
        excess_sum_squares, total_evidence - F.sum(evidence**2) / total_evidence
    )
    # Round so that summation order does not affect the result; the floor keeps all weights finite.
    variances = [
        F.greatest(F.round(variance, 6), F.lit(1e-6))
        for variance in (excess_var, noise_var)
    ]
    between_var, noise_var = fits.agg(*variances).first()
    precision = evidence / (evidence * between_var + noise_var)
    (mean,) = fits.agg(
        F.round(F.try_divide(F.sum(precision * slope), F.sum(precision)), 6)
    ).first()
    return -1.0 if mean is None else mean, between_var, noise_var


def with_shrunk_elasticity(products: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Add an empirical Bayes ``elasticity`` that is stable enough for pricing, capped at zero.

    A slope fitted on a dozen months is noisy, so each is shrunk towards the mean across products.
    Shrinkage is stronger with lower sales, less price variation and lower between-product
    variance. A product without a slope gets the mean, or -1 if no product has a slope.
    """
    fits = materialize(_fit_weighted_regressions(monthly_sales), "elasticities")
    mean, between_var, noise_var = _estimate_prior(fits)
    slope_weight = F.col("evidence") / (F.col("evidence") + noise_var / between_var)
    shrunk_slope = F.coalesce(
        mean + slope_weight * (F.col("slope") - mean), F.lit(mean)
    )
    joined = products.join(
        fits.withColumnRenamed("fk_item", "product_id"), "product_id", "left"
    )
    return joined.select(
        *products.columns,
        F.round(F.least(shrunk_slope, F.lit(0.0)), 4).alias("elasticity"),
    )


def _demand_factor(new_price: Column) -> Column:
    """Return the factor by which a product's demand changes at ``new_price``."""
    return F.pow(new_price.cast("double") / F.col("price"), "elasticity")


def _monthly_profit(new_price: Column) -> Column:
    return (
        (new_price - F.col("unit_cost"))
        * _demand_factor(new_price)
        * F.col("forecast_units")
    )


def optimize_prices(
    products: DataFrame, policy: PricingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Choose the price, to the cent, that maximizes monthly profit within the guardrails.

    ``products`` has ``price``, ``unit_cost``, ``elasticity`` and the ``forecast_units`` at the
    current price. With constant elasticity e, profit peaks at cost * e / (1 + e) when e < -1 and
    otherwise rises with the price. If the margin floor cannot be reached in one pricing cycle, the
    price change cap takes precedence. A product without a cost keeps its price, and one without
    demand is repriced only to meet the floor. ``limited_by`` names the binding guardrail.
    """
    price = F.col("price")
    cost = F.col("unit_cost")
    elasticity = F.col("elasticity")
    max_price = policy.highest_allowed(price)
    floor_price = policy.floor_price(cost)
    min_price = F.greatest(policy.lowest_allowed(price), floor_price)
    target_price = (
        F.when(F.col("forecast_units") == 0, price)
        .when(elasticity < -1, cost * elasticity / (1 + elasticity))
        .otherwise(max_price)
    )
    clamped_price = F.least(F.greatest(target_price, min_price), max_price).cast(
        "decimal(18,6)"
    )
    lower = F.floor("_peak", 2)
    upper = F.ceil("_peak", 2)
    rounded_price = F.when(
        _monthly_profit(upper) > _monthly_profit(lower), upper
    ).otherwise(lower)
    selected_price = F.when(cost.isNull(), price).otherwise(rounded_price)
    best_price = F.col("best_price")
    limited_by = (
        F.when(cost.isNull(), "no_cost")
        .when(best_price.isin(policy.lowest_allowed(price), max_price), "max_change")
        .when(best_price == floor_price, "margin_floor")
    )
    return (
        products.withColumn("_peak", clamped_price)
        .withColumn("best_price", selected_price.cast(CENTS_TYPE))
        .select(
            *products.columns,
            best_price,
            limited_by.alias("limited_by"),
            F.round(F.col("forecast_units") * _demand_factor(best_price), 4).alias(
                "best_units"
            ),
            _monthly_profit(price).try_cast(CENTS_TYPE).alias("current_profit_eur"),
            _monthly_profit(best_price).try_cast(CENTS_TYPE).alias("best_profit_eur"),
        )
    )
