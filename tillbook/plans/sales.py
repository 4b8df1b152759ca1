"""Named queries for order value and product margin.

Reports that accept ``clean_dir`` read the persisted clean tables: pass the output directory of
``items_clean`` and ``orders_enriched``. If it is omitted, those tables are built and written first.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT_TYPE
from tillbook.jobs.clean_lines import refresh_monthly_margin
from tillbook.operators import margins, order_value
from tillbook.operators.joins import lookup
from tillbook.plans import inputs
from tillbook.plans.geography import orders_enriched
from tillbook.session import run_concurrently
from tillbook.sources.parquet import publish, read_landing_table
from tillbook.sources.scratch import materialize, scratch_dir


def items_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated order lines with their revenue, cost and margin in EUR."""
    return publish(inputs.clean_lines(spark, data_dir), "items_clean", out_dir)


def _read_clean_lines(
    spark: SparkSession, data_dir: str, clean_dir: str | None
) -> DataFrame:
    if clean_dir is None:
        return items_clean(spark, data_dir)
    return spark.read.parquet(f"{clean_dir}/items_clean")


def _read_enriched_orders(
    spark: SparkSession, data_dir: str, clean_dir: str | None
) -> DataFrame:
    if clean_dir is None:
        return orders_enriched(spark, data_dir)
    return spark.read.parquet(f"{clean_dir}/orders_enriched")


def _order_values(
    spark: SparkSession, data_dir: str, orders: DataFrame, *keep: str
) -> DataFrame:
    return order_value.order_values(
        orders, read_landing_table(spark, data_dir, "sales_order_item"), keep
    )


def _revenue() -> Column:
    return F.col("revenue_eur").try_cast(AMOUNT_TYPE)


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with the count and EUR revenue of its paid lines."""
    orders = inputs.read_deduplicated_orders(spark, data_dir)
    order_totals = _order_values(spark, data_dir, orders, "row_no", "country_code")
    return order_totals.select(
        "row_no", "pk_sales_order", "country_code", "paid_lines", _revenue()
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and upper percentiles of order value by country and month."""
    group_keys = "country_code", "month"
    order_totals = _order_values(
        spark, data_dir, inputs.read_deduplicated_orders(spark, data_dir), *group_keys
    )
    materialized = materialize(
        order_totals.select(*group_keys, _revenue()), "order-values"
    )
    return order_value.order_value_quantiles(materialized)


def _aov_of_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = inputs.enriched_orders(spark, data_dir)
    return order_value.aov_of_located(
        _order_values(spark, data_dir, orders, *order_value.LOCATION)
    )


def aov_all_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the average order value per location, including orders with no paid lines."""
    report = order_value.by_aov(_aov_of_all_orders(spark, data_dir))
    return order_value.by_aov(publish(report, "aov_by_city", out_dir))


def aov_paid_orders(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Compute the average order value per location, excluding orders with no paid lines."""
    orders, lines = run_concurrently(
        spark,
        partial(_read_enriched_orders, spark, data_dir, clean_dir),
        partial(_read_clean_lines, spark, data_dir, clean_dir),
    )
    return order_value.by_aov(order_value.aov_paid_orders(orders, lines))


def top_cities_by_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` city names by order count."""
    return order_value.top_cities_by_orders(inputs.enriched_orders(spark, data_dir), k)


def top_cities_by_aov(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` locations by average order value."""
    return order_value.top_cities_by_aov(_aov_of_all_orders(spark, data_dir), k)


def monthly_margin_detail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write revenue, cost, units, order count and margin per product and month."""
    report = margins.monthly_margin_detail(inputs.clean_lines(spark, data_dir))
    return publish(report, "monthly_margin", out_dir)


def monthly_margin(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Compute the margin per product and month, excluding zero-price lines."""
    lines = _read_clean_lines(spark, data_dir, clean_dir)
    return margins.sort_by_product_and_month(margins.monthly_margin(lines))


def margin_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly margin and the margin of its previous month with sales."""
    return margins.with_previous_margin(
        margins.monthly_margin(inputs.clean_lines(spark, data_dir))
    )


def margin_alert_total(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None
) -> DataFrame:
    """Find products with at least three monthly margin declines, consecutive or not."""
    monthly = margins.monthly_margin(_read_clean_lines(spark, data_dir, clean_dir))
    return margins.margin_alert_total(monthly).orderBy(
        F.desc("months_declining"), "fk_item"
    )


def margin_alert_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least three consecutive monthly margin declines per product."""
    return margins.margin_alert_streak(
        margins.monthly_margin(inputs.clean_lines(spark, data_dir))
    )


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's month-over-month margin change into volume, price and cost effects."""
    return margins.margin_bridge(
        margins.monthly_margin_detail(inputs.clean_lines(spark, data_dir))
    )


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost, units, order count and average unit price per sold product.

    Zero-price lines are included.
    """
    totals = margins.product_totals(inputs.clean_lines(spark, data_dir))
    return totals.withColumn("avg_unit_price", margins.average_unit_price())


def write_product_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the profit contribution of every profitable product with at least 100 orders."""
    report = margins.sort_by_impact(
        margins.product_impact(inputs.clean_lines(spark, data_dir))
    )
    return margins.sort_by_impact(publish(report, "top_products", out_dir))


def top_products_by_rounded_margin(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Rank the top ``k`` products by impact score, which is based on the rounded margin."""
    return margins.top_by_impact(
        margins.product_impact(inputs.clean_lines(spark, data_dir)), k
    )


def top_products(
    spark: SparkSession, data_dir: str, clean_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by profit, among those with at least 100 orders."""
    return margins.top_products(_read_clean_lines(spark, data_dir, clean_dir), k)


def monthly_margin_refresh(
    spark: SparkSession, data_dir: str, since: date = date(2025, 5, 1)
) -> DataFrame:
    """Refresh monthly margins with loads on or after ``since`` and flag the restated rows."""
    store_dir = scratch_dir(spark, "monthly-margin")
    orders = inputs.split_by_load_date(
        read_landing_table(spark, data_dir, "sales_order"), since
    )
    lines = inputs.split_by_load_date(
        read_landing_table(spark, data_dir, "sales_order_item"), since
    )
    before, after = (
        refresh_monthly_margin(*batch, store_dir) for batch in zip(orders, lines)
    )

    totals = F.struct("total_revenue_eur", "total_cost_eur")
    previous_totals = before.select(*margins.PRODUCT_MONTH, totals.alias("earlier"))
    action = (
        F.when(F.isnull("earlier"), "added")
        .when(F.col("earlier") == totals, "unchanged")
        .otherwise("restated")
    )
    joined = lookup(after, previous_totals, margins.PRODUCT_MONTH, null_safe=True)
    return joined.select(*after.columns, action.alias("refresh_action"))
