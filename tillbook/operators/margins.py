"""Monthly and all-time product margins, and alerts for declining margins.

Monthly reports exclude gifts. Product rankings include them because gifts still incur a cost.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_month_index
from tillbook.functions.money import AMOUNT_TYPE, CENTS_TYPE, margin_pct, safe_divide
from tillbook.operators.cleaning import is_paid
from tillbook.operators.ranking import top_k

PRODUCT_MONTH = ["fk_item", "month"]

# Products with fewer distinct orders are excluded from the rankings.
DEFAULT_MIN_ORDERS = 100

_SUM_COLUMNS = {
    "total_revenue_eur": "revenue_eur",
    "total_cost_eur": "cost_eur",
    "total_qty": "sold_qty",
}


def _aggregate_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Sum cleaned lines and count distinct orders by ``keys``. Spark prunes unused aggregates."""
    sums = [
        F.sum(source).try_cast(AMOUNT_TYPE).alias(name)
        for name, source in _SUM_COLUMNS.items()
    ]
    return lines.groupBy(keys).agg(
        *sums, F.count_distinct("fk_sales_order").alias("order_count")
    )


def _margin_eur() -> Column:
    return F.col("total_revenue_eur") - F.col("total_cost_eur")


def _margin_pct() -> Column:
    return margin_pct(F.col("total_revenue_eur"), F.col("total_cost_eur"))


def with_margin(totals: DataFrame) -> DataFrame:
    """Add ``margin_eur`` and ``margin_pct``, computed from totals rather than averaged per line."""
    return totals.withColumns(
        {"margin_eur": _margin_eur().try_cast(AMOUNT_TYPE), "margin_pct": _margin_pct()}
    )


def monthly_margin_detail(lines: DataFrame) -> DataFrame:
    """Aggregate paid lines into revenue, cost, units, orders and margin per product and month."""
    return with_margin(_aggregate_totals(lines.filter(is_paid()), PRODUCT_MONTH))


def monthly_margin(lines: DataFrame) -> DataFrame:
    """Aggregate paid lines into revenue, cost and margin per product and month."""
    return monthly_margin_detail(lines).drop("total_qty", "order_count")


def sort_by_product_and_month(report: DataFrame) -> DataFrame:
    """Sort a monthly report by product and month, with null months last."""
    return report.orderBy("fk_item", F.asc_nulls_last("month"))


def low_margin_months(monthly: DataFrame, margin_floor: Decimal) -> DataFrame:
    """Return product-months whose realised margin is strictly below ``margin_floor``.

    Only rows with a non-null month and positive revenue are considered.
    """
    revenue = F.col("total_revenue_eur")
    cost = F.col("total_cost_eur")
    below_floor = monthly.filter(
        F.isnotnull("month") & (revenue > 0) & (cost > revenue * (1 - margin_floor))
    )
    return below_floor.select(
        *PRODUCT_MONTH, revenue, cost, _margin_pct().alias("margin_pct")
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Aggregate all lines into revenue, cost, units and distinct orders per product."""
    return _aggregate_totals(lines, ["fk_item"])


def average_unit_price() -> Column:
    """Return revenue per unit for a :func:`product_totals` row, including gifts.

    The result is null unless the total quantity is positive.
    """
    units = F.col("total_qty")
    return F.when(units > 0, safe_divide(F.col("total_revenue_eur"), units))


def product_impact(lines: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Score products by revenue times rounded margin.

    Only products with at least ``min_orders`` orders and a positive score are returned.
    """
    score = F.col("total_revenue_eur") * (F.col("margin_pct") / 100).cast(AMOUNT_TYPE)
    return (
        product_totals(lines)
        .filter(F.col("order_count") >= min_orders)
        .withColumn("margin_pct", _margin_pct())
        .withColumn("impact_score", score.try_cast(CENTS_TYPE))
        .filter(F.col("impact_score") > 0)
    )


def sort_by_impact(report: DataFrame) -> DataFrame:
    """Sort a product report by descending impact score."""
    return report.orderBy(F.desc("impact_score"), "fk_item")


def top_by_impact(impact: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of :func:`product_impact` with their ``rank_no``."""
    return top_k(impact, k, F.desc("impact_score"), "fk_item")


def top_products(
    lines: DataFrame, k: int = 5, min_orders: int = DEFAULT_MIN_ORDERS
) -> DataFrame:
    """Return the top ``k`` products by profit among those with at least ``min_orders`` orders.

    Profit is computed from unrounded sums. Unlike :func:`product_impact`, this includes
    loss-making products.
    """
    profit = F.when(F.col("total_revenue_eur") != 0, _margin_eur())
    eligible_products = product_totals(lines).filter(F.col("order_count") >= min_orders)
    report = eligible_products.select(
        "fk_item",
        F.col("total_revenue_eur").cast(CENTS_TYPE),
        F.col("total_cost_eur").cast(CENTS_TYPE),
        "order_count",
        _margin_pct().alias("margin_pct"),
        profit.try_cast(CENTS_TYPE).alias("impact_score"),
    )
    return sort_by_impact(report).limit(k)


def with_previous_margin(monthly: DataFrame) -> DataFrame:
    """Compare each monthly margin with that of the product's previous month with sales.

    Each window partition has one row per month, regardless of the product's sales volume.
    """
    product_window = Window.partitionBy("fk_item").orderBy(F.asc_nulls_last("month"))
    return monthly.select(
        *PRODUCT_MONTH,
        "margin_pct",
        F.lag("month").over(product_window).alias("prev_month"),
        F.lag("margin_pct").over(product_window).alias("prev_margin"),
    ).withColumn(
        "change_points",
        (F.col("margin_pct") - F.col("prev_margin")).try_cast(CENTS_TYPE),
    )


def margin_bridge(monthly_detail: DataFrame) -> DataFrame:
    """Decompose each product's monthly margin change into volume, price and cost effects.

    Each month is compared with the product's previous month with units sold. The volume effect
    absorbs the rounding difference, so the three effects sum exactly to the change.
    """
    units = F.col("total_qty")
    month_totals = F.struct(
        "month", "total_qty", "total_revenue_eur", "total_cost_eur", "margin_eur"
    )
    with_previous = (
        monthly_detail.filter(F.isnotnull("month") & (units > 0))
        .withColumn(
            "before",
            F.lag(month_totals).over(Window.partitionBy("fk_item").orderBy("month")),
        )
        .filter(F.isnotnull("before"))
    )

    def compute_rate_effect(total_col: str) -> Column:
        baseline = safe_divide(
            F.col(f"before.{total_col}") * units, F.col("before.total_qty"), AMOUNT_TYPE
        )
        return F.col(total_col) - baseline

    margin_change = F.col("margin_eur") - F.col("before.margin_eur")
    effects = with_previous.select(
        *PRODUCT_MONTH,
        F.col("before.month").alias("prev_month"),
        margin_change.try_cast(AMOUNT_TYPE).alias("margin_change_eur"),
        compute_rate_effect("total_revenue_eur")
        .try_cast(AMOUNT_TYPE)
        .alias("price_effect_eur"),
        (-compute_rate_effect("total_cost_eur"))
        .try_cast(AMOUNT_TYPE)
        .alias("cost_effect_eur"),
    )
    residual = (
        F.col("margin_change_eur")
        - F.col("price_effect_eur")
        - F.col("cost_effect_eur")
    )
    return effects.withColumn("volume_effect_eur", residual.try_cast(AMOUNT_TYPE))


def _find_margin_declines(monthly: DataFrame) -> DataFrame:
    return with_previous_margin(monthly).filter(
        F.col("margin_pct") < F.col("prev_margin")
    )


def margin_alert_total(monthly: DataFrame, min_declines: int = 3) -> DataFrame:
    """Return products with at least ``min_declines`` margin declines across their full history."""
    counts = (
        _find_margin_declines(monthly)
        .groupBy("fk_item")
        .agg(F.count("*").alias("months_declining"))
    )
    return counts.filter(F.col("months_declining") >= min_declines)


def margin_alert_streak(monthly: DataFrame, min_declines: int = 3) -> DataFrame:
    """Return streaks of at least ``min_declines`` margin declines in consecutive calendar months."""
    month_index = to_month_index(F.col("month"))
    declines = _find_margin_declines(monthly).filter(
        month_index - to_month_index(F.col("prev_month")) == 1
    )
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index - F.row_number().over(
        Window.partitionBy("fk_item").orderBy("month")
    )
    return (
        declines.withColumn("run", streak_id)
        .groupBy("fk_item", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("months_declining"),
            F.max("prev_margin").alias("margin_from"),
            F.min("margin_pct").alias("margin_to"),
        )
        .filter(F.col("months_declining") >= min_declines)
        .drop("run")
    )
