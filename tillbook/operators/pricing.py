"""Price recommendations, impact estimates and pricing guardrails."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    AMOUNT_TYPE,
    CENTS_TYPE,
    margin_pct,
    coalesce_zero,
    percent,
    safe_divide,
)
from tillbook.functions.price_rules import DEFAULT_POLICY, REASONS, PricingPolicy
from tillbook.operators.cleaning import is_paid
from tillbook.operators.dedup import keep_first
from tillbook.operators.ranking import top_k


def repricing_due(
    price_list: DataFrame, cycle_date: date, policy: PricingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return products due for weekly or monthly repricing by ``cycle_date``, or never priced."""
    is_weekly = F.lower(F.trim("category")).isin(
        [name.lower() for name in policy.weekly_categories]
    )
    last_priced_on = F.col("last_priced_on")
    schedule = {
        "cadence": F.when(is_weekly, "weekly").otherwise("monthly"),
        "due_on": F.when(is_weekly, F.date_add(last_priced_on, 7)).otherwise(
            F.add_months(last_priced_on, 1)
        ),
    }
    return price_list.withColumns(schedule).filter(
        last_priced_on.isNull() | (F.col("due_on") <= cycle_date)
    )


def recommend_prices(
    price_list: DataFrame,
    competitor_averages: DataFrame,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply the pricing rules to all products with a positive price, with or without quotes."""
    inputs = F.col("price"), F.col("unit_cost"), F.col("competitor_avg")
    return (
        price_list.filter(F.col("price") > 0)
        .join(competitor_averages, "product_id", "left")
        .select(
            "product_id",
            *inputs,
            policy.rule_no(*inputs).alias("rule_no"),
            policy.next_price(*inputs).alias("recommended_price"),
        )
        .withColumn("capped", F.col("recommended_price") != policy.target(*inputs))
    )


def sales_profile(lines: DataFrame) -> DataFrame:
    """Compute per-product sales metrics for pricing in a single pass over the cleaned lines.

    ``total_revenue_eur`` covers all lines. ``monthly_units`` is the mean of paid units across
    non-null months with at least one paid line.
    """
    is_dated_sale = is_paid() & F.isnotnull("month")
    monthly = lines.groupBy("fk_item", "month").agg(
        F.sum("revenue_eur").alias("revenue"),
        F.sum(F.when(is_dated_sale, F.col("sold_qty"))).alias("units"),
    )
    return monthly.groupBy(F.col("fk_item").alias("product_id")).agg(
        F.sum("revenue").alias("total_revenue_eur"),
        safe_divide(F.sum("units"), F.count("units"), AMOUNT_TYPE).alias(
            "monthly_units"
        ),
    )


def _margin_columns() -> list[Column]:
    cost = F.col("unit_cost")
    return [
        margin_pct(F.col("price"), cost).alias("margin_before_pct"),
        margin_pct(F.col("recommended_price"), cost).alias("margin_after_pct"),
    ]


def _price_change() -> Column:
    return F.col("recommended_price") - F.col("price")


def _monthly_effect() -> Column:
    return (
        (_price_change() * F.col("monthly_units"))
        .try_cast(CENTS_TYPE)
        .alias("monthly_effect_eur")
    )


def _with_sales(recommendations: DataFrame, profile: DataFrame) -> DataFrame:
    sales_metrics = {
        name: coalesce_zero(F.col(name))
        for name in ("total_revenue_eur", "monthly_units")
    }
    return recommendations.join(profile, "product_id", "left").withColumns(
        sales_metrics
    )


def _with_approval_flag(
    df: DataFrame, profile: DataFrame, policy: PricingPolicy
) -> DataFrame:
    order_by = F.desc("total_revenue_eur"), "product_id"
    top_sellers = top_k(profile, policy.approval_top, *order_by, rank="revenue_rank")
    ranked = df.join(
        top_sellers.select("product_id", "revenue_rank"), "product_id", "left"
    )
    return ranked.withColumn("needs_approval", F.isnotnull("revenue_rank"))


def price_impact(recommendations: DataFrame, profile: DataFrame) -> DataFrame:
    """Return each recommendation's reason, price change, margins and monthly effect.

    The monthly effect assumes constant demand.
    """
    return _with_sales(recommendations, profile).select(
        "product_id",
        "price",
        "recommended_price",
        F.element_at(F.lit(list(REASONS)), F.col("rule_no")).alias("reason"),
        percent(_price_change(), F.col("price")).alias("change_pct"),
        *_margin_columns(),
        "monthly_units",
        _monthly_effect(),
    )


def flag_for_approval(
    recommendations: DataFrame,
    profile: DataFrame,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Flag recommendations for the top sellers by revenue as needing approval.

    The revenue ranking includes products that are not in the catalogue.
    """
    return _with_approval_flag(
        _with_sales(recommendations, profile), profile, policy
    ).select(
        "product_id",
        "price",
        "recommended_price",
        "total_revenue_eur",
        "revenue_rank",
        "needs_approval",
    )


def low_margin_alert(
    recommendations: DataFrame, policy: PricingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return products whose margin is below the floor at the current or recommended price."""
    is_low_before = policy.is_low_margin(F.col("price"), F.col("unit_cost"))
    is_low_after = policy.is_low_margin(F.col("recommended_price"), F.col("unit_cost"))
    alert = (
        F.when(~is_low_before, "newly_low")
        .when(is_low_after, "still_low")
        .otherwise("cured")
    )
    return recommendations.filter(is_low_before | is_low_after).select(
        "product_id",
        "price",
        "recommended_price",
        *_margin_columns(),
        alert.alias("alert"),
    )


def apply_guardrails(
    recommendations: DataFrame,
    price_war_products: DataFrame,
    profile: DataFrame,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Assign a guardrail decision to each recommendation. Only ``auto`` changes the price.

    Products in ``price_war_products`` are priced against a sharp competitor cut and get ``review``.
    Otherwise, unchanged prices get ``hold`` and changes to top sellers get ``approval``.
    """
    under_review = (
        price_war_products.select("product_id")
        .distinct()
        .withColumn("contested", F.lit(True))
    )
    price = F.col("price")
    recommended = F.col("recommended_price")
    decision = (
        F.when(F.col("contested"), "review")
        .when(recommended == price, "hold")
        .when(F.col("needs_approval"), "approval")
        .otherwise("auto")
    )
    return (
        _with_approval_flag(_with_sales(recommendations, profile), profile, policy)
        .join(under_review, "product_id", "left")
        .withColumn("decision", decision)
        .withColumn(
            "new_price",
            F.when(F.col("decision") == "auto", recommended).otherwise(price),
        )
        .select(
            "product_id",
            "price",
            "competitor_avg",
            "rule_no",
            "recommended_price",
            "decision",
            "new_price",
            policy.is_low_margin(F.col("new_price"), F.col("unit_cost")).alias(
                "low_margin"
            ),
            _monthly_effect(),
        )
    )


def get_earliest_verdicts(approvals: DataFrame, cycle_date: date) -> DataFrame:
    """Return each product's earliest approved or refused verdict in the cycle as ``outcome``."""
    is_decided = F.col("verdict").isin("approved", "refused")
    cycle_verdicts = approvals.filter(is_decided & (F.col("cycle_date") == cycle_date))
    earliest = keep_first(cycle_verdicts, ["product_id"], "decided_at", "approval_id")
    return earliest.select("product_id", F.col("verdict").alias("outcome"))


def simulate_price_convergence(
    recommendations: DataFrame,
    policy: PricingPolicy = DEFAULT_POLICY,
    max_cycles: int = 52,
) -> DataFrame:
    """Simulate repeated pricing cycles with costs and competitor prices held constant.

    A product's simulation stops at its first repeated price. The iteration runs within each row,
    so all cycles complete in a single pass without a shuffle.
    """

    def last_price(prices: Column) -> Column:
        return F.element_at(prices, -1)

    def has_repeated(prices: Column) -> Column:
        return F.array_position(prices, last_price(prices)) < F.size(prices)

    def run_cycle(prices: Column, _: Column) -> Column:
        next_price = policy.next_price(
            last_price(prices), F.col("unit_cost"), F.col("competitor_avg")
        )
        return F.when(has_repeated(prices), prices).otherwise(
            F.array_append(prices, next_price)
        )

    initial_prices = F.array("price").cast(f"array<{CENTS_TYPE.simpleString()}>")
    price_history = F.col("trail")
    outcome = (
        F.when(last_price(price_history) == F.element_at(price_history, -2), "stable")
        .when(has_repeated(price_history), "oscillating")
        .otherwise("unsettled")
    )
    cycles = F.sequence(F.lit(1), F.lit(max_cycles))
    return recommendations.withColumn(
        "trail", F.aggregate(cycles, initial_prices, run_cycle)
    ).select(
        "product_id",
        F.col("price").alias("start_price"),
        outcome.alias("outcome"),
        (F.size(price_history) - 1).alias("cycles_run"),
        last_price(price_history).alias("final_price"),
        F.array_min(price_history).alias("lowest_price"),
        F.array_max(price_history).alias("highest_price"),
    )
