"""Named queries for competitor prices, price recommendations, guardrails and price updates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import CENTS_TYPE
from tillbook.functions.price_rules import DEFAULT_POLICY, PricingPolicy
from tillbook.jobs import repricing
from tillbook.operators import margins, matching, offers, pricing
from tillbook.plans import inputs
from tillbook.plans.sales import top_products_by_rounded_margin
from tillbook.session import run_concurrently
from tillbook.sources.parquet import read_landing_table
from tillbook.sources.scratch import materialize, scratch_dir
from tillbook.sources.store import Store

CYCLE_DATE = date(2025, 6, 2)


def _read_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "price_list")


def _read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "competitor_offers")


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers.get_latest_competitor_quotes(
        _read_offers(spark, data_dir), _read_price_list(spark, data_dir)
    )


def price_per_100g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's pack weight and its price normalized to 100 g and to our pack size."""
    return offers.normalize_offer_prices(
        _read_offers(spark, data_dir), _read_price_list(spark, data_dir)
    )


def competitor_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest regular competitor prices per product, normalized to our pack size."""
    return offers.competitor_average(_read_quotes(spark, data_dir))


def competitor_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare our prices with each competitor's by category, normalized for pack weight."""
    return offers.compute_price_gaps(
        _read_price_list(spark, data_dir), _read_quotes(spark, data_dir)
    )


def price_war_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitor price cuts over 20%, which are reviewed manually instead of matched."""
    return offers.detect_sharp_price_cuts(
        offers.daily_prices(_read_offers(spark, data_dir))
    )


def recommend_price(
    spark: SparkSession, data_dir: str, policy: PricingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recommend a price per product using the four rules in priority order, capping the change."""
    averages = competitor_average(spark, data_dir)
    return pricing.recommend_prices(_read_price_list(spark, data_dir), averages, policy)


def price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation's reason, price change, old and new margin, and monthly impact."""
    profile = pricing.sales_profile(inputs.clean_lines(spark, data_dir))
    return pricing.price_impact(recommend_price(spark, data_dir), profile)


def approval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recommendations, flagging the top 50 products by revenue for approval."""
    profile = pricing.sales_profile(inputs.clean_lines(spark, data_dir))
    return pricing.flag_for_approval(recommend_price(spark, data_dir), profile)


def low_margin_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose margin is below 25% before or after repricing."""
    return pricing.low_margin_alert(recommend_price(spark, data_dir))


def repricing_due(
    spark: SparkSession, data_dir: str, cycle_date: date = CYCLE_DATE
) -> DataFrame:
    """Return products due for repricing: weekly in volatile categories, monthly otherwise."""
    due_products = pricing.repricing_due(_read_price_list(spark, data_dir), cycle_date)
    return due_products.select(
        "product_id", "category", "cadence", "last_priced_on", "due_on"
    )


def repricing_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a year of weekly repricing and report each final price and whether it converged."""
    return pricing.simulate_price_convergence(recommend_price(spark, data_dir))


def repricing_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle_date: date = CYCLE_DATE,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run one pricing cycle over the full catalogue and write its decisions and queues."""
    return repricing.run_cycle(
        _read_price_list(spark, data_dir),
        _read_offers(spark, data_dir),
        inputs.clean_lines(spark, data_dir),
        out_dir or scratch_dir(spark, "repricing"),
        cycle_date,
        policy,
    )


def _apply_pricing_cycle(
    spark: SparkSession, data_dir: str, cycles_dir: str | None, cycle_date: date
) -> tuple[DataFrame, Store]:
    """Run a cycle, apply its automatic decisions, and return all decisions and the price store."""
    store_dir = scratch_dir(spark, "price-list")
    decisions, _ = run_concurrently(
        spark,
        partial(repricing_run, spark, data_dir, cycles_dir, cycle_date),
        partial(
            repricing.open_price_list, _read_price_list(spark, data_dir), store_dir
        ),
    )
    return decisions, repricing.apply_cycle(decisions, store_dir, cycle_date)


def _read_updated_prices(store: Store, cycle_date: date) -> DataFrame:
    changes = store.read(repricing.PRICE_CHANGES, [cycle_date])
    updated = store.read(repricing.PRICE_LIST).join(changes, "product_id", "left")
    return updated.select(
        "product_id",
        F.col("price").cast(CENTS_TYPE),
        F.col("old_price").cast(CENTS_TYPE).alias("previous_price"),
        "last_priced_on",
    )


def price_list_update(
    spark: SparkSession, data_dir: str, cycle_date: date = CYCLE_DATE
) -> DataFrame:
    """Apply a cycle's automatic decisions and return the price list with any replaced prices."""
    _, store = _apply_pricing_cycle(spark, data_dir, None, cycle_date)
    return _read_updated_prices(store, cycle_date)


def approved_price_update(
    spark: SparkSession,
    data_dir: str,
    cycle_date: date = CYCLE_DATE,
    first_run: date = date(2025, 6, 4),
) -> DataFrame:
    """Apply a cycle and its approvals, and return the price list with each product's ``outcome``.

    Approval decisions made before ``first_run`` are applied in one batch, and the rest in a second.
    """
    cycles_dir = scratch_dir(spark, "repricing")
    decisions, store = _apply_pricing_cycle(spark, data_dir, cycles_dir, cycle_date)
    approvals = read_landing_table(spark, data_dir, "price_approvals")
    for batch in (approvals.filter(F.to_date("decided_at") < first_run), approvals):
        store = repricing.apply_approvals(batch, cycles_dir, store.root, cycle_date)
    outcomes = store.read(repricing.QUEUE_OUTCOMES, [cycle_date]).select(
        "product_id", "outcome"
    )
    return (
        _read_updated_prices(store, cycle_date)
        .join(decisions.select("product_id", "decision"), "product_id", "left")
        .join(outcomes, "product_id", "left")
        .withColumn("outcome", F.coalesce("outcome", "decision"))
        .drop("decision")
    )


def top_product_price_review(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Match the highest-impact products to the catalogue by unit price and add recommendations."""
    top_products = top_products_by_rounded_margin(spark, data_dir, k).select(
        "rank_no",
        "fk_item",
        "margin_pct",
        "impact_score",
        margins.average_unit_price().alias("avg_unit_price"),
    )
    matched = matching.nearest_price_match(
        materialize(top_products, "top"), _read_price_list(spark, data_dir)
    )
    recommendation_columns = ["competitor_avg", "rule_no", "recommended_price"]
    recommendations = recommend_price(spark, data_dir).select(
        "product_id", *recommendation_columns
    )
    return matched.join(recommendations, "product_id", "left").select(
        *top_products.columns, "product_id", "name", "price", *recommendation_columns
    )
