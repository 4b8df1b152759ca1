"""The pricing cycle: decide which prices change, and apply the decisions exactly once."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.price_rules import DEFAULT_POLICY, PricingPolicy
from tillbook.operators import matching, pricing
from tillbook.operators.joins import null_safe_semi_join, lookup
from tillbook.operators.offers import (
    competitor_average,
    get_latest_competitor_quotes,
    daily_prices,
    detect_sharp_price_cuts,
    with_matched_offers,
)
from tillbook.session import run_concurrently
from tillbook.sources.parquet import write_table
from tillbook.sources.scratch import materialize, temporary_results
from tillbook.sources.store import Transaction, Store, updating

PRICE_LIST = "price_list"
PRICE_CHANGES = "price_changes"
QUEUE_OUTCOMES = "queue_outcomes"

_PROPOSAL_COLUMNS = ["product_id", "old_price", "new_price"]


def get_cycle_path(output_dir: str, table: str, cycle_date: date) -> str:
    """Return the path of an output table's partition for ``cycle_date``."""
    return f"{output_dir}/{table}/cycle_date={cycle_date}"


def _select_proposals(decisions: DataFrame) -> DataFrame:
    return decisions.select("product_id", "price", "recommended_price").toDF(
        *_PROPOSAL_COLUMNS
    )


def run_cycle(
    price_list: DataFrame,
    offers: DataFrame,
    lines: DataFrame,
    output_dir: str,
    cycle_date: date,
    policy: PricingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Price the products that are due on ``cycle_date``, and return the stored decisions.

    Unmapped offers are matched to products by name. The cycle writes four tables:
    ``recommendations``, ``approval_queue``, ``review_queue`` (with the price cuts that triggered
    each review) and ``low_margin_alerts``. A rerun overwrites only this cycle's partitions.
    """
    with temporary_results(price_list.sparkSession):
        return _run_cycle(price_list, offers, lines, output_dir, cycle_date, policy)


def _run_cycle(
    price_list: DataFrame,
    offers: DataFrame,
    lines: DataFrame,
    output_dir: str,
    cycle_date: date,
    policy: PricingPolicy,
) -> DataFrame:
    spark = price_list.sparkSession
    due_products = pricing.repricing_due(price_list, cycle_date, policy).filter(
        F.col("price") > 0
    )

    def build_quotes() -> DataFrame:
        matches = matching.fuzzy_product_match(
            due_products, matching.unmapped_listings(offers)
        )
        matched_offers = with_matched_offers(offers, materialize(matches, "matches"))
        return materialize(
            get_latest_competitor_quotes(matched_offers, due_products), "quotes"
        )

    quotes, price_cuts, sales_profile = run_concurrently(
        spark,
        build_quotes,
        partial(
            materialize,
            detect_sharp_price_cuts(daily_prices(offers), policy).drop("product_id"),
            "cuts",
        ),
        partial(materialize, pricing.sales_profile(lines), "sales-profile"),
    )

    def write_output(table: str, df: DataFrame) -> DataFrame:
        return write_table(df, get_cycle_path(output_dir, table, cycle_date))

    product_price_cuts = lookup(
        quotes.select("product_id", "offer_id"), price_cuts, ["offer_id"], "inner"
    )
    recommendations = pricing.recommend_prices(
        due_products, competitor_average(quotes), policy
    )
    with_guardrails = pricing.apply_guardrails(
        recommendations, product_price_cuts, sales_profile, policy
    )
    decisions = write_output("recommendations", with_guardrails)
    reviews = product_price_cuts.join(_select_proposals(decisions), "product_id")
    run_concurrently(
        spark,
        partial(
            write_output,
            "approval_queue",
            decisions.filter(F.col("decision") == "approval"),
        ),
        partial(write_output, "review_queue", reviews),
        partial(write_output, "low_margin_alerts", decisions.filter("low_margin")),
    )
    return decisions


def open_price_list(price_list: DataFrame, store_dir: str) -> None:
    """Initialize the stored catalogue from ``price_list`` if it does not already exist."""
    with updating(price_list.sparkSession, store_dir) as txn:
        if PRICE_LIST not in txn:
            txn.replace(PRICE_LIST, price_list)


def _set_prices(txn: Transaction, proposals: DataFrame, cycle_date: date) -> None:
    """Apply proposals to the catalogue, skipping stale ones, and log the price changes."""
    price = F.col("price")
    last_priced_on = F.col("last_priced_on")
    is_applicable = (price == F.col("old_price")) & (
        last_priced_on.isNull() | (last_priced_on < cycle_date)
    )
    catalogue = txn.read(PRICE_LIST)
    joined = catalogue.join(proposals.select(_PROPOSAL_COLUMNS), "product_id", "left")
    changes = joined.filter(is_applicable & (F.col("new_price") != price)).select(
        *_PROPOSAL_COLUMNS, F.lit(cycle_date).alias("changed_on")
    )
    updated = joined.withColumns(
        {
            "price": F.when(is_applicable, F.col("new_price")).otherwise(price),
            "last_priced_on": F.when(is_applicable, cycle_date).otherwise(
                last_priced_on
            ),
        }
    )
    run_concurrently(
        txn.spark,
        partial(txn.append, PRICE_CHANGES, changes, "changed_on"),
        partial(txn.replace, PRICE_LIST, updated.select(catalogue.columns)),
    )


def apply_cycle(
    decisions: DataFrame,
    store_dir: str,
    cycle_date: date,
    approved: DataFrame | None = None,
) -> Store:
    """Apply a cycle's ``auto`` and ``hold`` decisions to the stored catalogue, and log the changes.

    Products awaiting approval or review are unchanged unless their ``product_id`` is in
    ``approved``: those get their recommended price, in this run or a later one.

    A decision applies only if its product's price has not changed since it was made and the product
    has not been priced on or after ``cycle_date``, so applying a cycle is idempotent.
    The catalogue and the change log are committed atomically.
    """
    spark = decisions.sparkSession
    is_automatic = F.col("decision").isin("auto", "hold")
    to_apply = decisions.filter(is_automatic)
    if approved is not None:
        approved_decisions = null_safe_semi_join(
            decisions.filter(~is_automatic), approved, ["product_id"]
        )
        to_apply = to_apply.unionByName(approved_decisions)
    with updating(spark, store_dir) as txn:
        _set_prices(txn, _select_proposals(to_apply), cycle_date)
    return Store(spark, store_dir)


def apply_approvals(
    approvals: DataFrame, cycles_dir: str, store_dir: str, cycle_date: date
) -> Store:
    """Apply the manually approved prices from a cycle's approval and review queues.

    Each queued product's outcome is recorded in ``queue_outcomes``. Products without a verdict stay
    ``pending`` for a later run; any other outcome is final. Prices are applied as in
    :func:`apply_cycle`, so reruns are idempotent.
    """
    spark = approvals.sparkSession
    approval_queue, review_queue = (
        spark.read.parquet(get_cycle_path(cycles_dir, queue, cycle_date))
        for queue in ("approval_queue", "review_queue")
    )
    queued = (
        _select_proposals(approval_queue)
        .union(review_queue.select(_PROPOSAL_COLUMNS))
        .distinct()
    )
    with updating(spark, store_dir) as txn:
        verdicts = pricing.get_earliest_verdicts(approvals, cycle_date)
        if QUEUE_OUTCOMES in txn:
            finalized = txn.read(QUEUE_OUTCOMES, [cycle_date]).filter(
                "outcome != 'pending'"
            )
            finalized = finalized.select(verdicts.columns)
            verdicts = finalized.union(
                verdicts.join(finalized, "product_id", "left_anti")
            )
        outcomes = queued.join(verdicts, "product_id", "left").fillna(
            {"outcome": "pending"}
        )
        cycle_outcomes = outcomes.withColumn("cycle_date", F.lit(cycle_date))
        txn.append(QUEUE_OUTCOMES, cycle_outcomes, "cycle_date", replacing=[cycle_date])
        approved = txn.read(QUEUE_OUTCOMES, [cycle_date]).filter("outcome = 'approved'")
        _set_prices(txn, approved, cycle_date)
    return Store(spark, store_dir)
