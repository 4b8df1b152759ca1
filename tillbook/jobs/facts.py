"""Full rebuilds and incremental loads of the sales fact table."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_id, day_of, format_month
from tillbook.jobs import dimensions
from tillbook.jobs.dimensions import DIM_ADDRESS, GEO_KEYS, PRODUCT_VERSIONS
from tillbook.jobs.keyed_table import KeyedTable
from tillbook.jobs.orders import ORDERS
from tillbook.operators import star
from tillbook.operators.joins import null_safe_semi_join, null_safe_anti_join, lookup
from tillbook.session import run_concurrently
from tillbook.sources.schemas import TIMESTAMP
from tillbook.sources.store import Transaction, Store, get_partition_values

FACT_SALES = "fact_sales"
QUARANTINE = "order_line_quarantine"
SALE_MONTH = "sale_month"


def _sale_month() -> Column:
    return format_month(day_of(F.col("date_id")))


def _partition_by_month(facts: DataFrame) -> DataFrame:
    """Rebalance facts by month for evenly sized output files, each sorted by date."""
    rebalanced = facts.withColumn(SALE_MONTH, _sale_month()).hint(
        "rebalance", SALE_MONTH
    )
    return rebalanced.sortWithinPartitions(SALE_MONTH, "date_id", "product_key")


def read_facts_between(
    store: Store, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read facts with a sale date in ``[start, end)``, pruning other month partitions.

    Either bound may be omitted. Facts without a date are included only when both are omitted.
    """
    facts = store.read(FACT_SALES)
    if start:
        facts = facts.filter(F.col(SALE_MONTH) >= start.isoformat()[:7])
    if end:
        facts = facts.filter(
            F.col(SALE_MONTH) <= (end - timedelta(days=1)).isoformat()[:7]
        )
    return star.filter_by_sale_date(facts, start, end)


def rebuild_facts(draft: Transaction, extracts: Mapping[str, DataFrame]) -> None:
    """Rebuild the facts, quarantine and dimension histories, preserving existing keys."""

    def load_orders_and_validate_lines() -> DataFrame:
        orders = ORDERS.replace(draft, star.current_orders(extracts["shop_orders"]))
        lines = star.validate_lines(
            extracts["shop_order_items"], orders, extracts["shop_products"]
        )
        return draft.materialize(lines, "screened-lines")

    validated, geo_keys, *_ = run_concurrently(
        draft.spark,
        load_orders_and_validate_lines,
        partial(dimensions.extend_geo_keys, draft, extracts["shop_addresses"]),
        partial(dimensions.rebuild_product_history, draft, extracts["shop_products"]),
        partial(dimensions.rebuild_address_history, draft, extracts["shop_addresses"]),
    )
    products = PRODUCT_VERSIONS.read(draft)
    addresses = DIM_ADDRESS.read(draft)
    facts = star.fact_sales(validated, products, addresses, geo_keys)
    run_concurrently(
        draft.spark,
        partial(draft.replace, FACT_SALES, _partition_by_month(facts), SALE_MONTH),
        partial(draft.replace, QUARANTINE, star.refused(validated)),
    )


def _with_changed_from(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add ``changed_from``, the earliest date in ``changes`` for each row's ``key``."""
    first_change_dates = changes.groupBy(key).agg(
        F.to_date(F.min("updated_at")).alias("changed_from")
    )
    return lookup(df, first_change_dates, [key])


def _find_affected_orders(store: Store, batch: Mapping[str, DataFrame]) -> DataFrame:
    """Return stored orders that the batch references or affects through an address change.

    Referenced orders are read from their own buckets. An address change only affects orders placed
    on or after its date, so Parquet statistics skip the buckets before the earliest change.
    """
    versions = batch["shop_orders"]
    items = batch["shop_order_items"]
    referenced = ORDERS.rows_of(
        store, versions.select("order_id").union(items.select("order_id"))
    )
    address_changes = batch["shop_addresses"]
    (first_change_date,) = address_changes.agg(
        F.to_date(F.min("updated_at")).cast("string")
    ).first()
    if first_change_date is None:
        return referenced
    candidates = ORDERS.read(store).filter(
        F.col("ordered_at") >= F.lit(first_change_date).cast(TIMESTAMP)
    )
    is_affected = F.to_date("ordered_at") >= F.col("changed_from")
    affected_by_address = _with_changed_from(
        candidates, address_changes, "address_id"
    ).filter(is_affected)
    return referenced.unionByName(affected_by_address.select(referenced.columns))


def _find_affected_facts(
    draft: Transaction, touched: DataFrame, products: DataFrame
) -> DataFrame:
    """Return stored facts for ``touched`` orders, plus those that changed ``products`` may affect.

    A product change cannot affect sales before its date, so earlier month partitions are pruned.
    """
    touched = draft.materialize(
        touched.select("order_id", "ordered_at").distinct(), "orders"
    )
    month = F.col(SALE_MONTH)
    order_months = get_partition_values(touched, format_month(F.col("ordered_at")))
    (first_change_month,) = products.agg(format_month(F.min("updated_at"))).first()
    stored = draft.read(FACT_SALES).filter(
        month.isNull() | month.isin(order_months) | (month >= first_change_month)
    )
    order_flags = touched.select("order_id", F.lit(True).alias("touched"))
    affected_facts = (
        lookup(
            _with_changed_from(stored, products, "product_id"),
            order_flags,
            ["order_id"],
        )
        .filter(F.col("touched") | (F.col("date_id") >= date_id(F.col("changed_from"))))
        .select(stored.columns)
    )
    return draft.materialize(affected_facts, "facts-in-doubt")


def _read_matching_rows(
    draft: Transaction, lines: DataFrame, *tables: KeyedTable
) -> list[DataFrame]:
    return run_concurrently(
        draft.spark, *(partial(table.rows_of, draft, lines) for table in tables)
    )


def _revalidate_lines(
    draft: Transaction, items: DataFrame, in_doubt: DataFrame
) -> DataFrame:
    """Validate incoming lines, retryable quarantined lines and the lines of affected facts."""
    is_retryable = F.col("reason").isin(star.UNKNOWN_ORDER, star.UNKNOWN_PRODUCT)
    sources = [
        items,
        draft.read(QUARANTINE).filter(is_retryable),
        in_doubt.withColumnRenamed("sale_id", "item_id"),
    ]
    lines = reduce(
        DataFrame.unionByName, (df.select(star.LINE_COLUMNS) for df in sources)
    )
    validated = star.validate_lines(
        lines, *_read_matching_rows(draft, lines, ORDERS, PRODUCT_VERSIONS)
    )
    return draft.materialize(validated, "screened-lines")


def _upsert_facts(draft: Transaction, screened: DataFrame, in_doubt: DataFrame) -> None:
    """Upsert new or changed facts from ``screened``, rewriting only affected month partitions."""
    histories = _read_matching_rows(draft, screened, PRODUCT_VERSIONS, DIM_ADDRESS)
    facts = star.fact_sales(screened, *histories, draft.read(GEO_KEYS))
    changed = draft.materialize(
        null_safe_anti_join(facts, in_doubt, facts.columns), "changed-facts"
    )
    superseded = null_safe_semi_join(in_doubt, changed, ["sale_id"])
    dates = changed.select("date_id").union(superseded.select("date_id"))
    if months := get_partition_values(dates, _sale_month()):
        unchanged = null_safe_anti_join(
            draft.read(FACT_SALES, months).drop(SALE_MONTH), changed, ["sale_id"]
        )
        draft.append(
            FACT_SALES,
            _partition_by_month(unchanged.unionByName(changed)),
            SALE_MONTH,
            months,
        )


def merge_facts(draft: Transaction, batch: Mapping[str, DataFrame]) -> None:
    """Merge a batch of new, duplicate and late-arriving orders, lines, products and addresses.

    Facts are upserted by ``sale_id``. Lines quarantined for a missing order or product are retried,
    and dimension lookups are repeated for facts that a late change may affect. Only month
    partitions with inserted, updated or removed facts are rewritten.
    """
    if FACT_SALES not in draft:
        rebuild_facts(draft, batch)
        return
    affected_orders = _find_affected_orders(draft, batch)
    affected_facts, *_ = run_concurrently(
        draft.spark,
        partial(_find_affected_facts, draft, affected_orders, batch["shop_products"]),
        partial(ORDERS.merge, draft, batch["shop_orders"], star.current_orders),
        partial(dimensions.merge_product_history, draft, batch["shop_products"]),
        partial(dimensions.merge_address_history, draft, batch["shop_addresses"]),
        partial(dimensions.extend_geo_keys, draft, batch["shop_addresses"]),
    )
    validated = _revalidate_lines(draft, batch["shop_order_items"], affected_facts)
    not_retried = null_safe_anti_join(draft.read(QUARANTINE), validated, ["item_id"])
    run_concurrently(
        draft.spark,
        partial(_upsert_facts, draft, validated, affected_facts),
        partial(
            draft.replace, QUARANTINE, not_retried.unionByName(star.refused(validated))
        ),
    )
