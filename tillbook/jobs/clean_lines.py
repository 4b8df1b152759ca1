"""Incremental updates of the cleaned order lines and the monthly margin report.

A line may arrive long before or after its order, and any row may be redelivered. Lines are
partitioned by month, so those with no matching order yet are all in the null partition.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs.keyed_table import KeyedTable
from tillbook.operators import cleaning, margins
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import (
    repartition_by_key,
    null_safe_semi_join,
    null_safe_anti_join,
    lookup,
    prefilter_by_batch_keys,
)
from tillbook.session import run_concurrently
from tillbook.sources.store import Transaction, get_partition_values, updating

ITEMS_CLEAN = "items_clean"
MONTHLY_MARGIN = "monthly_margin"

_ORDER_KEY = "pk_sales_order"
_LINE_KEY = "pk_sales_order_item"
_ORDER_TERMS = KeyedTable("order_terms", _ORDER_KEY)
_LINE_KEYS = KeyedTable("line_keys", _LINE_KEY)
_ORDER_TERMS_COLUMNS = ["row_no", _ORDER_KEY, "currency", "currency_rate", "created_at"]


def _get_earliest_rows(
    draft: Transaction, table: KeyedTable, batch_df: DataFrame
) -> DataFrame:
    """Return the earliest raw row per key, skipping keys with the same or an earlier row stored.

    Nearly all returned rows have new keys. The rest have ``displaces`` set: they arrived out of
    order and supersede a stored row that comes later in the export.
    """
    key = table.key
    if table.name not in draft:
        deduped_df = keep_first(repartition_by_key(batch_df, [key]), [key], "row_no")
        return draft.materialize(
            deduped_df.withColumn("displaces", F.lit(False)), table.name
        )
    # A null-safe join would add a shuffle. Joining on these two columns reuses the partitioning.
    non_null_keys = {key: F.coalesce(key, F.lit("")), "keyless": F.isnull(key)}
    join_keys = list(non_null_keys)
    deduped_df = keep_first(
        repartition_by_key(batch_df.withColumns(non_null_keys), join_keys),
        join_keys,
        "row_no",
    )
    candidates_df = (
        table.near(draft, batch_df).withColumns(non_null_keys).repartition(*join_keys)
    )
    existing_df = candidates_df.groupBy(join_keys).agg(F.min("row_no").alias("was"))
    earliest_df = (
        lookup(deduped_df, existing_df, join_keys, may_be_hot=False)
        .filter(F.isnull("was") | (F.col("row_no") < F.col("was")))
        .withColumn(key, F.when(~F.col("keyless"), F.col(key)))
        .select(*batch_df.columns, F.isnotnull("was").alias("displaces"))
    )
    return draft.materialize(earliest_df, table.name)


def _ingest_orders(draft: Transaction, raw_orders: DataFrame) -> DataFrame:
    orders_df = _get_earliest_rows(
        draft, _ORDER_TERMS, raw_orders.select(_ORDER_TERMS_COLUMNS)
    )
    _ORDER_TERMS.append(
        draft, cleaning.parse_orders(orders_df.select(_ORDER_TERMS_COLUMNS))
    )
    return orders_df


def _ingest_lines(draft: Transaction, raw_lines: DataFrame) -> DataFrame:
    lines_df = _get_earliest_rows(draft, _LINE_KEYS, raw_lines.drop("loaded_on"))
    _LINE_KEYS.append(draft, lines_df.select(_LINE_KEY, "row_no", "fk_sales_order"))
    return lines_df


def _read_order_terms(draft: Transaction, lines_df: DataFrame) -> DataFrame:
    """Read every stored version of the terms of the orders referenced by ``lines_df``."""
    return _ORDER_TERMS.rows_of(
        draft, lines_df.select(F.col("fk_sales_order").alias(_ORDER_KEY))
    )


def _find_stale_lines(
    draft: Transaction, orders_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Find stored lines that need repricing due to new orders or are superseded by new lines.

    They are in the null partition, or in any month recorded for a superseded row's order.
    """
    order_keys_df = orders_df.select(
        F.col(_ORDER_KEY).alias("fk_sales_order"), "displaces"
    )
    if (
        orders_df.select("displaces")
        .union(lines_df.select("displaces"))
        .filter("displaces")
        .isEmpty()
    ):
        return lookup(
            draft.read(ITEMS_CLEAN, [None]),
            order_keys_df,
            ["fk_sales_order"],
            "left_semi",
        )
    replacements_df = lines_df.filter("displaces")
    superseded_df = _LINE_KEYS.rows_of(draft, replacements_df).unionByName(
        order_keys_df.filter("displaces"), allowMissingColumns=True
    )
    existing_df = draft.read(
        ITEMS_CLEAN,
        [None, *get_partition_values(_read_order_terms(draft, superseded_df), "month")],
    )
    to_reprice_df = lookup(existing_df, order_keys_df, ["fk_sales_order"], "left_semi")
    return to_reprice_df.unionByName(
        null_safe_semi_join(existing_df, replacements_df, [_LINE_KEY])
    )


def _price_lines(draft: Transaction, lines_df: DataFrame) -> DataFrame:
    """Price parsed lines using the stored terms of their orders."""
    order_keys_df = lines_df.select(F.col("fk_sales_order").alias(_ORDER_KEY))
    terms_df = prefilter_by_batch_keys(
        _ORDER_TERMS.near(draft, order_keys_df), order_keys_df, _ORDER_KEY
    )
    return cleaning.price_lines(
        lines_df, cleaning.deduplicate_orders(terms_df.repartition(_ORDER_KEY))
    )


def _upsert_lines(
    draft: Transaction, orders_df: DataFrame, lines_df: DataFrame
) -> set[str | None]:
    """Price and upsert new and stale lines, and return the month partitions that changed."""
    new_df = cleaning.parse_lines(lines_df)
    if ITEMS_CLEAN in draft:
        stale_df = _find_stale_lines(draft, orders_df, lines_df).select(
            *new_df.columns, "month"
        )
        stale_df = draft.materialize(stale_df, "outdated-lines")
        stale_months = get_partition_values(stale_df, "month")
        unchanged_df = null_safe_anti_join(
            draft.read(ITEMS_CLEAN, stale_months), stale_df, ["row_no"]
        )
        to_reprice_df = stale_df
        replacements_df = lines_df.filter("displaces")
        if not replacements_df.isEmpty():
            to_reprice_df = null_safe_anti_join(stale_df, replacements_df, [_LINE_KEY])
        output_df = _price_lines(
            draft, new_df.unionByName(to_reprice_df.select(new_df.columns))
        ).unionByName(unchanged_df)
    else:
        stale_months = []
        output_df = cleaning.price_lines(new_df, _ORDER_TERMS.read(draft))
    return draft.append(ITEMS_CLEAN, output_df, "month", replacing=stale_months)


def merge_clean_lines(
    draft: Transaction, raw_orders: DataFrame, raw_lines: DataFrame
) -> set[str | None]:
    """Ingest raw orders and lines, and return the months whose cleaned lines changed.

    New lines are appended. A month partition is rewritten only when lines are removed from it:
    unmatched lines whose order has arrived, or lines superseded by an earlier row of the export.
    """
    orders_df, lines_df = run_concurrently(
        draft.spark,
        partial(_ingest_orders, draft, raw_orders),
        partial(_ingest_lines, draft, raw_lines),
    )
    return _upsert_lines(draft, orders_df, lines_df)


def refresh_monthly_margin(
    raw_orders: DataFrame, raw_lines: DataFrame, store_dir: str
) -> DataFrame:
    """Ingest a batch, recompute the affected months, and return the stored margin report."""
    with updating(raw_lines.sparkSession, store_dir) as draft:
        changed_months = merge_clean_lines(draft, raw_orders, raw_lines)
        report_df = margins.monthly_margin(draft.read(ITEMS_CLEAN, changed_months))
        draft.append(MONTHLY_MARGIN, report_df, "month", replacing=changed_months)
        return draft.read(MONTHLY_MARGIN)
