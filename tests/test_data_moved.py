"""Tests for the shuffles performed and the data written by the incremental sales jobs."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tests.support import NO_BROADCAST_CONF, FULL_PLAN_CONF, landed, rows, settings
from tillbook.jobs import clean_lines
from tillbook.operators.cleaning import LINE_ID_COLUMNS, LINE_NUMERIC_COLUMNS
from tillbook.operators.geography import PostalDirectory, enrich_orders
from tillbook.sources.store import Store, updating

LINE_COLUMNS = " ".join(LINE_ID_COLUMNS + LINE_NUMERIC_COLUMNS)


def create_single_order_df(spark):
    columns = "pk_sales_order postal_code country_code currency_rate created_at"
    return landed(
        spark, "sales_order", columns, ("o", "111", "HU", "2", "2025-01-01 10:00:00")
    )


def lines(spark, *numbered_keys, product="p"):
    values = [
        (*numbered_key, "o", product, "5", "9", "1") for numbered_key in numbered_keys
    ]
    return landed(spark, "sales_order_item", LINE_COLUMNS, *values)


@contextmanager
def written_plans(spark):
    """Capture the physical plan of each Parquet write by path, with broadcast joins disabled."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    with settings(spark, NO_BROADCAST_CONF | FULL_PLAN_CONF):
        with mock.patch.object(DataFrameWriter, "parquet", capture_plan):
            yield plans


def find_plan_by_path(plans, path_fragment):
    (plan,) = (plan for path, plan in plans.items() if path_fragment in path)
    return plan


def test_incoming_lines_and_stored_keys_are_each_shuffled_once(spark, store_dir):
    with updating(spark, store_dir) as txn:
        clean_lines.merge_clean_lines(
            txn, create_single_order_df(spark), lines(spark, (1, None), (2, "a"))
        )
    incoming_df = lines(spark, (3, None), (4, ""), (5, "a"), (6, ""))
    with written_plans(spark) as plans, updating(spark, store_dir) as txn:
        clean_lines.merge_clean_lines(txn, create_single_order_df(spark), incoming_df)
    stored_df = Store(spark, store_dir).read(clean_lines.ITEMS_CLEAN)
    assert rows(stored_df, "row_no pk_sales_order_item") == [
        (1, None),
        (2, "a"),
        (4, ""),
    ]
    assert find_plan_by_path(plans, "/line_keys-").count("Exchange") == 2
    footers = [pq.read_metadata(file) for file in Path(store_dir).rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_refresh_writes_lines_and_margins_without_shuffling_by_month(spark, store_dir):
    with written_plans(spark) as plans:
        new_lines_df = lines(spark, (1, "a"), (2, "b"))
        report_df = clean_lines.refresh_monthly_margin(
            create_single_order_df(spark), new_lines_df, store_dir
        )
    assert rows(report_df, "month total_revenue_eur") == [("2025-01", "20.0000")]
    for table in (clean_lines.ITEMS_CLEAN, clean_lines.MONTHLY_MARGIN):
        assert "hashpartitioning(month" not in find_plan_by_path(
            plans, f"/{table}/write="
        )
