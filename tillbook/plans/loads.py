"""Named queries for table loads, storage layout and joins, and the related audits."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.orders import (
    filter_lines_by_order_date,
    load_changed_orders,
    write_order_lines,
)
from tillbook.jobs.staging import load_staging, record_loads
from tillbook.operators import load_audits, star
from tillbook.plans.inputs import split_by_load_date
from tillbook.session import run_concurrently
from tillbook.sources.parquet import LoadMode, read_landing_table
from tillbook.sources.scratch import scratch_dir


def staging_replace_load(
    spark: SparkSession, data_dir: str, resent_from: date = date(2025, 3, 10)
) -> DataFrame:
    """Count staged rows per load mode and month after replaying loads from ``resent_from`` on."""
    staging_dir = scratch_dir(spark, "staging")
    lines = read_landing_table(spark, data_dir, "sales_order_item")
    _, resent_lines = split_by_load_date(lines, resent_from)

    def load_and_replay(mode: LoadMode) -> DataFrame:
        load_staging(lines, f"{staging_dir}/{mode}", mode)
        staged = load_staging(resent_lines, f"{staging_dir}/{mode}", mode)
        return staged.withColumn("load_mode", F.lit(mode.value))

    tables = run_concurrently(
        spark, *(partial(load_and_replay, mode) for mode in LoadMode)
    )
    staged = reduce(DataFrame.unionByName, tables)
    return load_audits.row_counts(staged, ["load_mode", "load_month"])


def orders_incremental_load(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[date] = (date(2024, 9, 1), date(2025, 3, 1)),
) -> DataFrame:
    """Return current orders after an incremental load per ``earlier_runs`` date and a final one."""
    store_dir = scratch_dir(spark, "current-orders")
    versions = read_landing_table(spark, data_dir, "shop_orders")
    for run_no, run_date in enumerate(earlier_runs, start=1):
        available_versions, _ = split_by_load_date(versions, run_date)
        load_changed_orders(available_versions, store_dir, run_no)
    return load_changed_orders(versions, store_dir, len(earlier_runs) + 1)


def order_lines_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 4, 1),
) -> DataFrame:
    """Write joined orders and lines organized by month and customer, then read a date range."""
    stored_lines = write_order_lines(
        read_landing_table(spark, data_dir, "shop_orders"),
        read_landing_table(spark, data_dir, "shop_order_items"),
        f"{out_dir or scratch_dir(spark, 'tables')}/order_lines",
    )
    return filter_lines_by_order_date(stored_lines, start, end)


def order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per order, including orders with no lines."""
    return star.order_item_counts(
        star.current_orders(read_landing_table(spark, data_dir, "shop_orders")),
        read_landing_table(spark, data_dir, "shop_order_items"),
    )


def load_growth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report growth in staged lines per load and identify loads that resent existing rows."""
    lines = read_landing_table(spark, data_dir, "sales_order_item")
    return load_audits.compute_load_growth(lines, "pk_sales_order_item")


def load_growth_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write compact per-load summaries and use them to estimate the growth in distinct lines."""
    lines = read_landing_table(spark, data_dir, "sales_order_item")
    store_dir = out_dir or scratch_dir(spark, "load-summaries")
    return load_audits.estimate_load_growth(
        record_loads(lines, "pk_sales_order_item", store_dir)
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the row count of joining raw orders to raw lines and report keys causing fan-out."""
    orders = read_landing_table(spark, data_dir, "sales_order")
    lines = read_landing_table(spark, data_dir, "sales_order_item")
    return load_audits.predict_join_fanout(
        orders, "pk_sales_order", lines, "fk_sales_order"
    )


def incremental_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving order versions that a daily high-water-mark load would miss."""
    return load_audits.missed_by_high_water_mark(
        read_landing_table(spark, data_dir, "shop_orders")
    )
