"""Tests for staging, incremental loads and table layout."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    get_final_plan,
    create_df,
    landed,
    opened_partitions,
    count_scanned_partitions,
    rows,
    run_sql,
    stopped_before_publishing,
)
from tillbook.jobs import clean_lines, orders, staging
from tillbook.operators.cleaning import LINE_ID_COLUMNS
from tillbook.operators.load_audits import estimate_load_growth, row_counts
from tillbook.plans import loads
from tillbook.sources.parquet import LoadMode, read_landing_table
from tillbook.sources.store import Store


def create_staging_df(spark, *load_dates):
    return landed(spark, "sales_order_item", "loaded_on", *zip(load_dates))


def test_staging_overwrites_by_default_and_appends_in_append_mode(spark, store_dir):
    batch_df = create_staging_df(spark, "2025-01-05")
    assert [staging.load_staging(batch_df, store_dir).count() for _ in range(2)] == [
        1,
        1,
    ]
    assert staging.load_staging(batch_df, store_dir, LoadMode.APPEND).count() == 2


def test_replace_months_leaves_other_partitions_untouched(spark, store_dir):
    before_df = staging.load_staging(
        create_staging_df(spark, "2025-01-05", "2025-02-05"), store_dir
    )
    after_df = staging.load_staging(
        create_staging_df(spark, "2025-02-20"), store_dir, LoadMode.REPLACE_MONTHS
    )
    assert rows(after_df, "loaded_on") == [("2025-01-05",), ("2025-02-20",)]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "load_month=2025-01" in unchanged_file


def test_incremental_load_recovers_from_failure_and_skips_rows_behind_watermark(
    spark, store_dir
):
    def run_load(run_no, *versions, **options):
        source_df = landed(
            spark, "shop_orders", "order_id status updated_at", *versions
        )
        stored_df = orders.load_changed_orders(source_df, store_dir, run_no, **options)
        return rows(stored_df, "order_id status run_no")

    initial = (1, "pending", "2025-01-01 10:00:00.000001")
    late = (2, "pending", initial[2])
    updated = (1, None, "2025-01-01 10:00:00.000002")
    assert run_load(1) == []
    assert run_load(2, initial, initial) == [(1, "pending", 2)]
    with stopped_before_publishing():
        run_load(3, initial, late, updated)
    assert run_load(3, initial, late, updated) == [(1, None, 3)]
    assert run_load(4, initial, late, updated) == [(1, None, 3)]
    assert run_load(5, initial, late, updated, look_back=timedelta(1)) == [
        (1, None, 3),
        (2, "pending", 5),
    ]


def test_order_lines_are_partitioned_by_month_and_sorted_by_customer(
    spark, small_dir, store_dir
):
    source_dfs = [
        read_landing_table(spark, small_dir, name)
        for name in ("shop_orders", "shop_order_items")
    ]
    stored_df = orders.write_order_lines(*source_dfs, store_dir)
    for file in Path(store_dir).glob("order_month=*/*.parquet"):
        customer_ids = (
            pq.ParquetFile(file).read()["customer_id"].drop_null().to_pylist()
        )
        assert customer_ids == sorted(customer_ids)
    filtered_df = orders.filter_lines_by_order_date(
        stored_df, date(2024, 2, 10), date(2024, 4, 1)
    )
    assert count_scanned_partitions(filtered_df) == 2


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_growth_estimates_approximate_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, daily_keys = run_sql(
        data_dir,
        "SELECT loaded_on, list(pk_sales_order_item) FROM sales_order_item GROUP BY 1 ORDER BY 1",
    )
    estimates = sorted(loads.load_growth_estimate(spark, data_dir).collect())
    seen_keys, total_rows = set(), 0
    for row, (load_date, keys) in zip(estimates, daily_keys, strict=True):
        distinct_keys = set(keys) - {None}
        seen_keys |= distinct_keys
        total_rows += len(keys)
        assert (row.loaded_on, row.row_count, row.running_rows) == (
            load_date,
            len(keys),
            total_rows,
        )
        assert row.estimated_keys == pytest.approx(len(distinct_keys), rel=0.05, abs=2)
        assert row.estimated_running_keys == pytest.approx(
            len(seen_keys), rel=0.05, abs=2
        )


def test_load_summaries_are_upserted_by_load_date(spark, store_dir):
    def record_load(*lines):
        batch_df = landed(
            spark, "sales_order_item", "pk_sales_order_item loaded_on", *lines
        )
        return staging.record_loads(batch_df, "pk_sales_order_item", store_dir)

    record_load(("a", "2025-01-01"), ("", "2025-01-01"))
    record_load(("a", "2025-01-02"))
    summaries_df = record_load(("a", "2025-01-02"), (None, "2025-01-02"))
    assert rows(estimate_load_growth(summaries_df)) == [
        ("2025-01-01", 2, 2, 2, 2),
        ("2025-01-02", 2, 4, 1, 2),
    ]


def test_late_arriving_order_moves_lines_and_rewrites_only_affected_partitions(
    spark, store_dir
):
    def refresh(new_orders, new_lines):
        order_columns = "row_no pk_sales_order currency_rate created_at"
        line_columns = " ".join(
            [*LINE_ID_COLUMNS, "product_price_local_currency", "sold_qty"]
        )
        return clean_lines.refresh_monthly_margin(
            landed(spark, "sales_order", order_columns, *new_orders),
            landed(spark, "sales_order_item", line_columns, *new_lines),
            store_dir,
        )

    def list_january_files():
        tables = (clean_lines.ITEMS_CLEAN, clean_lines.MONTHLY_MARGIN)
        return [
            Store(spark, store_dir).read(name, ["2025-01"]).inputFiles()
            for name in tables
        ]

    report_columns = "month total_revenue_eur"
    lines = [(1, "l1", "early", "p", "10", "1"), (2, "l2", "late", "p", "100", "1")]
    initial_df = refresh([(1, "early", "1", "2025-01-05 10:00:00")], lines)
    assert rows(initial_df, report_columns) == [
        ("2025-01", "10.0000"),
        (None, "100.0000"),
    ]
    files_before = list_january_files()

    late_batch = [(2, "late", "0.04", "2025-02-05 10:00:00")], [
        (3, "l1", "early", "p", "10", "9")
    ]
    with stopped_before_publishing():
        refresh(*late_batch)
    for _ in range(2):
        assert rows(refresh(*late_batch), report_columns) == [
            ("2025-01", "10.0000"),
            ("2025-02", "4.0000"),
        ]
    assert list_january_files() == files_before


def test_late_duplicate_with_lower_row_no_replaces_line_and_reads_only_affected_partitions(
    spark, store_dir
):
    def refresh(new_orders, new_lines):
        line_columns = " ".join(
            [*LINE_ID_COLUMNS, "product_price_local_currency", "sold_qty"]
        )
        raw_orders_df = landed(
            spark, "sales_order", "pk_sales_order created_at", *new_orders
        )
        raw_lines_df = landed(spark, "sales_order_item", line_columns, *new_lines)
        return clean_lines.refresh_monthly_margin(
            raw_orders_df, raw_lines_df, store_dir
        )

    refresh(
        [(f"o{n}", f"2025-0{n}-05 10:00:00") for n in range(1, 5)],
        [(10 + n, f"l{n}", f"o{n}", "p", "10", "1") for n in range(1, 5)],
    )
    with opened_partitions() as partitions_read:
        report_df = refresh([], [(1, "l2", "o4", "p", "7", "1")])
    assert rows(report_df, "month total_revenue_eur") == [
        ("2025-01", "10.0000"),
        ("2025-03", "10.0000"),
        ("2025-04", "17.0000"),
    ]
    assert partitions_read[clean_lines.ITEMS_CLEAN] == {"2025-02", "2025-04"}


def test_row_counts_are_exact_without_count_distinct(spark):
    row_numbers = [*range(-130, 130), 0, 63, -1, 2**63 - 1, -(2**63), None]
    values = [*(("full", row_no) for row_no in row_numbers), ("empty", None)]
    counts_df = row_counts(
        create_df(spark, "name string, row_no long", *values), ["name"]
    )
    assert rows(counts_df) == [("empty", 1, 0), ("full", 266, 262)]
    assert "count(distinct" not in get_final_plan(counts_df)
