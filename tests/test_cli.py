import shutil

import pytest

from tests.support import assert_matches_sql, rows
from tillbook import cli
from tillbook.jobs import warehouse
from tillbook.plans import pricing_sql, warehouse_sql
from tillbook.sources.store import Store


@pytest.fixture
def tillbook(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])

    return run_cli


def test_query_writes_result_to_output_path(spark, tillbook, small_dir, store_dir):
    tillbook("query", "repricing_due", data=small_dir, parquet=store_dir)
    assert_matches_sql(
        spark.read.parquet(store_dir), small_dir, pricing_sql.REPRICING_DUE
    )


def test_query_validates_and_applies_parameters(spark, tillbook, small_dir, store_dir):
    with pytest.raises(SystemExit, match="this query takes.*'k'"):
        tillbook("query", "top_cities_by_orders", data=small_dir, set="limit=3")
    tillbook("query", "top_cities_by_orders", data=small_dir, set="k=3", csv=store_dir)
    assert spark.read.csv(store_dir, header=True).count() == 3


def test_repricing_starts_from_previous_cycle_and_respects_max_change(
    spark, tillbook, small_dir, tmp_path
):
    cycles_path = tmp_path / "cycles"
    store_path = tmp_path / "store"

    def run_cycle(cycle_date, **options):
        policy = {"max_change": "0.02", "approval_top": 0}
        tillbook(
            "reprice",
            data=small_dir,
            output=cycles_path,
            cycle_date=cycle_date,
            **policy,
            **options,
        )
        tillbook(
            "apply-prices",
            data=small_dir,
            cycles=cycles_path,
            store=store_path,
            cycle_date=cycle_date,
        )
        changes = (
            Store(spark, str(store_path)).read("price_changes", [cycle_date]).collect()
        )
        assert all(
            abs(row.new_price - row.old_price) * 50 <= row.old_price for row in changes
        )
        return {row.product_id: row for row in changes}

    first = run_cycle("2025-07-07")
    second = run_cycle("2025-08-07", use=store_path)
    repriced_twice = first.keys() & second.keys()
    assert repriced_twice
    assert all(
        second[product_id].old_price == first[product_id].new_price
        for product_id in repriced_twice
    )


def test_warehouse_merge_is_idempotent(spark, tillbook, small_dir, store_dir):
    tillbook("load-warehouse", data=small_dir, store=store_dir)
    tillbook("load-warehouse", "--merge", data=small_dir, store=store_dir)
    summary_df = warehouse.summarize(Store(spark, store_dir))
    assert_matches_sql(summary_df, small_dir, warehouse_sql.WAREHOUSE_LOAD)


def test_loaded_warehouse_supports_reports_and_lookups(
    spark, tillbook, small_dir, tmp_path
):
    warehouse_path, index_path, output_path = (
        tmp_path / name for name in ("star", "index", "out")
    )
    tillbook("create-store", store=warehouse_path, ids_per_bucket=200)
    tillbook("load-warehouse", data=small_dir, store=warehouse_path)
    date_range = {"start": "2024-02-05", "end": "2024-02-19"}
    tillbook(
        "report-sales",
        store=warehouse_path,
        parquet=output_path / "weeks",
        **date_range,
    )
    weekly_df = spark.read.parquet(f"{output_path}/weeks").filter("breakdown = 'week'")
    assert set(rows(weekly_df, "week_start")) == {("2024-02-05",), ("2024-02-12",)}

    sale = (
        Store(spark, str(warehouse_path))
        .read("fact_sales")
        .filter("country_code = 'SK'")
        .first()
    )
    tillbook("index-sales", warehouse=warehouse_path, store=index_path, buckets=2)
    tillbook(
        "find-sales",
        "place",
        f"SK:{sale.postal_code}",
        store=index_path,
        parquet=output_path / "place",
    )
    assert (sale.sale_id,) in rows(
        spark.read.parquet(f"{output_path}/place"), "sale_id"
    )


def test_sql_command_queries_store_tables(tillbook, small_dir, store_dir, capsys):
    tillbook("load-orders", data=small_dir, store=store_dir, run_no=41)
    tillbook("sql", "SELECT max(run_no) + 1 AS next_run FROM orders", store=store_dir)
    assert "|42 " in capsys.readouterr().out


def test_stream_reads_static_tables_from_data_dir(
    spark, tillbook, small_dir, tmp_path, store_dir
):
    (tmp_path / "competitor_offers").mkdir()
    shutil.copy(
        f"{small_dir}/competitor_offers.parquet", tmp_path / "competitor_offers"
    )
    with pytest.raises(SystemExit, match="needs --data"):
        tillbook("stream", "recommendations", inbox=tmp_path, store=store_dir)
    tillbook(
        "stream", "recommendations", inbox=tmp_path, store=store_dir, data=small_dir
    )
    recommendations_df = Store(spark, store_dir).read("recommendations")
    assert_matches_sql(
        recommendations_df, small_dir, pricing_sql.RECOMMEND_PRICE, unchecked=["bucket"]
    )
