from datetime import date, datetime
from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    create_df,
    landed,
    opened_partitions,
    count_scanned_partitions,
    rows,
    stopped_before_publishing,
)
from tillbook.functions.keys import Bucketing
from tillbook.jobs import dimensions, facts, lookups, operational, warehouse
from tillbook.jobs.keyed_table import create_store
from tillbook.jobs.orders import ORDERS
from tillbook.operators import constraints, hierarchy
from tillbook.plans import inputs, warehouse_sql
from tillbook.plans import warehouse as queries
from tillbook.sources.model import OPERATIONAL_TABLES, STAR_TABLES
from tillbook.sources.store import Store, updating


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    directory = inputs.read_postal_directory(spark, awkward_dir)
    return warehouse.load_warehouse(spark, awkward_dir, warehouse_dir, directory)


def test_star_tables_match_declared_schema_and_key_constraints(loaded):
    tables = {name: loaded.read(name) for name in STAR_TABLES}
    for name, table in tables.items():
        expected_dtypes = [
            (field.name, field.dtype.simpleString())
            for field in STAR_TABLES[name].fields
        ]
        assert table.dtypes[: len(expected_dtypes)] == expected_dtypes
    del tables["dim_address"]
    assert rows(constraints.check_unique(tables)) == []
    assert rows(constraints.check_foreign_keys(tables)) == []


def test_fact_surrogate_keys_reference_matching_dimension_rows(loaded):
    def collect_keys(table, columns):
        return {row for row in rows(loaded.read(table), columns) if row[0] or row[-1]}

    product_keys = collect_keys("dim_product", "product_key product_id valid_from")
    assert (
        set()
        < collect_keys("fact_sales", "product_key product_id product_valid_from")
        <= product_keys
    )
    geo_columns = "geo_key country_code postal_code"
    assert (
        set()
        < collect_keys("fact_sales", geo_columns)
        <= collect_keys("dim_geography", geo_columns)
    )


def test_quality_check_violations_are_persisted(loaded):
    assert all(loaded.read(name).count() for name in warehouse.QUALITY_CHECKS)


def test_date_filter_prunes_month_partitions(loaded):
    filtered_df = facts.read_facts_between(loaded, date(2024, 9, 15), date(2024, 11, 1))
    assert count_scanned_partitions(filtered_df) == 2
    assert min(rows(filtered_df, "date_id")) >= (20240915,)


@pytest.mark.parametrize(
    "report",
    [
        queries.star_sales_by_period,
        queries.star_sales_by_category_region,
        queries.price_snapshot_audit,
        queries.price_change_audit,
        queries.category_tree_sales,
        queries.stored_star_reports,
    ],
)
def test_reports_read_only_warehouse_tables(spark, awkward_dir, loaded, report):
    reference_sql = getattr(warehouse_sql, report.__name__.upper())
    assert assert_matches_sql(
        report(spark, "/no/extracts", loaded.root), awkward_dir, reference_sql
    )


def test_each_lookup_kind_scans_only_matching_partition(loaded, store_dir):
    store = lookups.write_sales_lookups(
        loaded.read(facts.FACT_SALES), ORDERS.read(loaded), store_dir
    )
    all_sales = store.read("sales_by_order").collect()
    sale = next(row for row in all_sales if row.customer_id and row.postal_code)
    for kind, columns in lookups.LOOKUP_KEYS_BY_KIND.items():
        key = [sale[name] for name in columns]
        expected = [
            (row.sale_id,)
            for row in all_sales
            if [row[name] for name in columns] == key
        ]
        matched_df = lookups.find_sales(store, kind, [key, key])
        assert rows(matched_df, "sale_id") == sorted(expected)
        assert (
            count_scanned_partitions(matched_df)
            == 1
            < count_scanned_partitions(store.read(f"sales_by_{kind}"))
        )
    assert rows(lookups.find_sales(store, "customer", [[None], [-1]])) == []
    assert rows(lookups.find_sales(store, "place", [])) == []


def test_operational_tables_satisfy_constraints_after_restart(
    spark, awkward_dir, store_dir
):
    load = partial(operational.load_operational, spark, awkward_dir, store_dir)
    with stopped_before_publishing():
        load(datetime(2025, 6, 1))
    store = load(datetime(2025, 6, 2))
    tables = {name: store.read(name) for name in OPERATIONAL_TABLES}
    assert all(
        table.schema == OPERATIONAL_TABLES[name].schema
        for name, table in tables.items()
    )
    assert rows(constraints.check_unique(tables)) == []
    assert rows(constraints.check_foreign_keys(tables)) == []
    assert rows(constraints.check_domain(tables)) == []
    assert constraints.check_not_null(tables).filter("null_count > 0").isEmpty()
    assert set(rows(tables["shop_categories"], "created_at")) == {
        ("2025-06-02 00:00:00",)
    }


def test_warehouse_load_is_idempotent(spark, awkward_dir, loaded):
    directory = inputs.read_postal_directory(spark, awkward_dir)
    reloaded = warehouse.load_warehouse(spark, awkward_dir, loaded.root, directory)
    for name in warehouse.STAR_TABLES:
        assert rows(reloaded.read(name)) == rows(loaded.read(name))


def test_new_postal_codes_get_sequential_surrogate_keys(spark, small_dir):
    keys = rows(
        queries.extend_surrogate_keys(spark, small_dir), "run_no geo_key first_run_key"
    )
    assert [key for _, key, _ in keys] == list(range(1, len(keys) + 1))
    assert {run_no for run_no, _, _ in keys} == {1, 2}
    assert all(
        first_run_key == (key if run_no == 1 else None)
        for run_no, key, first_run_key in keys
    )


def test_late_price_changes_preserve_surrogate_keys_without_reuse(spark, store_dir):
    def merge(*changes):
        delivered = landed(
            spark, "shop_products", "product_id price updated_at", *changes
        )
        with updating(spark, store_dir) as txn:
            dimensions.merge_product_history(txn, delivered)
        return rows(
            dimensions.PRODUCT_VERSIONS.read(txn), "valid_from price product_key"
        )

    initial_version = ("2025-01-01", "10.00", 1)
    assert merge((1, 10, "2025-01-01")) == [initial_version]
    assert merge((1, 12, "2025-03-01 08:00")) == [
        initial_version,
        ("2025-03-01", "12.00", 2),
    ]
    assert merge((1, 10, "2025-03-01 09:00")) == [initial_version]
    versions = merge((1, 11, "2025-02-01"))
    assert [row[:2] for row in versions[1:]] == [
        ("2025-02-01", "11.00"),
        ("2025-03-01", "10.00"),
    ]
    assert {key for *_, key in versions} == {1, 3, 4}


def merge_delivery(spark, store_dir, **delivered):
    columns_by_table = {
        "shop_orders": "order_id address_id ordered_at updated_at",
        "shop_order_items": "item_id order_id product_id quantity unit_price",
        "shop_products": "product_id price updated_at",
        "shop_addresses": "address_id postal_code country_code updated_at",
    }
    tables = {
        t: landed(spark, t, c, *delivered.get(t, []))
        for t, c in columns_by_table.items()
    }
    with updating(spark, store_dir) as txn:
        facts.merge_facts(txn, tables)
    return Store(spark, store_dir).read(facts.FACT_SALES)


def test_recent_orders_neither_read_nor_rewrite_old_buckets(spark, store_dir):
    create_store(spark, store_dir, Bucketing(ids_per_bucket=10))
    ids = range(0, 300, 10)
    merge_delivery(
        spark,
        store_dir,
        shop_orders=[(n, n, "2025-01-15", "2025-01-15") for n in ids],
        shop_order_items=[(n, n, n, 1, 10) for n in ids],
        shop_products=[(n, 10, "2024-01-01") for n in ids],
        shop_addresses=[(n, "111", "CZ", "2024-01-01") for n in ids],
    )
    files_before = set(ORDERS.read(Store(spark, store_dir)).inputFiles())
    with opened_partitions() as partitions_read:
        facts_df = merge_delivery(
            spark,
            store_dir,
            shop_orders=[(291, 50, "2025-02-01", "2025-02-01")],
            shop_order_items=[(291, 291, 70, 1, 10)],
            shop_products=[(70, 12, "2025-02-01")],
        )
    assert rows(facts_df.filter("sale_id = 291"), "product_valid_from") == [
        ("2025-02-01",)
    ]
    tables = "orders", "dim_address", "product_versions", "product_days"
    assert [partitions_read[table] for table in tables] == [{"29"}, {"5"}, {"7"}, {"7"}]
    (rewritten_file,) = files_before - set(
        ORDERS.read(Store(spark, store_dir)).inputFiles()
    )
    assert len(files_before) == 30 and "bucket=29" in rewritten_file


def test_merge_retries_and_rekeys_facts_rewriting_only_affected_partitions(
    spark, store_dir
):
    merge = partial(merge_delivery, spark, store_dir)
    before_df = merge(
        shop_orders=[(n, 1, f"2025-0{n}-15", f"2025-0{n}-15") for n in (1, 2, 3, 4)],
        shop_order_items=[(n, n, 1 if n == 2 else 2, 1, 10) for n in (1, 2, 3, 4, 5)],
        shop_products=[(1, 10, "2024-01-01"), (2, 10, "2024-01-01")],
        shop_addresses=[(1, "111", "CZ", "2024-01-01")],
    )
    late_batch = {
        "shop_orders": [
            (4, 1, "2025-06-15", "2025-06-15"),
            (5, None, None, "2025-05-15"),
        ],
        "shop_order_items": [(1, 1, 2, 1, 10)],
        "shop_products": [(1, 12, "2025-02-15")],
        "shop_addresses": [(1, "222", "CZ", "2025-03-01")],
    }
    with stopped_before_publishing():
        merge(**late_batch)
    after_df = merge(**late_batch)

    assert rows(
        after_df, "sale_id sale_month product_valid_from postal_code revenue"
    ) == [
        (1, "2025-01", "2024-01-01", "111", "10.00"),
        (2, "2025-02", "2025-02-15", "111", "10.00"),
        (3, "2025-03", "2024-01-01", "222", "10.00"),
        (4, "2025-06", "2024-01-01", "222", "10.00"),
        (5, None, None, None, "10.00"),
    ]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "sale_month=2025-01" in unchanged_file
    assert Store(spark, store_dir).read(facts.QUARANTINE).isEmpty()
    assert set(merge(**late_batch).inputFiles()) == set(after_df.inputFiles())


def test_missing_columns_use_default_values(spark):
    schema = "product_id int, name string, price string"
    extract = create_df(spark, schema, (1, "a", "9.5"), (2, "b", "x"))
    conformed = constraints.conform_to_schema(
        extract, "shop_products", datetime(2024, 9, 8, 0, 30)
    )
    assert rows(conformed) == [
        (1, "a", "9.50", None, True, None, "2024-09-08 00:30:00", True),
        (2, "b", None, None, True, None, "2024-09-08 00:30:00", False),
    ]


def test_hierarchy_traversal_handles_deep_trees_and_long_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(150)]
    cycle = [(1000 + n, 1000 + (n + 1) % 37) for n in range(37)]
    cycle_descendants = [(500 + n, 501 + n if n < 9 else 1005) for n in range(10)]
    nodes = [
        (*node, "c")
        for node in [*chain, *cycle, *cycle_descendants, (2000, 2001), (3000, 3000)]
    ]
    categories = landed(spark, "shop_categories", "category_id parent_id name", *nodes)

    paths = {
        row[0]: row[1:] for row in rows(hierarchy.build_category_paths(categories))
    }
    assert paths[149] == ("ok", 0, 149, " > ".join("c" * 150))
    assert [paths[n][0] for n in (500, 1000, 2000, 3000)] == [
        "cycle",
        "cycle",
        "orphan",
        "cycle",
    ]

    nodes_df = categories.selectExpr("category_id", "parent_id", "1 AS size")
    subtree_sizes = dict(rows(hierarchy.compute_subtree_sums(nodes_df, ["size"])))
    assert [subtree_sizes[n] for n in (0, 149, 509, 1000, 1036, 2000, 3000)] == [
        150,
        1,
        10,
        47,
        47,
        1,
        1,
    ]
