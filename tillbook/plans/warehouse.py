"""Named queries that load the star schema, merge late-arriving changes, and build reports.

When given a ``warehouse_dir``, reports read only the tables written by ``load_warehouse``, not the
source extracts. They cover sales from ``start`` (inclusive) to ``end`` (exclusive) and scan only
the matching month partitions. Otherwise, they first build the star schema tables they need.
"""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import dimensions, facts, lookups, operational, warehouse
from tillbook.jobs.orders import ORDERS
from tillbook.operators import hierarchy, payments, restatements, star, star_reports
from tillbook.operators.geography import POSTAL_KEY
from tillbook.operators.joins import point_in_time_join
from tillbook.operators.ranking import assign_sequential_ids
from tillbook.plans.inputs import read_postal_directory, split_by_load_date
from tillbook.session import run_concurrently
from tillbook.sources.parquet import publish, read_landing_table
from tillbook.sources.scratch import materialize, materialize_all, scratch_dir
from tillbook.sources.store import Store, updating

_FACT_INPUTS = ("shop_orders", "shop_order_items", "shop_products", "shop_addresses")


def load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the extracts, write the full star schema, and return a load summary."""
    target_dir = out_dir or scratch_dir(spark, "warehouse")
    postal_directory = read_postal_directory(spark, data_dir)
    return warehouse.summarize(
        warehouse.load_warehouse(spark, data_dir, target_dir, postal_directory)
    )


def operational_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = datetime(2025, 6, 2),
) -> DataFrame:
    """Load the extracts with all constraints enforced; return each ID and any rejection reason."""
    target_dir = out_dir or scratch_dir(spark, "operational")
    return operational.get_validation_results(
        operational.load_operational(spark, data_dir, target_dir, load_time)
    )


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension covering all years that have orders."""
    return publish(
        star.dim_date(read_landing_table(spark, data_dir, "shop_orders")),
        "dim_date",
        out_dir,
    )


def dim_geography(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the geography dimension, resolving each customer postal code to a location."""
    postal_codes = star.get_geography_keys(
        read_landing_table(spark, data_dir, "shop_addresses")
    )
    geo_keys = assign_sequential_ids(postal_codes, POSTAL_KEY, "geo_key")
    dimension = star.dim_geography(geo_keys, read_postal_directory(spark, data_dir))
    return publish(dimension, "dim_geography", out_dir)


def _build_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.product_versions(
        star.product_days(read_landing_table(spark, data_dir, "shop_products"))
    )


def scd2_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product dimension, with a new version for each price change."""
    versions = assign_sequential_ids(
        _build_product_versions(spark, data_dir),
        star.PRODUCT_VERSION_KEY,
        "product_key",
    )
    dimension = star.dim_product(
        versions, read_landing_table(spark, data_dir, "shop_categories")
    )
    return publish(dimension, "dim_product", out_dir)


def scd2_address(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 address dimension, so sales keep their location if a customer moves."""
    daily_addresses = star.address_days(
        read_landing_table(spark, data_dir, "shop_addresses")
    )
    return publish(star.dim_address(daily_addresses), "dim_address", out_dir)


def _validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.validate_lines(
        read_landing_table(spark, data_dir, "shop_order_items"),
        star.current_orders(read_landing_table(spark, data_dir, "shop_orders")),
        read_landing_table(spark, data_dir, "shop_products"),
    )


def order_line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected order lines separately; return the rejected lines with reasons."""
    validated_lines = materialize(
        _validate_order_lines(spark, data_dir), "screened-lines"
    )
    accepted_lines = star.accepted(validated_lines).select(star.LINE_COLUMNS)
    rejected_lines, _ = run_concurrently(
        spark,
        partial(publish, star.refused(validated_lines), facts.QUARANTINE, out_dir),
        partial(publish, accepted_lines, "accepted_order_lines", out_dir),
    )
    return rejected_lines


def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales facts, partitioned by month, with point-in-time product and geo keys."""
    extracts = {
        name: read_landing_table(spark, data_dir, name) for name in _FACT_INPUTS
    }
    with updating(spark, out_dir or scratch_dir(spark, "facts")) as txn:
        facts.rebuild_facts(txn, extracts)
    return txn.read(facts.FACT_SALES).drop(facts.SALE_MONTH)


def extend_surrogate_keys(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the geography surrogate keys after adding the codes loaded on or after ``since``."""
    store_dir = scratch_dir(spark, "geo-keys")

    def extend_keys(addresses: DataFrame) -> DataFrame:
        with updating(spark, store_dir) as txn:
            return dimensions.extend_geo_keys(txn, addresses)

    all_addresses = read_landing_table(spark, data_dir, "shop_addresses")
    initial_addresses, _ = split_by_load_date(all_addresses, since)
    initial_keys = extend_keys(initial_addresses).withColumnRenamed(
        "geo_key", "first_run_key"
    )
    comparison = extend_keys(all_addresses).join(initial_keys, POSTAL_KEY, "left")
    run_no = F.when(F.isnull("first_run_key"), 2).otherwise(1)
    return comparison.select(
        *POSTAL_KEY, run_no.alias("run_no"), "geo_key", "first_run_key"
    )


def merge_product_scd2(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Merge changes loaded on or after ``since``; return the price history with merge actions."""
    store_dir = scratch_dir(spark, "price-history")

    def merge_batch(changes: DataFrame) -> DataFrame:
        with updating(spark, store_dir) as txn:
            dimensions.merge_product_history(txn, changes)
        return dimensions.PRODUCT_VERSIONS.read(txn)

    before, after = map(
        merge_batch,
        split_by_load_date(read_landing_table(spark, data_dir, "shop_products"), since),
    )
    return restatements.classify_version_changes(before, after)


def merge_fact_sales(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Compare monthly facts before and after merging the rows loaded on or after ``since``."""
    store_dir = scratch_dir(spark, "facts")

    def merge_batch(*tables: DataFrame) -> DataFrame:
        with updating(spark, store_dir) as txn:
            facts.merge_facts(txn, dict(zip(_FACT_INPUTS, tables)))
        return txn.read(facts.FACT_SALES)

    input_splits = [
        split_by_load_date(read_landing_table(spark, data_dir, name), since)
        for name in _FACT_INPUTS
    ]
    before, after = map(merge_batch, *input_splits)
    return restatements.compare_monthly_facts(before, after)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments and refunds against its value and classify the balance."""
    return payments.reconcile(
        star.current_orders(read_landing_table(spark, data_dir, "shop_orders")),
        star.sales(_validate_order_lines(spark, data_dir)),
        read_landing_table(spark, data_dir, "shop_transactions"),
    )


def run_warehouse_key_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Write the sales lookup tables, then fetch all lines for the top keys of each lookup kind.

    The top keys are the most frequent key and the keys of the ``k`` highest-revenue sales.
    """
    star_dir = scratch_dir(spark, "facts")
    sales = fact_sales(spark, data_dir, star_dir)
    orders = ORDERS.read(Store(spark, star_dir))
    store = lookups.write_sales_lookups(
        sales, orders, out_dir or scratch_dir(spark, "lookups")
    )

    def run_lookup(kind: str) -> DataFrame:
        matched_sales = lookups.find_sales(
            store, kind, lookups.get_top_keys(store, kind, k)
        )
        return matched_sales.select(F.lit(kind).alias("lookup"), "*")

    results = run_concurrently(
        spark, *(partial(run_lookup, kind) for kind in lookups.LOOKUP_KEYS_BY_KIND)
    )
    return reduce(DataFrame.union, results)


def stored_star_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    quarter: str = "2024-Q1",
) -> DataFrame:
    """Report warehouse sales by week, product and city, for all time and for one quarter."""
    if warehouse_dir is None:
        warehouse_dir = scratch_dir(spark, "warehouse")
        warehouse.load_warehouse(
            spark, data_dir, warehouse_dir, read_postal_directory(spark, data_dir)
        )
    store = Store(spark, warehouse_dir)
    year, quarter_no = map(int, quarter.split("-Q"))
    quarter_bounds = [
        date(year + offset // 4, offset % 4 * 3 + 1, 1)
        for offset in (quarter_no - 1, quarter_no)
    ]
    reports = [
        warehouse.report_sales(store, *bounds).select(
            F.lit(period).alias("period"), "*"
        )
        for period, bounds in {"all": [], quarter: quarter_bounds}.items()
    ]
    return reduce(DataFrame.union, reports)


def _read_star_tables(
    spark: SparkSession,
    warehouse_dir: str,
    start: date | None,
    end: date | None,
    *tables: str
) -> list[DataFrame]:
    """Return the stored facts for a date range, followed by the named dimension tables."""
    store = Store(spark, warehouse_dir)
    return [facts.read_facts_between(store, start, end), *map(store.read, tables)]


def star_sales_by_period(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Report revenue and margin by month, quarter and year, unaffected by later price changes."""
    if warehouse_dir:
        sales, date_dim = _read_star_tables(
            spark, warehouse_dir, start, end, "dim_date"
        )
    else:
        sales = star.filter_by_sale_date(
            star.sales(_validate_order_lines(spark, data_dir)), start, end
        )
        date_dim = star.dim_date(read_landing_table(spark, data_dir, "shop_orders"))
    return star_reports.sales_by_period(sales, date_dim)


def star_sales_by_category_region(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Report quarterly revenue and margin by category and region as of the sale date."""
    if warehouse_dir:
        tables = _read_star_tables(
            spark, warehouse_dir, start, end, "dim_product", "dim_geography"
        )
        return star_reports.sales_by_category_region(*tables)
    validated_lines, products, addresses, geography = run_concurrently(
        spark,
        partial(materialize, _validate_order_lines(spark, data_dir), "screened-lines"),
        *(
            partial(build_dim, spark, data_dir)
            for build_dim in (scd2_product, scd2_address, dim_geography)
        ),
    )
    sales = star.filter_by_sale_date(
        star.fact_sales(validated_lines, products, addresses, geography), start, end
    )
    return star_reports.sales_by_category_region(sales, products, geography)


def _load_sales_and_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *days: date | None
) -> list[DataFrame]:
    """Return the facts for a date range and the product versions, joinable on ``product_key``."""
    if warehouse_dir:
        return _read_star_tables(spark, warehouse_dir, *days, "dim_product")
    sales, products = materialize_all(
        sales=star.filter_by_sale_date(
            star.sales(_validate_order_lines(spark, data_dir)), *days
        ),
        prices=assign_sequential_ids(
            _build_product_versions(spark, data_dir),
            star.PRODUCT_VERSION_KEY,
            "product_key",
        ),
    )
    product_keys = products.select(
        "product_id", "product_key", "valid_from", "valid_to"
    )
    return [
        point_in_time_join(sales, product_keys, "product_id", "sale_day", "sale_id"),
        products,
    ]


def price_snapshot_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the order lines whose unit price differs from the list price on the sale date."""
    tables = _load_sales_and_products(spark, data_dir, warehouse_dir, start, end)
    return star_reports.price_snapshot_audit(*tables)


def price_change_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each list price change, whether it exceeded the cap, and sales before and after."""
    tables = _load_sales_and_products(spark, data_dir, warehouse_dir, None, None)
    return star_reports.price_change_audit(*tables)


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path, flagging cycles and orphans."""
    return hierarchy.build_category_paths(
        read_landing_table(spark, data_dir, "shop_categories")
    )


def category_tree_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Roll up revenue and margin through the category hierarchy."""
    if warehouse_dir:
        categories = Store(spark, warehouse_dir).read("dim_category")
    else:
        categories = read_landing_table(spark, data_dir, "shop_categories")
    tables = _load_sales_and_products(spark, data_dir, warehouse_dir, start, end)
    return star_reports.category_tree_sales(*tables, categories)
