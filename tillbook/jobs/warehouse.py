"""Warehouse load job: validate the operational extracts and write the star schema.

Each run commits all its tables atomically, so readers never see facts without their
dimensions, and a run that fails between two tables is safe to retry.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import CENTS_TYPE, coalesce_zero
from tillbook.jobs.dimensions import GEO_KEYS, PRODUCT_VERSIONS
from tillbook.jobs.facts import (
    FACT_SALES,
    QUARANTINE,
    read_facts_between,
    merge_facts,
    rebuild_facts,
)
from tillbook.operators import constraints, star, star_reports
from tillbook.operators.geography import PostalDirectory
from tillbook.session import run_concurrently
from tillbook.sources.parquet import read_verified
from tillbook.sources.store import Transaction, Store, updating

EXTRACTS = (
    "shop_categories",
    "shop_products",
    "shop_customers",
    "shop_addresses",
    "shop_orders",
    "shop_order_items",
)
STAR_TABLES = (
    "dim_date",
    "dim_geography",
    "dim_product",
    "dim_address",
    FACT_SALES,
    QUARANTINE,
)

# Maps each findings table to the data quality check that populates it.
QUALITY_CHECKS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "findings_unique": constraints.check_unique,
    "findings_not_null": constraints.check_not_null,
    "findings_foreign_keys": constraints.check_foreign_keys,
    "findings_domain": constraints.check_domain,
}


def _enrich_dimensions(
    txn: Transaction,
    order_times: DataFrame,
    categories: DataFrame,
    directory: PostalDirectory,
) -> None:
    """Write date and category dimensions, and enrich stored keys with current names and locations."""
    dimensions = {
        "dim_date": star.dim_date(order_times),
        "dim_category": categories.select("category_id", "name", "parent_id"),
        "dim_product": star.dim_product(PRODUCT_VERSIONS.read(txn), categories),
        "dim_geography": star.dim_geography(txn.read(GEO_KEYS), directory),
    }
    run_concurrently(
        txn.spark, *(partial(txn.replace, *table) for table in dimensions.items())
    )


def load_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str, directory: PostalDirectory
) -> Store:
    """Rebuild the warehouse from the six full extracts in ``source_dir``, preserving existing keys.

    Constraint violations are written to the findings tables and never fail the load. A postal code
    stays in the geography dimension even when no address references it any more.
    """
    extracts = {name: read_verified(spark, source_dir, name) for name in EXTRACTS}
    with updating(spark, warehouse_dir) as txn:
        run_concurrently(
            spark,
            partial(rebuild_facts, txn, extracts),
            *(
                partial(txn.replace, name, check(extracts))
                for name, check in QUALITY_CHECKS.items()
            ),
        )
        _enrich_dimensions(
            txn, extracts["shop_orders"], extracts["shop_categories"], directory
        )
    return Store(spark, warehouse_dir)


def merge_warehouse(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str,
    directory: PostalDirectory,
) -> Store:
    """Merge the incremental extracts in ``delivery_dir``: new rows plus a full category snapshot.

    Findings from the last full load are kept, since an increment cannot be validated on its own.
    """
    names = [name for name in EXTRACTS if name != "shop_customers"]
    extracts = {name: read_verified(spark, delivery_dir, name) for name in names}
    with updating(spark, warehouse_dir) as txn:
        order_times = extracts["shop_orders"].select("ordered_at")
        if "dim_date" in txn:
            existing_date = F.col("full_date").cast("timestamp_ntz").alias("ordered_at")
            order_times = order_times.unionByName(
                txn.read("dim_date").select(existing_date)
            )
        merge_facts(txn, extracts)
        _enrich_dimensions(txn, order_times, extracts["shop_categories"], directory)
    return Store(spark, warehouse_dir)


def report_sales(
    warehouse: Store, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Aggregate sales by week, product and city from ``start`` (inclusive) to ``end`` (exclusive).

    Reads only the stored star schema, pruning fact partitions to the months in the range.
    """
    dimensions = map(warehouse.read, ("dim_date", "dim_product", "dim_geography"))
    return star_reports.sales_breakdowns(
        read_facts_between(warehouse, start, end), *dimensions
    )


def summarize(warehouse: Store) -> DataFrame:
    """Return one row per stored star table: row count, current version count and fact totals."""
    summaries = []
    for name in STAR_TABLES:
        table = warehouse.read(name)
        agg_exprs = [F.lit(name).alias("table_name"), F.count("*").alias("row_count")]
        if "is_current" in table.columns:
            agg_exprs.append(F.count_if("is_current").alias("current_rows"))
        if name == FACT_SALES:
            for measure in ("revenue", "margin"):
                agg_exprs.append(
                    coalesce_zero(F.sum(measure), CENTS_TYPE).alias(measure)
                )
        summaries.append(table.agg(*agg_exprs))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)
