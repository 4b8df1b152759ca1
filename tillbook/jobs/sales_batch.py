"""Sales batch job that transforms two raw CSV exports into six CSV output tables."""

import logging
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.money import coalesce_zero
from tillbook.operators import cleaning, geography, margins, order_value, quality
from tillbook.operators.geography import LOOKUP_KEY, PLACE_COLUMNS, PostalDirectory
from tillbook.operators.joins import repartition_by_key
from tillbook.session import run_concurrently
from tillbook.sources.csv import read_csv, read_numbered_csv, write_csv
from tillbook.sources.schemas import LANDING_SCHEMAS, MissingColumnError
from tillbook.sources.scratch import Workspace

log = logging.getLogger(__name__)

# The aggregate function and column used for each output's control total.
_CONTROL_TOTALS = {
    "orders_enriched": (F.count, "city"),
    "items_clean": (F.sum, "revenue_eur"),
    "geo_lookup_cache": (F.count, "city"),
    "monthly_margin": (F.sum, "total_revenue_eur"),
    "aov_by_city": (F.sum, "total_revenue"),
    "top_products": (F.sum, "total_revenue_eur"),
}


@dataclass(frozen=True)
class BatchResult:
    """A completed run's outputs, read back from storage, and its data quality counts."""

    outputs: dict[str, DataFrame]
    counts: dict[str, int]

    def control_totals(self) -> DataFrame:
        """Return each output's row count and control total for downstream reconciliation."""
        totals = [
            self.outputs[name].agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                coalesce_zero(aggregate(column)).alias("control_total"),
            )
            for name, (aggregate, column) in _CONTROL_TOTALS.items()
        ]
        return reduce(DataFrame.unionByName, totals)


def _read_export(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a CSV export. If ``row_no`` is missing, number the rows by file name and position."""
    path = f"{input_dir}/{table}.csv"
    schema = StructType(
        [field for field in LANDING_SCHEMAS[table] if field.name != "loaded_on"]
    )
    try:
        return read_csv(spark, path, schema)
    except MissingColumnError as error:
        if error.missing != ["row_no"]:
            raise
        return read_numbered_csv(spark, path, schema[1:], "row_no")


def _export_and_read_back(df: DataFrame, path: str, compression: str) -> DataFrame:
    write_csv(df, path, compression=compression)
    return read_csv(df.sparkSession, path, df.schema)


def _build_outputs(orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    orders_with_lookup = orders.filter(F.isnotnull("source"))
    partitioned_lines = repartition_by_key(lines, ["fk_item", "fk_sales_order"])
    return {
        "orders_enriched": orders,
        "items_clean": lines,
        "geo_lookup_cache": orders_with_lookup.select(
            *LOOKUP_KEY, *PLACE_COLUMNS, "source"
        ).distinct(),
        "monthly_margin": margins.sort_by_product_and_month(
            margins.monthly_margin_detail(partitioned_lines)
        ),
        "aov_by_city": order_value.by_aov(order_value.aov_all_orders(orders, lines)),
        "top_products": margins.sort_by_impact(
            margins.product_impact(partitioned_lines)
        ),
    }


def _compute_report_counts(
    raw_orders: DataFrame, raw_lines: DataFrame, orders: DataFrame, lines: DataFrame
) -> dict[str, int]:
    coverage = {
        "orders_with_city": F.count("city"),
        "orders_without_city": F.count_if(F.isnull("city")),
    }
    report = quality.summarize_input_quality(raw_orders, raw_lines, orders, lines)
    counts = dict(report.unionByName(quality.metrics(orders, coverage)).collect())
    for metric, total in sorted(counts.items()):
        log.info("%s: %d", metric, total)
    return counts


def run_sales_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    directory: PostalDirectory,
    compression: str = "none",
) -> BatchResult:
    """Clean, convert, geocode and aggregate the exports in ``input_dir``.

    ``sales_order.csv`` and ``sales_order_item.csv`` may each be a file or a directory of files.
    Each output is a directory in ``output_dir`` and is fully overwritten, so reruns are idempotent,
    even after a failure. Inputs may be compressed; ``compression`` sets the output codec, such as
    ``"gzip"``.
    """
    order_export = _read_export(spark, input_dir, "sales_order")
    line_export = _read_export(spark, input_dir, "sales_order_item")
    with closing(Workspace(spark)) as workspace:
        # Parse the CSV once. Later steps read Parquet, which is splittable and columnar.
        raw_orders, raw_lines = workspace.materialize_all(
            orders=order_export, lines=line_export
        )
        deduplicated_orders = cleaning.deduplicate_orders(
            repartition_by_key(raw_orders, ["pk_sales_order"])
        )
        partitioned_lines = repartition_by_key(raw_lines, ["pk_sales_order_item"])
        orders, lines = workspace.materialize_all(
            enriched=geography.enrich_orders(deduplicated_orders, directory.places()),
            priced=cleaning.deduplicate_and_price_lines(
                partitioned_lines, deduplicated_orders, probe=raw_lines
            ),
        )
        tables = _build_outputs(orders, cleaning.filter_lines_with_product(lines))
        counts, *exported = run_concurrently(
            spark,
            partial(_compute_report_counts, raw_orders, raw_lines, orders, lines),
            *(
                partial(_export_and_read_back, df, f"{output_dir}/{name}", compression)
                for name, df in tables.items()
            ),
        )
    return BatchResult(dict(zip(tables, exported)), counts)
