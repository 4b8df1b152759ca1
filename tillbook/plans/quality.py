"""Named data quality queries for the sales exports and the operational extracts."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.warehouse import EXTRACTS
from tillbook.operators import cleaning, constraints, geography, quality
from tillbook.plans import inputs
from tillbook.sources.parquet import read_landing_table


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicates and invalid values for the two sales exports."""
    raw_orders = read_landing_table(spark, data_dir, "sales_order")
    raw_lines = read_landing_table(spark, data_dir, "sales_order_item")
    orders = cleaning.deduplicate_orders(raw_orders)
    lines = cleaning.deduplicate_and_price_lines(raw_lines, orders)
    return quality.summarize_input_quality(raw_orders, raw_lines, orders, lines)


def country_and_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders by country and postal code lookups by source."""
    raw_orders = read_landing_table(spark, data_dir, "sales_order")
    keys = geography.postal_keys(inputs.read_deduplicated_orders(spark, data_dir))
    lookups = geography.build_lookup_table(
        keys, inputs.read_postal_directory(spark, data_dir)
    )
    country_counts = quality.value_counts(raw_orders, "country_code", "country")
    return country_counts.unionByName(quality.value_counts(lookups, "source", "source"))


def geo_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of orders resolved to a city, per country and overall."""
    return quality.geo_coverage(inputs.enriched_orders(spark, data_dir))


def postal_code_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postal code defects per country.

    Covers nulls, float formatting, dropped leading zeros, and malformed or unresolved codes.
    """
    return quality.postal_code_defects(inputs.enriched_orders(spark, data_dir))


def unresolved_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unresolved postal codes for manual lookup, sorted by descending order count."""
    codes = quality.unresolved_postal_codes(inputs.enriched_orders(spark, data_dir))
    return codes.orderBy(F.desc("order_count"), "country_code", "postal_code")


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and line keys with conflicting values that deduplication would drop."""
    findings = []
    for table in ("sales_order", "sales_order_item"):
        raw_df, key = read_landing_table(spark, data_dir, table), f"pk_{table}"
        value_columns = [
            name for name in raw_df.columns if name not in ("row_no", key, "loaded_on")
        ]
        conflicts = quality.conflicting_repeats(raw_df, key, value_columns)
        findings.append(conflicts.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, findings)


def currency_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose exchange rate deviates over 10% from the currency's monthly median."""
    return quality.find_exchange_rate_outliers(
        cleaning.parse_orders(inputs.read_deduplicated_orders(spark, data_dir))
    )


def zero_price_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of zero-price (gift) lines and their cost, which margin reports exclude."""
    return quality.zero_price_share(inputs.clean_lines(spark, data_dir))


def conform_schema(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_products",
    load_time: datetime = datetime(2025, 6, 2),
) -> DataFrame:
    """Cast an extract to its declared schema, fill in defaults and flag non-conforming rows."""
    return constraints.conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), table, load_time
    )


def _read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_landing_table(spark, data_dir, name) for name in EXTRACTS}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and email addresses in the extracts."""
    return constraints.check_unique(_read_extracts(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the extracts."""
    return constraints.check_not_null(_read_extracts(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the extracts."""
    return constraints.check_foreign_keys(_read_extracts(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown statuses, non-positive quantities, over-length strings and decimal overflows."""
    return constraints.check_domain(_read_extracts(spark, data_dir))
