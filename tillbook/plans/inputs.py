"""Intermediate tables shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import cleaning, geography
from tillbook.operators.geography import PostalDirectory
from tillbook.sources.parquet import read_landing_table


def read_postal_directory(spark: SparkSession, data_dir: str) -> PostalDirectory:
    """Build the postal directory from the gazetteer and the stored geocoder responses."""
    return PostalDirectory(
        read_landing_table(spark, data_dir, "gazetteer"),
        read_landing_table(spark, data_dir, "geocoder_replies"),
    )


def read_deduplicated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the exported orders."""
    return cleaning.deduplicate_orders(
        read_landing_table(spark, data_dir, "sales_order")
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders enriched with cleaned postal codes and locations."""
    places = read_postal_directory(spark, data_dir).places()
    return geography.enrich_orders(read_deduplicated_orders(spark, data_dir), places)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported order lines, deduplicated and priced in EUR."""
    return cleaning.clean_lines(
        read_landing_table(spark, data_dir, "sales_order_item"),
        read_landing_table(spark, data_dir, "sales_order"),
    )


def split_by_load_date(df: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before ``cutoff_date`` and those loaded on or after it."""
    return df.filter(F.col("loaded_on") < cutoff_date), df.filter(
        F.col("loaded_on") >= cutoff_date
    )
