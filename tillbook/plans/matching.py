"""Named queries that match competitor listings and anonymous sales to catalogue products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import learned_matching, margins, matching
from tillbook.plans import inputs
from tillbook.sources.parquet import read_landing_table
from tillbook.sources.scratch import materialize


def _read_unmapped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.unmapped_listings(
        read_landing_table(spark, data_dir, "competitor_offers")
    )


def nearest_price_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sold product to the catalogue product priced closest to its average unit price."""
    totals = margins.product_totals(inputs.clean_lines(spark, data_dir))
    unit_prices = totals.filter(F.col("total_qty") > 0).select(
        "fk_item", margins.average_unit_price().alias("avg_unit_price")
    )
    price_list = read_landing_table(spark, data_dir, "price_list")
    return matching.nearest_price_match(
        materialize(unit_prices, "unit-prices"), price_list
    )


def fuzzy_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best unmapped listing per product and competitor by token similarity and weight."""
    price_list = read_landing_table(spark, data_dir, "price_list")
    return matching.fuzzy_product_match(
        price_list, _read_unmapped_listings(spark, data_dir)
    )


def misspelt_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped titles that differ from a catalogue product name by a typo."""
    price_list = read_landing_table(spark, data_dir, "price_list")
    return matching.misspelt_product_match(
        price_list, _read_unmapped_listings(spark, data_dir)
    )


def learned_product_match(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2025, 5, 5),
    forgone: float = 0.01,
) -> DataFrame:
    """Predict each listing's product with a model trained on manual mappings before ``test_from``.

    ``forgone`` is the false negative rate accepted in order to reject products we do not sell.
    """
    return learned_matching.learned_product_match(
        read_landing_table(spark, data_dir, "competitor_offers"),
        read_landing_table(spark, data_dir, "price_list"),
        test_from,
        forgone,
    )
