"""Compare warehouse tables before and after a merge to report restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_of, format_month
from tillbook.functions.money import CENTS_TYPE, coalesce_zero
from tillbook.operators.star import PRODUCT_VERSION_KEY


def classify_version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each product version as inserted, updated or unchanged, and add its pre-merge key."""
    tracked_fields = F.struct("price", "valid_to")
    previous_versions = before.select(
        *PRODUCT_VERSION_KEY,
        tracked_fields.alias("earlier"),
        F.col("product_key").alias("first_run_key"),
    )
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == tracked_fields, "unchanged")
        .otherwise("updated")
    )
    return after.join(previous_versions, PRODUCT_VERSION_KEY, "left").select(
        *PRODUCT_VERSION_KEY,
        "valid_to",
        "is_current",
        "price",
        action.alias("merge_action"),
        "product_key",
        "first_run_key",
    )


def compare_monthly_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare monthly line counts and revenue across two fact tables, and count rekeyed lines."""
    month = format_month(day_of(F.col("date_id"))).alias("month")
    dimension_refs = F.struct("product_valid_from", "postal_code", "country_code")
    previous_refs = before.select("sale_id", dimension_refs.alias("earlier"))
    before_rows = before.select(month, "revenue", F.lit(False).alias("is_after"))
    is_rekeyed = (F.col("earlier") != dimension_refs).alias("moved")
    after_rows = after.join(previous_refs, "sale_id", "left").select(
        month, "revenue", F.lit(True).alias("is_after"), is_rekeyed
    )
    aggregates = []
    for suffix, in_snapshot in (
        ("before", ~F.col("is_after")),
        ("after", F.col("is_after")),
    ):
        revenue = coalesce_zero(
            F.sum(F.when(in_snapshot, F.col("revenue"))), CENTS_TYPE
        )
        aggregates += [
            F.count_if(in_snapshot).alias(f"lines_{suffix}"),
            revenue.alias(f"revenue_{suffix}"),
        ]
    return (
        before_rows.unionByName(after_rows, allowMissingColumns=True)
        .groupBy("month")
        .agg(*aggregates, F.count_if("moved").alias("lines_rekeyed"))
    )
