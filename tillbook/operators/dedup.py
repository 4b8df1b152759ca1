"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated like any other key value.

    Spark plans this as a window group limit that also runs before the shuffle, so each input
    partition shuffles one row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def keep_latest_version(versions: DataFrame, key: str) -> DataFrame:
    """Keep the row with the latest ``updated_at`` for each key in a versioned extract."""
    return keep_first(versions, [key], F.desc("updated_at"))
