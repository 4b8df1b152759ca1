"""Type 2 slowly changing dimensions (SCD2) and stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.dedup import keep_first
from tillbook.operators.ranking import assign_sequential_ids


def last_change_per_day(changes: DataFrame, key: str) -> DataFrame:
    """Keep the latest row per key and calendar day of ``updated_at``."""
    return keep_first(changes, [key, F.to_date("updated_at")], F.desc("updated_at"))


def build_scd2_versions(
    daily_changes: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build contiguous, non-overlapping SCD2 versions from :func:`last_change_per_day` rows.

    A version starts at a key's first row and whenever any of ``tracked_columns`` changes, using
    null-safe comparison. It keeps that row's attributes and is valid from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive). Each window partition holds at most one row per day.
    """
    attributes = [name for name in daily_changes.columns if name != "updated_at"]
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_columns)
    return (
        daily_changes.withColumn("valid_from", F.to_date("updated_at"))
        .withColumn(
            "_opens", ~F.lag(tracked_values).over(window).eqNullSafe(tracked_values)
        )
        .filter("_opens")
        .select(
            *attributes,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to")
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def assign_surrogate_keys(
    df: DataFrame,
    existing: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    last_key: int,
) -> DataFrame:
    """Add ``surrogate_key``, reusing existing keys and numbering new rows after ``last_key``.

    ``natural_key`` must be unique and not null on both sides.
    """
    joined = df.join(
        existing.select(*natural_key, surrogate_key), list(natural_key), "left"
    )
    matched_rows = joined.filter(F.col(surrogate_key).isNotNull()).select(
        surrogate_key, *df.columns
    )
    new_rows = joined.filter(F.col(surrogate_key).isNull()).select(df.columns)
    return matched_rows.unionByName(
        assign_sequential_ids(new_rows, natural_key, surrogate_key, after=last_key)
    )
