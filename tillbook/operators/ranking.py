"""Top-k ranking and sequential ID assignment without moving a whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed so that IDs depend only on the set of keys, not on the cluster configuration.
_NUMBERING_BUCKETS = 16_384


def top_k(
    df: DataFrame, k: int, *order_by: Column | str, rank: str = "rank_no"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1 in a leading ``rank`` column.

    Each partition contributes only its local top ``k``, and only the final ``k`` rows are ranked.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")


def assign_sequential_ids(
    df: DataFrame, natural_key: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive IDs starting at ``after + 1`` in a leading ``id_col`` column.

    ``natural_key`` must be unique. Rows are numbered within hash buckets and offset by the total
    size of the preceding buckets, so only the bucket counts move to a single partition. IDs are
    deterministic across task retries and reruns over the same keys.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*natural_key), _NUMBERING_BUCKETS)
    )
    rows_before = F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select("_bucket", rows_before.alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*natural_key)
    )
    return bucketed.join(F.broadcast(offsets), "_bucket").select(
        (F.col("_offset") + row_number + after).alias(id_col), *df.columns
    )
