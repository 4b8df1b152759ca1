"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.common.cluster import Scratch


def with_exclusive_prefix_sum(
    scratch: Scratch,
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows in ``order_by`` order.

    The sum resets for each ``restart_by`` group; these columns must have low cardinality. Rows
    are summed within range partitions, and only the per-partition offsets are broadcast.
    """
    ranged_df = df.repartitionByRange(*restart_by, *order_by)
    ranged_df = scratch.materialize(
        ranged_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    keys = [*restart_by, "_range"]

    def sum_preceding(
        column: Column, partition_by: Sequence[str], sort_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*sort_by)
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = ranged_df.groupBy(keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *keys, sum_preceding(F.col("total"), restart_by, ["_range"]).alias("_offset")
    )
    prefix_sum = F.col("_offset") + sum_preceding(value, keys, order_by)
    return ranged_df.join(F.broadcast(offsets), keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )
