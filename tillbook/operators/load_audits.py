"""Audits for diagnosing slow or incorrect loads: duplicate appends, join fan-out and late data.

Running aggregates are computed after grouping by ``loaded_on``, so unpartitioned windows and
broadcasts handle only one row per calendar day, regardless of table size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.dedup import keep_latest_version
from tillbook.operators.quality import grand_total

# 2**14 registers: about 8 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def _running_aggregate(aggregate: Column, until: int = Window.currentRow) -> Column:
    return aggregate.over(
        Window.orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, until)
    )


def compute_load_growth(staging: DataFrame, key: str) -> DataFrame:
    """Count rows and keys per load. Previously seen keys reveal loads that re-appended old rows."""
    key_counts = staging.groupBy(key, "loaded_on").count()
    is_new = F.col("loaded_on") == F.min("loaded_on").over(Window.partitionBy(key))
    loads = (
        key_counts.withColumn("is_new", is_new)
        .groupBy("loaded_on")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if("is_new").alias("new_keys"),
            F.count_if(~F.col("is_new")).alias("keys_seen_before"),
        )
    )
    return loads.select(
        "loaded_on",
        "row_count",
        _running_aggregate(F.sum("row_count")).alias("running_rows"),
        "new_keys",
        "keys_seen_before",
        _running_aggregate(F.sum("new_keys")).alias("running_keys"),
    )


def summarize_loads(staging: DataFrame, key: str) -> DataFrame:
    """Build a bounded-size summary per load: its row count and an HLL sketch of non-null keys."""
    # Hash the keys first because HLL sketches ignore empty strings, which are valid keys.
    key_hash = F.when(F.isnotnull(key), F.xxhash64(key))
    return staging.groupBy("loaded_on").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key_hash, SKETCH_BITS).alias("key_sketch"),
    )


def estimate_load_growth(summaries: DataFrame) -> DataFrame:
    """Return per-load and cumulative row counts and distinct key estimates.

    Requires only the output of :func:`summarize_loads`.
    """
    running_sketch = _running_aggregate(F.hll_union_agg("key_sketch"))
    return summaries.select(
        "loaded_on",
        "row_count",
        _running_aggregate(F.sum("row_count")).alias("running_rows"),
        F.hll_sketch_estimate("key_sketch").alias("estimated_keys"),
        F.hll_sketch_estimate(running_sketch).alias("estimated_running_keys"),
    )


def predict_join_fanout(
    orders: DataFrame, order_key: str, items: DataFrame, item_key: str
) -> DataFrame:
    """Predict the size of the orders-to-items join from per-key row counts, without running it.

    Returns one row per join key that causes fan-out, plus a total over all matching keys.
    """

    def count_rows_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("order_key")).agg(
            F.count("*").alias(count_col)
        )

    matched_keys = (
        count_rows_by_key(orders, order_key, "order_rows")
        .join(count_rows_by_key(items, item_key, "item_rows"), "order_key")
        .withColumn("joined_rows", F.col("order_rows") * F.col("item_rows"))
        .withColumn("extra_rows", F.col("joined_rows") - F.col("item_rows"))
    )
    fanout_keys = matched_keys.filter(F.col("order_rows") > 1).select(
        F.lit("key").alias("scope"), "*"
    )
    return fanout_keys.unionByName(grand_total(matched_keys, "order_key"))


def missed_by_high_water_mark(order_versions: DataFrame) -> DataFrame:
    """Count the late-arriving rows that a daily load using a high-water mark would skip.

    ``stale_orders`` counts skipped rows that are the latest version of their order, meaning no
    subsequent load would correct the order.
    """
    versions = order_versions.select("order_id", "updated_at", "loaded_on").distinct()
    high_water_marks = (
        order_versions.groupBy("loaded_on")
        .agg(F.max("updated_at").alias("newest"))
        .select(
            "loaded_on", _running_aggregate(F.max("newest"), until=-1).alias("mark")
        )
    )
    # Append a flagged copy of the latest versions to avoid a self-join.
    latest_versions = keep_latest_version(versions, "order_id").withColumn(
        "is_last", F.lit(True)
    )
    flagged_versions = versions.withColumn("is_last", F.lit(False)).unionByName(
        latest_versions
    )
    is_last = F.col("is_last")
    is_missed = F.col("updated_at") <= F.col("mark")
    return (
        flagged_versions.join(F.broadcast(high_water_marks), "loaded_on")
        .groupBy("loaded_on", "mark")
        .agg(
            F.count_if(~is_last).alias("rows_arrived"),
            F.count_if(~is_last & is_missed).alias("rows_missed"),
            F.count_if(is_last & is_missed).alias("stale_orders"),
            F.min(F.when(is_missed, F.col("updated_at"))).alias("oldest_missed"),
        )
    )


def row_counts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's ``row_count`` and exact ``distinct_rows`` count by ``row_no``.

    Row numbers are packed into 64-bit bitmaps, so tasks store and shuffle one entry per 64
    consecutive row numbers instead of one per row.
    """
    bit_mask = F.expr("shiftleft(1L, int(row_no & 63))")
    bitmaps = df.groupBy(*group_cols, F.shiftright("row_no", 6)).agg(
        F.count("*").alias("rows"), F.bit_or(bit_mask).alias("bits")
    )
    distinct_count = F.zeroifnull(F.sum(F.bit_count("bits")))
    return bitmaps.groupBy(group_cols).agg(
        F.sum("rows").alias("row_count"), distinct_count.alias("distinct_rows")
    )
