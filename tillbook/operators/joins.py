"""Join helpers that handle data skew caused by hot keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import Bucketing

# A key is hot if it fills a shuffle partition by itself or holds at least 1/HOT_ONE_IN of the rows.
HOT_ONE_IN = 200
_PROBE_FRACTION = 0.02

MAX_BROADCAST_BYTES = 64 << 20

# Per-entry overhead of a broadcast hash table, excluding the key itself.
_BYTES_PER_ENTRY = 96

# Maximum number of key ranges pushed down to a scan. Above this, they are merged into one range.
_MAX_PUSHED_RANGES = 64


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    may_be_hot: bool = True,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with one or a few rows per key.

    Spark broadcasts ``table`` if its measured size allows, and otherwise splits skewed partitions
    of ``df`` across tasks. Skew join optimization requires the join to have its own shuffle on both
    sides, but ``table`` has usually just been grouped by the key. Adding the key's hash to the join
    condition forces those shuffles. Set ``may_be_hot`` to false to skip this for unskewed keys.

    Null keys match each other only when ``null_safe`` is set.
    """
    key_aliases = {name: f"_key_{name}" for name in on}
    key_pairs = [(F.col(name), F.col(alias)) for name, alias in key_aliases.items()]
    key_conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    cast_keys = [
        F.col(alias).try_cast(df.schema[name].dataType)
        for name, alias in key_aliases.items()
    ]
    condition = (
        [F.xxhash64(*on) == F.xxhash64(*cast_keys), *key_conditions]
        if may_be_hot
        else key_conditions
    )
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _will_be_broadcast(table: DataFrame) -> bool:
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _find_hot_key_hashes(df: DataFrame, on: Sequence[str], one_in: int) -> list[int]:
    """Return the hashes of keys, including null, that hold at least 1/``one_in`` of sampled rows."""
    hashes = df.select(F.xxhash64(*on).alias("hash")).sample(_PROBE_FRACTION, seed=0)
    counts = dict(
        hashes.rollup("hash").count().orderBy(F.desc("count")).take(one_in + 1)
    )
    total = counts.pop(None, 0)
    return [key for key, count in counts.items() if count * one_in >= total]


def repartition_by_key(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Repartition ``df`` ahead of an operation on a high-cardinality key.

    Otherwise Spark first sorts or aggregates each whole input partition, which spills for little
    benefit. Hot keys are detected eagerly. If any exist, ``df`` is returned unchanged so that it is
    reduced before the shuffle.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df
        if _find_hot_key_hashes(df, on, max(num_partitions, HOT_ONE_IN))
        else df.repartition(*on)
    )


def salted_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup` with salted hot keys, for large joins where Spark may miss the skew.

    Spark detects skew by compressed partition size, and rows sharing a key compress well. So unless
    ``table`` is broadcast, hot keys are detected eagerly. Their rows are salted by ``row_id`` across
    all partitions, and only their rows in ``table`` are replicated. The result does not depend on
    which keys are detected, except that a right join may also emit a hot key as unmatched.
    ``probe`` is a cheaper DataFrame to sample for hot keys instead of ``df``.
    """
    if how != "right" and _will_be_broadcast(table):
        return lookup(df, table, on, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = _find_hot_key_hashes(
        df if probe is None else probe, on, max(num_partitions, HOT_ONE_IN)
    )
    if not hot_hashes:
        return lookup(df, table, on, how, may_be_hot=False)
    cast_keys = [F.col(name).try_cast(df.schema[name].dataType) for name in on]
    # Use several salts per partition to even out the load when salts hash to the same partition.
    num_salts = F.when(
        F.xxhash64(*cast_keys).isin(hot_hashes), 4 * num_partitions
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(row_id), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, replicated, [*on, "_salt"], how).drop("_salt")


def prevent_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join broadcasts neither side.

    Spark estimates an exploded table at its pre-explode size and would otherwise broadcast it.
    """
    return exploded.hint("merge")


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other``. Null keys match each other."""
    return lookup(df, other.select(*on).distinct(), on, "left_semi", null_safe=True)


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``. Null keys match each other."""
    return lookup(df, other.select(*on).distinct(), on, "left_anti", null_safe=True)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Cheaply prefilter a large stored ``history`` before joining it to ``batch``.

    All rows matching a batch key are kept, possibly with false positives. The batch's key ranges
    are computed eagerly and pushed down to the scan. If keys increase over time, Parquet statistics
    then skip all but the recent files and those holding older batch keys. If the keys fit in
    ``MAX_BROADCAST_BYTES``, a broadcast semi join also filters individual rows.
    """
    key_col = F.col(key)
    entry_bytes = (
        F.zeroifnull(F.octet_length(key_col.cast("string"))) + _BYTES_PER_ENTRY
    )
    by_bucket = batch.groupBy(F.greatest(Bucketing().bucket_of(key_col), F.lit(-1)))
    bucket_stats = by_bucket.agg(F.min(key), F.max(key), F.sum(entry_bytes)).collect()
    ranges = [
        (min_key, max_key)
        for _, min_key, max_key, _ in bucket_stats
        if min_key is not None
    ]
    if len(ranges) > _MAX_PUSHED_RANGES:
        ranges = [
            (
                min(min_key for min_key, _ in ranges),
                max(max_key for _, max_key in ranges),
            )
        ]
    predicates = [key_col.isNull(), *(key_col.between(*bounds) for bounds in ranges)]
    in_range = history.filter(reduce(operator.or_, predicates))
    if sum(size for *_, size in bucket_stats) > MAX_BROADCAST_BYTES:
        return in_range
    return lookup(
        in_range, F.broadcast(batch.select(key)), [key], "left_semi", null_safe=True
    )


def get_effective_versions(
    facts: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return the effective version, if any, for each distinct key and date in ``facts``.

    Versions are valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open).
    A range join would compare every fact with every version of its key. Instead, both are unioned
    and versions are forward-filled over a per-key window with at most two rows per calendar day.
    """
    version = F.struct(*(name for name in versions.columns if name != key))
    version_starts = versions.select(
        key, F.col("valid_from").alias(date_column), version.alias("_opened")
    )
    fact_dates = facts.select(key, date_column).dropna().distinct()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_column, F.isnull("_opened"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    valid_to = F.col("_version.valid_to")
    is_effective = F.isnotnull("_version") & (
        valid_to.isNull() | (F.col(date_column) < valid_to)
    )
    return (
        version_starts.unionByName(fact_dates, allowMissingColumns=True)
        .withColumn(
            "_version", F.last("_opened", ignorenulls=True).over(running_window)
        )
        .filter(F.isnull("_opened") & is_effective)
        .select(key, date_column, "_version.*")
    )


def point_in_time_join(
    facts: DataFrame, versions: DataFrame, key: str, date_column: str, row_id: str
) -> DataFrame:
    """Join each fact to the version effective on its date, with nulls if there is none."""
    return salted_lookup(
        facts,
        get_effective_versions(facts, versions, key, date_column),
        [key, date_column],
        row_id,
    )
