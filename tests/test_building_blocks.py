"""Tests for the core operators, including their behaviour under data skew."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    FULL_PLAN_CONF,
    get_final_plan,
    create_df,
    rows,
    settings,
)
from tillbook.functions.keys import Bucketing
from tillbook.operators import history, joins, ranking
from tillbook.operators.dedup import keep_first

# Lower the AQE thresholds so a few megabytes trigger the same skew handling as terabytes would.
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 90,000 rows, a third of which have the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(90_000, numPartitions=12).withColumn("key", key)


def test_keep_first_groups_null_keys_and_preserves_null_values(spark):
    values = [(2, "a", 1), (1, "a", None), (4, None, 2), (3, None, 3)]
    df = create_df(spark, "n int, k string, v int", *values)
    assert rows(keep_first(df, ["k"], "n")) == [(1, "a", None), (3, None, 3)]


def test_keep_first_applies_group_limit_before_shuffle(skewed):
    post_shuffle, _, pre_shuffle = get_final_plan(
        keep_first(skewed, ["key"], "id")
    ).partition("Exchange")
    assert "WindowGroupLimit" in post_shuffle and "WindowGroupLimit" in pre_shuffle


def get_max_task_rows(joined_df):
    task_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("first")
    )
    return max(count for _, count, _ in task_counts_df.collect())


def test_aqe_skew_handling_applies_to_lookup_but_not_plain_join(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" not in get_final_plan(skewed.join(lookup_df, "key", "left"))
        assert "skew=true" in get_final_plan(joins.lookup(skewed, lookup_df, ["key"]))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_reduces_skew_compared_to_plain_join(spark, skewed, hot_key):
    skewed = skewed.replace(0, hot_key, "key")
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    with settings(spark, SKEW_JOIN_CONF):
        unsalted_df = skewed.join(lookup_df, "key", "left")
        salted_df = joins.salted_lookup(skewed, lookup_df, ["key"], "id")
        assert get_max_task_rows(unsalted_df) >= 30_000
        assert get_max_task_rows(salted_df) < 9_000
        assert rows(salted_df, "id first") == rows(unsalted_df, "id first")


def test_joins_match_across_integer_types_and_match_nulls_only_if_null_safe(spark):
    left = create_df(spark, "k int", (1,), (2,), (None,))
    right = create_df(
        spark, "k long, v string", (1, "one"), (None, "null"), (2**40, "large")
    )
    assert rows(joins.lookup(left, right, ["k"])) == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert rows(joins.null_safe_anti_join(left, right, ["k"])) == [(2,)]


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
@pytest.mark.parametrize(
    "keys, new", [(["b", "b", "d", None], ["d"]), ([None], []), ([], [])]
)
def test_prefilter_retains_history_rows_matching_batch_keys(
    spark, monkeypatch, keys, new, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    history_df = create_df(spark, "k string", ("a",), ("b",), (None,))
    batch_df = create_df(spark, "k string", *zip(keys))
    filtered_df = joins.prefilter_by_batch_keys(history_df, batch_df, "k")
    assert rows(joins.null_safe_anti_join(batch_df, filtered_df, ["k"])) == list(
        zip(new)
    )


def test_prefilter_pushes_down_batch_key_range(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    with settings(spark, FULL_PLAN_CONF):
        plan = get_final_plan(
            joins.prefilter_by_batch_keys(history_df, spark.range(990, 1010), "id")
        )
    assert "GreaterThanOrEqual(id,990)" in plan


def test_prefilter_uses_separate_range_for_redelivered_old_key(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    with settings(spark, FULL_PLAN_CONF):
        plan = get_final_plan(
            joins.prefilter_by_batch_keys(
                history_df, create_df(spark, "id long", (5,), (10**9,)), "id"
            )
        )
    assert "LessThanOrEqual(id,5)" in plan


def test_sequential_keys_use_range_buckets_and_others_use_hash_buckets(spark):
    keys = ["7", "SO-0000000123", "999999", "1000000", "a1b2", "", None, "9" * 30]
    bucket = Bucketing(ids_per_bucket=10, hash_buckets=1).bucket_of(F.col("key"))
    bucket_by_key = dict(
        create_df(spark, "key string", *zip(keys)).select("key", bucket).collect()
    )
    assert [bucket_by_key[key] for key in keys] == [0, 12, 99_999, -1, -1, -1, -1, -1]


def test_point_in_time_join_matches_range_join(spark):
    rng = random.Random(3)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(12)]
    versions = []
    for key in range(10):
        starts = sorted(rng.sample(days, 4))
        intervals = zip(starts, [*starts[1:], None], strict=True)
        versions += [(key, *interval) for interval in intervals if rng.random() < 0.8]
    facts = [
        (n, rng.choice([*range(11), None]), rng.choice([*days, None]))
        for n in range(400)
    ]
    dim_df = create_df(spark, "k int, valid_from date, valid_to date", *versions)
    fact_df = create_df(spark, "n int, k int, day date", *facts)

    join_condition = (
        (fact_df.k == dim_df.k)
        & (dim_df.valid_from <= fact_df.day)
        & (dim_df.valid_to.isNull() | (fact_df.day < dim_df.valid_to))
    )
    expected = rows(
        fact_df.join(dim_df, join_condition, "left"), "n valid_from valid_to"
    )
    joined_df = joins.point_in_time_join(fact_df, dim_df, "k", "day", row_id="n")
    assert rows(joined_df, "n valid_from valid_to") == expected


def test_sequential_ids_are_contiguous_and_independent_of_partitioning(spark):
    def assign_ids(n_partitions):
        keys_df = spark.range(40_000, numPartitions=n_partitions)
        return dict(
            ranking.assign_sequential_ids(keys_df, ["id"], "n", after=7).collect()
        )

    assert sorted(assign_ids(1)) == list(range(8, 40_008))
    assert assign_ids(1) == assign_ids(13)


def test_scd2_creates_version_only_when_end_of_day_value_changes(spark):
    changes_df = create_df(
        spark,
        "k int, price int, updated_at timestamp_ntz",
        (1, None, "2024-01-01"),
        (1, None, "2024-01-15"),
        (1, 10, "2024-02-01"),
        (1, 99, "2024-02-10 08:00"),
        (1, 10, "2024-02-10 09:00"),
        (1, 12, "2024-03-01"),
        (1, 10, "2024-04-01"),
    )
    versions_df = history.build_scd2_versions(
        history.last_change_per_day(changes_df, "k"), "k", ["price"]
    )
    assert rows(versions_df, "valid_from valid_to price is_current") == [
        ("2024-01-01", "2024-02-01", None, False),
        ("2024-02-01", "2024-03-01", 10, False),
        ("2024-03-01", "2024-04-01", 12, False),
        ("2024-04-01", None, 10, True),
    ]


def test_repartition_by_key_shuffles_before_sort_unless_skewed(skewed):
    plan = get_final_plan(
        keep_first(joins.repartition_by_key(skewed, ["id"]), ["id"], "key")
    )
    assert plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]
    assert joins.repartition_by_key(skewed, ["key"]) is skewed
