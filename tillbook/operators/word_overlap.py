"""Exact Jaccard similarity joins on word sets, without an all-pairs comparison."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.constants import int_matrix_literal
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup,
    prevent_broadcast,
)
from tillbook.sources.scratch import materialize, materialize_all

# Sets of up to this many words are matched by enumerating subsets (up to 37 at threshold 0.65).
SHORT_SET = 8

# A word is common if it generates more than this many query-target pairs.
COMMON_WORD_PAIRS = 10_000

# Maximum words in a long-set join key. Keys are extended when they generate too many pairs.
MAX_KEY_WORDS = 4

# A word is rare if it generates at most this many pairs per set that contains it.
RARE_PAIRS_PER_SET = 100

# Marks the placeholders for rare words. Real words never contain a space.
_STAND_IN = " "


def _filter_by_jaccard(
    pairs: DataFrame, shared: Column, total_size: Column, threshold: Fraction
) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold, compared as integers, and add ``similarity``."""
    union_size = total_size - shared
    matches = pairs.filter(
        shared.cast("long") * threshold.denominator
        >= union_size.cast("long") * threshold.numerator
    )
    return matches.withColumn("similarity", shared / union_size)


def _with_subsets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each short set into the subsets large enough to be the intersection of a match."""
    masks = [
        [mask for mask in range(1 << size) if mask.bit_count() >= threshold * size]
        for size in range(1, SHORT_SET + 1)
    ]
    subset_words = [
        F.when(F.getbit("_mask", F.lit(i)) == 1, F.get("words", i))
        for i in range(SHORT_SET)
    ]
    placeholder_mask = sum(
        F.when(F.get("words", i).contains(_STAND_IN), 1 << i).otherwise(0)
        for i in range(SHORT_SET)
    )
    return (
        sets.filter(F.size("words").between(1, SHORT_SET))
        .withColumn("_stand_ins", placeholder_mask)
        .withColumn(
            "_mask", F.explode(F.get(int_matrix_literal(masks), F.size("words") - 1))
        )
        .filter(F.col("_mask").bitwiseAND(F.col("_stand_ins")) == 0)
        .withColumn("_subset", F.concat_ws(" ", *subset_words))
    )


def _match_short_sets(
    queries: DataFrame,
    targets: DataFrame,
    variant: Sequence[str],
    label: str,
    threshold: Fraction,
) -> DataFrame:
    """Match short sets with an equi-join on their subsets.

    Among targets containing a given subset, the smallest is the most similar to any query whose
    intersection with them is exactly that subset. Keeping only that target avoids join fan-out,
    even when thousands of names differ by a single word.
    """
    target_subsets = _with_subsets(targets, threshold).select(
        "_subset", *variant, label, F.size("words").alias("_size")
    )
    smallest_targets = keep_first(target_subsets, ["_subset", *variant], "_size", label)
    pairs = lookup(
        _with_subsets(queries, threshold),
        prevent_broadcast(smallest_targets),
        ["_subset"],
        "inner",
    )
    return _filter_by_jaccard(
        pairs, F.bit_count("_mask"), F.size("words") + F.col("_size"), threshold
    )


def _size_bucket(size: Column) -> Column:
    """Bucket sizes in 9% steps, so that a set of any size has few candidate buckets."""
    return F.floor(F.log2(size) * 8)


def _rank_words_by_rarity(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Rank each set's words rarest first as ``position``, and add a hash of its common words."""
    sets = queries.withColumn("is_query", F.lit(True)).unionByName(
        targets.select(queries.columns).distinct().withColumn("is_query", F.lit(False))
    )
    tokens = sets.select(
        "is_query",
        "set_id",
        F.size("words").alias("size"),
        F.explode("words").alias("word"),
    )
    pair_count = F.count_if("is_query").cast("double") * F.count_if(~F.col("is_query"))
    word_stats = tokens.groupBy("word").agg(
        pair_count.alias("pair_count"),
        (pair_count > COMMON_WORD_PAIRS).alias("is_common"),
    )
    set_window = Window.partitionBy("is_query", "set_id")
    return lookup(tokens, word_stats, ["word"], "inner").withColumns(
        {
            "position": F.row_number().over(set_window.orderBy("pair_count", "word")),
            "common_words": F.bit_xor(
                F.when(F.col("is_common"), F.xxhash64("word"))
            ).over(set_window),
        }
    )


def _prefix_keys(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix-filter join keys from each set's rarest words and candidate size buckets.

    Only words at or after the first shared word's position can overlap, which bounds the size of
    a matching set. ``spare`` is the number of words that such a match may lack, and ``key`` is
    the same for both sides of a candidate pair.
    """
    size = F.col("size").cast("long")
    max_overlap = size - F.col("position") + 1
    min_similar_size = F.ceil(size * threshold.numerator / threshold.denominator)
    min_size = F.when(size <= SHORT_SET, SHORT_SET + 1).otherwise(min_similar_size)
    max_size = (
        F.floor(
            max_overlap
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
        )
        - size
    )
    bucket = _size_bucket(size)
    other_bucket = F.col("other_class")
    bucket_pair = F.when(F.col("is_query"), F.array(bucket, other_bucket)).otherwise(
        F.array(other_bucket, bucket)
    )
    min_size_in_bucket = F.greatest(min_size, F.ceil(F.pow(2, other_bucket / 8) - 1e-6))
    min_overlap = F.ceil(
        (size + min_size_in_bucket)
        * threshold.numerator
        / (threshold.numerator + threshold.denominator)
    )
    return (
        tokens.filter((F.col("pair_count") > 0) & (min_size <= max_size))
        .withColumn(
            "other_class",
            F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size))),
        )
        .withColumns(
            {"key": F.xxhash64("word", bucket_pair), "spare": size - min_overlap}
        )
    )


def _deduplicate_equivalent_targets(
    keys: DataFrame, targets: DataFrame, variant: Sequence[str], label: str
) -> DataFrame:
    """Keep common-word keys for only one target per size, variant and set of common words.

    These targets are equally similar to any query that shares no rare word with them, so only
    the first needs to be reachable by a common word. This avoids join fan-out on large groups
    of similar names.
    """
    common_word_keys = keys.filter("is_common")
    common_word_targets = targets.join(
        common_word_keys.dropDuplicates(["set_id"]), "set_id"
    )
    representatives = keep_first(
        common_word_targets, ["common_words", "size", *variant], label
    )
    return keys.filter(~F.col("is_common")).union(
        null_safe_semi_join(common_word_keys, representatives, ["set_id"])
    )


def _find_hot_keys(keys: DataFrame, key_length: int) -> DataFrame:
    """Find keys whose pair count is high and over twice the rows that extending them creates."""
    pair_count = F.count_if("is_query").cast("double") * F.count_if(~F.col("is_query"))
    extended_key_count = F.sum(F.col("spare") + key_length + 1 - F.col("position"))
    is_hot = (pair_count > COMMON_WORD_PAIRS) & (pair_count > 2 * extended_key_count)
    return (
        keys.groupBy("key").agg(is_hot.alias("crowded")).filter("crowded").select("key")
    )


def _extend_prefix_keys(
    keys: DataFrame, tokens: DataFrame, key_length: int
) -> DataFrame:
    """Extend each key with every possible next shared word, skipping at most ``spare`` words."""
    next_tokens = tokens.filter("pair_count > 0").select(
        "is_query", "set_id", "word", F.col("position").alias("next_position")
    )
    next_position = F.col("next_position")
    return (
        keys.join(next_tokens, ["is_query", "set_id"])
        .filter(
            next_position.between(
                F.col("position") + 1, F.col("spare") + key_length + 1
            )
        )
        .withColumns({"key": F.xxhash64("key", "word"), "position": next_position})
        .select(keys.columns)
    )


def _generate_long_set_candidates(
    queries: DataFrame,
    targets: DataFrame,
    variant: Sequence[str],
    label: str,
    threshold: Fraction,
) -> DataFrame:
    """Generate candidate pairs of a query ``set_id`` and a ``target`` that share a prefix key.

    Keys start as a single word. Hot keys are extended one word at a time.
    """

    def join_on_prefix_key(keys: DataFrame) -> DataFrame:
        target_keys = keys.filter(~F.col("is_query")).select(
            "key", F.col("set_id").alias("target")
        )
        return (
            keys.filter("is_query")
            .join(prevent_broadcast(target_keys), "key")
            .select("set_id", "target")
        )

    tokens = materialize(_rank_words_by_rarity(queries, targets), "words")
    initial_keys = _prefix_keys(tokens, threshold)
    target_keys = _deduplicate_equivalent_targets(
        initial_keys.filter(~F.col("is_query")), targets, variant, label
    )
    keys = initial_keys.filter("is_query").unionByName(target_keys)
    keys, candidates = keys.select("is_query", "set_id", "key", "position", "spare"), []
    for key_length in range(
        1, min(MAX_KEY_WORDS, math.ceil(threshold * (SHORT_SET + 1)))
    ):
        # Equivalent targets only make keys hotter, so the first check can skip deduplication.
        if _find_hot_keys(keys if candidates else initial_keys, key_length).isEmpty():
            break
        hot_keys = materialize(_find_hot_keys(keys, key_length), "crowded-keys")
        candidates.append(
            join_on_prefix_key(null_safe_anti_join(keys, hot_keys, ["key"]))
        )
        keys = _extend_prefix_keys(
            null_safe_semi_join(keys, hot_keys, ["key"]), tokens, key_length
        )
        keys = materialize(keys, "prefix-keys")
    return reduce(DataFrame.union, [*candidates, join_on_prefix_key(keys)])


def _eligible_sets_with_ids(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the sets large enough to match a long set, and assign each a ``set_id``."""
    eligible = sets.filter(F.size("words") >= math.ceil(threshold * (SHORT_SET + 1)))
    return eligible.withColumn("set_id", F.unhex(F.md5(F.array_join("words", " "))))


def _match_long_sets(
    queries: DataFrame,
    targets: DataFrame,
    variant: Sequence[str],
    label: str,
    threshold: Fraction,
) -> DataFrame:
    """Match pairs in which either set is long, using prefix and positional filtering.

    Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection",
    2008.
    """
    queries = _eligible_sets_with_ids(queries, threshold)
    targets = _eligible_sets_with_ids(targets, threshold)
    candidates = _generate_long_set_candidates(
        queries, targets, variant, label, threshold
    ).distinct()
    pairs = lookup(candidates, queries, ["set_id"], "inner")
    target_sets = targets.withColumnsRenamed({"set_id": "target", "words": "_other"})
    shared = F.size(F.array_intersect("words", "_other"))
    return _filter_by_jaccard(
        lookup(pairs, target_sets, ["target"], "inner"),
        shared,
        F.size("words") + F.size("_other"),
        threshold,
    )


def most_similar(
    queries: DataFrame,
    targets: DataFrame,
    variant: Sequence[str],
    label: str,
    threshold: float,
) -> DataFrame:
    """Find the most similar target per ``variant`` for each distinct word set in ``queries``.

    Both inputs must hold sorted, distinct words in ``words``. Jaccard similarity (intersection
    size over union size) must be at least ``threshold``. Ties go to the lowest ``label``. The
    search has no false negatives. Returns ``words``, the variant, the label and ``similarity``.
    """
    exact_threshold = Fraction(str(threshold))
    if not 0 < exact_threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    query_sets, target_sets = materialize_all(
        asked=queries.select("words").distinct(),
        offered=keep_first(
            targets.select("words", *variant, label), ["words", *variant], label
        ),
    )
    columns = ["words", *variant, label, "similarity"]
    short_matches = _match_short_sets(
        query_sets, target_sets, variant, label, exact_threshold
    ).select(columns)
    long_matches = _match_long_sets(
        query_sets, target_sets, variant, label, exact_threshold
    ).select(columns)
    return keep_first(
        short_matches.unionByName(long_matches),
        ["words", *variant],
        F.desc("similarity"),
        label,
    )


def with_families(
    queries: DataFrame, query_id: str, targets: DataFrame, target_id: str
) -> list[DataFrame]:
    """Add each set's ``rare`` words and ``family`` (the set with those masked) to both inputs.

    Rare words are replaced by placeholders that preserve set size and never match the other side.
    Sets that share no rare word therefore have the same similarity as their families, which are
    far fewer. Pairs that do share one score higher and are found by :func:`join_on_rare_words`.
    """
    all_sets = queries.select("words", F.lit(True).alias("is_query")).union(
        targets.select("words", F.lit(False))
    )
    pair_count = F.count_if("is_query").cast("double") * F.count_if(~F.col("is_query"))
    tokens_by_word = all_sets.select(
        "is_query", F.explode("words").alias("word")
    ).groupBy("word")
    word_stats = tokens_by_word.agg(
        (pair_count > RARE_PAIRS_PER_SET * F.count("*")).alias("is_common")
    )
    common_words = materialize(
        word_stats.filter("is_common").select("word"), "common-words"
    )

    def add_family_columns(
        sets: DataFrame, id_column: str, side_prefix: str
    ) -> DataFrame:
        tokens = sets.select(id_column, F.explode("words").alias("word"))
        common_tokens = lookup(tokens, common_words, ["word"], "left_semi")
        common_by_set = common_tokens.groupBy(id_column).agg(
            F.collect_set("word").alias("_common")
        )
        rare_words = F.coalesce(F.array_except("words", "_common"), "words")
        placeholders = F.transform(
            "rare", lambda _, i: F.concat(F.lit(side_prefix + _STAND_IN), i)
        )
        family = F.sort_array(F.concat(F.array_except("words", "rare"), placeholders))
        joined = lookup(sets, common_by_set, [id_column], may_be_hot=False)
        return (
            joined.withColumn("rare", rare_words)
            .withColumn("family", family)
            .drop("_common")
        )

    return materialize_all(
        queries=add_family_columns(queries, query_id, "q"),
        targets=add_family_columns(targets, target_id, "t"),
    )


def join_on_rare_words(
    queries: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Join :func:`with_families` outputs on rare words, keeping pairs that meet ``threshold``.

    Returns ``similarity`` and the remaining columns of both inputs, whose names must not collide.
    """
    query_tokens, target_tokens = (
        df.drop("family").withColumn("_word", F.explode("rare"))
        for df in (queries, targets)
    )
    target_tokens = target_tokens.withColumnRenamed("words", "_other").drop("rare")
    shared = F.size(F.array_intersect("words", "_other"))
    total_size = F.size("words") + F.size("_other")
    pairs = query_tokens.join(prevent_broadcast(target_tokens), "_word")
    matches = _filter_by_jaccard(pairs, shared, total_size, Fraction(str(threshold)))
    unique_matches = matches.filter(
        F.col("_word") == F.array_min(F.array_intersect("rare", "_other"))
    )
    return unique_matches.drop("_word", "words", "_other", "rare")
