"""An exact similarity join for texts at edit distance one or two, without comparing all pairs.

When a text is split into segments, two edits change at most two of them. Each text therefore gets
one signature per pair of segments, hashing everything outside that pair, and only texts that share
a signature are compared. For a hot signature shared by many similar texts, the two excluded
segments are split recursively in the same way until the groups are small.
"""

from functools import reduce
from itertools import combinations, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.constants import int_matrix_literal
from tillbook.operators.joins import null_safe_anti_join, lookup, prevent_broadcast
from tillbook.sources.scratch import materialize, materialize_all

MAX_EDITS = 2
SEGMENTS = 6

# A signature is hot when more than this many right-side texts share it.
CROWDED = 100


class _EditPattern(NamedTuple):
    """The indices of the two edited segments, and each one's change in length in characters."""

    first: int
    second: int
    first_growth: int = 0
    second_growth: int = 0


def _unedited_patterns() -> list[_EditPattern]:
    return [_EditPattern(*pair) for pair in combinations(range(SEGMENTS), 2)]


def _edited_patterns() -> list[_EditPattern]:
    """Enumerate every pattern that two edits can produce.

    Two edits in one segment are treated as editing that segment and an adjacent one. Adjacent
    segments have no text between them to shift, so only their combined length change matters.
    """
    nonadjacent_deltas = list(product((-1, 0, 1), repeat=2))
    adjacent_deltas = [(0, delta) for delta in range(-MAX_EDITS, MAX_EDITS + 1)]
    return [
        _EditPattern(first, second, *deltas)
        for first, second in combinations(range(SEGMENTS), 2)
        for deltas in (adjacent_deltas if second == first + 1 else nonadjacent_deltas)
    ]


def _signatures(texts: DataFrame, patterns: list[_EditPattern]) -> DataFrame:
    """Compute a new signature for each ``(id, text, signature)`` row and edit pattern.

    It extends the parent signature with the unedited segments and the length before editing. The
    edited segments are returned as ``first_part`` and ``second_part``.
    """
    text_id, text, parent_signature = map(F.col, texts.columns)
    first, second, first_growth, second_growth = (F.col("pattern")[i] for i in range(4))
    original_length = F.length(text) - first_growth - second_growth

    def get_start_offset(segment: Column) -> Column:
        return F.floor(segment * original_length.cast("long") / SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        get_start_offset(first),
        get_start_offset(first + 1) + first_growth,
        get_start_offset(second) + first_growth,
        get_start_offset(second + 1) + first_growth + second_growth,
        F.length(text),
    ]
    # Clamp the offsets: adjacent segments may shrink by more than the second one's length.
    offsets[2:4] = [F.least(offset, offsets[4]) for offset in offsets[2:4]]
    prefix, first_part, middle, second_part, suffix = (
        F.substr(text, start + 1, end - start) for start, end in pairwise(offsets)
    )
    return texts.withColumn("pattern", F.explode(int_matrix_literal(patterns))).select(
        F.xxhash64(
            parent_signature, original_length, first, second, prefix, middle, suffix
        ).alias("signature"),
        text_id,
        first.alias("first"),
        second.alias("second"),
        first_part.alias("first_part"),
        second_part.alias("second_part"),
    )


def _concat_edit_segments() -> Column:
    return F.concat("first_part", "second_part").alias("text")


def _find_hot_signatures(index: DataFrame) -> DataFrame:
    """Return the hot signatures, each with the hash of any edit segment that all its texts share.

    Texts that differ in at most two characters are all within two edits of each other, so such
    groups are not split further.
    """

    def hash_if_shared(part: str) -> Column:
        min_hash = F.min(F.xxhash64(part))
        max_hash = F.max(F.xxhash64(part))
        return F.when(min_hash == max_hash, min_hash).alias(f"shared_{part}")

    is_hot = (F.count("*") > CROWDED) & (
        F.max(F.length(_concat_edit_segments())) > MAX_EDITS
    )
    agg_exprs = (
        is_hot.alias("crowded"),
        hash_if_shared("first_part"),
        hash_if_shared("second_part"),
    )
    return index.groupBy("signature").agg(*agg_exprs).filter("crowded")


def _is_covered_by_other_pattern() -> Column:
    """Return whether a probe of a hot signature has all its edits in one segment.

    That segment's own pattern already finds these matches.
    """
    first_matches = F.xxhash64("first_part").eqNullSafe(F.col("shared_first_part"))
    second_matches = F.xxhash64("second_part").eqNullSafe(F.col("shared_second_part"))
    is_last_pair = F.col("first") == SEGMENTS - 2
    is_adjacent = F.col("second") == F.col("first") + 1
    return (first_matches & ~is_last_pair) | (second_matches & ~is_adjacent)


def _candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return candidate ``(left_id, right_id)`` pairs, a superset of those within two edits."""
    candidate_dfs = []
    while True:
        probes = _signatures(left, _edited_patterns())
        index = _signatures(right, _unedited_patterns())
        hot_signatures = materialize(_find_hot_signatures(index), "crowded-signatures")
        cold_index = null_safe_anti_join(index, hot_signatures, ["signature"]).select(
            "signature", "right_id"
        )
        candidate_dfs.append(
            probes.join(prevent_broadcast(cold_index), "signature").select(
                "left_id", "right_id"
            )
        )
        if hot_signatures.isEmpty():
            return reduce(DataFrame.union, candidate_dfs)
        hot_probes = lookup(
            probes, prevent_broadcast(hot_signatures), ["signature"], "inner"
        )
        hot_probes = hot_probes.filter(~_is_covered_by_other_pattern())
        hot_index = lookup(index, hot_signatures, ["signature"], "left_semi")
        left, right = materialize_all(
            left=hot_probes.select("left_id", _concat_edit_segments(), "signature"),
            right=hot_index.select("right_id", _concat_edit_segments(), "signature"),
        )


def join_within_two_edits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find all pairs of distinct ``text`` values at edit distance one or two.

    Only hashes are shuffled to find candidates; their Levenshtein distance is then computed on the
    full texts. Returns ``left_text``, ``right_text`` and ``edit_distance``.
    """

    def assign_ids(texts: DataFrame, side: str) -> DataFrame:
        distinct = texts.select("text").dropna().distinct()
        return distinct.select(F.xxhash64("text"), "text").toDF(
            f"{side}_id", f"{side}_text"
        )

    left, right = assign_ids(left, "left"), assign_ids(right, "right")
    seeded_inputs = (
        side.select("*", F.lit(0).alias("signature")) for side in (left, right)
    )
    pairs = _candidates(*seeded_inputs).distinct()
    pairs = lookup(
        lookup(pairs, left, ["left_id"], "inner"), right, ["right_id"], "inner"
    )
    distance = F.levenshtein("left_text", "right_text", MAX_EDITS).alias(
        "edit_distance"
    )
    return pairs.select("left_text", "right_text", distance).filter(
        F.col("edit_distance") > 0
    )
