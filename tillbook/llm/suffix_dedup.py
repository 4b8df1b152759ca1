"""Exact substring deduplication using distributed prefix doubling.

A full suffix array needs one row per byte. This module uses a sparse one, indexing only suffixes at
anchors that identical passages must share (see :mod:`tillbook.llm.anchors`), about one in 48.

1. Rank each suffix by the fingerprint of its first block, and drop unique ranks immediately.
2. Pair each rank with the one 1, 2, 4, ... anchors ahead, then sort and re-rank the pairs. A suffix
   drops out when its rank is unique, or when its shared prefix passes the length threshold, which
   confirms that prefix as a duplicate.
3. This resolves everything except the boundaries of each duplicate, which fall between anchors.
   Verify the windows there individually, so the result is byte-exact.

Blocks and boundary windows are compared by 64-bit fingerprint. A hash collision (about one in ten
million fingerprints at 100 TB) can only cause a few extra bytes to be removed.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import anchors
from tillbook.llm.common.arrays import let
from tillbook.llm.common.batches import rebatch_by_group
from tillbook.llm.common.cluster import (
    Batches,
    Scratch,
    broadcast_if_small,
    keep,
    map_batches,
)
from tillbook.llm.common.inputs import (
    prepare_document_texts,
    deduplicate_by_key,
    get_qualified_columns,
    count_text_bytes,
    text_or_empty,
)
from tillbook.llm.common.repeats import Entries, find_duplicate_entries
from tillbook.operators.joins import lookup

_ANCHOR_SCHEMA = (
    "key long, doc_id long, slot int, start int, "
    "lead short, windows short, gap short, needed short, content long"
)
_MATCH_RESULT_SCHEMA = "doc_id long, key long, start long, end long, content long, proven boolean, open boolean"
_SPAN_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"


def _to_anchor_batch(entries: Entries) -> pa.RecordBatch:
    return pa.record_batch(entries | {"key": entries["key"].view(np.int64)})


def _to_window_batch(entries: Entries) -> pa.RecordBatch:
    is_reported = entries["start"] != anchors.UNREPORTED
    return pa.record_batch(
        {name: entries[name][is_reported] for name in anchors.WINDOW_FIELDS}
    )


def _partition_by_document(df: DataFrame) -> DataFrame:
    return df.repartition("doc_id").sortWithinPartitions("doc_id")


def _conclude(
    batches: Batches, sampling: anchors.AnchorSampler
) -> Iterator[pa.RecordBatch]:
    return map(sampling.conclusions, rebatch_by_group(batches, "doc_id"))


def _merge_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    return map(anchors.merged_spans, rebatch_by_group(batches, "doc_id"))


def _double_prefix_ranks(
    scratch: Scratch, ranks: DataFrame, n_blocks: int
) -> DataFrame:
    """Extend prefix ranks from ``n_blocks`` blocks to twice as many. A null rank means unique.

    A suffix that needs fewer blocks to pass the threshold uses a smaller offset. Rank pairs are
    aggregated before sorting, so a passage shared by most documents is a single row in the sort.
    """
    offset = F.least(F.lit(n_blocks), F.col("needed") - n_blocks)
    later_ranks = ranks.select(
        "doc_id", F.col("slot").alias("later"), F.col("rank").alias("later_rank")
    )
    pairs = (
        ranks.filter(F.col("needed") > n_blocks)
        .withColumns({"offset": offset, "later": F.col("slot") + offset})
        .join(later_ranks, ["doc_id", "later"], "left")
        .drop("later")
    )
    pairs = scratch.materialize(pairs, "pairs")
    pair_cols = ["rank", "later_rank", "offset"]
    new_ranks = (
        pairs.filter(F.isnotnull("later_rank"))
        .groupBy(pair_cols)
        .count()
        .filter("count > 1")
        .sort(pair_cols)
        .select(*pair_cols, F.monotonically_increasing_id().alias("new_rank"))
    )
    doubled_ranks = lookup(pairs, new_ranks, pair_cols).select(
        "doc_id",
        "slot",
        "needed",
        (F.col("offset") + n_blocks).alias("blocks"),
        F.col("new_rank").alias("rank"),
    )
    return scratch.materialize(doubled_ranks, "ranks")


def _find_unique_prefixes(scratch: Scratch, suffixes: DataFrame) -> DataFrame:
    """Find suffixes that become unique before the threshold, and the block count where they do."""
    ranks = suffixes.select("doc_id", "slot", "needed", F.col("key").alias("rank"))
    rounds, n_blocks = [], 1
    while not rounds or ranks.filter(F.col("needed") > n_blocks).count():
        rounds.append(_double_prefix_ranks(scratch, ranks, n_blocks))
        ranks = rounds[-1].filter(F.isnotnull("rank")).drop("blocks")
        n_blocks = 2 * n_blocks
    unique_prefixes = functools.reduce(DataFrame.unionByName, rounds).filter(
        F.isnull("rank")
    )
    return unique_prefixes.select("doc_id", "slot", F.col("blocks").alias("unique_at"))


def _find_repeats_and_candidates(
    texts: DataFrame, scratch: Scratch, sampling: anchors.AnchorSampler
) -> DataFrame:
    """Rank the suffixes and return confirmed duplicates along with candidate windows to verify."""
    expected_anchors = 2 * count_text_bytes(texts) // (sampling.choices + 1)
    suffixes = find_duplicate_entries(
        texts,
        sampling.anchors,
        anchors.ANCHOR_FIELDS,
        _to_anchor_batch,
        _ANCHOR_SCHEMA,
        expected_anchors,
    )
    with Scratch(texts.sparkSession) as rank_scratch:
        suffixes = rank_scratch.materialize(suffixes, "suffixes")
        ranked = suffixes.unionByName(
            _find_unique_prefixes(rank_scratch, suffixes), allowMissingColumns=True
        )
        matches = map_batches(
            _partition_by_document(ranked.fillna(0)),
            _conclude,
            _MATCH_RESULT_SCHEMA,
            sampling,
        )
        return scratch.materialize(matches, "conclusions")


def _verify_candidate_windows(
    texts: DataFrame,
    scratch: Scratch,
    sampling: anchors.AnchorSampler,
    matches: DataFrame,
) -> DataFrame:
    """Return the candidate (``open``) windows that are duplicates.

    Candidates are compared with each other and with one copy of every confirmed span that has the
    same anchor block, since no other window can match.
    """
    candidates = matches.filter("open")
    references = lookup(
        matches.filter("NOT open"), candidates.select("key").distinct(), ["key"], "semi"
    )
    spans = candidates.unionByName(references.dropDuplicates(["content"]))
    spans = scratch.materialize(
        spans.select("doc_id", "start", "end", "open"), "stretches"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", "open"))).alias(
        "stretches"
    )
    n_windows = F.sum(F.col("end") - F.col("start") - sampling.min_bytes + 1)
    duplicates = find_duplicate_entries(
        texts.join(spans.groupBy("doc_id").agg(sorted_spans), "doc_id"),
        sampling.windows,
        anchors.WINDOW_FIELDS,
        _to_window_batch,
        "doc_id long, start int",
        expected=spans.agg(F.zeroifnull(n_windows)).first()[0],
    )
    return duplicates.withColumn("end", F.col("start") + sampling.min_bytes)


def find_duplicate_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``spans``, the maximal runs of duplicate UTF-8 bytes, for each document that has any.

    A byte is a duplicate if it falls in a ``min_bytes`` window that also occurs elsewhere, even in
    the same document or at an overlapping position. All occurrences count, including the first.

    Null and short texts have no spans, and long texts are searched in full. Rows with a null id are
    dropped. Rows with the same id are deduplicated to the one with the maximum text, so they do not
    match each other. Empty input gives empty output. Other columns are ignored.
    """
    sampling = anchors.AnchorSampler(min_bytes)
    texts = prepare_document_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        matches = _find_repeats_and_candidates(texts, scratch, sampling)
        boundary_windows = _verify_candidate_windows(
            texts, scratch, sampling, matches.filter("NOT proven")
        )
        duplicates = (
            matches.filter("proven")
            .select(boundary_windows.columns)
            .unionByName(boundary_windows)
        )
        return keep(
            map_batches(_partition_by_document(duplicates), _merge_spans, _SPAN_SCHEMA),
            "spans",
        )


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    """Return the byte slices outside the spans, as strings that may not be valid UTF-8."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text)))

    def extract_slices(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    return let(text.cast("binary"), extract_slices).cast("array<string>")


def remove_duplicate_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return each document's ``n_bytes``, :func:`find_duplicate_spans` spans and ``kept`` bytes."""
    texts = prepare_document_texts(docs)
    duplicate_spans = broadcast_if_small(find_duplicate_spans(docs, min_bytes))
    spans = F.coalesce("spans", F.array())
    return texts.join(duplicate_spans, "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.array_join(_slices_outside_spans(F.col("text"), spans), "")
        .cast("binary")
        .alias("kept"),
    )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from ``text``, keeping all columns.

    A character partly covered by a span is removed entirely. Documents left with only whitespace
    after removal are dropped. Texts without spans, including null texts, are unchanged.
    """

    def trim_partial_chars(fragment: Column) -> Column:
        repaired = F.btrim(
            F.make_valid_utf8(fragment), F.lit("\N{REPLACEMENT CHARACTER}")
        )
        return F.when(F.is_valid_utf8(fragment), fragment).otherwise(repaired)

    docs = deduplicate_by_key(docs)
    rows = docs.select("doc_id", F.struct(*get_qualified_columns(docs)).alias("row"))
    fragments = F.transform(
        _slices_outside_spans(text_or_empty("row.text"), F.col("spans")),
        trim_partial_chars,
    )
    text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
        F.array_join(fragments, "")
    )
    return (
        rows.join(
            broadcast_if_small(find_duplicate_spans(docs, min_bytes)), "doc_id", "left"
        )
        .filter(F.isnull("spans") | text.rlike(r"\S"))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
