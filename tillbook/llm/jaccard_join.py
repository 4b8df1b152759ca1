"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

1. Prune documents whose prefix contains only shingles unique to them, since they cannot match.
   Deduplicate identical shingle sets, keeping the smallest document id as the representative.
2. Sort each remaining document's shingles by corpus frequency, and choose its prefix length and
   required match count by estimated cost (see :mod:`tillbook.llm.adaptive_prefixes`).
3. Verify each document against one candidate first, its *hub*: the most central document matching
   its prefix. Documents that link to a hub form its *family*. Pairs within a family cannot change
   the groups and are skipped, so a million near-duplicates need only a million verifications.
4. Index documents that share a hub in *blocks* of bounded size. Each document probes every block
   of a larger family that matches its prefix, and candidates are filtered and verified per block.
5. Compute the groups as the connected components of the resulting links.

Shingles are compared by 64-bit fingerprints.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.adaptive_prefixes import (
    LINKS_SCHEMA,
    RANKED_SCHEMA,
    Block,
    PrefixFilter,
)
from tillbook.llm.common.batches import (
    build_binary_array,
    lengths_to_offsets,
    iter_chunks,
    get_binary_buffers,
    rebatch_by_group,
)
from tillbook.llm.common.cluster import (
    Batches,
    Scratch,
    broadcast_if_small,
    keep,
    map_batches,
)
from tillbook.llm.common.components import find_connected_components
from tillbook.llm.common.inputs import (
    prepare_document_texts,
    deduplicate_by_key,
    count_text_bytes,
)
from tillbook.llm.common.repeats import Entries, find_duplicate_entries
from tillbook.llm.shingles import build_shingle_sets
from tillbook.operators.joins import lookup, prevent_broadcast

# Approximate number of shingles per task on each of the index and probe sides. Each document adds
# a fixed overhead to its shingle count, which also limits the number of tiny documents per block.
BLOCK_SHINGLES = 200_000
_DOCUMENT_WEIGHT = 100

# Partial counts are packed for the shuffle, with one row per this many consecutive document ids.
_IDS_PER_ROW = 4096

_BYTES_PER_WORD = 6
_SHARED = pa.schema({"doc_id": pa.int64(), "shared": pa.int64()})
_SETS = "doc_id long, size long, digest binary, shingles array<long>"
_BLOCK = ["hub", "in_family", "part"]


class SimilarPairs(NamedTuple):
    """Each document's ``original_id`` (smallest id with the same set) and links between those ids."""

    members: DataFrame
    links: DataFrame


def _count_shared_per_document(entries: Entries) -> pa.RecordBatch:
    doc_ids, counts = np.unique(entries["doc_id"], return_counts=True)
    id_ranges, starts = np.unique(doc_ids // _IDS_PER_ROW, return_index=True)
    packed = (
        build_binary_array(np.append(starts, len(doc_ids)), values)
        for values in (doc_ids, counts)
    )
    return pa.record_batch([id_ranges, *packed], ["id_range", "doc_ids", "counts"])


def _sum_shared(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "id_range"):
        all_doc_ids, counts = (
            get_binary_buffers(packed)[1].view(np.int64) for packed in batch.columns[1:]
        )
        doc_ids, inverse = np.unique(all_doc_ids, return_inverse=True)
        yield pa.record_batch(
            [doc_ids, np.bincount(inverse, counts).astype(int)], schema=_SHARED
        )


def _sets(
    batches: Batches, words: int, prefixes: PrefixFilter
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set ``size``, plus its ``digest`` and shingles if it can have a match."""
    for chunk in iter_chunks(batches):
        offsets, shingles = build_shingle_sets(chunk["text"], words)
        sizes = np.diff(offsets)
        is_candidate = (sizes > 0) & (
            chunk["shared"].to_numpy() >= prefixes.least_overlap(sizes)
        )
        digests = [None] * len(chunk)
        for row in np.flatnonzero(is_candidate):
            digests[row] = hashlib.sha256(
                shingles[offsets[row] : offsets[row + 1]]
            ).digest()
        candidate_shingles = shingles[np.repeat(is_candidate, sizes)].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes * is_candidate), candidate_shingles
                ),
            }
        )


def _rank(batches: Batches, prefixes: PrefixFilter) -> Iterator[pa.RecordBatch]:
    return map(prefixes.rank, rebatch_by_group(batches, "doc_id"))


def _required_block_count() -> Column:
    return F.ceil(F.sum(F.col("size") + _DOCUMENT_WEIGHT) / BLOCK_SHINGLES)


class _JaccardJoin:
    """A single run of the join, with intermediate results materialized in ``scratch``."""

    def __init__(
        self, scratch: Scratch, words: int, threshold: float, max_matches: int
    ) -> None:
        if words < 1 or max_matches < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "words and max_matches must be positive, and threshold in (0, 1]"
            )
        self._store = scratch.materialize
        self._words = words
        self._prefixes = PrefixFilter(
            Fraction(threshold).limit_denominator(10_000), max_matches
        )
        self._above, self._below = self._prefixes.threshold.as_integer_ratio()

    def run(self, docs: DataFrame, every_link: bool) -> SimilarPairs:
        shingle_sets = self._shingled(prepare_document_texts(docs))
        members = self._members(shingle_sets)
        ranked = self._ranked(shingle_sets, members)
        hubs = self._hubs(ranked)
        in_family = F.lit(False) if every_link else F.col("linked")
        blocked_docs = self._blocked(ranked, hubs.withColumn("in_family", in_family))
        hub_links = hubs.where(in_family & (F.col("doc_id") != F.col("hub"))).select(
            "doc_id", F.col("hub").alias("other_id"), "similarity"
        )
        links = self._verified(blocked_docs, self._visits(blocked_docs), every_link)
        return SimilarPairs(members, hub_links.unionByName(links))

    def _shingled(self, texts: DataFrame) -> DataFrame:
        words = self._words

        def build_entries(chunk: pa.RecordBatch) -> Entries:
            offsets, shingles = build_shingle_sets(chunk["text"], words)
            return {
                "key": shingles,
                "doc_id": chunk["doc_id"].to_numpy().repeat(np.diff(offsets)),
            }

        partial_counts = find_duplicate_entries(
            texts,
            build_entries,
            {"doc_id": np.int64},
            _count_shared_per_document,
            "id_range long, doc_ids binary, counts binary",
            expected=count_text_bytes(texts) // _BYTES_PER_WORD,
        )
        by_range = partial_counts.repartition("id_range").sortWithinPartitions(
            "id_range"
        )
        shared_counts = map_batches(by_range, _sum_shared, from_arrow_schema(_SHARED))
        shared_counts = broadcast_if_small(self._store(shared_counts, "shared"))
        texts_with_counts = texts.join(shared_counts, "doc_id", "left").fillna(
            {"shared": 0}
        )
        return self._store(
            map_batches(texts_with_counts, _sets, _SETS, words, self._prefixes), "sets"
        )

    def _members(self, shingle_sets: DataFrame) -> DataFrame:
        digests = shingle_sets.select(
            "doc_id", F.col("size").alias("n_shingles"), "digest"
        )
        candidates = digests.where(F.isnotnull("digest"))
        originals = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("original_id")
        )
        singletons = digests.where(F.isnull("digest")).withColumn(
            "original_id", F.col("doc_id")
        )
        members = lookup(candidates, originals, ["digest"], "inner").unionByName(
            singletons
        )
        return self._store(members.drop("digest"), "members")

    def _ranked(self, shingle_sets: DataFrame, members: DataFrame) -> DataFrame:
        duplicates = broadcast_if_small(members.where("doc_id != original_id"))
        doc_shingles = (
            shingle_sets.where(F.isnotnull("digest"))
            .join(duplicates, "doc_id", "left_anti")
            .select("doc_id", "size", F.explode("shingles").alias("shingle"))
        )
        frequencies = doc_shingles.groupBy("shingle").agg(
            F.count("*").alias("frequency")
        )
        shared = lookup(
            prevent_broadcast(doc_shingles),
            frequencies.where("frequency > 1"),
            ["shingle"],
            "inner",
        )
        by_document = shared.repartition("doc_id").sortWithinPartitions("doc_id")
        ranked = map_batches(
            by_document, _rank, from_arrow_schema(RANKED_SCHEMA), self._prefixes
        )
        return self._store(ranked, "ranked")

    def _prefix_rows(self, ranked: DataFrame, matches: Column) -> DataFrame:
        """Explode each prefix into one row per ``shingle``, with the suffix length in ``left``."""
        n_shared = F.size("shingles")
        min_overlap = F.expr(
            f"(size * {self._above} + {self._below - 1}) div {self._below}"
        )
        prefix = F.slice("shingles", 1, (n_shared - min_overlap + matches).cast("int"))
        return (
            ranked.withColumn("shared", n_shared)
            .select("*", F.posexplode(prefix).alias("place", "shingle"))
            .withColumn("left", F.col("shared") - F.col("place"))
            .drop("shingles", "shared", "place")
        )

    def _hubs(self, ranked: DataFrame) -> DataFrame:
        """Assign each document a ``hub``, possibly itself, and flag whether the two are ``linked``."""
        hub_rank = F.struct("centrality", F.col("doc_id").alias("hub"))
        best_hub_per_shingle = (
            self._prefix_rows(ranked, F.lit(self._prefixes.max_matches))
            .groupBy("shingle")
            .agg(F.max(hub_rank).alias("leader"))
        )
        probes = self._prefix_rows(ranked, F.col("matches")).select(
            "doc_id", "matches", "shingle"
        )
        assignments = (
            lookup(
                prevent_broadcast(probes), best_hub_per_shingle, ["shingle"], "inner"
            )
            .groupBy("doc_id", "matches", "leader")
            .count()
            .where("count >= matches")
            .groupBy("doc_id")
            .agg(F.max("leader")["hub"].alias("hub"))
        )
        assignments = self._store(assignments.where("doc_id != hub"), "chosen")
        hubs = (
            ranked.select("doc_id", "size", "shingles")
            .toDF("hub", "hub_size", "hub_shingles")
            .join(
                broadcast_if_small(assignments.select("hub").distinct()),
                "hub",
                "left_semi",
            )
        )
        overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
        union_size = F.col("size") + F.col("hub_size") - overlap
        scored_pairs = lookup(
            ranked.join(broadcast_if_small(assignments), "doc_id"), hubs, ["hub"]
        ).select(
            "doc_id",
            "hub",
            (overlap / union_size).alias("similarity"),
            (overlap * self._below >= union_size * self._above).alias("linked"),
        )
        all_docs = ranked.select("doc_id", "size").join(scored_pairs, "doc_id", "left")
        docs_with_hubs = all_docs.withColumn("hub", F.coalesce("hub", "doc_id")).fillna(
            {"linked": True}
        )
        return self._store(docs_with_hubs, "hubs")

    def _blocked(self, ranked: DataFrame, hubs: DataFrame) -> DataFrame:
        """Assign each ranked document to a block and a family, which may be a singleton."""
        group_sizes = hubs.groupBy("hub", "in_family").agg(
            F.count("*").alias("members"), _required_block_count().alias("parts")
        )
        in_family = F.col("in_family")
        assignments = lookup(hubs, group_sizes, ["hub", "in_family"], "inner").select(
            "doc_id",
            "hub",
            "in_family",
            F.pmod(F.xxhash64("doc_id"), "parts").alias("part"),
            F.when(in_family, F.col("members")).otherwise(1).alias("family_size"),
            F.when(in_family, F.col("hub")).otherwise(F.col("doc_id")).alias("family"),
        )
        assignments = broadcast_if_small(self._store(assignments, "places"))
        return self._store(
            ranked.drop("centrality").join(assignments, "doc_id"), "blocked"
        )

    def _visits(self, blocked_docs: DataFrame) -> DataFrame:
        """Find the blocks in which each document may have a match from a higher-ranked family.

        ``slack`` bounds the size of a matching document, given the suffix length at a shared shingle.
        Both sides must satisfy this bound for each of the required prefix matches.
        """
        family_rank = F.struct("family_size", "family")
        overlap_weight = self._above + self._below
        slack = (
            F.col("left").cast("long") * overlap_weight - F.col("size") * self._above
        )
        index = (
            self._prefix_rows(blocked_docs, F.lit(self._prefixes.max_matches))
            .groupBy("shingle", *_BLOCK, "family_size")
            .agg(
                F.max("family").alias("family"),
                F.min("size").alias("smallest"),
                F.max(slack).alias("most_slack"),
            )
            .select(
                "shingle",
                *_BLOCK,
                family_rank.alias("highest"),
                "smallest",
                "most_slack",
            )
        )
        index = self._store(index, "index")
        probes = self._prefix_rows(blocked_docs, F.col("matches")).select(
            "doc_id",
            "size",
            "matches",
            "shingle",
            family_rank.alias("standing"),
            slack.alias("slack"),
        )
        # Prune probes first, or every member of a huge family would be joined to all of its blocks.
        max_ranks = index.groupBy("shingle").agg(F.max("highest").alias("top"))
        probes = lookup(
            prevent_broadcast(probes), max_ranks, ["shingle"], "inner"
        ).where("standing < top")
        probes = self._store(probes.drop("top"), "probes")
        match_slack = F.col("matches") * overlap_weight
        candidate_blocks = (
            lookup(probes, index, ["shingle"], "inner")
            .where("standing < highest")
            .where(F.col("slack") + match_slack > F.col("smallest") * self._above)
            .where(F.col("most_slack") + match_slack > F.col("size") * self._above)
            .groupBy("doc_id", "size", "matches", *_BLOCK)
            .count()
            .where("count >= matches")
        )
        return self._store(candidate_blocks.select("doc_id", "size", *_BLOCK), "visits")

    def _verified(
        self, blocked_docs: DataFrame, candidate_blocks: DataFrame, every_link: bool
    ) -> DataFrame:
        """Verify each block against its probes, salted into ``turns`` groups to bound task size."""
        prefixes = self._prefixes

        def verify(table: pa.Table) -> pa.Table:
            return Block(table, prefixes).links(every_link)

        salt_counts = broadcast_if_small(
            candidate_blocks.groupBy(_BLOCK).agg(_required_block_count().alias("turns"))
        )
        probe_docs = blocked_docs.drop("size", *_BLOCK).join(
            broadcast_if_small(candidate_blocks), "doc_id"
        )
        probe_side = lookup(probe_docs, salt_counts, _BLOCK, "inner").withColumns(
            {"turn": F.pmod(F.hash("doc_id"), "turns"), "is_probe": F.lit(True)}
        )
        index_side = (
            lookup(blocked_docs, salt_counts, _BLOCK, "inner")
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
            .withColumn("is_probe", F.lit(False))
        )
        salted_blocks = probe_side.unionByName(index_side).groupBy(*_BLOCK, "turn")
        return salted_blocks.applyInArrow(verify, from_arrow_schema(LINKS_SCHEMA))


def find_similarity_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.75, max_matches: int = 8
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``threshold``. ``original_id`` is the smallest id with an identical set. ``max_matches``
    limits prefix extension and does not affect the result.

    A text with fewer than ``words`` words is a single shingle. Null texts and texts without words
    have no shingles and never match, even each other. Long texts are not truncated. Rows with a
    null id are dropped, and duplicate ids keep the text that sorts last. Empty input returns an
    empty DataFrame. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, links = _JaccardJoin(scratch, words, threshold, max_matches).run(
            docs, every_link=False
        )
        roots = find_connected_components(scratch, links.select("doc_id", "other_id"))
        members_with_roots = lookup(
            members, roots.withColumnRenamed("node", "original_id"), ["original_id"]
        )
        component_id = F.coalesce("root", "original_id").alias("component_id")
        return keep(
            members_with_roots.select(
                "doc_id", "n_shingles", component_id, "original_id"
            ),
            "groups",
        )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.75, max_matches: int = 8
) -> SimilarPairs:
    """Like :func:`find_similarity_groups`, but return every link between distinct shingle sets.

    Each link appears once, in either direction, with its similarity. The number of links is
    quadratic in the size of a near-duplicate group.
    """
    with Scratch(docs.sparkSession) as scratch:
        members, links = _JaccardJoin(scratch, words, threshold, max_matches).run(
            docs, every_link=True
        )
        return SimilarPairs(keep(members, "members"), keep(links, "links"))


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the full row with the smallest id in each group from :func:`find_similarity_groups`."""
    docs = deduplicate_by_key(docs)
    groups = find_similarity_groups(docs, words, threshold)
    duplicate_ids = broadcast_if_small(
        groups.where("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
