"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into pools, and each pool is packed in one task. A document is
assigned to the smallest context size, or tier, that fits it. Tiers are packed longest first, and
the remaining space in each sequence is filled from lower tiers. Each tier's sequences are then
sorted by attention cost across all pools and grouped into steps to balance load across replicas.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common import tokens
from tillbook.llm.common.batches import (
    build_binary_array,
    lengths_to_offsets,
    iter_chunks,
    iter_groups,
)
from tillbook.llm.common.cluster import (
    Batches,
    Scratch,
    keep,
    map_batches,
    get_shuffle_partitions,
)
from tillbook.llm.common.inputs import prepare_document_texts
from tillbook.llm.common.offsets import with_exclusive_prefix_sum

TIERS = (256, 512, 1024, 2048)

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, tier long, ids binary"
)


class _Piece(NamedTuple):
    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        head = _Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, _Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


class _PiecePool:
    """Pieces that have not been packed yet, indexed by length."""

    def __init__(self, tiers: Sequence[int]) -> None:
        self._tiers = tiers
        self._pieces: dict[int, list[_Piece]] = defaultdict(list)
        self._waiting = np.zeros(tiers[-1] + 1, bool)

    def add(self, piece: _Piece) -> None:
        self._pieces[len(piece.ids)].append(piece)
        self._waiting[len(piece.ids)] = True

    def sequences(self) -> Iterator[tuple[int, list[_Piece]]]:
        """Drain the pool, yielding ``(tier, sequence)`` pairs. Only the last may be underfilled."""
        while self._waiting.any():
            max_length = int(np.flatnonzero(self._waiting)[-1])
            tier = self._tiers[bisect_left(self._tiers, max_length)]
            sequence = [self._take(max_length)]
            remaining = tier - max_length
            while remaining and self._waiting.any():
                sequence.append(self._filler(remaining))
                remaining -= len(sequence[-1].ids)
            yield tier, sequence

    def _take(self, length: int) -> _Piece:
        piece = self._pieces[length].pop()
        self._waiting[length] = bool(self._pieces[length])
        return piece

    def _filler(self, remaining: int) -> _Piece:
        """Pop a piece, preferring an exact fit of one or two pieces. Split only if nothing fits."""
        if self._waiting[remaining]:
            return self._take(remaining)
        candidate_lengths = np.flatnonzero(self._waiting[:remaining])
        if len(candidate_lengths):
            paired_lengths = candidate_lengths[
                self._waiting[remaining - candidate_lengths]
            ]
            return self._take(
                int(
                    paired_lengths[-1] if len(paired_lengths) else candidate_lengths[-1]
                )
            )
        head, tail = self._take(int(self._waiting.argmax())).cut(remaining)
        self.add(tail)
        return head


def _to_record_batch(
    sequences: list[tuple[int, list[_Piece]]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows, token_ids = [], []
    for tier, pieces in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for doc_id, doc_tokens, start, piece_token_ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(piece_token_ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    tier,
                )
            )
            token_ids.append(piece_token_ids)
            offset += len(piece_token_ids)
    columns = np.array(rows, np.int64).T
    packed = build_binary_array(
        lengths_to_offsets(columns[2]), np.concatenate(token_ids)
    )
    return pa.record_batch(
        [*columns, packed], [field.split()[0] for field in _PIECES_SCHEMA.split(",")]
    )


def _pack_pools(
    batches: Batches, vocabulary: str, end_id: int, tiers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    encoder = tokens.load_encoder(vocabulary)
    max_length = tiers[-1]
    for pool_batches in iter_groups(batches, "pool"):
        pool, sequence_ids = _PiecePool(tiers), None
        for chunk in iter_chunks(pool_batches, max_bytes=tokens.CHUNK_BYTES):
            sequence_ids = sequence_ids or count(chunk["pool"][0].as_py() << 32)
            offsets, token_ids = encoder.encode_documents(chunk["text"], end_id)
            # Emit full context windows immediately, so the pool buffers at most one per document.
            full_sequences = []
            for doc_id, doc_token_ids in zip(
                chunk["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
            ):
                remainder = _Piece(doc_id, len(doc_token_ids), 0, doc_token_ids)
                while len(remainder.ids) > max_length:
                    head, remainder = remainder.cut(max_length)
                    full_sequences.append((max_length, [head]))
                pool.add(remainder._replace(ids=remainder.ids.copy()))
            if full_sequences:
                yield _to_record_batch(full_sequences, sequence_ids)
        yield _to_record_batch(list(pool.sequences()), sequence_ids)


def pack(
    docs: DataFrame,
    end_id: int,
    vocabulary: str | None = None,
    tiers: Sequence[int] = TIERS,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences as pieces.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, the ``sequence_id``, its ``offset`` in that sequence, the sequence's ``tier``,
    and the token ``ids`` as little-endian 32-bit integers. Every token is in exactly one piece.
    Sequences fill their tier exactly, except at most one per pool of about ``pool_size`` documents.

    Pool assignment and tie-breaking depend only on document ids, not on input partitioning. A null
    or empty text produces just ``end_id``, and a long text spans multiple sequences. Rows with a
    null id are dropped, and duplicate ids keep the text that sorts last. Empty input returns an
    empty DataFrame. Other columns are ignored.
    """
    texts = prepare_document_texts(docs)
    n_pools = texts.count() // pool_size + 1
    pooled = (
        texts.withColumn("pool", F.pmod(F.xxhash64("doc_id"), n_pools).cast("int"))
        .repartitionById(min(n_pools, get_shuffle_partitions(docs)), "pool")
        .sortWithinPartitions("pool", "doc_id")
    )
    pack_args = tokens.resolve_vocabulary_path(vocabulary), end_id, sorted(tiers)
    return keep(map_batches(pooled, _pack_pools, _PIECES_SCHEMA, *pack_args), "pieces")


def balance_steps(
    pieces: DataFrame, replicas: int = 8, replica_tokens: int = 8192
) -> DataFrame:
    """Assign each sequence from :func:`pack` to a ``step`` within its tier and to a ``replica``.

    Each replica gets ``replica_tokens`` per step, regardless of tier. Attention does not cross piece
    boundaries, so a sequence's ``cost`` is the sum of its squared piece lengths. Each step takes
    sequences of similar cost and assigns them to replicas in snake order. Only a tier's last step
    may be incomplete. Steps are numbered by ascending cost, so shuffle them before training.
    """
    length = F.col("length")
    with Scratch(pieces.sparkSession) as scratch:
        sequences = pieces.groupBy("sequence_id", "tier").agg(
            F.sum(length).alias("n_tokens"), F.sum(length * length).alias("cost")
        )
        ranked = with_exclusive_prefix_sum(
            scratch,
            sequences,
            ["cost", "sequence_id"],
            F.lit(1),
            "place",
            restart_by=["tier"],
        )
        sequences_per_step = replicas * F.greatest(
            F.floor(replica_tokens / F.col("tier")), F.lit(1)
        )
        cycle_position = F.col("place") % sequences_per_step % (2 * replicas)
        steps = ranked.select(
            *sequences.columns,
            F.floor(F.col("place") / sequences_per_step).alias("step"),
            F.least(cycle_position, 2 * replicas - 1 - cycle_position).alias("replica"),
        )
        return keep(steps, "steps")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and attention boundary ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id", "tier")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "tier",
            F.col("pieces.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )
