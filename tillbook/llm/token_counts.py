"""Incremental token counting that handles edits without retokenizing whole documents.

Each text is split into leaves of a few pre-tokens, at boundaries that no token crosses. A segment
tree sums the leaves' character and token counts and is stored with the text. An edit locates its
leaves by descending the character sums. Only those leaves, plus enough context to keep their outer
boundaries valid, are re-encoded, and their ancestors' sums are updated.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.common import tokens
from tillbook.llm.common.batches import (
    build_binary_array,
    iter_chunks,
    get_binary_buffers,
)
from tillbook.llm.common.cluster import Batches, map_batches
from tillbook.llm.common.inputs import text_or_empty

LEAF_BYTES = 128

_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "tree": pa.binary(),
        "n_tokens": pa.int64(),
    }
)
_EDIT_RESULT_SCHEMA = pa.schema(
    [
        *_TOKEN_COUNT_SCHEMA,
        ("tokens_before", pa.int64()),
        ("reencoded_chars", pa.int64()),
    ]
)


class LeafCounts(NamedTuple):
    """Per-leaf character and token counts for a run of consecutive leaves."""

    chars: list[int]
    tokens: list[int]


class SegmentTree:
    """Segment tree of character and token sums. Node 1 is the root; n has children 2n and 2n + 1.

    Empty leaves can appear anywhere and provide spare capacity for edits that add a leaf.
    """

    def __init__(self, char_sums: list[int], token_sums: list[int]) -> None:
        self._chars, self._tokens = char_sums, token_sums

    @classmethod
    def over(cls, leaves: LeafCounts) -> "SegmentTree":
        """Build the tree for the given leaves."""
        capacity = 1 << max(len(leaves.chars) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree.replace(0, capacity, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(*np.frombuffer(data, "<u4").reshape(2, -1).tolist())

    def to_bytes(self) -> bytes:
        """Serialize the character and token sums as little-endian 32-bit integers."""
        return np.array([self._chars, self._tokens], "<u4").tobytes()

    @property
    def n_chars(self) -> int:
        """Total number of characters in the text."""
        return self._chars[1]

    @property
    def n_tokens(self) -> int:
        """Total number of tokens in the text."""
        return self._tokens[1]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to character ``position``."""
        position = max(min(position, self.n_chars - 1), 0)
        capacity = len(self._chars) // 2
        node = 1
        start = 0
        while node < capacity:
            node *= 2
            if start + self._chars[node] <= position:
                start += self._chars[node]
                node += 1
        return node - capacity, start, start + self._chars[node]

    def replace(self, start: int, end: int, leaves: LeafCounts) -> None:
        """Replace the leaves in ``[start, end)`` with ``leaves`` and update the sums."""
        capacity = len(self._chars) // 2
        n_free = end - start - len(leaves.chars)
        start, end = start + capacity, end + capacity
        if n_free < 0:
            char_counts, token_counts = (
                [*sums[capacity:start], *new_counts, *sums[end:]]
                for sums, new_counts in zip(
                    (self._chars, self._tokens), leaves, strict=True
                )
            )
            non_empty = [leaf for leaf, length in enumerate(char_counts) if length]
            rebuilt = self.over(
                LeafCounts(
                    [char_counts[i] for i in non_empty],
                    [token_counts[i] for i in non_empty],
                )
            )
            self._chars, self._tokens = rebuilt._chars, rebuilt._tokens
            return
        for sums, new_counts in zip((self._chars, self._tokens), leaves, strict=True):
            sums[start:end] = new_counts + [0] * n_free
            low, high = start // 2, (end - 1) // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2


def _compute_leaf_counts(
    encoder: tokens.PieceEncoder, texts: pa.Array
) -> list[LeafCounts]:
    """Encode texts and count per leaf, splitting at the first boundary after every ``LEAF_BYTES``."""
    encoded = encoder.encode(texts)
    offsets, data = get_binary_buffers(texts)
    relative_offsets = encoded.piece_bytes[:-1] - np.repeat(
        offsets[:-1], np.diff(encoded.text_pieces)
    )
    is_leaf_start = np.append(
        np.diff(relative_offsets // LEAF_BYTES, prepend=-1) != 0, True
    )
    is_leaf_start[encoded.text_pieces] = True
    leaf_starts = np.flatnonzero(is_leaf_start)
    leaves = build_binary_array(encoded.piece_bytes[leaf_starts], data).view(
        pa.string()
    )
    char_counts = pc.utf8_length(leaves).to_numpy().tolist()
    token_counts = np.diff(encoded.piece_ids[leaf_starts]).tolist()
    bounds = np.searchsorted(leaf_starts, encoded.text_pieces).tolist()
    return [
        LeafCounts(char_counts[a:b], token_counts[a:b])
        for a, b in zip(bounds, bounds[1:])
    ]


class _EditableDocument:
    """A document's text, segment tree and counters while edits are applied."""

    def __init__(self, text: str, tree: SegmentTree) -> None:
        self.text, self.tree = text, tree
        self.tokens_before = tree.n_tokens
        self.reencoded_chars = 0

    def splice(self, edit: dict, context: int) -> tuple[int, int, str]:
        """Apply an edit to the text and return the stale leaf range and its new text."""
        start = max(min(edit["start"], len(self.text)), 0)
        end = max(min(edit["end"], len(self.text)), start)
        first_leaf, stale_start, _ = self.tree.locate(start - context)
        last_leaf, _, stale_end = self.tree.locate(end + context)
        region = (
            self.text[stale_start:start]
            + edit["replacement"]
            + self.text[end:stale_end]
        )
        self.text = self.text[:stale_start] + region + self.text[stale_end:]
        self.reencoded_chars += len(region)
        return first_leaf, last_leaf + 1, region

    def result(self) -> tuple[str, bytes, int, int, int]:
        """Return the values of the output columns that follow ``doc_id``."""
        counts = self.tree.n_tokens, self.tokens_before, self.reencoded_chars
        return self.text, self.tree.to_bytes(), *counts


def _build_trees(batches: Batches, vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = tokens.load_encoder(vocabulary)
    for chunk in iter_chunks(batches, max_bytes=tokens.CHUNK_BYTES):
        trees = list(
            map(SegmentTree.over, _compute_leaf_counts(encoder, chunk["text"]))
        )
        tree_cols = [tree.to_bytes() for tree in trees], [
            tree.n_tokens for tree in trees
        ]
        yield pa.record_batch([*chunk.columns, *tree_cols], schema=_TOKEN_COUNT_SCHEMA)


def _load_document(
    encoder: tokens.PieceEncoder, text: str, tree_bytes: bytes | None
) -> _EditableDocument:
    tree = SegmentTree.from_bytes(tree_bytes) if tree_bytes else None
    if tree is None or tree.n_chars != len(text):
        tree = SegmentTree.over(*_compute_leaf_counts(encoder, pa.array([text])))
    return _EditableDocument(text, tree)


def _edit_trees(batches: Batches, vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = tokens.load_encoder(vocabulary)
    for chunk in iter_chunks(batches, max_bytes=tokens.CHUNK_BYTES):
        rows = chunk.to_pylist()
        documents = [_load_document(encoder, row["text"], row["tree"]) for row in rows]
        pending = [
            (document, row["edits"] or []) for document, row in zip(documents, rows)
        ]
        # Batch the n-th edit of every document into one encoder call.
        for edit_index in count():
            pending = [
                (document, edits)
                for document, edits in pending
                if edit_index < len(edits)
            ]
            if not pending:
                break
            stale_ranges = [
                document.splice(edits[edit_index], encoder.context)
                for document, edits in pending
            ]
            leaf_counts = _compute_leaf_counts(
                encoder, pa.array([region for _, _, region in stale_ranges])
            )
            for (document, _), (start, end, _), leaves in zip(
                pending, stale_ranges, leaf_counts
            ):
                document.tree.replace(start, end, leaves)
        result_cols = zip(*(document.result() for document in documents))
        yield pa.record_batch(
            [chunk["doc_id"], *result_cols], schema=_EDIT_RESULT_SCHEMA
        )


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count tokens per row, returning ``doc_id``, ``text``, ``n_tokens`` and the ``tree`` to store.

    Null texts become empty strings with zero tokens, and long texts are counted in full. Rows are
    processed independently, so duplicates and null ids are preserved. Empty input gives empty
    output. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = from_arrow_schema(_TOKEN_COUNT_SCHEMA)
    return map_batches(
        texts, _build_trees, schema, tokens.resolve_vocabulary_path(vocabulary)
    )


def apply_edits(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply an ``edits`` column to rows produced by :func:`count_tokens` or by this function.

    ``edits`` is an array of ``start``, ``end`` and ``replacement`` structs. Edits apply in order,
    each using 0-based character offsets into the text left by the previous edits. The result has
    the updated ``text``, ``tree`` and ``n_tokens``, plus ``tokens_before`` and ``reencoded_chars``.

    A null array, null edit or null ``start`` is a no-op. An ``end`` that is null or before ``start``
    means an insertion; a null ``replacement`` means a deletion. Out-of-range offsets are clamped to
    the text. The tree is rebuilt if it is null or does not match the text length.
    """
    edits = F.transform(
        F.filter("edits", lambda edit: edit["start"].isNotNull()),
        lambda edit: F.struct(
            edit["start"].alias("start"),
            F.coalesce(edit["end"], edit["start"]).alias("end"),
            F.make_valid_utf8(F.coalesce(edit["replacement"], F.lit(""))).alias(
                "replacement"
            ),
        ),
    )
    rows = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        "tree",
        edits.alias("edits"),
    )
    schema = from_arrow_schema(_EDIT_RESULT_SCHEMA)
    return map_batches(
        rows, _edit_trees, schema, tokens.resolve_vocabulary_path(vocabulary)
    )
