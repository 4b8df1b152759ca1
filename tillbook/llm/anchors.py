"""Sample suffixes for suffix-array deduplication and derive duplicate byte ranges from their ranks.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* is its minimizer: the
position in its first half whose byte n-gram has the smallest hash. Equal windows thus have anchors
at equal offsets, and adjacent windows usually share one. The *block* at an anchor is just long
enough to determine the next anchor's position, so equal block sequences imply equal text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.common.batches import get_binary_buffers, to_int64_arrays, ranges
from tillbook.llm.common.hashing import (
    GOLDEN_GAMMA,
    to_uint64_words,
    hash_fixed_windows,
    hash_spans,
)
from tillbook.llm.common.repeats import Entries

ANCHOR_FIELDS = {
    "doc_id": np.int64,
    # The anchor's index and byte offset within the document.
    "slot": np.int32,
    "start": np.int32,
    # The distance from the start of its first window to the anchor, and its window count.
    "lead": np.int16,
    "windows": np.int16,
    # The distance to the next anchor, and the number of blocks needed to cover ``min_bytes``.
    "gap": np.int16,
    "needed": np.int16,
    # The fingerprint of the bytes that its windows cover.
    "content": np.int64,
}
WINDOW_FIELDS = {"doc_id": np.int64, "start": np.int32}

# Sentinel start offset for a window that is used only for comparison.
UNREPORTED = -1

_CHUNK_SIZE = 1 << 15
_LOW_32_MASK = (1 << 32) - 1


def _compute_doc_offsets(doc_ids: np.ndarray) -> np.ndarray:
    """Return increasing base offsets that keep documents disjoint, for rows sorted by document."""
    return np.cumsum(np.concatenate(([False], doc_ids[1:] != doc_ids[:-1]))) << 32


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals sorted by start, returning each result's first input index and its end."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > max_ends[:-1]
    return np.flatnonzero(is_first), max_ends[np.roll(is_first, -1)]


def _prune_periodic_anchors(
    keys: np.ndarray, rows: np.ndarray, blocks_needed: np.ndarray
) -> np.ndarray:
    """Return the indices to keep after pruning runs of equal anchors, as in "ha ha ha ...".

    A run's first anchor and last few represent the same text with fewer periods. That still contains
    every window of the run twice, and its proven prefixes span the pruned anchors.
    """
    is_last = np.ones(len(keys), bool)
    is_last[:-1] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    indices = np.arange(len(keys))
    run_ends = np.flatnonzero(is_last)
    distance_to_end = run_ends[np.searchsorted(run_ends, indices)] - indices
    return np.flatnonzero(np.roll(is_last, 1) | (distance_to_end <= blocks_needed))


def merged_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge byte ranges, sorted by document, into each document's maximal ``spans``."""
    doc_ids, starts, ends = to_int64_arrays(batch, "doc_id", "start", "end")
    base = _compute_doc_offsets(doc_ids)
    order = np.argsort(base + starts)
    starts, ends = starts[order], ends[order]
    first_indices, ends = _merge_intervals(base + starts, base + ends)
    bounds = [
        starts[first_indices].astype(np.int32),
        (ends - base[first_indices]).astype(np.int32),
    ]
    unique_doc_ids, offsets = np.unique(doc_ids[first_indices], return_index=True)
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    span_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(first_indices)).astype(np.int32), spans
    )
    return pa.record_batch({"doc_id": unique_doc_ids, "spans": span_lists})


@dataclass(frozen=True)
class AnchorSampler:
    """Minimizer-based anchor sampler for windows of ``min_bytes`` bytes."""

    min_bytes: int

    def __post_init__(self) -> None:
        if not 3 <= self.min_bytes < 2**15:
            raise ValueError("min_bytes must be from 3 to 32767")

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions per window."""
        return (self.min_bytes - self._gram) // 2

    @property
    def block(self) -> int:
        """The block length in bytes."""
        return self.choices + self._gram

    @property
    def _gram(self) -> int:
        return min(self.min_bytes // 3, 8)

    def anchors(self, chunk: pa.RecordBatch) -> Entries:
        """Return the anchors of a chunk of documents, keyed by block fingerprint."""
        offsets, data = get_binary_buffers(chunk["text"])
        words = to_uint64_words(data)
        first, start = self._minimizers(words)
        first, last, start, gap = first[:-1], first[1:] - 1, start[:-1], np.diff(start)
        row = np.searchsorted(offsets, start, "right") - 1
        doc_start = offsets[row]
        doc_end = offsets[row + 1]
        in_doc = (
            (last >= doc_start)
            & (start + self.block <= doc_end)
            & (doc_end - doc_start >= self.min_bytes)
        )
        first = np.maximum(first, doc_start)[in_doc]
        last = np.minimum(last, doc_end - self.min_bytes)[in_doc]
        start, row = start[in_doc], row[in_doc]
        indices = np.arange(len(start))
        last_block = np.searchsorted(start, start + self.min_bytes - self.block)
        covers_min_bytes = np.append(row, -1)[last_block] == row
        entries = {
            "key": hash_fixed_windows(words, start, self.block),
            "doc_id": chunk["doc_id"].to_numpy()[row],
            "start": start - offsets[row],
            "lead": start - first,
            "windows": last - first + 1,
            "gap": gap[in_doc],
            "needed": np.where(
                covers_min_bytes, last_block - indices + 1, self.min_bytes
            ),
        }
        selected = _prune_periodic_anchors(entries["key"], row, entries["needed"])
        return {name: values[selected] for name, values in entries.items()} | {
            "slot": np.arange(len(selected))
            - np.searchsorted(row[selected], row[selected]),
            "content": hash_spans(
                words, first[selected], (last + self.min_bytes - first)[selected]
            ),
        }

    def _minimizers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts at which the anchor changes, and the new anchor positions."""
        window_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.int64)]
        previous = -1
        multiplier = GOLDEN_GAMMA << np.uint64(64 - 8 * self._gram)
        positions = np.arange(_CHUNK_SIZE + self.choices, dtype=np.uint64)
        for chunk_start in range(0, len(words) - self.choices + 1, _CHUNK_SIZE):
            minima = (
                words[chunk_start : chunk_start + _CHUNK_SIZE + self.choices - 1]
                * multiplier
            )
            minima &= _LOW_32_MASK << 32
            minima |= positions[: len(minima)]
            covered = 1
            while covered < self.choices:
                step = min(covered, self.choices - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered += step
            changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
            if chunk_start + (int(minima[0]) & _LOW_32_MASK) != previous:
                changes = np.append(0, changes)
            window_starts.append(chunk_start + changes)
            anchors.append(
                chunk_start + (minima[changes] & _LOW_32_MASK).view(np.int64)
            )
            previous = chunk_start + (int(minima[-1]) & _LOW_32_MASK)
        return np.concatenate(window_starts), np.concatenate(anchors)

    def conclusions(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Classify the windows of anchors with a repeated block, given rows grouped by document.

        A unique suffix has a second input row, whose ``unique_at`` is its unique prefix length in
        blocks. The other suffixes matched for ``min_bytes`` and produce ``proven`` duplicate rows.
        A window containing a unique prefix is itself unique. Each anchor's remaining windows
        produce one row, marked ``open`` (unresolved) unless it lies within a proven range.
        """
        doc_ids, slot, unique_at = to_int64_arrays(batch, "doc_id", "slot", "unique_at")
        order = np.argsort(_compute_doc_offsets(doc_ids) + 2 * slot + (unique_at > 0))
        is_anchor = unique_at[order] == 0
        unique_at = np.append(unique_at[order[1:]], 0)[is_anchor]
        doc_ids, slot, start, lead, windows, gap, blocks_needed, content, keys = (
            to_int64_arrays(batch.take(order[is_anchor]), *ANCHOR_FIELDS, "key")
        )
        base = _compute_doc_offsets(doc_ids)
        indices = np.arange(len(slot))
        start += base
        run_ends = np.flatnonzero(np.append(np.diff(base + slot) != 1, True))
        run_end = run_ends[np.searchsorted(run_ends, indices)]
        last_block = indices + unique_at - 1
        unique_end = self.block + np.where(
            (unique_at > 0) & (last_block <= run_end),
            start.take(last_block, mode="clip"),
            start[run_end] + gap[run_end],
        )
        unique_end = np.minimum.accumulate(unique_end[::-1])[::-1]
        first = start - lead
        end = np.minimum(first + windows - 1 + self.min_bytes, unique_end - 1)

        proven = np.flatnonzero(unique_at == 0)
        match_ends = start[proven + blocks_needed[proven] - 1] + self.block
        first_indices, proven_ends = _merge_intervals(start[proven], match_ends)
        proven = proven[first_indices]
        covered_end = np.append(0, proven_ends)[
            np.searchsorted(start[proven], first, "right")
        ]
        remaining = np.flatnonzero(end - first >= self.min_bytes)

        rows = np.concatenate((proven, remaining))
        is_proven = np.arange(len(rows)) < len(proven)
        return pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "key": keys[rows],
                "start": np.concatenate((start[proven], first[remaining])) - base[rows],
                "end": np.concatenate((proven_ends, end[remaining])) - base[rows],
                "content": content[rows],
                "proven": is_proven,
                "open": ~is_proven & (end > covered_end)[rows],
            }
        )

    def windows(self, chunk: pa.RecordBatch) -> Entries:
        """Return every window in the ``stretches`` of a chunk of documents, keyed by fingerprint."""
        offsets, data = get_binary_buffers(chunk["text"])
        spans = pa.RecordBatch.from_struct_array(chunk["stretches"].flatten())
        start, end = to_int64_arrays(spans, "start", "end")
        counts = end - start - self.min_bytes + 1
        row = np.repeat(
            np.arange(len(chunk)), chunk["stretches"].value_lengths().to_numpy()
        )
        row = np.repeat(row, counts)
        start = ranges(start, counts)
        is_unresolved = np.repeat(spans["open"].to_numpy(zero_copy_only=False), counts)
        return {
            "key": hash_fixed_windows(
                to_uint64_words(data), offsets[row] + start, self.min_bytes
            ),
            "doc_id": chunk["doc_id"].to_numpy()[row],
            "start": np.where(is_unresolved, start, UNREPORTED),
        }
