"""Vectorized word shingling, with each shingle represented as a 64-bit fingerprint."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.common.batches import lengths_to_offsets, get_binary_buffers, ranges
from tillbook.llm.common.hashing import GOLDEN_GAMMA, to_uint64_words, mix64, hash_spans


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into words and return each text's word offset and each word's hash."""
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    offsets, data = get_binary_buffers(normalized)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = hash_spans(to_uint64_words(data), starts, ends - starts)
    return np.searchsorted(starts, offsets), mix64(hashes)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and shingle fingerprints, sorted and deduplicated within each text.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words; a text with no words yields none.
    """
    offsets, word_hashes = _words(texts)
    n_words = np.diff(offsets)
    # Zero padding keeps shingles from crossing text boundaries, so short texts need no special case.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[i : i + len(window_hashes)]
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = mix64(
        window_hashes[
            ranges(offsets[:-1] + (shingle_size - 1) * np.arange(len(texts)), counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return np.searchsorted(unique_indices, offsets), shingles[unique_indices[:-1]]
