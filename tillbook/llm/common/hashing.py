"""Vectorized 64-bit hashing of byte spans in a buffer."""

import numpy as np

from tillbook.llm.common.batches import lengths_to_offsets, ranges

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Number of spans hashed at a time, to keep intermediate arrays small for very long texts.
_CHUNK_SIZE = 1 << 13


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_fixed_windows(
    words: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash ``length`` bytes at each start offset. ``words`` comes from :func:`to_uint64_words`."""
    if length < 8:
        return mix64(words[starts] << (64 - 8 * length))
    hashes = np.full(len(starts), GOLDEN_GAMMA)
    for offset in range(0, length, 8):
        hashes = mix64(hashes + words[min(offset, length - 8) :][starts])
    return hashes


def hash_spans(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty, variable-length byte spans. See also :func:`hash_fixed_windows`."""
    if len(starts) > _CHUNK_SIZE:
        chunks = (slice(i, i + _CHUNK_SIZE) for i in range(0, len(starts), _CHUNK_SIZE))
        return np.concatenate(
            [hash_spans(words, starts[chunk], lengths[chunk]) for chunk in chunks]
        )
    word_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(word_counts)
    word_indices = ranges(np.zeros_like(word_counts), word_counts)
    blocks = words[np.repeat(starts, word_counts) + 8 * word_indices]
    blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    blocks = mix64(blocks + word_indices.view(np.uint64) * GOLDEN_GAMMA)
    return (
        np.add.reduceat(blocks, offsets[:-1]) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
