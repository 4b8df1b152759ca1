"""Vectorized canonical length-limited Huffman coding of token ids."""

import functools

import numpy as np

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if max_bits > MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit from their log2 to {MAX_CODE_LENGTH} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids]
    level, leaf_masks = weights[:0], []
    for _ in range(max_bits):
        merged = np.concatenate((weights, level[:-1:2] + level[1::2]))
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaf_masks.append(order < len(weights))
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class Codebook:
    """A canonical Huffman codebook, with codes assigned in order of code length, then token id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ordered = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # Decoding table entries per code: the number of maximum-length bit strings it prefixes.
        self._shares = 1 << (self._width - lengths[self._ordered].astype(np.int64))

    @functools.cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = np.cumsum(self._shares) - self._shares
        return codes << (64 - self._width)

    @functools.cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from lookahead bits to token id, with code length in the low five bits."""
        entries = self._ordered << 5 | self.lengths[self._ordered]
        return np.repeat(entries.astype(np.uint32), self._shares)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids. Return the bitstream and a checkpoint (bit offset) per block."""
        lengths = self.lengths.take(ids)
        starts = np.cumsum(lengths, dtype=np.uint64) - lengths
        # Shift each code to its offset within a 32-bit word. It may overflow into the next word.
        shifted_codes = self._left_aligned_codes.take(ids) >> (starts & 31)
        first_indices = np.searchsorted(
            starts, np.arange(0, int(starts[-1]) + 1, 32, dtype=np.uint64)
        )
        word_pairs = np.bitwise_or.reduceat(shifted_codes, first_indices)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), starts[::block_size]

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` ids per checkpoint. Ids past the end of the stream are undefined.

        Blocks are independent, so each iteration decodes the next id of every block at once.
        """
        padded = bitstream + bytes(block_size * MAX_CODE_LENGTH // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = checkpoints.astype(np.int64)
        entries = np.empty((block_size, len(positions)), np.uint32)
        for row in entries:
            lookahead = windows.take(positions >> 3) << (positions & 7).astype(
                np.uint32
            )
            row[:] = self._table.take(lookahead >> (32 - self._width), mode="clip")
            positions += row & 31
        return entries.T.ravel() >> 5
