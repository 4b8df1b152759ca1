"""Tokenization with a ``tokenizers`` vocabulary, caching each distinct word's ids per worker.

Byte-level BPE never merges across pre-tokens. Each text is therefore split into pieces at
guaranteed pre-token boundaries, and concatenating the pieces' ids gives the ids of the whole text.
The cache is keyed by a 64-bit fingerprint of each piece.
"""

import functools
import os
import re
import string
import threading
import time
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillbook.llm.common.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    ranges,
)
from tillbook.llm.common.hashing import to_uint64_words, hash_spans

# Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Text chunk size, small enough for the intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each worker's piece cache uses up to 64 MB for the hash table and 32 MB for token ids.
_TABLE_BITS = 22
_REMEMBERED_IDS = 1 << 23

# Workers are reused across jobs, so the cache is released after this idle timeout.
_IDLE_SECONDS = 5

# Matches a piece of Latin or Cyrillic letters, which is guaranteed to be a single pre-token.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]*$"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_BEGINS_NO_SPACE = ~_build_byte_mask(bytes(range(0x21)) + _WIDE_SPACE_LEADS)
_GRAPHIC = _build_byte_mask(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())

# Byte-level vocabularies map visible bytes to themselves and the rest to code points from U+0100.
_VISIBLE = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
)
_BYTE_SYMBOLS = np.where(_VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)).astype(
    "<u2"
)


def resolve_vocabulary_path(path: str | None) -> str:
    """Return ``path`` or the default vocabulary in ``$TOKENIZER_DIR``.

    The file must also be accessible from the executors.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class EncodedBatch(NamedTuple):
    """Token ids for a batch, with byte and token offsets per piece and piece offsets per text."""

    ids: np.ndarray
    piece_bytes: np.ndarray
    piece_ids: np.ndarray
    text_pieces: np.ndarray


class PieceEncoder:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Caching pieces makes it several times faster. Falls back to encoding whole texts if the
    tokenizer normalizes its input or uses different splitting rules.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self.last_used = time.monotonic()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(re.match(_PLAIN_WORD, token.content) for token in added_tokens)
        )
        # A split point depends on at most this many characters of context on either side.
        self.context = max(map(len, self._added), default=0) + 2

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a string column."""
        self.last_used = time.monotonic()
        offsets, data = get_binary_buffers(texts)
        is_boundary = self._cuts(offsets, data)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        starts, lengths = self._look_up(piece_offsets, data)
        ids = self._ids.take(ranges(starts, lengths))
        return EncodedBatch(
            ids,
            piece_offsets,
            lengths_to_offsets(lengths),
            np.searchsorted(piece_offsets, offsets),
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return document offsets and token ids, with ``end_id`` appended to each document."""
        encoded = self.encode(texts)
        offsets = encoded.piece_ids[encoded.text_pieces]
        return offsets + np.arange(len(offsets)), np.insert(
            encoded.ids, offsets[1:], end_id
        )

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        Splits fall before a word's leading space or newline, after a single newline, and before
        a period or comma that follows a word.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._can_cut:
            return is_boundary
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        separators = separators[_BEGINS_NO_SPACE[data[separators + 1]]]
        is_boundary[separators] = True
        newlines = separators[data[separators] == ord("\n")]
        is_boundary[newlines[_GRAPHIC[data[newlines - 1]]] + 1] = True
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation[_ALPHANUMERIC[data[before_punctuation]]] + 1] = (
            True
        )
        # Don't split whitespace at the end of a text or before an added token: no word follows it.
        is_boundary[offsets[1:] - 1] = False
        for token in self._added:
            for match in re.finditer(re.escape(token), data):
                is_boundary[max(match.start() - 1, 0) : match.end() + len(token)] = (
                    False
                )
        return is_boundary

    def _forget(self) -> None:
        # Each slot holds a piece's fingerprint and its ids' packed offset and count (32 bits each).
        self._table = np.zeros((1 << _TABLE_BITS, 2), np.int64)
        self._ids = np.empty(_REMEMBERED_IDS, ID_TYPE)
        self._used = 0

    def _look_up(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's offset and length in ``_ids``, encoding and caching any misses."""
        if self._used > _REMEMBERED_IDS:
            self._forget()
        keys = hash_spans(to_uint64_words(data), offsets[:-1], np.diff(offsets)).view(
            np.int64
        )
        slots = keys & (len(self._table) - 1)
        cached_keys, packed_spans = self._table.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_spans = self._remember(
            self._encode_each(build_binary_array(offsets, data).take(unique_misses))
        )
        packed_spans[misses] = new_spans[inverse]
        target_slots, first_per_slot = np.unique(
            slots[unique_misses], return_index=True
        )
        self._table[target_slots] = np.column_stack((keys[unique_misses], new_spans))[
            first_per_slot
        ]
        return packed_spans >> 32, packed_spans & 0xFFFFFFFF

    def _remember(self, encodings: list[list[int]]) -> np.ndarray:
        lengths = np.fromiter(map(len, encodings), np.int64)
        offsets = self._used + lengths_to_offsets(lengths)
        self._used = offsets[-1]
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[offsets[0] : self._used] = np.fromiter(
            chain.from_iterable(encodings), ID_TYPE
        )
        return offsets[:-1] << 32 | lengths

    def _encode_each(self, pieces: pa.Array) -> list[list[int]]:
        """Encode each piece, calling the tokenizer's model directly for plain words (3x faster)."""
        texts = pieces.view(pa.string())
        is_plain = pc.and_(pc.match_substring_regex(texts, _PLAIN_WORD), self._can_cut)
        fallback_texts = texts.filter(pc.invert(is_plain)).to_pylist()
        encoded = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        offsets, data = get_binary_buffers(pieces)
        symbols = _BYTE_SYMBOLS[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        bounds = pairwise(offsets.tolist())
        return [
            (
                [token.id for token in tokenize(symbols[start:end])]
                if plain
                else next(encoded).ids
            )
            for (start, end), plain in zip(
                bounds, np.asarray(is_plain).tolist(), strict=True
            )
        ]


@functools.lru_cache(maxsize=1)
def load_encoder(path: str) -> PieceEncoder:
    """Return the worker's cached encoder for a vocabulary file, reused by consecutive tasks."""
    encoder = PieceEncoder(path)

    def release_when_idle() -> None:
        while (remaining := encoder.last_used + _IDLE_SECONDS - time.monotonic()) > 0:
            time.sleep(remaining)
        load_encoder.cache_clear()

    threading.Thread(target=release_when_idle, daemon=True).start()
    return encoder
