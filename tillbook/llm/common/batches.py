"""Moving between Arrow batches and flat numpy arrays inside a task."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tillbook.llm.common.cluster import Batches


def get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row boundaries and the bytes of a string or binary column. A null is an empty row."""
    is_large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
        array.type
    )
    _, offset_buffer, data_buffer = array.buffers()
    rows = array.offset + len(array)
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32, rows + 1)
    offsets = offsets[array.offset :].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def build_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of ``values`` between consecutive ``offsets``."""
    boundaries = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(boundaries),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_int64_arrays(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Integer columns without nulls, as 64-bit arrays."""
    return [batch[name].to_numpy().astype(np.int64) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of the given lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *cuts.tolist(), len(keys)] if len(keys) else [])


def iter_chunks(
    batches: Batches, column: str = "text", max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Slices that hold at most ``max_bytes`` of a column and one more row, to bound memory."""
    for batch in batches:
        if batch.num_rows:
            offsets, _ = get_binary_buffers(batch[column])
            yield from (
                batch[start:end]
                for start, end in iter_key_runs(offsets[:-1] // max_bytes)
            )


def iter_groups(batches: Batches, key: str) -> Iterator[Iterator[pa.RecordBatch]]:
    """The slices of each group of a partition that is sorted by an integer ``key``."""

    def slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from (
                (keys[start], batch[start:end]) for start, end in iter_key_runs(keys)
            )

    return (map(itemgetter(1), parts) for _, parts in groupby(slices(), itemgetter(0)))


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recut a partition that is sorted by an integer ``key``, so that no group spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[0][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
