"""Duplicate fingerprint detection across a corpus.

There is one fingerprint per word or per few bytes, and most are unique. One Spark row each would be
many times the size of the text, so each task packs its entries into one row per hash bucket.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.common.batches import (
    build_binary_array,
    iter_chunks,
    iter_groups,
    get_binary_buffers,
)
from tillbook.llm.common.cluster import Batches, map_batches, get_shuffle_partitions

# Equal-length arrays keyed by column name. The "key" column holds the fingerprints.
Entries = dict[str, np.ndarray]

# Approximate number of entries a task holds in memory, both before and after the shuffle.
ENTRIES_IN_MEMORY = 1 << 20


def find_duplicate_entries(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Entries],
    payload_types: Mapping[str, type],
    report: Callable[[Entries], pa.RecordBatch],
    schema: str,
    expected: int,
) -> DataFrame:
    """Report the entries whose key occurs more than once in the corpus.

    ``extract`` converts a chunk of ``texts`` to entries, with dtypes given by ``payload_types``.
    ``report`` converts a bucket's duplicate entries to rows of ``schema``. ``expected`` estimates
    the number of entries; it sets the number of buckets and does not affect the result.

    Keys duplicated within a task are flagged before the shuffle. One copy goes to the key's hash
    bucket and the rest are salted across all buckets to avoid skew from hot keys. Each partition
    is sorted by ``doc_id`` so that bucket assignment is deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(texts)
    buckets = num_partitions * (expected // (num_partitions * ENTRIES_IN_MEMORY) + 1)
    types = {"key": np.uint64, "known": np.bool_, **payload_types}
    packed_schema = ", ".join(["bucket int", *(f"{name} binary" for name in types)])
    sorted_df = texts.sortWithinPartitions("doc_id")
    packed_df = map_batches(sorted_df, _scatter, packed_schema, extract, types, buckets)
    shuffled_df = packed_df.repartitionById(
        num_partitions, "bucket"
    ).sortWithinPartitions("bucket")
    return map_batches(shuffled_df, _gather, schema, report, types)


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicate keys and the indices of all but one occurrence of each."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate, order[match_indices + 1]


def _scatter(
    batches: Batches,
    extract: Callable[[pa.RecordBatch], Entries],
    types: Mapping[str, type],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    buffer: list[Entries] = []
    for chunk in iter_chunks(batches):
        extracted = extract(chunk)
        buffer.append(
            {
                name: extracted[name].astype(types[name], copy=False)
                for name in extracted
            }
        )
        if sum(len(entries["key"]) for entries in buffer) >= ENTRIES_IN_MEMORY:
            yield _pack_buckets(buffer, types, buckets)
            buffer = []
    if buffer:
        yield _pack_buckets(buffer, types, buckets)


def _pack_buckets(
    buffer: list[Entries], types: Mapping[str, type], buckets: int
) -> pa.RecordBatch:
    entries = {
        name: np.concatenate([part.pop(name) for part in buffer])
        for name in list(buffer[0])
    }
    entries["known"], dup_indices = _find_duplicate_keys(entries["key"])
    bucket_ids = entries["key"].copy()
    bucket_ids[dup_indices] += np.arange(len(dup_indices), dtype=np.uint64)
    bucket_ids = (bucket_ids % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(bucket_ids))
    columns = {
        name: build_binary_array(offsets, entries.pop(name)[order]) for name in types
    }
    return pa.record_batch({"bucket": bucket_ids[starts], **columns})


def _gather(
    batches: Batches,
    report: Callable[[Entries], pa.RecordBatch],
    types: Mapping[str, type],
) -> Iterator[pa.RecordBatch]:
    for parts in map(list, iter_groups(batches, "bucket")):
        entries = {
            name: np.concatenate(
                [get_binary_buffers(part[name])[1] for part in parts]
            ).view(dtype)
            for name, dtype in types.items()
        }
        dup_indices = np.flatnonzero(
            entries.pop("known") | _find_duplicate_keys(entries["key"])[0]
        )
        yield report({name: values[dup_indices] for name, values in entries.items()})
