"""A two-level index from URLs to the byte ranges of their WARC records.

Captures are sorted by a key that starts with the reversed host, so a site's pages are contiguous.
They are stored as CDXJ lines in gzip blocks, and a sparse index records each block's first and
last key. A lookup binary-searches that index, then reads and binary-searches only matching blocks.
The sorted data is split into shards of bounded size, which tasks write and search in parallel::

    <folder>/blocks/cdx-....gz       a shard's blocks
    <folder>/blocks/cdx-....gz.idx   its block index
    <folder>/shards/                 Parquet: the first and last key of each shard
"""

import gzip
import json
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.common import blobs
from tillbook.llm.common.cluster import Batches, map_batches, get_shuffle_partitions
from tillbook.sources import files
from tillbook.sources.parquet import cluster_by

CAPTURES_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

# Lookups are routed by this many leading characters of each shard's bounds. Together with
# MAX_SHARDS, this keeps the broadcast routing table below 64 MB for up to 300 billion captures.
_ROUTING_PREFIX_LENGTH = 256
MAX_SHARDS = 100_000

# Keys are printable ASCII, so this sorts after anything that can follow a prefix.
_MAX_KEY_SENTINEL = "\x7f"

_URL_PATTERN = re.compile(
    r"(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"(?P<host>[^/?#]*?)(?P<port>:\d*)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?",
    re.DOTALL,
)
_SEARCHES_SCHEMA = pa.schema(
    {"shard": pa.string(), "low": pa.string(), "high": pa.string()}
)


def percent_encode(text: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in ``text``."""
    return quote(text, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """The sort key: ``https://WWW.Example.org/a?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``.

    A null URL has the key of an empty one.
    """
    parts = _URL_PATTERN.fullmatch(url or "").groupdict("")
    labels = parts["host"].lower().removeprefix("www.").split(".")
    port = "" if parts["port"] in (":", ":80", ":443") else parts["port"]
    query = parts["query"] and "?" + "&".join(sorted(parts["query"].split("&")))
    return percent_encode(
        f"{','.join(reversed(labels))}{port}){parts['path'] or '/'}{query}"
    )


class CaptureIndex:
    """Capture index stored in ``folder``. ``block_lines`` and ``shard_blocks`` only affect builds."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        block_lines: int = 3000,
        shard_blocks: int = 1000,
    ) -> None:
        self._spark = spark
        self._blocks = blobs.qualify_path(spark, f"{folder}/blocks")
        self._shards = f"{folder}/shards"
        self._layout = block_lines, shard_blocks

    def exists(self) -> bool:
        """Return whether a build has completed."""
        return files.exists(self._spark, self._shards)

    def build(self, captures: DataFrame) -> None:
        """Index ``CAPTURES_SCHEMA`` rows. One URL's rows may span any number of blocks and shards."""
        blobs.create_output_dir(self._spark, self._blocks)
        sorted_df = cluster_by(
            captures.select(CAPTURES_SCHEMA.names), ["key", "timestamp", "page_id"]
        )
        schema = "first_key string, last_key string, shard string"
        shards = map_batches(
            sorted_df, _write_shards, schema, self._blocks, *self._layout
        )
        shards.write.parquet(self._shards)

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key matches any ``url`` in ``urls``, each exactly once."""
        bounds = [
            F.substring(name, 1, _ROUTING_PREFIX_LENGTH)
            for name in ("first_key", "last_key")
        ]
        shards = self._spark.read.parquet(self._shards).select(*bounds, "shard")
        if shards.count() > MAX_SHARDS:
            raise ValueError(
                f"over {MAX_SHARDS} shards: rebuild the index with larger ones"
            )
        routes = self._spark.sparkContext.broadcast(
            sorted(map(tuple, shards.collect()))
        )
        lookup_urls = urls.select(F.make_valid_utf8("url").alias("url"))
        searches = map_batches(
            lookup_urls, _route, from_arrow_schema(_SEARCHES_SCHEMA), routes
        )
        return self._search(searches.distinct())

    def scan(self, prefix: str = "") -> DataFrame:
        """Return captures whose key starts with ``prefix``, e.g. ``org,example,`` for subdomains."""
        low = F.lit(prefix).alias("low")
        high = F.lit(prefix + _MAX_KEY_SENTINEL).alias("high")
        shards = self._spark.read.parquet(self._shards).select("*", low, high)
        return self._search(shards.where("last_key >= low AND first_key <= high"))

    def _search(self, searches: DataFrame) -> DataFrame:
        partitioned_df = searches.select(_SEARCHES_SCHEMA.names).repartition(
            get_shuffle_partitions(searches), "shard"
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "low")
        return map_batches(
            sorted_df, _search_shards, from_arrow_schema(CAPTURES_SCHEMA), self._blocks
        )


def _find_overlapping_ranges(
    ranges: Sequence[Sequence[str]], low: str, high: str
) -> Sequence[Sequence[str]]:
    """Search sorted ``(first_key, last_key, ...)`` entries for those overlapping ``[low, high]``."""
    start = bisect_left(ranges, low, key=itemgetter(1))
    return ranges[start : bisect_right(ranges, high, start, key=itemgetter(0))]


def _iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _format_cdx_line(capture: dict[str, Any]) -> str:
    metadata = {
        name: capture[name] for name in capture if name not in ("key", "timestamp")
    }
    return f"{capture['key']} {capture['timestamp']} {json.dumps(metadata)}\n"


def _write_shards(
    batches: Batches, folder: str, block_lines: int, shard_blocks: int
) -> Iterator[pa.RecordBatch]:
    blocks = batched(_iter_rows(batches), block_lines)
    for shard_id, first_block in enumerate(blocks):
        name = blobs.make_attempt_filename(
            f"cdx-{TaskContext.get().partitionId():06d}-{shard_id:04d}", ".gz"
        )
        with blobs.writing(folder, name) as data_file, blobs.writing(
            folder, f"{name}.idx"
        ) as index_file:
            for block in chain([first_block], islice(blocks, shard_blocks - 1)):
                member = gzip.compress(
                    "".join(map(_format_cdx_line, block)).encode(), compresslevel=6
                )
                entry = f"{block[0]['key']} {block[-1]['key']} {data_file.tell()} {len(member)}\n"
                index_file.write(entry.encode())
                data_file.write(member)
        shard = {
            "first_key": first_block[0]["key"],
            "last_key": block[-1]["key"],
            "shard": name,
        }
        yield pa.RecordBatch.from_pylist([shard])


def _route(batches: Batches, routes: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        searches = []
        for key in map(url_key, batch["url"].unique().to_pylist()):
            prefix = key[:_ROUTING_PREFIX_LENGTH]
            shards = _find_overlapping_ranges(routes.value, prefix, prefix)
            searches += [
                {"shard": shard, "low": key, "high": key} for _, _, shard in shards
            ]
        yield pa.RecordBatch.from_pylist(searches, _SEARCHES_SCHEMA)


def _search_shard(
    folder: str, shard: str, searches: Iterable[dict[str, str]]
) -> Iterator[dict[str, Any]]:
    """Yield matching captures. Expects ``searches`` in ascending order so no block is read twice."""
    with blobs.reading(folder, f"{shard}.idx") as stream:
        block_index = [line.split(" ") for line in stream.read().decode().splitlines()]
    cached_offset, lines = None, []
    with blobs.reading(folder, shard) as stream:
        for low, high in map(itemgetter("low", "high"), searches):
            for _, _, offset, length in _find_overlapping_ranges(
                block_index, low, high
            ):
                if offset != cached_offset:
                    block = gzip.decompress(
                        stream.read_at(int(length), int(offset))
                    ).decode()
                    cached_offset, lines = offset, [
                        line.split(" ", 2) for line in block.splitlines()
                    ]
                start = bisect_left(lines, low, key=itemgetter(0))
                end = bisect_right(lines, high, start, key=itemgetter(0))
                for key, timestamp, metadata in lines[start:end]:
                    yield {"key": key, "timestamp": timestamp, **json.loads(metadata)}


def _search_shards(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    for shard, searches in groupby(_iter_rows(batches), itemgetter("shard")):
        for captures in batched(_search_shard(folder, shard, searches), 4096):
            yield pa.RecordBatch.from_pylist(list(captures), CAPTURES_SCHEMA)
