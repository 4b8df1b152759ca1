"""WARC 1.1 archives of web pages, with payload deduplication.

Each record is a separate gzip member, so it can be read by its byte range alone. The ranges are
stored in a :class:`~tillbook.llm.capture_index.CaptureIndex`::

    <folder>/warc/part-....warc.gz
    <folder>/index/
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.capture_index import (
    CAPTURES_SCHEMA,
    CaptureIndex,
    percent_encode,
    url_key,
)
from tillbook.llm.common import blobs
from tillbook.llm.common.batches import iter_chunks
from tillbook.llm.common.cluster import (
    Batches,
    Scratch,
    map_batches,
    get_shuffle_partitions,
)
from tillbook.llm.common.inputs import deduplicate_by_key
from tillbook.operators.joins import lookup

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Reads are partitioned by archive stripe, and nearby records are fetched in one range request.
_STRIPE_BYTES = 4 << 20
_MAX_SKIPPED_BYTES = 16 << 10

_Row = dict[str, Any]


class WarcCollection:
    """The WARC archives in one folder, and their capture index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._archives = blobs.qualify_path(spark, f"{folder}/warc")
        self.index = CaptureIndex(spark, f"{folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        archive_bytes: int = 1 << 30,
    ) -> None:
        """Write and index one record per page, with its UTF-8 encoded ``html`` as the payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest
        ``page_id`` gets a response record and the others get revisit records. The writer rolls
        over to a new archive at ``archive_bytes``. The collection is committed once its index
        exists, and an existing collection is never overwritten.

        A null ``html`` is stored as empty, and a long one is not truncated. A null or empty
        ``url`` is recorded as ``about:blank``. Rows with a null id are dropped; for duplicate ids,
        the greatest ``html`` is kept. Empty input gives an empty collection. Other columns are
        ignored.
        """
        if self.index.exists():
            raise FileExistsError(f"{self._archives} is already indexed")
        blobs.create_output_dir(self._spark, self._archives)
        captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
        projected = pages.select(F.col("page_id").cast("long"), "url", "html")
        payloads = deduplicate_by_key(projected, "page_id", "html").select(
            "page_id",
            F.make_valid_utf8("url").alias("url"),
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        )
        with Scratch(self._spark) as scratch:
            revisits = _find_revisits(scratch, payloads, min_revisit_bytes)
            records = payloads.join(revisits, "page_id", "left")
            writer_args = self._archives, captured_at_utc, archive_bytes
            captures = map_batches(
                records,
                _write_archives,
                from_arrow_schema(CAPTURES_SCHEMA),
                *writer_args,
            )
            self.index.build(scratch.materialize(captures, "captures"))

    def read(self, captures: DataFrame | None = None) -> DataFrame:
        """Read the records for the index entries in ``captures`` (default: all) by byte range.

        ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit
        record, whose own ``payload`` is null. A payload digest mismatch fails the job.
        """
        captures = self.index.scan() if captures is None else captures
        stripe = F.floor(F.col("offset") / _STRIPE_BYTES)
        byte_ranges = (
            captures.select("file", "offset", "length")
            .repartition(get_shuffle_partitions(captures), "file", stripe)
            .sortWithinPartitions("file", "offset")
        )
        return map_batches(
            byte_ranges, _read_records, from_arrow_schema(RECORD_SCHEMA), self._archives
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Read the records captured for any ``url`` in ``urls``."""
        return self.read(self.index.look_up(urls))


def _find_revisits(scratch: Scratch, payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to its original page, without shuffling payloads."""
    digests = payloads.where(F.octet_length("payload") >= min_bytes).select(
        "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests = scratch.materialize(digests, "digests")
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min_by("url", "page_id").alias("refers_to_url"),
    )
    joined = lookup(digests.drop("url"), originals, ["digest"], "inner")
    return scratch.materialize(
        joined.where("page_id != refers_to").drop("digest"), "revisits"
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialize_header(first_line: str, fields: _Row) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _serialize_record(page: _Row, digest: str, collection: str, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{collection}#{page_id}').urn}>"

    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": percent_encode(page["url"] or _PLACEHOLDER_URL),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"]),
            "WARC-Refers-To-Target-URI": percent_encode(
                page["refers_to_url"] or _PLACEHOLDER_URL
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _write_archives(
    batches: Batches, folder: str, moment: datetime, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
    )
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"

    def write_records() -> Iterator[_Row]:
        for file_index, first_page in enumerate(pages):
            stem = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}"
            filename = blobs.make_attempt_filename(stem, ".warc.gz")
            with blobs.writing(folder, filename) as stream:
                for page in chain([first_page], pages):
                    digest = _digest(page["payload"])
                    member = zlib.compress(
                        _serialize_record(page, digest, folder, date), wbits=_GZIP_WBITS
                    )
                    yield {
                        "key": url_key(page["url"]),
                        "timestamp": timestamp,
                        "page_id": page["page_id"],
                        "url": page["url"],
                        "digest": digest,
                        "file": filename,
                        "offset": stream.tell(),
                        "length": stream.write(member),
                    }
                    if stream.tell() >= archive_bytes:
                        break

    for rows in batched(write_records(), 4096):
        yield pa.RecordBatch.from_pylist(list(rows), CAPTURES_SCHEMA)


def _parse_record(member: bytes) -> _Row:
    warc_headers, body = _split_header(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _split_header(body[: int(warc_headers["Content-Length"])])
    record = {
        "page_id": int(warc_headers["WARC-Page-ID"]),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == "revisit":
        original_id = int(warc_headers["WARC-Refers-To-Page-ID"])
        return record | {
            "refers_to": original_id,
            "payload_bytes": int(http_headers["Content-Length"]),
        }
    if _digest(payload) != record["payload_digest"]:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    return record | {"payload": payload, "payload_bytes": len(payload)}


def _coalesce_byte_ranges(byte_ranges: Iterator[_Row]) -> Iterator[list[_Row]]:
    """Group one archive's byte ranges, sorted by offset, into range requests."""
    request: list[_Row] = []
    for byte_range in byte_ranges:
        if request and (
            byte_range["offset"] - request[-1]["offset"] - request[-1]["length"]
            > _MAX_SKIPPED_BYTES
            or byte_range["offset"] - request[0]["offset"] > _STRIPE_BYTES
        ):
            yield request
            request = []
        request.append(byte_range)
    yield request


def _read_records(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for filename, byte_ranges in groupby(rows, itemgetter("file")):
        with blobs.reading(folder, filename) as stream:
            for request in _coalesce_byte_ranges(byte_ranges):
                start = request[0]["offset"]
                content = stream.read_at(
                    request[-1]["offset"] + request[-1]["length"] - start, start
                )
                view = memoryview(content)
                members = (
                    view[byte_range["offset"] - start :][: byte_range["length"]]
                    for byte_range in request
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, members)), RECORD_SCHEMA
                )
