"""Read and write token ids as Huffman-coded files, in ascending ``doc_id`` order.

All files share one codebook, built from corpus-wide token frequencies. Dataset layout::

    <folder>/data/part-<position>-<attempt>.tok    file names sort in document order
    <folder>/frames/                               Parquet index: frame file, range and documents

All numbers are little-endian. Each file is a header followed by frames of whole documents::

    header   "TOKH", version, ids per block, number of ids (4 bytes each); a code length per id
    frame    CRC-32 of the rest, number of documents (4 bytes each);
             their doc_ids, their lengths, a bit offset per block (8 bytes each); the bitstream
"""

import functools
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm import huffman
from tillbook.llm.common import blobs, tokens
from tillbook.llm.common.batches import (
    build_binary_array,
    lengths_to_offsets,
    iter_chunks,
    iter_groups,
    get_binary_buffers,
)
from tillbook.llm.common.cluster import (
    Batches,
    Scratch,
    map_batches,
    get_shuffle_partitions,
)
from tillbook.llm.common.inputs import prepare_document_texts
from tillbook.llm.common.offsets import with_exclusive_prefix_sum
from tillbook.sources import files
from tillbook.sources.parquet import cluster_by

_MAGIC = b"TOKH"
_VERSION = 1
_HEADER = struct.Struct("<4sIII")
_FRAME_INDEX_SCHEMA = "file string, offset long, length long, first_doc_id long, last_doc_id long, n_ids long"
_TOKENIZED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": pa.binary(),
        "counts": pa.map_(pa.int64(), pa.int64()),
    }
)
_FULL_DOC_ID_RANGE = (-(2**63), 2**63 - 1)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    vocabulary: str | None = None,
    max_bits: int = 20,
    block_ids: int = 512,
    frame_ids: int = 1 << 20,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them as a new dataset.

    Code lengths are limited to ``max_bits``. Each block of ``block_ids`` ids can be decoded
    independently, and a task holds one frame of about ``frame_ids`` ids in memory at a time.
    Writing the ``frames`` table commits the dataset. An existing dataset is never overwritten.

    A null or empty text is encoded as just ``end_id``, and a very long text produces an oversized
    frame. Frequency ties are broken by token id when assigning codes. Rows with a null ``doc_id``
    are dropped; rows that share one are deduplicated to the one with the maximum text. Empty input
    gives an empty dataset. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/frames"):
        raise FileExistsError(f"{folder} already holds token files")
    data_dir = blobs.create_output_dir(spark, f"{folder}/data")
    sorted_docs = cluster_by(prepare_document_texts(docs), ["doc_id"])
    tokenizer_args = tokens.resolve_vocabulary_path(vocabulary), end_id
    with Scratch(spark) as scratch:
        tokenized = map_batches(
            sorted_docs,
            _tokenize,
            from_arrow_schema(_TOKENIZED_SCHEMA),
            *tokenizer_args,
        )
        tokenized = tokenized.withColumn("position", F.monotonically_increasing_id())
        tokenized = scratch.materialize(tokenized, "ids")
        code_lengths = huffman.compute_code_lengths(
            _collect_token_frequencies(tokenized), max_bits
        )
        documents = tokenized.where(F.isnotnull("doc_id")).drop("counts")
        writer_args = data_dir, code_lengths, block_ids, frame_ids
        frames = map_batches(documents, _write_files, _FRAME_INDEX_SCHEMA, *writer_args)
        frames = scratch.materialize(frames, "frames")
        frame_index = with_exclusive_prefix_sum(
            scratch, frames, ["first_doc_id"], F.col("n_ids"), "start"
        )
        frame_index.write.parquet(f"{folder}/frames")


def _tokenize(
    batches: Batches, vocabulary: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, then a final row with the partition's token ``counts``."""
    encoder, counts = tokens.load_encoder(vocabulary), np.zeros(0, np.int64)
    for chunk in iter_chunks(batches, max_bytes=tokens.CHUNK_BYTES):
        offsets, ids = encoder.encode_documents(chunk["text"], end_id)
        prev_counts, counts = counts, np.bincount(ids, minlength=len(counts))
        counts[: len(prev_counts)] += prev_counts
        columns = [
            chunk["doc_id"],
            build_binary_array(offsets, ids),
            [None] * len(chunk),
        ]
        yield pa.record_batch(columns, schema=_TOKENIZED_SCHEMA)
    nonzero_counts = [
        (token, count) for token, count in enumerate(counts.tolist()) if count
    ]
    yield pa.record_batch([[None], [None], [nonzero_counts]], schema=_TOKENIZED_SCHEMA)


def _sum_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals: Counter[int] = Counter()
    for batch in batches:
        for counts in batch["counts"].to_pylist():
            totals.update(dict(counts))
    if totals:
        yield pa.record_batch({"id": list(totals), "n": list(totals.values())})


def _collect_token_frequencies(tokenized: DataFrame) -> np.ndarray:
    """Collect token frequencies to the driver. The row count is bounded by the vocabulary size."""
    partial_counts = map_batches(
        tokenized.select("counts").dropna(), _sum_counts, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["n"].to_numpy()
    return counts


def _with_run_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Label runs of consecutive positions, since a task may read non-contiguous ranges."""
    row_offset = 0
    for batch in batches:
        run_ids = batch["position"].to_numpy() - np.arange(
            row_offset, row_offset + len(batch)
        )
        yield batch.append_column("stretch", pa.array(run_ids))
        row_offset += len(batch)


def _write_files(
    batches: Batches, folder: str, lengths: np.ndarray, block_ids: int, frame_ids: int
) -> Iterator[pa.RecordBatch]:
    codebook = huffman.Codebook(lengths)
    for run_batches in iter_groups(_with_run_ids(batches), "stretch"):
        first_batch = next(run_batches)
        filename = blobs.make_attempt_filename(
            f"part-{first_batch['position'][0].as_py():019d}", ".tok"
        )
        index_rows = []
        with blobs.writing(folder, filename) as stream:
            stream.write(
                _HEADER.pack(_MAGIC, _VERSION, block_ids, len(lengths)) + bytes(lengths)
            )
            for chunk in iter_chunks(
                chain([first_batch], run_batches),
                "ids",
                frame_ids * tokens.ID_TYPE.itemsize,
            ):
                offsets, data = get_binary_buffers(chunk["ids"])
                doc_ids, ids = chunk["doc_id"].to_numpy(), data.view(tokens.ID_TYPE)
                bits, block_offsets = codebook.encode(ids, block_ids)
                tables = doc_ids, np.diff(offsets) // ids.itemsize, block_offsets
                body = b"".join(
                    [*(table.astype("<i8").tobytes() for table in tables), bits]
                )
                body = struct.pack("<I", len(doc_ids)) + body
                frame = struct.pack("<I", zlib.crc32(body)) + body
                location = {
                    "file": filename,
                    "offset": stream.tell(),
                    "length": len(frame),
                }
                stats = {
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                    "n_ids": len(ids),
                }
                index_rows.append(location | stats)
                stream.write(frame)
        yield pa.RecordBatch.from_pylist(index_rows)


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] = _FULL_DOC_ID_RANGE
) -> DataFrame:
    """Read a dataset's documents, optionally limited to the inclusive ``doc_id_range``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and the
    ``ids`` as little-endian 32-bit integers. Only frames containing the requested documents are
    read, and only those documents' blocks are decoded. A corrupt frame fails the job.
    """
    min_doc_id, max_doc_id = doc_id_range
    frame_index = spark.read.parquet(f"{folder}/frames")
    frames = (
        frame_index.where(
            (F.col("last_doc_id") >= min_doc_id) & (F.col("first_doc_id") <= max_doc_id)
        )
        .repartitionByRange(get_shuffle_partitions(frame_index), "first_doc_id")
        .sortWithinPartitions("first_doc_id")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    data_dir = blobs.qualify_path(spark, f"{folder}/data")
    return map_batches(frames, _read_frames, schema, data_dir, doc_id_range)


@functools.lru_cache(maxsize=1)
def _build_codebook(lengths: bytes) -> huffman.Codebook:
    return huffman.Codebook(np.frombuffer(lengths, np.uint8))


def _read_frames(
    batches: Batches, folder: str, wanted: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for filename, frames in groupby(rows, itemgetter("file")):
        with blobs.reading(folder, filename) as stream:
            magic, version, block_ids, n_codes = _HEADER.unpack(
                stream.read_at(_HEADER.size, 0)
            )
            if (magic, version) != (_MAGIC, _VERSION):
                raise ValueError(
                    f"{filename} is not a token file of version {_VERSION}"
                )
            codebook = _build_codebook(stream.read_at(n_codes, _HEADER.size))
            for frame in frames:
                frame_bytes = stream.read_at(frame["length"], frame["offset"])
                if frame_bytes[:4] != struct.pack("<I", zlib.crc32(frame_bytes[4:])):
                    raise ValueError(f"{filename} is damaged at byte {frame['offset']}")
                yield from _decode_frame(
                    frame_bytes, frame["start"], codebook, block_ids, wanted
                )


def _decode_frame(
    frame_bytes: bytes,
    token_offset: int,
    codebook: huffman.Codebook,
    block_ids: int,
    wanted: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    (n_docs,) = struct.unpack_from("<I", frame_bytes, 4)
    doc_ids, lengths = np.frombuffer(frame_bytes, "<i8", 2 * n_docs, 8).reshape(
        2, n_docs
    )
    first_doc = np.searchsorted(doc_ids, wanted[0])
    end_doc = np.searchsorted(doc_ids, wanted[1], "right")
    if first_doc == end_doc:
        return
    n_blocks = -(-int(lengths.sum()) // block_ids)
    block_offsets = np.frombuffer(frame_bytes, "<i8", n_blocks, 8 + 16 * n_docs)
    bits = frame_bytes[8 + 16 * n_docs + 8 * n_blocks :]
    offsets = lengths_to_offsets(lengths)[first_doc : end_doc + 1]
    first_block = offsets[0] // block_ids
    end_block = -(-offsets[-1] // block_ids)
    ids = codebook.decode(bits, block_offsets[first_block:end_block], block_ids)
    yield pa.record_batch(
        {
            "doc_id": doc_ids[first_doc:end_doc],
            "start": token_offset + offsets[:-1],
            "n_tokens": lengths[first_doc:end_doc],
            "ids": build_binary_array(
                offsets - offsets[0], ids[offsets[0] % block_ids :]
            ),
        }
    )
