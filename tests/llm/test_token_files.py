import shutil
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    unpack_token_ids,
    create_dirty_docs,
)
from tillbook.llm.huffman import Codebook, compute_code_lengths
from tillbook.llm.token_files import read_token_files, write_token_files

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *(generate_text(seed, seed) for seed in range(150)),
]


@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
@settings(deadline=None)
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length).tolist()
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    valid = [
        candidate
        for candidate in candidates
        if sum(2.0**-length for length in candidate) <= 1
    ]
    assert tuple(lengths) in valid
    assert np.dot(lengths, counts) == np.dot(valid, counts).min()


def test_canonical_codes_are_ordered_by_length_then_id():
    codebook = Codebook(np.array([3, 1, 0, 3, 2], np.uint8))
    bits, checkpoints = codebook.encode(np.array([1, 4, 0, 3]), 2)
    assert f"{int.from_bytes(bits[:2]):016b}" == "0" + "10" + "110" + "111" + "0000000"
    assert checkpoints.tolist() == [0, 3]


@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 40),
    st.integers(6, 24),
)
@settings(deadline=None, max_examples=60)
def test_blocks_decode_independently(ids, block_size, max_length):
    codebook = Codebook(compute_code_lengths(2 ** np.arange(40), max_length))
    bits, checkpoints = codebook.encode(np.array(ids), block_size)
    assert codebook.lengths.max() == max_length
    assert codebook.decode(bits, checkpoints, block_size)[: len(ids)].tolist() == ids
    last_block = ids[(len(checkpoints) - 1) * block_size :]
    assert (
        codebook.decode(bits, checkpoints[-1:], block_size)[: len(last_block)].tolist()
        == last_block
    )


def test_rejects_insufficient_code_length_limit():
    with pytest.raises(ValueError, match="9 ids"):
        compute_code_lengths(np.ones(9, np.int64), 3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens"))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs = create_dirty_docs(spark, TEXTS).repartition(4)
        write_token_files(docs, path, 2, block_ids=64, frame_ids=1000)
    return path


def read_stored_tokens(spark, path, *doc_ids):
    records = read_token_files(spark, path, *doc_ids).collect()
    return sorted(
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids))
        for row in records
    )


def test_full_and_range_reads_return_written_tokens(spark, folder, encode):
    ids = [encode(text) + [2] for text in TEXTS]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(zip(range(len(ids)), offsets, map(len, ids), ids))
    assert read_stored_tokens(spark, folder) == expected
    assert read_stored_tokens(spark, folder, (50, 71)) == expected[50:72]


def test_files_are_sorted_by_doc_id_and_under_two_bytes_per_token(spark, folder):
    frames = spark.read.parquet(f"{folder}/frames").sort("file", "offset").collect()
    assert len({frame.file for frame in frames}) > 1
    assert all(a.last_doc_id + 1 == b.first_doc_id for a, b in zip(frames, frames[1:]))
    assert sum(frame.length for frame in frames) < 1.3 * sum(
        frame.n_ids for frame in frames
    )


def test_read_detects_single_bit_corruption(spark, folder, store_dir):
    shutil.copytree(folder, store_dir)
    token_file = min(Path(store_dir, "data").glob("*.tok"))
    content = bytearray(token_file.read_bytes())
    content[-10] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(Exception, match="is damaged"):
        read_stored_tokens(spark, store_dir)


def test_write_fails_if_dataset_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), folder, 2)


@pytest.mark.parametrize("texts", [{}, {-4: None, 2**40: ""}])
def test_empty_and_single_symbol_corpora_round_trip(spark, store_dir, texts):
    write_token_files(documents(spark, texts), store_dir, 2)
    assert read_stored_tokens(spark, store_dir) == [
        (doc_id, start, 1, [2]) for start, doc_id in enumerate(texts)
    ]
