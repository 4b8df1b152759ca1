import os
import random
import time
import weakref
from collections import Counter
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, rows
from tillbook.llm.common import cluster, repeats, tokens
from tillbook.llm.common.batches import (
    iter_chunks,
    iter_groups,
    get_binary_buffers,
    rebatch_by_group,
)
from tillbook.llm.common.cluster import Scratch
from tillbook.llm.common.components import find_connected_components
from tillbook.llm.common.hashing import to_uint64_words, hash_spans
from tillbook.llm.common.inputs import prepare_document_texts, deduplicate_by_key
from tillbook.llm.common.offsets import with_exclusive_prefix_sum

FRAGMENTS = [
    *"ab1.,'s \n\t\r!é漢🙂\u00a0\u2003\u0085\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@given(st.lists(TEXTS | st.text(), min_size=1, max_size=4))
@settings(max_examples=1000, deadline=None)
def test_piecewise_encoding_matches_full_text_encoding(encode, texts):
    encoder = tokens.load_encoder(tokens.resolve_vocabulary_path(None))
    offsets, ids = encoder.encode_documents(pa.array(texts), end_id=7)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode(text) + [7] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path)
        .encode(EDGE_CASE_TEXTS[6], add_special_tokens=False)
        .ids
    )
    assert (
        tokens.PieceEncoder(path).encode(pa.array([EDGE_CASE_TEXTS[6]])).ids.tolist()
        == expected
    )


def test_cache_eviction_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokens, "_TABLE_BITS", 2)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 20)
    encoder = tokens.PieceEncoder(tokens.resolve_vocabulary_path(None))
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encoder.encode(pa.array([text])).ids.tolist() == encode(text)


def test_idle_encoder_is_released(monkeypatch):
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0.2)
    tokens.load_encoder.cache_clear()
    encoder_ref = weakref.ref(tokens.load_encoder(tokens.resolve_vocabulary_path(None)))
    deadline = time.monotonic() + 30
    while encoder_ref() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert encoder_ref() is None


@given(
    st.lists(
        st.binary(min_size=1, max_size=20)
        | st.sampled_from([b"\0", b"\0\0", b"a" * 16])
    )
)
def test_span_hashes_are_equal_iff_spans_are_equal(values):
    offsets, data = get_binary_buffers(pa.array([*values, *values, b"x"]))
    hashes = hash_spans(to_uint64_words(data), offsets[:-1], np.diff(offsets)).tolist()
    assert hashes[: len(values)] == hashes[len(values) : -1]
    assert len(set(hashes[:-1])) == len(set(values))


def test_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"k": keys}) for keys in ([1, 1], [1], [2], [2, 3, 4], [4], [5])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_group(batches, "k")] == [
        [1, 1, 1],
        [2, 2, 3],
        [4, 4],
        [5],
    ]
    assert [sum(map(len, parts)) for parts in iter_groups(batches, "k")] == [
        3,
        2,
        1,
        2,
        1,
    ]


def test_oversized_row_ends_chunk():
    batch = pa.record_batch({"text": ["ab", "c" * 50, None, "d", "e"]})
    assert [len(chunk) for chunk in iter_chunks([batch], max_bytes=10)] == [2, 3]


def test_hot_key_is_distributed_across_all_buckets():
    keys = np.concatenate((np.full(1000, 42), np.arange(2000))).astype(np.uint64)
    packed = repeats._pack_buckets(
        [{"key": keys}], {"key": np.uint64, "known": np.bool_}, buckets=10
    )
    assert all(290 <= len(known) <= 310 for known in packed["known"].to_pylist())


def test_deduplicate_keeps_one_row_per_id_and_preserves_columns(spark):
    values = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, "b", "z"),
        (2, None, "x"),
        (None, "c", "x"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", *values)
    )
    deduped_df = deduplicate_by_key(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id text source") == [(1, "b", "z"), (2, None, "x")]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    texts_df = prepare_document_texts(
        docs.withColumn("text", F.col("text").cast("string"))
    )
    assert rows(texts_df) == [(0, "a\ufffdb")]


def test_prefix_sum_spans_partitions_and_resets_per_group(spark):
    numbers_df = spark.range(200).withColumn("odd", F.col("id") % 2).repartition(4)
    with Scratch(spark) as scratch:
        totals_df = with_exclusive_prefix_sum(
            scratch, numbers_df, ["id"], F.col("id"), "before", restart_by=["odd"]
        )
        assert rows(totals_df, "id before") == [
            (n, sum(range(n % 2, n, 2))) for n in range(200)
        ]


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-5, 25), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 160)),
        (50, 50),
    ]
    with Scratch(spark) as scratch:
        roots = rows(
            find_connected_components(
                scratch, create_df(spark, "a long, b long", *edges)
            )
        )
    assert Counter(root for _, root in roots) == {-5: 29, 100: 60}
    assert len(dict(roots)) == 89


def test_finished_task_releases_working_memory(monkeypatch):
    def get_rss_mb():
        pages = int(Path("/proc/self/statm").read_text().split()[1])
        return pages * os.sysconf("SC_PAGESIZE") >> 20

    def task(batches, retained_blocks):
        # Retain a few blocks so that the allocator cannot shrink the heap on its own.
        blocks = [np.ones(60_000, np.uint8) for _ in range(4000)]
        retained_blocks += blocks[99::100]
        yield from batches

    monkeypatch.setattr(cluster, "ship_package", mock.Mock())
    run_task = cluster.map_batches(
        mock.Mock(mapInArrow=lambda func, _: func), task, "n long", []
    )
    baseline_mb = get_rss_mb()
    assert list(run_task(["batch"])) == ["batch"]
    assert get_rss_mb() - baseline_mb < 50
