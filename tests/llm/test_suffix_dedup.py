import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    create_dirty_docs,
)
from tests.support import rows
from tillbook.llm import queries, suffix_dedup


def find_spans_brute_force(texts, length):
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_windows in windows:
        spans = []
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        yield spans


def generate_overlapping_corpus(seed, length):
    """Generate texts from overlapping substrings of shared sources, mixed with periodic patterns."""
    rng = random.Random(seed)

    def generate_noise(size, alphabet="abcdefghijklmnopqrstuvwxyzé漢 "):
        return "".join(rng.choices(alphabet, k=size))

    sources = [generate_noise(12 * length) for _ in range(30)] + [
        generate_noise(12 * length, "ab") for _ in range(5)
    ]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 4)):
            start, size = rng.randrange(11 * length), rng.randint(
                length // 2, 2 * length
            )
            pattern = generate_noise(rng.choice([1, 2, 7, length // 3, length // 2]))
            fragment = (
                (pattern * size)[:size]
                if rng.random() < 0.15
                else rng.choice(sources)[start:]
            )
            parts += [fragment[:size], generate_noise(rng.choice([0, 0, 1, 5, length]))]
        texts.append("".join(parts))
    for size in (length - 1, length, length + 1):
        shared = generate_noise(size, "klmnopqrstuvw")
        texts += [shared, f"1{shared}2", f"{generate_noise(length)}3{shared}"]
    return [*EDGE_CASE_TEXTS, *texts, texts[0]]


@pytest.mark.parametrize("length", [200, 31, 7])
def test_span_byte_offsets_match_brute_force(spark, length):
    texts = generate_overlapping_corpus(length, length)
    actual = suffix_dedup.find_duplicate_spans(
        create_dirty_docs(spark, texts), length
    ).collect()
    expected = {
        i: spans
        for i, spans in enumerate(find_spans_brute_force(texts, length))
        if spans
    }
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected
    assert 20 < len(expected) < len(texts)


def test_span_removal_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 300_000, vocabulary=10**9)
    # In UTF-8, U+00E9 shares its first byte with U+00E8 and its last with U+0169, so the span starts and ends mid-character.
    texts = [
        f"{long_text}é{passage}éx",
        f"yũ{passage}èz",
        f" {passage}\n",
        None,
        "",
        "short",
    ]
    docs = create_dirty_docs(spark, texts)
    deduplicated_df = suffix_dedup.remove_duplicate_spans(docs)
    assert deduplicated_df.columns == docs.columns
    assert dict(rows(deduplicated_df, "doc_id text")) == {
        0: f"{long_text}x",
        1: "yz",
        3: None,
        4: "",
        5: "short",
    }


def test_empty_input_returns_no_rows(spark):
    assert rows(suffix_dedup.remove_duplicate_bytes(documents(spark, []))) == []


def test_sample_corpus_deduplication_matches_brute_force(spark, small_dir):
    sample = read_sample_rows(small_dir, "documents")
    expected = []
    for row, spans in zip(
        sample, find_spans_brute_force([row["text"] for row in sample], 200)
    ):
        data = row["text"].encode()
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    assert rows(queries.repeated_passages(spark, small_dir)) == sorted(expected)
