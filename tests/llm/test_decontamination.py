import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    create_dirty_docs,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, create_df, rows, settings
from tillbook.llm import decontamination, queries


def benchmark(spark, *items):
    return create_df(spark, "item_id long, text string", *items).coalesce(1)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_hits_brute_force(texts, items):
    ngram_index = defaultdict(set)
    for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index[tuple(item_words[start : start + 10])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_words in map(words, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(
                    tuple(doc_words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("gram", [5, 2])
def test_contamination_matches_brute_force(spark, gram):
    rng = random.Random(gram)
    items = [(n, generate_text(n, n % 24, vocabulary=40)) for n in range(60)]
    items += [
        (70, None),
        (71, "ha " * 12),
        (71, "ÚPĚL\u00a0ódy"),
        (None, "one, two"),
        items[20],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "úpěl\u00a0ódy",
        f"{generate_text(99, 20_000)} {items[23][1]}",
    ]
    for seed in range(100):
        excerpt = (
            rng.choice(items[:60])[1].replace("w", "W").split()[rng.randrange(3) :]
        )
        excerpt = excerpt[: rng.choice([9, 10, 11, 30])]
        context = [
            generate_text(1000 * seed + side, rng.randrange(20), vocabulary=400)
            for side in (1, 2)
        ]
        texts.append(f"{context[0]} {', '.join(excerpt)}\n{context[1]}")
    with settings(spark, NO_BROADCAST_CONF):
        tables = create_dirty_docs(spark, texts), with_conflicting_columns(
            benchmark(spark, *items)
        )
        hits_df = decontamination.find_contamination(*tables, gram=gram)
    expected = [
        (i, *hits) for i, hits in enumerate(find_hits_brute_force(texts, items))
    ]
    assert rows(hits_df, "doc_id n_words n_hit item_ids") == expected


def test_merges_overlapping_windows_and_drops_only_contaminated_documents(spark):
    item = generate_text(1, 12)
    docs = create_dirty_docs(
        spark, [f"a b {item} c {generate_text(1, 10)}", generate_text(1, 9), None]
    )
    benchmark_df = benchmark(spark, (1, item))
    actual = (
        decontamination.find_contamination(docs, benchmark_df).sort("doc_id").collect()
    )
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [(2, 14), (15, 25)],
        [],
        [],
    ]
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id") == [(1,), (2,)]


def test_empty_tables_produce_no_hits(spark):
    hits_df = decontamination.find_contamination(
        documents(spark, ["a b"]), benchmark(spark)
    )
    assert rows(hits_df) == [(0, 2, 0, [], [])]
    hits_df = decontamination.find_contamination(
        documents(spark, []), benchmark(spark, (1, "a"))
    )
    assert rows(hits_df) == []


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    sample = read_sample_rows(medium_dir, "documents")
    items = [tuple(row.values()) for row in read_sample_rows(medium_dir, "benchmark")]
    hits = find_hits_brute_force([row["text"] for row in sample], items)
    expected = []
    for row, (n_words, n_hit, item_ids) in zip(sample, hits):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (row["doc_id"], n_words, n_hit, len(item_ids), digest, n_hit > 0)
        )
    assert any(row[-1] for row in expected)
    assert rows(queries.benchmark_contamination(spark, medium_dir)) == sorted(expected)
