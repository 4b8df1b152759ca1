import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    create_dirty_docs,
)
from tests.support import rows
from tillbook.llm import jaccard_join, queries
from tillbook.llm.adaptive_prefixes import PrefixFilter
from tillbook.llm.common.cluster import Scratch


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_pairs_brute_force(shingle_sets, threshold):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            yield a, b


def find_components_brute_force(texts, width=5, threshold=0.75):
    shingle_sets = [shingles(text, width) for text in texts]
    roots = list(range(len(shingle_sets)))
    for a, b in find_pairs_brute_force(shingle_sets, threshold):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return [(i, len(shingle_sets[i]), root) for i, root in enumerate(roots)]


def generate_near_duplicate_corpus(seed):
    """Generate clusters of lightly edited copies, with many pairs near the similarity threshold."""
    rng = random.Random(seed)
    texts = []
    for cluster_id, (n_variants, length) in enumerate(
        [(120, 90), (40, 12), (30, 40), *[(3, 60)] * 20]
    ):
        versions = [generate_text(seed + cluster_id, length, vocabulary=300).split()]
        for _ in range(n_variants):
            words = list(rng.choice(versions))
            for _ in range(rng.randrange(4)):
                position = rng.choice([0, len(words), rng.randrange(len(words))])
                words[position : position + rng.randrange(2)] = rng.choice(
                    [[], ["x"], ["y"]]
                )
            versions.append(words)
        texts += [
            " ".join(words) + " all rights are reserved by us" for words in versions
        ]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two THREE four", *texts]


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2000)


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (2, 0.9)])
def test_groups_match_brute_force(spark, tiny_blocks, width, threshold):
    texts = generate_near_duplicate_corpus(width)
    groups_df = jaccard_join.find_similarity_groups(
        create_dirty_docs(spark, texts), width, threshold
    )
    expected = find_components_brute_force(texts, width, threshold)
    assert rows(groups_df, "doc_id n_shingles component_id") == expected


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, tiny_blocks):
    texts = generate_near_duplicate_corpus(1)
    shingle_sets = [shingles(text, 5) for text in texts]
    original_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    members_df, edges_df = jaccard_join.find_similar_pairs(documents(spark, texts))
    assert rows(members_df, "doc_id original_id") == list(enumerate(original_ids))
    assert sorted(
        (min(a, b), max(a, b), similarity) for a, b, similarity in edges_df.collect()
    ) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in find_pairs_brute_force(shingle_sets, 0.75)
        if original_ids[a] == a and original_ids[b] == b
    ]


def test_edge_count_is_linear_in_near_duplicate_cluster_size(spark):
    texts = [f"{generate_text(1, 80)} visitor{number}" for number in range(1500)]
    with Scratch(spark) as scratch:
        _, edges_df = jaccard_join._JaccardJoin(scratch, 5, 0.75, 8).run(
            documents(spark, texts), False
        )
        assert edges_df.count() == len(texts) - 1


def test_prefix_extends_until_next_shingle_is_too_frequent():
    prefix_filter = PrefixFilter(Fraction(3, 4), max_matches=8)
    assert prefix_filter.cheapest_matches(400, np.full(400, 2)) == 8
    assert prefix_filter.cheapest_matches(400, np.repeat([2, 10**6], [103, 297])) == 3
    assert prefix_filter.cheapest_matches(400, np.repeat([2, 10**6], [101, 299])) == 1
    assert prefix_filter.cheapest_matches(1, np.array([2])) == 1


def test_keeps_smallest_id_per_group_with_inclusive_threshold(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "p q r s t u v",
        "p q r s t u",
        None,
        None,
    ]
    docs = create_dirty_docs(
        spark,
        [
            *texts,
            f"{long_text} end",
            long_text,
            f"{generate_text(1, 10_000)} {generate_text(2, 30_000)}",
        ],
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == list(zip([0, 2, 3, 4, 5, 6, 8]))


def test_empty_input_returns_no_groups(spark):
    assert rows(jaccard_join.find_similarity_groups(documents(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, small_dir):
    sample = sorted(
        read_sample_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = find_components_brute_force([row["text"] for row in sample])
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert rows(groups_df, "doc_id n_shingles component_id") == [
        (sample[i]["doc_id"], size, sample[root]["doc_id"])
        for i, size, root in expected
    ]
