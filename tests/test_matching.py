"""Test the matchers against brute-force all-pairs comparison. Names and typos are synthetic."""

import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, landed, rows
from tillbook.functions.text import words
from tillbook.operators import edit_distance, learned_matching, matching, word_overlap
from tillbook.plans import matching as queries
from tillbook.sources.parquet import read_landing_table

TEST_FROM = date(2025, 5, 5)


@pytest.mark.parametrize(
    "threshold, common",
    [(0.5, 300), (0.65, 0), (0.65, 1000), (0.65, 10**9), (1.0, 300)],
)
def test_most_similar_matches_brute_force_across_set_sizes(
    spark, monkeypatch, threshold, common
):
    monkeypatch.setattr(word_overlap, "COMMON_WORD_PAIRS", common)
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(70)]
    base_sets = [
        rng.sample(vocabulary, size) for size in (1, 2, 3, 5, 7, 8, 9, 10, 13, 20, 45)
    ]

    def generate_word_set():
        retained_words = [word for word in rng.choice(base_sets) if rng.random() < 0.9]
        return tuple(
            sorted({*retained_words, *rng.sample(vocabulary, rng.randrange(3))})
        )

    query_sets = [generate_word_set() for _ in range(200)]
    targets = [(generate_word_set(), rng.randrange(25), label) for label in range(400)]
    expected = {}
    for query in query_sets:
        for target, variant, label in targets:
            intersection_size = len({*query} & {*target})
            union_size = len({*query} | {*target})
            if intersection_size and Fraction(
                intersection_size, union_size
            ) >= Fraction(str(threshold)):
                candidate = (-intersection_size / union_size, label)
                expected[query, variant] = min(
                    expected.get((query, variant), candidate), candidate
                )

    result_df = word_overlap.most_similar(
        create_df(spark, "words array<string>", *zip(query_sets)),
        create_df(spark, "words array<string>, variant int, label int", *targets),
        ["variant"],
        "label",
        threshold,
    )
    assert {
        (tuple(w), v): (-s, label) for w, v, label, s in result_df.collect()
    } == expected


def test_long_names_with_common_words_generate_few_candidates(spark):
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(200)]
    threshold = Fraction("0.65")

    def create_names_df():
        values = [
            (sorted(rng.sample(vocabulary, 10)), label) for label in range(16_000)
        ]
        return word_overlap._eligible_sets_with_ids(
            create_df(spark, "words array<string>, label int", *values), threshold
        )

    candidates_df = word_overlap._generate_long_set_candidates(
        create_names_df().drop("label"), create_names_df(), [], "label", threshold
    )
    assert 0 < candidates_df.count() < 0.01 * 16_000**2


def test_signature_count_is_bounded_for_titles_with_shared_prefix(spark, monkeypatch):
    rng = random.Random(7)
    names = [
        f"acme whey vanilla family pack {rng.getrandbits(36):09x}" for _ in range(1500)
    ]
    signature_dfs = []
    original_signatures = edit_distance._signatures

    def spy_signatures(texts, patterns):
        signature_dfs.append(original_signatures(texts, patterns))
        return signature_dfs[-1]

    monkeypatch.setattr(edit_distance, "_signatures", spy_signatures)
    titles_df = create_df(spark, "text string", *((name[:-1],) for name in names))
    matches_df = edit_distance.join_within_two_edits(
        titles_df, create_df(spark, "text string", *zip(names))
    )
    assert matches_df.count() >= len(names)
    assert len(signature_dfs) > 2 and sum(
        df.count() for df in signature_dfs
    ) < 400 * len(names)


@pytest.mark.parametrize("crowded", [1, edit_distance.CROWDED])
def test_join_within_two_edits_matches_brute_force_across_lengths(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(edit_distance, "CROWDED", crowded)
    rng, alphabet = random.Random(8), "abč 🙂"

    def misspell(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", rng.choice(alphabet)])
            delete_count = rng.randrange(2)
            text = text[:pos] + inserted + text[pos + delete_count :]
        return text

    names = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 30), 500] * 3
    ]
    names += map(misspell, names[::2])
    right_df = create_df(spark, "text string", *zip(names))
    left_df = create_df(spark, "text string", *zip(map(misspell, names * 8)))
    all_pairs_df = left_df.distinct().toDF("a").crossJoin(right_df.distinct().toDF("b"))
    expected_df = all_pairs_df.withColumn("d", F.levenshtein("a", "b")).filter(
        "d IN (1, 2)"
    )
    assert rows(edit_distance.join_within_two_edits(left_df, right_df)) == rows(
        expected_df
    )


def test_misspelt_titles_match_all_products_with_same_name(spark, small_dir):
    def add_normalized_text(df, column):
        return df.withColumn(f"{column}_form", F.array_join(words(F.col(column)), " "))

    listings_df = matching.unmapped_listings(
        read_landing_table(spark, small_dir, "competitor_offers")
    )
    products_df = read_landing_table(spark, small_dir, "price_list")
    all_pairs_df = add_normalized_text(listings_df, "title").crossJoin(
        add_normalized_text(products_df, "name")
    )
    expected_df = all_pairs_df.withColumn(
        "d", F.levenshtein("title_form", "name_form")
    ).filter("d IN (1, 2)")
    actual = rows(queries.misspelt_product_match(spark, small_dir))
    assert actual and actual == rows(expected_df, "competitor title product_id d")


def test_misspelt_match_ignores_texts_without_words(spark):
    names = [("1", "B6"), ("2", "1kg"), ("3", None)]
    products_df = landed(spark, "price_list", "product_id name", *names)
    listings_df = create_df(
        spark, "competitor string, title string", ("a", "-"), ("a", "b12 (50g)")
    )
    assert rows(matching.misspelt_product_match(products_df, listings_df)) == [
        ("a", "b12 (50g)", "1", 2)
    ]


def test_nearest_price_match_spans_empty_buckets_and_breaks_ties_by_lowest_id(spark):
    prices = [
        ("d", 10),
        ("c", 10),
        ("b", 20),
        ("a", 50_000),
        ("free", 0),
        ("unpriced", None),
    ]
    expected = {
        -5: "c",
        10: "c",
        15: "b",
        25_009: "b",
        25_010: "a",
        10**12: "a",
        None: None,
    }
    sales_df = create_df(
        spark, "asked long, avg_unit_price decimal(18,2)", *((p, p) for p in expected)
    )
    price_list_df = landed(spark, "price_list", "product_id price", *prices)
    matches_df = matching.nearest_price_match(sales_df, price_list_df)
    assert dict(rows(matches_df, "asked product_id")) == expected


@pytest.fixture(scope="module")
def learned(spark, medium_dir):
    return queries.learned_product_match(spark, medium_dir)


def compute_holdout_accuracy(predictions_df):
    holdout_rows = rows(
        predictions_df.filter("split = 'test'"), "label_product_id predicted_product_id"
    )
    assert len(holdout_rows) >= 100
    return sum(label == predicted for label, predicted in holdout_rows) / len(
        holdout_rows
    )


def test_learned_matcher_meets_holdout_accuracy_threshold(learned):
    assert compute_holdout_accuracy(learned) >= 0.85


def test_score_is_probability_when_matched_and_null_otherwise(learned):
    for predicted, score in rows(learned, "predicted_product_id score"):
        assert score is None if predicted is None else 0 <= score <= 1


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, medium_dir, learned
):
    price_list_df = read_landing_table(spark, medium_dir, "price_list")
    holdout_df = learned.filter("split = 'test'").select("competitor", "title", "split")
    label_override = F.when(F.isnotnull("split"), price_list_df.first().product_id)
    offers_df = (
        read_landing_table(spark, medium_dir, "competitor_offers")
        .join(holdout_df, ["competitor", "title"], "left")
        .withColumn("product_id", F.coalesce(label_override, "product_id"))
        .drop("split")
    )
    rerun_df = learned_matching.learned_product_match(
        offers_df, price_list_df.repartition(5), TEST_FROM
    )
    columns = "competitor title predicted_product_id score"
    assert rows(rerun_df, columns) == rows(learned, columns)


def test_matching_without_labels_uses_default_weights_and_warns(spark, caplog):
    products = [
        ("small", "Whey Vanilla", 500),
        ("large", "Whey Vanilla", 1000),
        ("odd", None, 0),
    ]
    expected = {"VANILLA whey 1kg": "large", "Garden hose": None, " ": None}
    listings = [("a", title) for title in [*expected, None]]
    result_df = learned_matching.learned_product_match(
        landed(spark, "competitor_offers", "competitor title", *listings),
        landed(spark, "price_list", "product_id name pack_grams", *products),
        TEST_FROM,
    )
    assert dict(rows(result_df, "title predicted_product_id")) == expected
    assert "hand-set weights" in caplog.text


def test_misspelt_title_matches_pack_size_among_many_same_name_products(spark):
    variant_counts = {"Acme": 48, "Bolt": 49, "Crux": 5000}
    products = [
        (f"{brand}-{grams}", f"{brand} Whey Vanilla", grams, 10)
        for brand, count in variant_counts.items()
        for grams in range(480, 480 + count)
    ]
    listings = [("a", f"{brand} Whey Vanila 500g") for brand in variant_counts]
    result_df = learned_matching.learned_product_match(
        landed(spark, "competitor_offers", "competitor title", *listings),
        landed(spark, "price_list", "product_id name pack_grams price", *products),
        TEST_FROM,
    )
    assert rows(result_df, "predicted_product_id") == [
        (f"{brand}-500",) for brand in variant_counts
    ]


def test_price_disambiguates_same_name_products_when_title_has_no_pack_size(spark):
    products = [
        ("acme-1", "Acme Whey Vanilla", 480, 195),
        ("acme-2", "Acme Whey Vanilla", 500, 205),
        ("bolt-1", "Bolt Oat Bar Lime", 500, 192),
        ("bolt-2", "Bolt Oat Bar Plum", 500, 199),
        ("bolt-3", "Bolt Oat Bar Mint", 500, 206),
        ("bolt-4", "Bolt Oat Bar Pear", 500, 190),
        *((f"crux-{n}", "Crux Rice Cake", n, n) for n in range(1000, 6000)),
    ]
    expected = {
        ("a", "Acme Whey Vanila", 205): "acme-2",
        ("b", "Acme Whey Vanila", None): "acme-1",
        ("c", "Bolt Oat Bar", 200): "bolt-2",
        ("d", "Bolt Oat Bar", 230): "bolt-3",
        ("e", "Bolt Oat Bar", 170): "bolt-4",
        ("f", "Crux Rice Cake", 3456): "crux-3456",
    }
    result_df = learned_matching.learned_product_match(
        landed(spark, "competitor_offers", "competitor title price", *expected),
        landed(spark, "price_list", "product_id name pack_grams price", *products),
        TEST_FROM,
    )
    actual = rows(result_df, "competitor predicted_product_id")
    assert actual == [
        (competitor, product) for (competitor, *_), product in expected.items()
    ]


def test_accuracy_is_stable_on_10x_catalogue_with_same_vocabulary(
    spark, medium_dir, learned
):
    price_list_df = read_landing_table(spark, medium_dir, "price_list")
    products = price_list_df.filter("name LIKE '% % %'").collect()
    rng = random.Random(3)
    name_parts = [row.name.split(" ", 2) for row in products]
    # Each distractor combines the brand, product line and type of three different products.
    distractors = [
        (
            f"decoy{n}",
            " ".join(parts[i] for i, parts in enumerate(rng.sample(name_parts, 3))),
            *row[3:5],
        )
        for n, row in enumerate(products * 9)
    ]
    distractors_df = landed(
        spark, "price_list", "product_id name pack_grams price", *distractors
    )
    offers_df = read_landing_table(spark, medium_dir, "competitor_offers")
    rerun_df = learned_matching.learned_product_match(
        offers_df, price_list_df.union(distractors_df), TEST_FROM
    )
    assert (
        compute_holdout_accuracy(rerun_df) >= compute_holdout_accuracy(learned) - 0.02
    )


def test_similarity_search_deduplicates_products_differing_only_by_brand(
    spark, monkeypatch
):
    products = [
        (f"p{n}", f"brand{n} whey isolate vanilla", 500, 20) for n in range(300)
    ]
    listings = [("a", f"{name} 500g", 20) for _, name, *_ in products]
    target_counts = []
    original_most_similar = learned_matching.most_similar

    def spy_most_similar(queries_df, targets_df, *args):
        target_counts.append(targets_df.select("words").distinct().count())
        return original_most_similar(queries_df, targets_df, *args)

    monkeypatch.setattr(learned_matching, "most_similar", spy_most_similar)
    result_df = learned_matching.learned_product_match(
        landed(spark, "competitor_offers", "competitor title price", *listings),
        landed(spark, "price_list", "product_id name pack_grams price", *products),
        TEST_FROM,
    )
    expected = {f"{name} 500g": product for product, name, *_ in products}
    assert dict(rows(result_df, "title predicted_product_id")) == expected
    assert 0 < sum(target_counts) < 10
