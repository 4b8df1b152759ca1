import random
import re
from itertools import combinations

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import get_final_plan, create_df, rows
from tillbook.llm.url_filter import SiteRule, classify_urls, mine_rules

# All hosts in this file are fictional.
SITE_RULES = [
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "com", "/de/"),
]


def create_labelled_df(spark, *values):
    return create_df(spark, "url string, blocked boolean", *values).coalesce(2)


def pages(spark, *urls):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string", *enumerate(urls))
    )


@pytest.fixture(scope="module")
def mined(spark):
    templates = {
        "free.{}/spins": True,
        "free.{}/maps": False,
        "gym.{}/spins": False,
        "casino.{}/": True,
    }
    examples = [
        (f"http://{template.format(tld)}", blocked)
        for template, blocked in templates.items()
        for tld in ("test", "invalid", "example", "local", "home", "lan")
    ]
    duplicate_rows = [("http://once.test/", True)] * 9
    invalid_rows = [(None, True), ("http://casino.test/a", None)]
    return mine_rules(
        with_conflicting_columns(
            create_labelled_df(spark, *examples, *duplicate_rows, *invalid_rows)
        )
    )


def test_mines_rule_from_combination_of_benign_tokens(mined):
    assert rows(mined, "items support confidence") == [
        (["host:casino"], 6, 1.0),
        (["host:free", "path:spins"], 6, 1.0),
    ]


def test_uses_longest_site_rule_and_falls_back_to_mined_rules(spark, mined):
    long_path = (
        "/" + "/".join(f"{a}{b}x" for a in "abcdefgh" * 40 for b in "klmnop") + "/spins"
    )
    cases = {
        "HTTP://A.Example.ORG/es/1?x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.org/#/es/": ("casino.org", "/", "org/", "allow"),
        "http://casino.org?a=/b": ("casino.org", "", None, "block"),
        "http://É.com:80/de/://x": ("É.com:80", "/de/://x", None, "allow"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        f"http://free.net{long_path}": ("free.net", long_path, None, "block"),
        "http://spins.net/free": ("spins.net", "/free", None, "allow"),
        "casino.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(spark, *cases), mined, SITE_RULES)
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert rows(classified_df, "page_id host path rule verdict") == expected
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_final_plan(classified_df)
    )


def test_preserves_duplicate_rows_and_reports_first_rule_on_tie(spark, mined):
    url = "http://free.casino.test/spins"
    duplicates_df = create_df(
        spark, "page_id long, url string", (1, url), (1, url), (None, url)
    )
    actual = rows(classify_urls(duplicates_df, mined), "page_id mined_rule")
    assert actual == [(1, "host:casino"), (1, "host:casino"), (None, "host:casino")]


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = ["aa", "bb", "cc", "dd", "ee", "ff", "gg", "hh"]
    baskets = [set(rng.sample(vocabulary, rng.randint(1, 5))) for _ in range(400)]
    examples = [
        (basket, rng.random() < (0.9 if {"aa", "bb"} <= basket else 0.3))
        for basket in baskets
    ]
    expected = {}
    for items in (
        items for size in (1, 2, 3) for items in combinations(vocabulary, size)
    ):
        labels = [blocked for words, blocked in examples if words >= set(items)]
        is_minimal = not any(set(rule_items) < set(items) for rule_items in expected)
        if (
            is_minimal
            and sum(labels) >= 4 * len(items)
            and sum(labels) / len(labels) >= 0.55
        ):
            expected[items] = (sum(labels), sum(labels) / len(labels))
    urls = [
        (f"x:///{'/'.join(words)}/{n}", blocked)
        for n, (words, blocked) in enumerate(examples)
    ]
    rules_df = mine_rules(
        create_labelled_df(spark, *urls), min_count=4, min_confidence=0.55
    )
    assert len(expected) > 1
    assert rows(rules_df, "items support confidence") == sorted(
        ([f"path:{word}" for word in items], *metrics)
        for items, metrics in expected.items()
    )


def test_finds_rule_despite_many_higher_confidence_tokens(spark):
    words = [letter * 2 for letter in "abcdefghij"]
    query = "&".join(words)
    templates = [
        (f"free.x/spins/{{}}?{query}", True, 100),
        (f"other.x/{{}}?{query}", False, 50),
        ("free.x/maps/{}", False, 100),
        ("gym.x/spins/{}", False, 100),
    ]
    urls = [
        (f"http://{url.format(n)}", blocked)
        for url, blocked, count in templates
        for n in range(count)
    ]
    rules_df = mine_rules(create_labelled_df(spark, *urls))
    low_confidence_tokens = ["host:free", "path:spins"]
    pairs = [
        low_confidence_tokens,
        *(
            [token, f"query:{word}"]
            for token in low_confidence_tokens
            for word in words
        ),
    ]
    assert rows(rules_df, "items support confidence") == [
        (pair, 100, 1.0) for pair in pairs
    ]


@pytest.mark.parametrize("max_items", [3, 4])
def test_rules_from_short_and_long_urls_match_brute_force(spark, max_items):
    rng = random.Random(2)
    vocabulary = [letter * 2 for letter in "abcdefghijklmnopqrstuvwx"]
    baskets = [
        set(rng.sample(vocabulary, rng.choice([3, 8, 10, 11, 15, 18])))
        for _ in range(200)
    ]
    examples = [(basket, rng.random() < 0.4) for basket in baskets]
    expected = {}
    for items in (
        items
        for size in range(max_items)
        for items in combinations(vocabulary, size + 1)
    ):
        labels = [blocked for words, blocked in examples if words.issuperset(items)]
        meets_thresholds = (
            sum(labels) >= 3 * len(items) and sum(labels) / len(labels) >= 0.55
        )
        if meets_thresholds and not any(
            set(rule_items) < set(items) for rule_items in expected
        ):
            expected[items] = (sum(labels), sum(labels) / len(labels))
    urls = [
        (f"x:///{'/'.join(words)}/{n}", blocked)
        for n, (words, blocked) in enumerate(examples)
    ]
    rules_df = mine_rules(
        create_labelled_df(spark, *urls), min_confidence=0.55, max_items=max_items
    )
    assert max(map(len, expected)) == max_items
    assert rows(rules_df, "items support confidence") == sorted(
        ([f"path:{word}" for word in items], *metrics)
        for items, metrics in expected.items()
    )


def test_empty_input_returns_no_rules_or_verdicts(spark):
    empty_rules_df = mine_rules(create_labelled_df(spark))
    assert (
        rows(empty_rules_df) == rows(classify_urls(pages(spark), empty_rules_df)) == []
    )
    assert rows(
        classify_urls(pages(spark, "http://casino.test/"), empty_rules_df), "verdict"
    ) == [("allow",)]
