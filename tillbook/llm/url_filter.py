"""URL filtering with hand-written site rules and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked URLs; long URLs are mined with
Apriori instead. Itemsets that are also rare among allowed URLs become rules. Each rule is indexed
by its rarest token, so a URL is joined only to the few rules it might match. Everything here runs
in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common.cluster import Scratch, keep, get_shuffle_partitions
from tillbook.operators.joins import lookup

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# FP-growth enumerates every subset of a frequent itemset, so longer baskets use Apriori.
_SHORT_BASKET_SIZE = 10


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct tokens, prefixed by URL part: ``host:casino``, ``path:en``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}{2,}"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``items`` are a subset of its ``tokens``.

    Tokens that no rule uses are filtered out first, so a URL with a million tokens stays cheap.
    """
    rule_tokens = rules.select(F.explode("items").alias("token")).distinct()
    group_cols = [name for name in df.columns if name != "tokens"]
    filtered = (
        lookup(
            df.select(*group_cols, F.explode("tokens").alias("token")),
            rule_tokens,
            ["token"],
            "left_semi",
        )
        .groupBy(group_cols)
        .agg(F.collect_set("token").alias("tokens"))
        .withColumn("rarest", F.explode("tokens"))
    )
    has_all_items = F.forall("items", lambda item: F.array_contains("tokens", item))
    return (
        lookup(filtered, rules, ["rarest"], "inner")
        .filter(has_all_items)
        .drop("tokens")
    )


def _url_id(url: Column) -> Column:
    return F.unhex(F.sha2(url, 256)).alias("url_id")


def _mine_itemsets_fp_growth(
    baskets: DataFrame, min_support_count: int, max_items: int
) -> Iterator[DataFrame]:
    """Yield itemsets of two to ``max_items`` tokens in at least ``min_support_count`` baskets."""
    if (n_baskets := baskets.count()) >= min_support_count:
        min_support = (min_support_count - 0.5) / n_baskets
        n_partitions = get_shuffle_partitions(baskets)
        fp_growth = FPGrowth(
            itemsCol="tokens", minSupport=min_support, numPartitions=n_partitions
        )
        itemsets = fp_growth.fit(baskets).freqItemsets.filter(
            F.size("items").between(2, max_items)
        )
        yield itemsets.select(F.sort_array("items").alias("items"))


def _mine_itemsets_apriori(
    scratch: Scratch, url_items: DataFrame, min_support_count: int, max_items: int
) -> Iterator[DataFrame]:
    """Like :func:`_mine_itemsets_fp_growth`, but run Apriori on ``(url_id, token)`` rows.

    Each URL generates candidates only from pairs of its frequent itemsets that differ in the last
    token.
    """
    url_items = url_items.select("url_id", F.array("token").alias("items"))
    for size in range(2, max_items + 1):
        later_suffixes = F.slice("endings", F.col("pos") + 2, F.size("endings"))
        candidates = (
            url_items.groupBy("url_id", F.slice("items", 1, size - 2).alias("stem"))
            .agg(
                F.sort_array(F.collect_list(F.element_at("items", -1))).alias("endings")
            )
            .select("*", F.posexplode("endings").alias("pos", "first"))
            .withColumn("second", F.explode(later_suffixes))
            .select(
                "url_id", F.concat("stem", F.array("first", "second")).alias("items")
            )
        )
        frequent = (
            candidates.groupBy("items")
            .count()
            .filter(F.col("count") >= min_support_count)
        )
        frequent = scratch.materialize(frequent.select("items"), "level")
        if frequent.isEmpty():
            return
        yield frequent
        url_items = lookup(candidates, frequent, ["items"], "left_semi")


def _mine_frequent_itemsets(
    scratch: Scratch,
    examples: DataFrame,
    min_support_count: int,
    min_confidence: float,
    max_items: int,
) -> DataFrame:
    """Return the ``items`` that are frequent among blocked URLs, each with its ``rarest`` token.

    A token that is a rule by itself is excluded from larger itemsets, which would be redundant.
    """
    url_tokens = examples.select(
        "url_id", "blocked", F.explode("tokens").alias("token")
    )
    counts = url_tokens.groupBy("token").agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("hits")
    )
    counts = scratch.materialize(
        counts.filter(F.col("hits") >= min_support_count), "tokens"
    )
    low_confidence_tokens = counts.filter(F.col("hits") / F.col("n") < min_confidence)
    baskets = (
        lookup(
            url_tokens.filter("blocked"), low_confidence_tokens, ["token"], "left_semi"
        )
        .groupBy("url_id")
        .agg(F.collect_list("token").alias("tokens"))
    )
    baskets = scratch.materialize(baskets, "baskets")
    is_short = F.size("tokens") <= _SHORT_BASKET_SIZE
    token = F.explode("tokens").alias("token")
    itemset_dfs = [counts.select(F.array("token").alias("items"))]
    itemset_dfs += _mine_itemsets_fp_growth(
        baskets.filter(is_short), min_support_count, max_items
    )
    if not baskets.filter(~is_short).isEmpty():
        # Any frequent itemset missed in the short baskets must occur in a long one. Count it over
        # all baskets, since its support may be split between short and long ones.
        long_basket_tokens = baskets.filter(~is_short).select(token).distinct()
        url_items = lookup(
            baskets.select("url_id", token), long_basket_tokens, ["token"], "left_semi"
        )
        itemset_dfs += _mine_itemsets_apriori(
            scratch, url_items, min_support_count, max_items
        )
    itemset_tokens = reduce(DataFrame.union, itemset_dfs).select(
        "items", F.explode("items").alias("token")
    )
    rarest = F.min_by("token", F.struct("n", "token")).alias("rarest")
    return (
        lookup(itemset_tokens, counts, ["token"], "inner").groupBy("items").agg(rarest)
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.9,
    max_items: int = 3,
) -> DataFrame:
    """Mine blocking rules from all rows of a DataFrame with ``url`` and boolean ``blocked``.

    A rule has up to ``max_items`` ``items``. Its ``support`` is the number of blocked URLs that
    contain them all. This must be at least ``min_support`` of all blocked URLs, and at least
    ``min_count`` per item, since larger itemsets are more likely to look predictive by chance. Its
    ``confidence``, the fraction of matching URLs that are blocked, must be at least
    ``min_confidence``. A rule that is a superset of another is dropped. All other rules are found,
    regardless of how many tokens a URL has.

    URLs are deduplicated, and a URL is blocked if any of its rows is. Rows with a null in either
    column are dropped. Without blocked examples the result is empty. Other columns are ignored.
    """
    url = F.col("url")
    with Scratch(labelled_urls.sparkSession) as scratch:
        examples = (
            labelled_urls.select("url", "blocked")
            .dropna()
            .groupBy("url")
            .agg(F.max("blocked").alias("blocked"))
            .select(_url_id(url), "blocked", tokenize_url(url).alias("tokens"))
        )
        examples = scratch.materialize(examples, "examples")
        min_support_count = max(
            math.ceil(min_support * examples.filter("blocked").count()), min_count, 1
        )
        candidates = _mine_frequent_itemsets(
            scratch, examples, min_support_count, min_confidence, max_items
        )
        candidates = scratch.materialize(candidates, "itemsets")
        support = F.count_if("blocked")
        rules = (
            _matches(examples, candidates)
            .groupBy("items", "rarest")
            .agg(support.alias("support"), (support / F.count("*")).alias("confidence"))
            .filter(F.col("support") >= min_count * F.size("items"))
            .filter(F.col("confidence") >= min_confidence)
        )
        rules = scratch.materialize(rules, "confident")
        rule_baskets = rules.select(
            F.col("items").alias("longer"), F.col("items").alias("tokens")
        )
        redundant = (
            _matches(rule_baskets, rules).filter("items != longer").select("longer")
        )
        return keep(
            rules.join(redundant.toDF("items"), "items", "left_anti"), "url-rules"
        )


def _match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    """Return the longest matching rule and its verdict. Ties go to the rule listed first."""
    cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*cases, F.lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return each page's ``host``, ``path``, site ``rule``, ``mined_rule`` and ``verdict``.

    A matching site rule takes precedence. Without one, the ``verdict`` is ``block`` if a rule from
    :func:`mine_rules` matches and ``allow`` otherwise. If several mined rules match, the one with
    the highest confidence is reported, with ties broken by highest support, then alphabetically.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are
    not truncated. Duplicate rows and null ids are preserved, and empty input gives empty output.
    Other columns are ignored.
    """
    url = F.col("url")
    urls = (
        pages.select("url")
        .distinct()
        .select(_url_id(url), tokenize_url(url).alias("tokens"))
    )
    rule_name = F.array_join("items", " ")
    best_rule = F.min_by(
        rule_name, F.struct(-F.col("confidence"), -F.col("support"), rule_name)
    )
    mined_matches = (
        _matches(urls, mined_rules).groupBy("url_id").agg(best_rule.alias("mined_rule"))
    )
    parsed = pages.select(
        "page_id",
        _url_id(url),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    site_match = _match_site_rule(F.col("host"), F.col("path"), site_rules)
    mined_verdict = F.when(F.isnull("mined_rule"), "allow").otherwise("block")
    return lookup(parsed, mined_matches, ["url_id"]).select(
        "page_id",
        "host",
        "path",
        site_match[0].alias("rule"),
        F.coalesce(site_match[1], mined_verdict).alias("verdict"),
        "mined_rule",
    )
