"""Quality rules kept as a ledger: each document's measurements and one failure bit per rule.

The texts are read once. Policies, their comparison and ablations then need only the bits, so a
changed policy costs a scan of a few narrow columns. Everything here is a built-in expression.
"""

import functools
import operator
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntFlag
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common.arrays import let, word_ngrams, sliding_reduce
from tillbook.llm.common.cluster import keep
from tillbook.llm.common.inputs import text_or_empty

REPEAT_WINDOW = 8

# Everyday English terms of abuse. `abusive_stems` learns those of other languages from labels.
INSULTS = (
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# In the JVM's patterns, \s stands for just these characters.
_WHITE_SPACE = " \t\n\v\f\r"
_WORD_PATTERN = r"\S+"
_SENTENCE_TERMINATORS = ".!?\"')…”’»。！？"


class Rule(IntFlag):
    """The failure bits. Stored ledgers depend on these values: add new rules at the end."""

    TOO_FEW_WORDS = 1
    REPEATED_PASSAGES = 2
    TOO_MANY_SYMBOLS = 4
    REPEATED_LINES = 8
    ODD_WORD_LENGTH = 16
    MOSTLY_CAPITALS = 32
    FEW_LETTERS = 64
    STUTTERING = 128
    UNFINISHED_LINES = 256
    ABUSIVE = 512


def _build_failure_conditions() -> dict[Rule, Column]:
    """When each rule fails, in terms of the measurements."""

    def over(part: str, percent: int, whole: str) -> Column:
        return 100 * F.col(part) > percent * F.col(whole)

    def under(part: str, percent: int, whole: str) -> Column:
        return 100 * F.col(part) < percent * F.col(whole)

    words = F.col("n_words")
    return {
        Rule.TOO_FEW_WORDS: words < 20,
        Rule.REPEATED_PASSAGES: over("n_repeat_words", 30, "n_words"),
        Rule.TOO_MANY_SYMBOLS: over("n_symbols", 10, "n_words"),
        Rule.REPEATED_LINES: over("n_dup_lines", 30, "n_lines"),
        Rule.ODD_WORD_LENGTH: ~F.col("word_chars").between(3 * words, 10 * words),
        Rule.MOSTLY_CAPITALS: over("n_capitals", 50, "n_letters"),
        Rule.FEW_LETTERS: under("n_letters", 60, "word_chars"),
        Rule.STUTTERING: over("n_stutters", 20, "n_words"),
        Rule.UNFINISHED_LINES: under("n_finished_lines", 12, "n_lines"),
        Rule.ABUSIVE: (F.col("n_insults") >= 2) & over("n_insults", 1, "n_words"),
    }


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document for any ``fatal`` rule, or for over ``max_warnings`` of ``warnings``."""

    version: int
    fatal: Rule
    warnings: Rule = Rule(0)
    max_warnings: int = 1

    def keeps(self, bits: Column) -> Column:
        """Whether a document with these failure bits passes."""
        warned = F.bit_count(bits.bitwiseAND(int(self.warnings)))
        return (bits.bitwiseAND(int(self.fatal)) == 0) & (warned <= self.max_warnings)


BASE_POLICY = QualityPolicy(1, Rule.TOO_FEW_WORDS | Rule.REPEATED_PASSAGES)
CURRENT_POLICY = QualityPolicy(
    2,
    BASE_POLICY.fatal
    | Rule.TOO_MANY_SYMBOLS
    | Rule.MOSTLY_CAPITALS
    | Rule.STUTTERING
    | Rule.ABUSIVE,
    Rule.REPEATED_LINES
    | Rule.ODD_WORD_LENGTH
    | Rule.FEW_LETTERS
    | Rule.UNFINISHED_LINES,
)


def _count_repeated_words(words: Column) -> Column:
    """The number of words inside windows that the text holds twice or more.

    Most texts are cleared by their windows' hashes. In the others the windows themselves are
    sorted, which puts equal ones side by side.
    """

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (window["phrase"] == before["phrase"]) | (
                window["phrase"] == after["phrase"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def until_next(start: Column, place: Column) -> Column:
            return F.least(F.get(starts, place + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, until_next), F.lit(0), lambda total, n: total + n
        )

    def placed(phrase: Column, start: Column) -> Column:
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    hashes = sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), REPEAT_WINDOW, F.xxhash64
    )
    may_repeat = F.size(F.array_distinct(hashes)) <= F.size(words) - REPEAT_WINDOW
    ordered = F.sort_array(F.transform(word_ngrams(words, REPEAT_WINDOW), placed))
    return F.when(may_repeat, let(let(ordered, starts_of_repeats), covered)).otherwise(
        0
    )


def split_words(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def normalize_words(words: Column) -> Column:
    """The words in lower case, without the punctuation around them."""
    return F.transform(words, lambda word: F.lower(F.btrim(word, F.lit('.,!?"'))))


def _starts_with_any(word: Column, stems: Collection[str]) -> Column:
    """One set lookup clears most words. The others take one for each length of stem."""
    if not stems:
        return F.lit(False)
    lengths = sorted({len(stem) for stem in stems})
    may_begin = F.substring(word, 1, lengths[0]).isin(
        *{stem[: lengths[0]] for stem in stems}
    )
    begins = (F.substring(word, 1, length).isin(*stems) for length in lengths)
    return may_begin & functools.reduce(operator.or_, begins)


def compute_quality_metrics(
    docs: DataFrame, insults: Collection[str] = INSULTS, stems: Collection[str] = ()
) -> DataFrame:
    """The ledger: ``doc_id``, the measurements of the whole ``text``, and ``failure_bits``.

    A word is abusive if it is one of ``insults``, or begins with one of ``stems``.

    Words are runs of anything but ASCII white space, and a line counts if it has a word. A null
    text is empty: all its measurements are 0 and it has too few words. Every row is measured on
    its own, so repeated rows and null ids stay, and no rows give no rows. Other columns are unused.
    """
    text, words, lines, rest = map(F.col, ("text", "words", "lines", "rest"))

    def trimmed(line: Column) -> Column:
        return F.rtrim(line, F.lit(_WHITE_SPACE))

    def is_finished(line: Column) -> Column:
        return F.substring(trimmed(line), -1, 1).isin(*_SENTENCE_TERMINATORS)

    def is_insult(word: Column) -> Column:
        return word.isin(*insults) | _starts_with_any(word, stems)

    parts = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "").alias("lines"),
        # Without its commonest characters a text is short, and cheap to search again and again.
        F.regexp_replace(text, f"[{ascii_lowercase}{_WHITE_SPACE}]+", "").alias("rest"),
    )
    word_chars = F.length(F.array_join(words, ""))
    measurements = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(rest, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(F.filter(lines, is_finished)),
        "n_letters": word_chars - F.regexp_count(rest, F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count(rest, F.lit(r"\p{Lu}")),
        "n_stutters": F.size(
            F.filter(words, lambda word, place: word == F.get(words, place - 1))
        ),
        "n_insults": F.size(F.filter(normalize_words(words), is_insult)),
    }
    bits = [
        F.when(failed, int(rule)).otherwise(0)
        for rule, failed in _build_failure_conditions().items()
    ]
    return parts.select(
        "doc_id",
        *(value.cast("long").alias(name) for name, value in measurements.items()),
    ).withColumn("failure_bits", functools.reduce(operator.add, bits).cast("long"))


def materialize_quality_metrics(
    docs: DataFrame,
    out_dir: str | None = None,
    insults: Collection[str] = INSULTS,
    stems: Collection[str] = (),
) -> DataFrame:
    """Write :func:`measure` to the new folder ``out_dir``, or to scratch space, and read it."""
    ledger = compute_quality_metrics(docs, insults, stems)
    if out_dir is None:
        return keep(ledger, "ledger")
    ledger.write.parquet(out_dir)
    return docs.sparkSession.read.parquet(out_dir)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the verdict ``kept``, the ``policy_version`` and the names of the ``failed_rules``."""
    bits = F.col("failure_bits")
    names = [
        F.when(bits.bitwiseAND(int(rule)) != 0, rule.name.lower()) for rule in Rule
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *names),
        }
    )


def _aggregate_by_failure_bits(ledger: DataFrame) -> DataFrame:
    """One row per combination of failures, however large the corpus."""
    totals = F.count("*").alias("documents"), F.sum("n_words").alias("words")
    return ledger.groupBy("failure_bits").agg(*totals)


def compute_rule_ablation(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, how many documents fail it, and what the policy would regain without it.

    ``implied_bits`` are the other rules that all of those documents fail too, which makes a
    rule redundant. ``coinciding_bits`` are those that any of them fails.
    """
    rules = [F.struct(F.lit(rule.name.lower()), F.lit(int(rule))) for rule in Rule]
    bits, bit = F.col("failure_bits"), F.col("bit")
    fails = bits.bitwiseAND(bit) != 0
    others = bits.bitwiseAND(F.bitwise_not(bit))
    regained = policy.keeps(others) & ~policy.keeps(bits)

    def total(condition: Column, amount: str) -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    return (
        _aggregate_by_failure_bits(ledger)
        .select("*", F.inline(F.array(*rules)).alias("rule", "bit"))
        .groupBy("rule", "bit")
        .agg(
            total(fails, "documents").alias("failing_documents"),
            total(regained, "documents").alias("regained_documents"),
            total(regained, "words").alias("regained_words"),
            F.bit_and(F.when(fails, others)).alias("implied_bits"),
            F.bit_or(F.when(fails, others)).alias("coinciding_bits"),
        )
    )


def compare_policies(
    ledger: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Documents and words by their verdict under each of two policies."""
    bits = F.col("failure_bits")
    return (
        _aggregate_by_failure_bits(ledger)
        .groupBy(
            old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
        )
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )
