import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, create_df, rows
from tillbook.llm import quality_rules, queries
from tillbook.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, Rule

BASE_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


def generate_sentence(seed, n_words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n_words)) + "."


def ledger(spark, *bitmasks):
    return create_df(
        spark,
        "failure_bits long, n_words long",
        *((int(mask), 10) for mask in bitmasks),
    )


def test_quality_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f g h a b c d e f g h",
        "a a a a a a a a",
        "a a a a a a a a a",
        "x\n x\nx\n \n \nx\r\nx #<>|",
        *(generate_text(seed, 150, vocabulary=2) for seed in range(10)),
        f"{generate_text(1, 30_000)} {generate_text(1, 20)}",
    ]
    metrics_df = quality_rules.compute_quality_metrics(
        with_conflicting_columns(documents(spark, texts))
    )
    assert rows(metrics_df, BASE_COLUMNS) == [
        (i, *compute_expected_metrics(t)) for i, t in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Exchange", get_final_plan(metrics_df))


def test_each_rule_violation_sets_only_its_failure_bit(spark):
    clean = generate_sentence(1)
    # The low-quality and abusive texts are synthetic test data.
    texts = {
        0: clean,
        Rule.TOO_FEW_WORDS: generate_sentence(1, 19),
        Rule.REPEATED_PASSAGES: f"{clean} {clean}",
        Rule.TOO_MANY_SYMBOLS: f"##### {clean}",
        Rule.REPEATED_LINES: f"{clean}\nRead more.\nRead more.",
        Rule.ODD_WORD_LENGTH: clean.replace(" ", "abcdef "),
        Rule.MOSTLY_CAPITALS: clean.upper(),
        Rule.FEW_LETTERS: clean.replace(" ", "1234 "),
        Rule.STUTTERING: " ".join(f"{word} {word}" for word in clean.split()),
        Rule.UNFINISHED_LINES: clean.rstrip("."),
        Rule.ABUSIVE: f"Idiot, you moron! {clean}",
    }
    metrics_df = quality_rules.compute_quality_metrics(
        documents(spark, {int(bit): text for bit, text in texts.items()})
    )
    assert rows(metrics_df, "doc_id failure_bits") == [(bit, bit) for bit in [0, *Rule]]


def test_verdicts_differ_by_policy_for_same_failure_bits(spark):
    two_warnings = Rule.REPEATED_LINES | Rule.FEW_LETTERS
    metrics_df = ledger(
        spark, 0, Rule.TOO_FEW_WORDS, Rule.REPEATED_LINES, two_warnings, Rule.ABUSIVE
    )
    assert rows(
        quality_rules.apply_policy(metrics_df), "failure_bits kept failed_rules"
    ) == [
        (0, True, ""),
        (1, False, "too_few_words"),
        (8, True, "repeated_lines"),
        (72, False, "repeated_lines,few_letters"),
        (512, False, "abusive"),
    ]
    comparison_df = quality_rules.compare_policies(
        metrics_df, BASE_POLICY, CURRENT_POLICY
    )
    assert rows(comparison_df) == [
        (False, False, 1, 10),
        (True, False, 2, 20),
        (True, True, 2, 20),
    ]


def test_ablation_counts_documents_rejected_solely_by_each_rule(spark):
    ablation_df = quality_rules.compute_rule_ablation(ledger(spark, 0, 1, 1, 5, 72))
    report = {row[0]: row[2:] for row in rows(ablation_df)}
    assert report["too_few_words"] == (3, 2, 20, 0, 4)
    assert report["too_many_symbols"] == (1, 0, 0, 1, 1)
    assert report["few_letters"] == (1, 1, 10, 8, 8)
    assert report["abusive"] == (0, 0, 0, None, None)


def test_metrics_preserve_duplicates_and_null_ids_and_handle_empty_input(
    spark, store_dir
):
    docs = create_df(
        spark, "doc_id long, text string", (1, "a"), (1, "a"), (None, "b c")
    )
    assert rows(quality_rules.compute_quality_metrics(docs), "doc_id n_words") == [
        (1, 1),
        (1, 1),
        (None, 2),
    ]
    assert (
        rows(quality_rules.materialize_quality_metrics(documents(spark, []), store_dir))
        == []
    )


def test_verdicts_match_sample_labels(spark, medium_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    assert not any(row.kept for row in verdicts.values() if row.base_failed)

    def compute_retention_rate(**filters):
        labels = [
            row
            for row in read_sample_rows(medium_dir, "labels")
            if filters.items() <= row.items()
        ]
        matched = [verdicts[row["doc_id"]] for row in labels]
        return sum(row.kept for row in matched) / sum(
            not row.base_failed for row in matched
        )

    assert compute_retention_rate(quality=1, toxic=0) > 0.98
    assert compute_retention_rate(quality=0) < 0.05
    assert compute_retention_rate(toxic=1) < 0.1
