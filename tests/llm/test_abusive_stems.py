"""Tests for learning abusive stems. All texts and abusive terms here are synthetic."""

import zlib

from pyspark.sql import functions as F

from tests.conftest import get_sample_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tillbook.llm import quality_rules, queries
from tillbook.llm.abusive_stems import learn_stems
from tillbook.llm.common.inputs import read_table
from tillbook.llm.quality_rules import Rule

ABUSIVE = [
    f"Žbrkal, idiot {generate_text(seed, 40)} idiot žbrkový!" for seed in range(3)
]
CLEAN_TEXTS = [generate_text(seed, 40) for seed in range(10, 20)]


def labels(spark, *pairs):
    return with_conflicting_columns(create_df(spark, "doc_id long, toxic int", *pairs))


def learn_stems_from_texts(spark, toxic_texts, clean_texts, **options):
    label_rows = enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    docs = with_conflicting_columns(documents(spark, [*toxic_texts, *clean_texts]))
    return learn_stems(docs, labels(spark, *label_rows), **options)


def test_learns_common_prefix_of_unknown_terms(spark):
    assert learn_stems_from_texts(
        spark,
        [*ABUSIVE, None, ""],
        [*CLEAN_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 30_000)],
    ) == ["žbrk"]


def test_rejects_stem_too_frequent_in_clean_texts(spark):
    clean_texts = [*CLEAN_TEXTS, f"žbrkot {generate_text(5, 199)}"]
    assert learn_stems_from_texts(spark, ABUSIVE, clean_texts) == ["žbrk"]
    assert learn_stems_from_texts(spark, ABUSIVE, clean_texts, min_lift=200) == []
    assert (
        learn_stems_from_texts(spark, ABUSIVE, clean_texts, max_clean_share=0.0001)
        == []
    )


def test_insufficient_training_data_returns_no_stems(spark):
    assert learn_stems_from_texts(spark, ABUSIVE[:1] * 5, CLEAN_TEXTS) == []
    assert (
        learn_stems_from_texts(spark, ABUSIVE, CLEAN_TEXTS, examples_per_class=1) == []
    )
    assert learn_stems_from_texts(spark, ABUSIVE, []) == []
    assert learn_stems_from_texts(spark, [], []) == []


def test_skips_null_labels_and_resolves_conflicts_as_toxic(spark):
    dirty_labels_df = labels(
        spark, (0, 1), (0, 0), (1, 1), (1, 1), (2, None), (None, 0), (3, 0), (99, 1)
    )
    assert learn_stems(documents(spark, [*ABUSIVE, *CLEAN_TEXTS]), dirty_labels_df) == [
        "žbrk"
    ]


def test_stems_match_only_word_prefixes(spark):
    docs = documents(spark, ['"Žbrkal" žbrk idiot grrr', "nežbrk žbr gr", None])
    metrics_df = quality_rules.compute_quality_metrics(
        docs, stems=["žbrk", "grr", "idi"]
    )
    assert rows(metrics_df, "doc_id n_insults") == [(0, 4), (1, 0), (2, 0)]


def test_unlabelled_corpus_falls_back_to_word_list(spark, tmp_path):
    documents(spark, ABUSIVE[:1]).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.quality_verdicts(spark, str(tmp_path)), "n_insults kept") == [
        (2, False)
    ]


def test_stems_have_high_recall_and_few_false_positives_on_held_out_data(spark):
    data_dir = get_sample_dir("sf0.1")
    docs, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    stems = learn_stems(
        docs, labels_df.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    )
    failure_bits = dict(
        rows(
            quality_rules.compute_quality_metrics(docs, stems=stems),
            "doc_id failure_bits",
        )
    )

    def compute_flagged_rate(toxic):
        flags = [
            bool(failure_bits[row["doc_id"]] & Rule.ABUSIVE)
            for row in read_sample_rows(data_dir, "labels")
            if row["toxic"] == toxic
            and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
        ]
        return sum(flags) / len(flags)

    assert compute_flagged_rate(toxic=1) > 0.9
    assert compute_flagged_rate(toxic=0) < 0.005
