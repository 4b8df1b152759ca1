import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import unpack_token_ids, with_conflicting_columns
from tests.support import create_df, rows

DDL = "doc_id long, text string, lang string, source string"


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


PASSAGE = f"<{words(100, 60)}>"
QUESTION = words(101, 15)
TEXTS = {
    1: words(1, 80),
    2: words(1, 80),
    3: words(1, 81),
    4: f"{words(4, 80)}4{PASSAGE}4",
    5: f"5{PASSAGE}5{words(5, 80)}",
    6: f"{words(6, 30)} {QUESTION}",
    7: "1234 5678",
    8: None,
    9: "",
    10: words(10, 6000),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_df(
        spark, "item_id long, text string", (1, QUESTION), (2, None)
    )
    benchmark_df.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_filters_expected_documents(spark, data_dir, encode):
    values = [
        (doc_id, text, "en" if doc_id % 2 else None, None)
        for doc_id, text in TEXTS.items()
    ]
    docs = create_df(
        spark, DDL, *values, values[0], (None, words(11, 30), "en", "web")
    ).coalesce(2)
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars != length(text) OR row != 'mine'").isEmpty()
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        doc_ids_by_stage[name] = {row.doc_id for row in docs.collect()}
    assert doc_ids_by_stage == {
        "language_id": {1, 2, 3, 4, 5, 6, 10, None},
        "jaccard_join": {1, 4, 5, 6, 10},
        "suffix_dedup": {1, 4, 5, 6, 10},
        "decontamination": {1, 4, 5, 10},
        "packing": {1, 4, 5, 10},
    }
    segments = docs.sort("doc_id", "start").collect()
    cleaned_texts = (TEXTS[doc_id].replace(PASSAGE, "") for doc_id in (1, 4, 5, 10))
    expected = [token_id for text in cleaned_texts for token_id in [*encode(text), 1]]
    assert [
        token_id for segment in segments for token_id in unpack_token_ids(segment.ids)
    ] == expected


def test_pipeline_handles_empty_corpus(spark, data_dir):
    create_df(spark, DDL).write.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
