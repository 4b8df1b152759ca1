import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    create_dirty_docs,
    with_conflicting_columns,
)
from tests.support import create_df, rows
from tillbook.llm import language_id, queries

TRAINING_EXAMPLES = [
    ("en", "the weather was fine and they thought of going with the others"),
    ("de", "das Wetter war schön und sie dachten an die anderen Brüder"),
    ("el", "ο καιρός ήταν καλός και σκέφτηκαν τους άλλους"),
    ("xx", "12345"),
    ("en", None),
    (None, "unlabelled words"),
]


def create_labelled_df(spark, *values):
    return create_df(spark, "lang string, text string", *values).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(
        with_conflicting_columns(create_labelled_df(spark, *TRAINING_EXAMPLES))
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("de", "el", "en")
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(
        [1, 1, 1], abs=1e-3
    )


def test_classifies_full_text_and_returns_undetermined_without_letters(spark, model):
    mostly_german = "the others " * 20_000 + "die anderen Brüder " * 40_000
    texts = ["THEY thought", "Καλός καιρός", mostly_german, None, "", "12 -- 🙂"]
    predictions_df = language_id.identify_language(
        with_conflicting_columns(documents(spark, texts)), model
    )
    _, languages, scores = zip(*rows(predictions_df, "doc_id lang_pred score"))
    assert languages == ("en", "el", "de", "und", "und", "und")
    assert all(0.9 < score <= 1 for score in scores[:3]) and scores[3:] == (0, 0, 0)


def test_prediction_is_independent_of_other_rows_in_batch(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a", "an", "d"]
    single_row_predictions = [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.predict(pa.array(texts)).to_pylist() == single_row_predictions


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = language_id.train(
        create_labelled_df(spark, ("b", "same words"), ("a", "same words"))
    )
    assert tied_model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs = create_dirty_docs(spark, ["they thought", "die Brüder", "漢", "42"])
    filtered_df = language_id.keep_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id score") == [
        (0, "mine"),
        (0, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assert rows(language_id.keep_languages(docs, model, ["de"]), "doc_id") == [(1,)]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, model):
    empty_model = language_id.train(create_labelled_df(spark))
    docs = documents(spark, ["words", "1"])
    assert rows(language_id.identify_language(docs, empty_model), "lang_pred") == [
        ("und",),
        ("und",),
    ]
    assert rows(language_id.keep_languages(docs, empty_model)) == [(0, "words")]
    assert rows(language_id.identify_language(documents(spark, []), model)) == []


@pytest.mark.parametrize("learned", [["en"], ["de", "en", "fr"]])
def test_rejects_unseen_languages_and_gibberish(spark, medium_dir, learned):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    is_training_language = docs.lang.isin(learned)
    model = language_id.train(
        docs.filter(is_training_language).filter("doc_id % 2 = 0")
    )
    filtered_df = language_id.keep_languages(docs, model)
    assert rows(filtered_df.filter(filtered_df.lang.isin(learned)), "doc_id") == rows(
        docs[is_training_language], "doc_id"
    )
    assert (
        filtered_df.filter("lang = 'es'").count()
        < 0.05 * docs.filter("lang = 'es'").count()
    )
    # Synthetic gibberish for this test.
    gibberish_df = documents(spark, ["xqzj vkwp ghyb mzfx jjqk wvcp zxkq bfgm"])
    assert rows(language_id.keep_languages(gibberish_df, model)) == []


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir, "documents")
    }
    predictions = (
        queries.predicted_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        i for i in true_labels if zlib.crc32(b"%d" % i) % 3 == 1
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) > 0.97 * len(predictions)
