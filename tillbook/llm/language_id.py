"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training is a single aggregation of n-gram counts per language over all labelled documents. The
model has a fixed size, so it is broadcast, and each task scores its documents as a sparse matrix
in NumPy.
"""

import functools
import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.common.batches import lengths_to_offsets, iter_chunks
from tillbook.llm.common.cluster import Batches, map_batches, ship_package
from tillbook.llm.common.inputs import get_qualified_columns, text_or_empty

UNDETERMINED = "und"

# Limits the broadcast size: with the default bucket count, the matrix takes 0.5 MB per language.
MAX_LANGUAGES = 256

_CHUNK_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps letters to lowercase and all other code points to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    table = np.zeros_like(code_points)
    table[is_letter] = [
        ord(chr(code_point).lower()[0])
        for code_point in code_points[is_letter].tolist()
    ]
    return table


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes character n-grams up to ``max_order``, with word boundaries, into ``2**bits`` buckets."""

    max_order: int = 3
    bits: int = 17

    def matrix(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a CSR matrix of ones, returning row offsets and bucket indices."""
        strings = [f"{text} " for text in texts.to_pylist()]
        codes = _build_lowercase_table().take(
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        )
        # Collapse each run of non-letters into a single word boundary marker.
        retained_indices = np.flatnonzero((codes != 0) | (np.roll(codes, 1) != 0))
        codes = codes[retained_indices]
        in_word = (codes != 0).astype(np.uint32)
        buckets = np.empty((len(codes), self.max_order), np.intp)
        hashes = np.zeros_like(codes)
        for order in range(self.max_order):
            hashes = (
                np.roll(hashes * in_word, 1) + codes + (order << 24)
            ) * _HASH_MULTIPLIER
            buckets[:, order] = hashes >> (32 - self.bits)
        row_offsets = np.searchsorted(
            retained_indices,
            lengths_to_offsets(np.array([len(text) for text in strings])),
        )
        return row_offsets * self.max_order, buckets.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and per-bucket log-probabilities for each language.

    ``usual_fit`` holds the mean and standard deviation of each language's log-probabilities over
    its training n-grams.
    """

    features: NgramFeaturizer
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    usual_fit: np.ndarray

    def predict(
        self, texts: pa.Array, max_deviation: float | None = None
    ) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability.

        If ``max_deviation`` is set, a text is undetermined when its mean log-likelihood per n-gram
        is below the language's training mean by more than that many standard deviations plus three
        standard errors.
        """
        row_offsets, buckets = self.features.matrix(texts)
        nonempty_rows = np.flatnonzero(np.diff(row_offsets))
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and len(nonempty_rows):
            log_likelihoods = [
                np.add.reduceat(weights.take(buckets), row_offsets[nonempty_rows])
                for weights in self.log_probabilities
            ]
            # Each letter is counted once per n-gram order, so rescale to avoid overconfidence.
            log_joint = (
                np.array(log_likelihoods, float).T / self.features.max_order
                + self.log_priors
            )
            best = log_joint.argmax(axis=1)
            labels[nonempty_rows] = np.array(self.languages, object)[best]
            scores[nonempty_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            if max_deviation is not None:
                ngram_counts, (train_mean, train_std) = (
                    np.diff(row_offsets)[nonempty_rows],
                    self.usual_fit[best].T,
                )
                mean_log_likelihood = (
                    np.array(log_likelihoods)[best, np.arange(len(best))] / ngram_counts
                )
                tolerance = max_deviation + 3 * np.sqrt(
                    self.features.max_order / ngram_counts
                )
                outliers = nonempty_rows[
                    mean_log_likelihood < train_mean - tolerance * train_std
                ]
                labels[outliers], scores[outliers] = UNDETERMINED, 0
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train(
    docs: DataFrame,
    features: NgramFeaturizer = NgramFeaturizer(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the model has no languages. Raises ``ValueError``
    for more than ``MAX_LANGUAGES`` distinct labels, which suggests ``lang`` holds other data.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        "lang", text_or_empty().alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, bucket long, n long", features
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 2**features.bits + 1))
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    ngram_counts = counts[:, :-1] + smoothing
    doc_counts = counts[:, -1]
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    log_priors = np.log(doc_counts / doc_counts.sum())
    log_prob_stats = np.array(
        [_compute_log_prob_stats(lang_counts[:-1], smoothing) for lang_counts in counts]
    )
    return LanguageModel(
        features, tuple(languages), log_priors, log_probabilities, log_prob_stats
    )


def _compute_log_prob_stats(
    counts: np.ndarray, smoothing: float
) -> tuple[float, float]:
    """Return the mean and standard deviation of one language's n-gram log-probabilities.

    Uses leave-one-out counts, since a small corpus would otherwise overestimate the likelihood of
    unseen text.
    """
    nonzero_counts = counts[counts > 0]
    log_probs = np.log(
        (nonzero_counts - 1 + smoothing)
        / (nonzero_counts.sum() - 1 + smoothing * len(counts))
    )
    mean = np.average(log_probs, weights=nonzero_counts)
    return mean, np.sqrt(np.average((log_probs - mean) ** 2, weights=nonzero_counts))


def _count_ngrams(
    batches: Batches, features: NgramFeaturizer
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra bucket holds the document count."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(2**features.bits + 1, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks([lang_batch], max_bytes=_CHUNK_BYTES):
                row_offsets, buckets = features.matrix(chunk["text"])
                counts[language][:-1] += np.bincount(
                    buckets, minlength=2**features.bits
                )
                counts[language][-1] += np.count_nonzero(np.diff(row_offsets))
    for language, lang_counts in counts.items():
        buckets = np.flatnonzero(lang_counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "n": lang_counts[buckets]}
        )


def _build_prediction_column(
    spark: SparkSession, model: LanguageModel, max_deviation: float | None
) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], max_bytes=_CHUNK_BYTES)
        predictions = [
            broadcast_model.value.predict(chunk["text"], max_deviation)
            for chunk in chunks
        ]
        return pa.concat_arrays(predictions)

    # Mark the UDF nondeterministic so the optimizer does not inline it into each downstream filter.
    return predict.asNondeterministic()(text_or_empty())


def _with_prediction(
    docs: DataFrame,
    passthrough_df: DataFrame,
    model: LanguageModel,
    max_deviation: float | None = None,
) -> DataFrame:
    prediction = _build_prediction_column(docs.sparkSession, model, max_deviation)
    return docs.select(
        F.struct(*get_qualified_columns(passthrough_df)).alias("row"),
        prediction.alias("found"),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, based only on its full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Duplicate rows and null ids are kept,
    and existing columns with either name are overwritten. Empty input returns an empty DataFrame.
    """
    return _with_prediction(docs, docs.drop("lang_pred", "score"), model).select(
        "row.*", "found.*"
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_deviation: float | None = 1.0,
) -> DataFrame:
    """Keep rows that :func:`identify_language` assigns to ``languages`` with at least ``min_score``.

    The score is only relative to the model's other languages, so a text's likelihood must also be
    within ``max_deviation`` (see :meth:`LanguageModel.predict`). This rejects unseen languages and
    gibberish. The tolerance is wider for shorter texts.

    ``languages`` defaults to all of the model's languages. Columns are unchanged. If the model has
    no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    target_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("found.lang_pred").isin(sorted(target_languages)) & (
        F.col("found.score") >= min_score
    )
    return (
        _with_prediction(docs, docs, model, max_deviation)
        .filter(is_accepted)
        .select("row.*")
    )
