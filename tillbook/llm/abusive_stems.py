"""Extending the word list of the abuse rule to a corpus's own languages, from its labels.

Terms of abuse are inflected and compounded, so what is learned is how they begin. Everything on
the executors is a built-in expression.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.llm.common.cluster import Scratch
from tillbook.llm.common.inputs import text_or_empty
from tillbook.llm.quality_rules import INSULTS, normalize_words, split_words

STEM_LENGTHS = range(3, 9)

# A text's words share this weight, so that a long text counts no more and all sums are exact.
_TEXT_WEIGHT = 10**12

# A text leans on a stem that begins at least two of its words, and more than one in this many.
_LEANS_ONE_IN = 200


def _sample_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """The distinct texts of up to ``per_class`` ids of each label, chosen by the ids' hashes."""
    toxic = F.max("toxic").alias("toxic")
    labelled = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    shuffled = (
        labelled.groupBy("doc_id").agg(toxic).orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    abusive, clean = (
        shuffled.filter(side).limit(per_class) for side in ("toxic", "NOT toxic")
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(abusive.union(clean)), "doc_id")
        .groupBy(text_or_empty().alias("text"))
        .agg(toxic)
        .select(
            F.xxhash64("text").alias("example"),
            "toxic",
            normalize_words(split_words(F.col("text"))).alias("words"),
        )
        .withColumn("n_words", F.size("words"))
    )


def _extract_weighted_stems(examples: DataFrame, known: Collection[str]) -> DataFrame:
    """One row, with its ``weight``, for each ``stem`` of each word that is not ``known``."""
    starts = [
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS
    ]
    return (
        examples.select("example", "n_words", F.explode("words").alias("word"))
        .filter(~F.col("word").isin(*known))
        .select("example", "n_words", F.explode(F.array(*starts)).alias("stem"))
        .filter(F.isnotnull("stem"))
        .withColumn("weight", F.floor(_TEXT_WEIGHT / F.col("n_words")))
    )


def _select_stems_within_budget(
    candidates: Iterable[Row], allowance: float
) -> list[str]:
    """Take stems in turn, unless one overlaps an earlier one or is too common in clean texts."""
    chosen: list[str] = []
    for stem, clean_weight in candidates:
        overlaps = any(
            stem.startswith(other) or other.startswith(stem) for other in chosen
        )
        if not overlaps and clean_weight <= allowance:
            chosen.append(stem)
            allowance -= clean_weight
    return sorted(chosen)


def learn_stems(
    docs: DataFrame,
    labels: DataFrame,
    known: Collection[str] = INSULTS,
    examples_per_class: int = 5000,
    min_support: float = 0.005,
    min_lift: float = 25,
    max_clean_share: float = 0.001,
    max_stems: int = 1000,
) -> list[str]:
    """The word beginnings that mark the documents which ``labels`` calls ``toxic``.

    It is fitted on the whole texts of up to ``examples_per_class`` toxic documents and as many
    others. At least two toxic texts, and ``min_support`` of them, must use a stem repeatedly, and
    it must be ``min_lift`` times as common there as in the others. Together, the stems begin no
    more than ``max_clean_share`` of an average clean text's words. They are taken from the
    ``max_stems`` commonest; in a tie the longer one comes first, then the first in the alphabet.

    Labels with a null, and null or empty texts, are no examples. Equal texts count once, as toxic
    if any of their labels says so. Without examples of both kinds there are no stems. Other
    columns are unused.
    """
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.materialize(
            _sample_examples(docs, labels, examples_per_class), "examples"
        )
        examples = examples.filter("n_words > 0")
        n_toxic, n_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        if not n_toxic or not n_clean:
            return []
        leans = (F.col("uses") >= 2) & (
            F.col("uses") * _LEANS_ONE_IN > F.col("n_words")
        )
        in_toxic = (
            _extract_weighted_stems(examples.filter("toxic"), known)
            .groupBy("stem", "example", "n_words")
            .agg(F.count("*").alias("uses"), F.sum("weight").alias("weight"))
            .groupBy("stem")
            .agg(
                F.count_if(leans).alias("support"),
                F.sum("weight").alias("toxic_weight"),
            )
            .filter(F.col("support") >= max(2, min_support * n_toxic))
        )
        in_clean = (
            _extract_weighted_stems(examples.filter("NOT toxic"), known)
            .groupBy("stem")
            .agg(F.sum("weight").alias("clean_weight"))
        )
        candidates = (
            in_toxic.join(in_clean, "stem", "left")
            .fillna({"clean_weight": 0})
            .filter(
                F.col("toxic_weight") / n_toxic
                >= F.col("clean_weight") / n_clean * min_lift
            )
            .orderBy(F.desc("toxic_weight"), F.length("stem").desc(), "stem")
            .select("stem", "clean_weight")
            .take(max_stems)
        )
    return _select_stems_within_budget(
        candidates, max_clean_share * n_clean * _TEXT_WEIGHT
    )
