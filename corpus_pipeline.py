"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. The first stage drops null
and empty texts. Later stages drop rows with a null ``doc_id`` and deduplicate on ``doc_id``,
keeping the text that sorts last. Long texts are not truncated. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontamination, jaccard_join, language_id, suffix_dedup
from tillbook.llm.common.cluster import Scratch
from tillbook.llm.common.inputs import read_table
from tillbook.llm.queries import packing_plan
from tillbook.session import get_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled documents and drop those in no known language."""
    return language_id.keep_languages(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans, drop documents left blank, and recompute ``n_chars`` if present."""
    deduped_df = suffix_dedup.remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents: one row per piece of a sequence, with its token ``ids``."""
    return packing_plan(docs, with_ids=True)


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and deleted
    as soon as the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="holds the documents and benchmark tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
