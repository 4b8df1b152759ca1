"""Queries that run each corpus operator on a full table in a data directory and summarize it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    abusive_stems,
    decontamination,
    jaccard_join,
    language_id,
    packing,
    quality_rules,
    suffix_dedup,
    token_files,
)
from tillbook.llm.common.cluster import broadcast_if_small
from tillbook.llm.common.inputs import read_table
from tillbook.llm.warc import WarcCollection
from tillbook.sources import files
from tillbook.sources.scratch import scratch_dir

PACKED_END_ID = 1
STORED_END_ID = 2


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC collection, then fetch each URL's records through the index."""
    pages = read_table(spark, data_dir, "pages")
    collection = WarcCollection(spark, out_dir or scratch_dir(spark, "crawl"))
    collection.write(pages)
    return collection.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _learn_abusive_stems(docs: DataFrame, data_dir: str) -> list[str]:
    """Learn abusive word stems from the ``labels`` table, or return ``[]`` if it is missing."""
    spark = docs.sparkSession
    labels_path = f"{data_dir}/labels.parquet"
    if not files.exists(spark, labels_path):
        return []
    return abusive_stems.learn_stems(docs, spark.read.parquet(labels_path))


def quality_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize quality metrics for all documents and apply the base and current policies."""
    docs = read_table(spark, data_dir, "documents")
    metrics = quality_rules.materialize_quality_metrics(
        docs, out_dir, stems=_learn_abusive_stems(docs, data_dir)
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    evaluated = quality_rules.apply_policy(metrics).withColumn(
        "base_failed", base_failed
    )
    leading_cols = [
        *metrics.columns[: metrics.columns.index("n_lines")],
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def quality_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus each quality rule filters out under the current policy."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.compute_rule_ablation(
        quality_rules.compute_quality_metrics(
            docs, stems=_learn_abusive_stems(docs, data_dir)
        )
    )


def packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences and list each segment with its checksum and training step."""
    segments = packing.pack(docs, PACKED_END_ID)
    steps = broadcast_if_small(packing.balance_steps(segments).drop("tier"))
    plan = segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        *(["ids"] if with_ids else []),
    )
    return plan.join(steps, "sequence_id").select(*plan.columns, "step", "replica")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans of 200+ bytes and hash the remaining bytes."""
    return suffix_dedup.remove_duplicate_bytes(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the items they match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify_language(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join.find_similarity_groups(read_table(spark, data_dir, "documents"))


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each one."""
    dataset_dir = out_dir or scratch_dir(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), dataset_dir, STORED_END_ID
    )
    return token_files.read_token_files(spark, dataset_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
