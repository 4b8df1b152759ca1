"""Corpus table loading and input cleaning shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources import files

_SMALL_FILE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, repartitioning a single small file to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    filesystem, path = files.resolve(spark, f"{data_dir}/{table}.parquet")
    status = filesystem.getFileStatus(path)
    if status.isFile() and status.getLen() <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_qualified_columns(df: DataFrame) -> list[Column]:
    """Return column references bound to ``df``, so they stay unambiguous after a join."""
    return [df["`" + name.replace("`", "``") + "`"] for name in df.columns]


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per ``key``, dropping null keys.

    Only the key column and the rows with duplicate keys are shuffled.
    """
    valid_df = df.filter(F.isnotnull(key))
    dup_keys = (
        valid_df.groupBy(key)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select(key)
    )
    if dup_keys.isEmpty():
        return valid_df
    row = F.struct(*get_qualified_columns(valid_df))
    max_row = F.max_by(row, F.struct(order_by, F.to_json(row))).alias("row")
    deduped_df = (
        valid_df.join(dup_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduped_df.unionByName(valid_df.join(dup_keys, key, "left_anti"))


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def prepare_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``; apply :func:`deduplicate_by_key` and :func:`text_or_empty`."""
    projected_df = docs.select(F.col("doc_id").cast("long"), "text")
    return deduplicate_by_key(projected_df).select(
        "doc_id", text_or_empty().alias("text")
    )


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their partitioning."""
    return texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
