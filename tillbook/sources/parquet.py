"""Read Parquet landing tables and write output tables."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import LANDING_SCHEMAS, require_columns
from tillbook.sources.scratch import scratch_dir


class LoadMode(StrEnum):
    """How a write handles a table's existing rows."""

    REPLACE = "replace"
    REPLACE_MONTHS = "replace_months"
    APPEND = "append"


def read_landing_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(
        f"{folder}/{table}.parquet"
    )


def read_verified(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Like :func:`read_landing_table`, but raise on missing columns instead of reading nulls."""
    path = f"{folder}/{table}.parquet"
    require_columns(
        path, spark.read.parquet(path).columns, LANDING_SCHEMAS[table].names
    )
    return read_landing_table(spark, folder, table)


def write_table(
    df: DataFrame,
    path: str,
    month: str | None = None,
    mode: LoadMode = LoadMode.REPLACE,
) -> DataFrame:
    """Write a table, optionally partitioned by the ``month`` column, and read it back.

    Defaults to a full overwrite regardless of session configuration, so reruns are idempotent.
    """
    mode = LoadMode(mode)
    if mode is LoadMode.REPLACE_MONTHS and month is None:
        raise ValueError("replacing months needs a month column")
    overwrite_mode = "dynamic" if mode is LoadMode.REPLACE_MONTHS else "static"
    df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path,
        mode="append" if mode is LoadMode.APPEND else "overwrite",
        partitionBy=month,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns`` to enable data skipping on file statistics.

    End the list with a unique column so that skewed values are spread across adjacent files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def publish(
    df: DataFrame, name: str, out_dir: str | None, month: str | None = None
) -> DataFrame:
    """Overwrite table ``name`` in ``out_dir`` (a scratch directory if unset) and read it back."""
    return write_table(
        df, f"{out_dir or scratch_dir(df.sparkSession, 'tables')}/{name}", month
    )
