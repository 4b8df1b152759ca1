"""Load staging tables, idempotently by default, and record load audits to detect unexpected growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import format_month
from tillbook.operators.joins import null_safe_anti_join
from tillbook.operators.load_audits import summarize_loads
from tillbook.sources.parquet import LoadMode, write_table
from tillbook.sources.store import updating


def load_staging(
    df: DataFrame, path: str, mode: LoadMode = LoadMode.REPLACE
) -> DataFrame:
    """Write raw rows unchanged, partitioned by the month of ``loaded_on``, and return the table.

    Every mode except ``LoadMode.APPEND`` is idempotent. ``REPLACE_MONTHS`` overwrites only the
    month partitions present in ``df`` and leaves all other files untouched.
    """
    staged_df = df.withColumn("load_month", format_month(F.col("loaded_on")))
    return write_table(
        staged_df.hint("rebalance", "load_month"), path, "load_month", mode
    )


def record_loads(loads: DataFrame, key: str, store_dir: str) -> DataFrame:
    """Upsert a summary of each complete load in ``loads`` into the store and return all summaries.

    Previous loads are not rescanned. Resubmitting a load replaces its summary.
    """
    summaries = summarize_loads(loads, key)
    with updating(loads.sparkSession, store_dir) as txn:
        if "load_summaries" in txn:
            unchanged = null_safe_anti_join(
                txn.read("load_summaries"), loads, ["loaded_on"]
            )
            summaries = summaries.unionByName(unchanged)
        return txn.replace("load_summaries", summaries)
