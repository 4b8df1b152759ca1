"""Order tables: incrementally loaded current orders, and order lines clustered for lookups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import format_month
from tillbook.jobs.keyed_table import KeyedTable
from tillbook.operators import star
from tillbook.operators.dedup import keep_first
from tillbook.sources.parquet import cluster_by, write_table
from tillbook.sources.store import updating

ORDERS = KeyedTable("orders", "order_id")


def _deduplicate_order_versions(versions: DataFrame) -> DataFrame:
    return keep_first(versions, ["order_id"], F.desc("updated_at"), "run_no")


def load_changed_orders(
    order_versions: DataFrame,
    store_dir: str,
    run_no: int,
    look_back: timedelta = timedelta(0),
) -> DataFrame:
    """Upsert order versions newer than the high-water mark and return the current orders.

    The high-water mark is the latest ``updated_at`` loaded so far. It is saved after the rows are
    written and committed atomically with them, so a failure in between cannot lose or duplicate
    data. Late-arriving versions outside the ``look_back`` window are never loaded:
    ``missed_by_high_water_mark`` shows how late they arrive.
    """
    with updating(order_versions.sparkSession, store_dir) as txn:
        watermark = F.lit(txn.marks.get("updated_at")).cast("timestamp_ntz")
        changed = order_versions.filter(
            watermark.isNull() | (F.col("updated_at") > watermark - look_back)
        )
        updates = changed.drop("loaded_on").withColumn("run_no", F.lit(run_no))
        merged = ORDERS.merge(txn, updates, _deduplicate_order_versions)
        new_watermark = F.greatest(watermark, F.max("updated_at")).cast("string")
        (txn.marks["updated_at"],) = merged.agg(new_watermark).first()
        return ORDERS.read(txn)


def write_order_lines(
    order_versions: DataFrame, items: DataFrame, path: str
) -> DataFrame:
    """Write orders joined to their lines, partitioned by order month and sorted by customer.

    This layout substitutes for indexes on order date and customer.
    """
    lines = star.order_lines(star.current_orders(order_versions), items)
    with_month = lines.withColumn("order_month", format_month(F.col("ordered_at")))
    clustered = cluster_by(
        with_month, ["order_month", "customer_id", "order_id", "item_id"]
    )
    return write_table(clustered, path, "order_month")


def filter_lines_by_order_date(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Return lines with an order date in ``[start, end)``, pruning other month partitions."""
    partition_filter = F.col("order_month").between(
        f"{start:%Y-%m}", f"{end - timedelta(days=1):%Y-%m}"
    )
    start_ts, end_ts = (F.lit(day).cast("timestamp_ntz") for day in (start, end))
    in_range = (F.col("ordered_at") >= start_ts) & (F.col("ordered_at") < end_ts)
    return lines.filter(partition_filter & in_range).drop("order_month")
