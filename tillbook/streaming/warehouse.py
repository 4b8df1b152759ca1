"""Streaming warehouse jobs that handle late, duplicate and out-of-order record versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.dimensions import merge_address_history
from tillbook.jobs.orders import ORDERS
from tillbook.operators.star import current_orders
from tillbook.sources.store import Transaction
from tillbook.streaming.runner import UNTIL_CAUGHT_UP, Pace, arriving, maintain


def keep_current_orders(
    spark: SparkSession, inbox_dir: str, store_dir: str, pace: Pace = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Upsert incoming order versions into ``orders``, keeping the latest version of each order."""

    def upsert_orders(txn: Transaction, batch: DataFrame) -> None:
        ORDERS.merge(txn, batch, current_orders)

    return maintain(
        arriving(spark, inbox_dir, "shop_orders", pace), store_dir, upsert_orders, pace
    )


def keep_address_history(
    spark: SparkSession, inbox_dir: str, store_dir: str, pace: Pace = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Merge incoming address changes into ``dim_address``, correcting history for late arrivals."""
    changes = arriving(spark, inbox_dir, "shop_addresses", pace)
    return maintain(changes, store_dir, merge_address_history, pace)
