"""Reconcile order values against payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import CENTS_TYPE, coalesce_zero
from tillbook.sources.schemas import PRICE

# Order statuses for which no payment is due.
NON_PAYABLE_STATUSES = ("cancelled", "returned")


def _aggregate_payments_by_order(transactions: DataFrame) -> DataFrame:
    """Sum completed transactions with a valid amount per order, and count the rest as ignored."""
    amount = F.when(F.col("status") == "completed", F.col("amount").try_cast(PRICE))
    return (
        transactions.select("transaction_id", "order_id", amount.alias("amount"))
        .distinct()
        .groupBy("order_id")
        .agg(
            F.sum(F.greatest("amount", F.lit(0))).alias("paid"),
            F.sum(-F.least("amount", F.lit(0))).alias("refunded"),
            F.count_if(F.isnull("amount")).alias("ignored_count"),
        )
    )


def reconcile(
    orders: DataFrame, sales: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return a ``balance`` and ``finding`` for each order id in the current orders or transactions.

    Lines and transactions are pre-aggregated to one row per order, so large orders do not fan out
    or skew the joins. Transactions with a null order id are grouped as a single unknown order.
    """
    order_values = sales.groupBy("order_id").agg(F.sum("revenue").alias("order_value"))
    known_orders = orders.select(
        "order_id", F.col("status").alias("order_status"), "updated_at"
    )
    amount_due = F.when(F.col("order_status").isin(*NON_PAYABLE_STATUSES), 0).otherwise(
        F.col("order_value")
    )
    amount_cols = ["order_value", "amount_due", "paid", "refunded"]
    balance = (
        F.zeroifnull("paid") - F.zeroifnull("refunded") - F.zeroifnull("amount_due")
    )
    finding = (
        F.when(F.isnull("updated_at"), "unknown_order")
        .when(balance == 0, "settled")
        .when(balance > 0, "overpaid")
        .when(F.col("paid") > 0, "underpaid")
        .otherwise("unpaid")
    )
    return (
        known_orders.join(order_values, "order_id", "left")
        .join(_aggregate_payments_by_order(transactions), "order_id", "full")
        .withColumn("amount_due", amount_due)
        .select(
            "order_id",
            "order_status",
            *(
                coalesce_zero(F.col(name), CENTS_TYPE).alias(name)
                for name in amount_cols
            ),
            F.zeroifnull("ignored_count").alias("ignored_count"),
            balance.try_cast(CENTS_TYPE).alias("balance"),
            finding.alias("finding"),
        )
    )
