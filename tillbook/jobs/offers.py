"""Load competitor price files into the offer history table."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import week_start
from tillbook.operators.dedup import keep_first
from tillbook.operators.joins import null_safe_anti_join
from tillbook.operators.offers import quarantine_reason
from tillbook.session import run_concurrently
from tillbook.sources.csv import read_csv
from tillbook.sources.schemas import LANDING_SCHEMAS
from tillbook.sources.store import Store, get_partition_values, updating

HISTORY = "offer_history"
QUARANTINE = "offer_quarantine"
_WEEK_COLUMN = "week_start"


def load_offers(spark: SparkSession, paths: str | list[str], store_dir: str) -> Store:
    """Append offers from CSV files or directories to the history, quarantining invalid rows.

    Both tables are partitioned by observation week. Offers are deduplicated by ``offer_id`` within
    and across loads; this check reads only the weeks present in the input.
    """
    raw_offers = read_csv(spark, paths, LANDING_SCHEMAS["competitor_offers"])
    derived_columns = {
        _WEEK_COLUMN: week_start(F.col("observed_on")),
        "reason": quarantine_reason(),
    }
    deduplicated = keep_first(raw_offers, ["offer_id"], "loaded_on").withColumns(
        derived_columns
    )
    with updating(spark, store_dir) as txn:
        offers = txn.materialize(deduplicated, "delivered-offers")
        if HISTORY in txn:
            weeks = get_partition_values(offers, _WEEK_COLUMN)
            for table in (HISTORY, QUARANTINE):
                offers = null_safe_anti_join(
                    offers, txn.read(table, weeks), ["offer_id"]
                )
        accepted = offers.filter(F.isnull("reason")).drop("reason")
        rejected = offers.filter(F.isnotnull("reason"))
        run_concurrently(
            spark,
            partial(
                txn.append,
                HISTORY,
                accepted.hint("rebalance", _WEEK_COLUMN),
                _WEEK_COLUMN,
            ),
            partial(
                txn.append,
                QUARANTINE,
                rejected.hint("rebalance", _WEEK_COLUMN),
                _WEEK_COLUMN,
            ),
        )
    return Store(spark, store_dir)
