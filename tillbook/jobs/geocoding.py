"""Geocode postal codes with an external service and maintain the cached lookup table."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from threading import Thread

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import geography
from tillbook.operators.geography import (
    POSTAL_KEY,
    LOOKUP_KEY,
    SOURCE_NOT_FOUND,
    PostalDirectory,
    directory_postal_code,
)
from tillbook.operators.joins import null_safe_anti_join
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store, updating

# Takes a country, a postal code and a timeout in seconds; returns the response body or raises.
Geocoder = Callable[[str, str, float], str | None]

GEOCODER_RESPONSES = "geocoder_replies"
GEO_LOOKUP_CACHE = "geo_lookup_cache"


@dataclass(frozen=True)
class GeocoderLimits:
    """Request limits for a geocoding service. The defaults suit a free public service.

    Attributes:
        pause: Seconds between requests, across the whole cluster.
        timeout: Seconds after which a request counts as failed.
        save_every: Approximate seconds between commits of the fetched responses.
    """

    pause: float = 1.0
    timeout: float = 8.0
    save_every: float = 600.0


PUBLIC_SERVICE_LIMITS = GeocoderLimits()


def find_unresolved_codes(
    keys: DataFrame,
    gazetteer: DataFrame,
    countries: Sequence[str] = geography.OFFLINE_COUNTRIES,
) -> DataFrame:
    """Return the distinct postal codes in ``keys`` that the offline gazetteer cannot resolve."""
    offline_places = geography.get_gazetteer_places(gazetteer, countries)
    return null_safe_anti_join(
        keys.select(POSTAL_KEY).distinct(), offline_places, POSTAL_KEY
    )


def _geocode_with_rate_limit(
    codes: DataFrame, geocoder: Geocoder, limits: GeocoderLimits
) -> DataFrame:
    """Geocode ``codes`` under a cluster-wide rate limit, adding ``body`` and ``failure`` columns.

    Time is divided into slots of ``limits.pause`` seconds, and each of n tasks only sends at the
    start of every n-th slot. The limit therefore relies only on executor clocks, regardless of how
    tasks are scheduled or retried.
    """
    interval, timeout = limits.pause, limits.timeout
    num_partitions = codes.sparkSession.sparkContext.defaultParallelism
    if interval:
        # This many partitions are enough to use every slot, even if every request times out.
        num_partitions = min(num_partitions, math.floor(timeout / interval) + 1)

    # Nested functions are serialized by value, so executors do not need to import this package.
    def wait_for_slot() -> None:
        if interval:
            slot_offset = TaskContext.get().partitionId() * interval
            time.sleep((slot_offset - time.time()) % (num_partitions * interval))

    def geocode(country: str, code: str) -> tuple[str | None, str | None]:
        future: Future[tuple[str | None, str | None]] = Future()

        def send_request() -> None:
            try:
                future.set_result((geocoder(country, code, timeout), None))
            except Exception as error:
                future.set_result((None, repr(error)))

        wait_for_slot()
        # Use a separate thread so a geocoder that ignores the timeout cannot block the task.
        Thread(target=send_request, daemon=True).start()
        try:
            return future.result(timeout)
        except TimeoutError:
            return None, "timed out"

    def geocode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = map(geocode, batch["country_code"], batch["postal_code"])
            yield batch.join(pd.DataFrame(results, batch.index, ["body", "failure"]))

    schema = "postal_code string, country_code string, body string, failure string"
    return codes.repartition(num_partitions, *POSTAL_KEY).mapInPandas(
        geocode_partition, schema
    )


def fetch_responses(
    codes: DataFrame,
    geocoder: Geocoder,
    store_dir: str,
    limits: GeocoderLimits = PUBLIC_SERVICE_LIMITS,
    retry_failures: bool = False,
) -> DataFrame:
    """Call ``geocoder`` once per uncached code and return the latest response for every code.

    Errors and timeouts do not fail the job. They are stored with a null body and the cause, and
    are retried only with ``retry_failures``. Responses are committed in batches, so a restart
    repeats few requests. Disable speculative execution, which would send duplicate requests.
    """
    spark = codes.sparkSession
    store = Store(spark, store_dir)
    pending = codes.select(POSTAL_KEY).distinct()
    if GEOCODER_RESPONSES in store:
        cached = store.read(GEOCODER_RESPONSES)
        completed = cached.where(F.isnotnull("body")) if retry_failures else cached
        pending = null_safe_anti_join(pending, completed, POSTAL_KEY)
    pending = materialize(pending, "pending-codes")

    num_batches = max(1, math.ceil(pending.count() * limits.pause / limits.save_every))
    for batch_index in range(num_batches):
        batch = pending.where(
            F.pmod(F.xxhash64(*POSTAL_KEY), num_batches) == batch_index
        )
        with updating(spark, store_dir) as txn:
            # For a given code, a higher ID means a newer response.
            response_id = F.lit(txn.version).cast("long")
            txn.append(
                GEOCODER_RESPONSES,
                _geocode_with_rate_limit(batch, geocoder, limits).withColumn(
                    "reply_id", response_id
                ),
            )
    return geography.get_latest_responses(
        Store(spark, store_dir).read(GEOCODER_RESPONSES)
    ).select(
        "country_code", "postal_code", F.isnotnull("body").alias("answered"), "body"
    )


def _with_refresh_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn("refresh_action", F.lit(action))


def refresh_lookup(
    keys: DataFrame, directory: PostalDirectory, store_dir: str
) -> DataFrame:
    """Resolve new postal ``keys``, retry unresolved ones and return the updated lookup table.

    Places that are already resolved are unchanged. ``refresh_action`` records what this run did
    with each row: ``kept``, ``retried`` or ``added``.
    """
    with updating(keys.sparkSession, store_dir) as txn:
        if GEO_LOOKUP_CACHE not in txn:
            table = geography.build_lookup_table(keys, directory)
            return txn.replace(GEO_LOOKUP_CACHE, _with_refresh_action(table, "added"))
        cached = txn.read(GEO_LOOKUP_CACHE)
        is_unresolved = F.col("source") == SOURCE_NOT_FOUND
        new_keys = null_safe_anti_join(keys.select(LOOKUP_KEY), cached, LOOKUP_KEY)
        retry_keys = cached.where(is_unresolved).select(LOOKUP_KEY)
        pending = _with_refresh_action(new_keys, "added").unionByName(
            _with_refresh_action(retry_keys, "retried")
        )
        pending = txn.materialize(
            pending.withColumn("postal_code", directory_postal_code()), "wanted"
        )
        refreshed = (
            directory.limited_to(pending).resolve(pending).select(cached.columns)
        )
        unchanged = _with_refresh_action(cached.where(~is_unresolved), "kept")
        return txn.replace(GEO_LOOKUP_CACHE, unchanged.unionByName(refreshed))
