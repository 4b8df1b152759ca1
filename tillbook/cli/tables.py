"""Lookup table resolution for CLI commands."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import clean_lines, geocoding, offers, repricing
from tillbook.operators.geography import PostalDirectory
from tillbook.plans import geography, inputs
from tillbook.sources.parquet import read_verified
from tillbook.sources.store import Store
from tillbook.streaming.sales import ORDERS_ENRICHED


class TableResolver:
    """Resolve tables from the ``--use`` stores, falling back to the landing data in ``--data``.

    This allows jobs to be chained, e.g. a pricing cycle can read the previous cycle's prices.
    """

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self._spark = spark
        self._data_dir = args.data
        self._stores = [Store(spark, store_dir) for store_dir in args.use]
        for store in self._stores:
            if not store.version:
                raise SystemExit(f"{store.root} is not a store")

    def _find(
        self, table_name: str, fallback: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        for store in self._stores:
            if table_name in store:
                return store.read(table_name)
        if not self._data_dir:
            raise SystemExit(f"no store holds {table_name}, so this job needs --data")
        return fallback(self._spark, self._data_dir)

    def _landed(self, table_name: str) -> DataFrame:
        return self._find(table_name, partial(read_verified, table=table_name))

    def directory(self) -> PostalDirectory:
        """Build a postal directory from the gazetteer and the geocoder responses."""
        return PostalDirectory(
            self._landed("gazetteer"), self._landed(geocoding.GEOCODER_RESPONSES)
        )

    def price_list(self) -> DataFrame:
        """Return the product price list."""
        return self._landed(repricing.PRICE_LIST)

    def offers(self) -> DataFrame:
        """Return the competitor offers."""
        return self._find(
            offers.HISTORY, partial(read_verified, table="competitor_offers")
        )

    def clean_lines(self) -> DataFrame:
        """Return the cleaned order lines, with amounts in EUR."""
        return self._find(clean_lines.ITEMS_CLEAN, inputs.clean_lines)

    def enriched_orders(self) -> DataFrame:
        """Return the orders enriched with location data, as a materialized table."""
        return self._find(ORDERS_ENRICHED, geography.orders_enriched)
