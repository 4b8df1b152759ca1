"""CLI command handlers. Each handler's docstring is used as the command's help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.cli.tables import TableResolver
from tillbook.functions.keys import Bucketing
from tillbook.functions.price_rules import PricingPolicy
from tillbook.jobs import (
    clean_lines,
    facts,
    geocoding,
    keyed_table,
    lookups,
    offers,
    operational,
    orders,
    repricing,
    staging,
    warehouse,
)
from tillbook.jobs.sales_batch import run_sales_batch
from tillbook.operators.cleaning import deduplicate_orders
from tillbook.operators.geography import PostalDirectory, postal_keys
from tillbook.operators.offers import summarize_weekly_ingestion
from tillbook.plans.index import NAMED_QUERIES
from tillbook.sources.csv import read_csv, write_csv
from tillbook.sources.parquet import read_verified
from tillbook.sources.schemas import TEXT, schema_of
from tillbook.sources.store import Store
from tillbook.streaming import pricing as live_pricing
from tillbook.streaming import sales as live_sales
from tillbook.streaming import warehouse as live_warehouse
from tillbook.streaming.runner import Pace

# Maps each stream name to its job and the resolvers for its static lookup tables.
STREAMS = {
    "orders-enriched": (live_sales.keep_orders_enriched, [TableResolver.directory]),
    "items-clean": (live_sales.keep_items_clean, []),
    "low-margin-alerts": (
        live_sales.keep_low_margin_alerts,
        [TableResolver.enriched_orders],
    ),
    "aov-by-city": (live_sales.keep_aov_by_city, [TableResolver.enriched_orders]),
    "current-orders": (live_warehouse.keep_current_orders, []),
    "address-history": (live_warehouse.keep_address_history, []),
    "price-war-reviews": (live_pricing.keep_price_war_reviews, []),
    "recommendations": (live_pricing.keep_recommendations, [TableResolver.price_list]),
}

# String parsers for query parameters, keyed by type annotation.
_PARAMETER_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.csv:
        write_csv(result_df, args.csv, mode="errorifexists")
    elif args.parquet:
        result_df.write.parquet(args.parquet)
    else:
        result_df.show(truncate=False)


def _build_policy(args: Namespace) -> PricingPolicy:
    thresholds = {
        field.name: getattr(args, field.name) for field in fields(PricingPolicy)
    }
    try:
        return PricingPolicy(**thresholds)
    except ValueError as error:
        raise SystemExit(str(error)) from None


def _parse_parameters(
    query_fn: Callable[..., DataFrame], assignments: list[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs using the type annotations of the query's optional parameters."""
    parsers = {
        name: _PARAMETER_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(query_fn).parameters.items()
        if parameter.annotation in _PARAMETER_PARSERS
        and parameter.default is not parameter.empty
    }
    pairs = (assignment.split("=", 1) for assignment in assignments)
    try:
        return {name: parsers[name](value) for name, value in pairs}
    except (KeyError, ValueError) as error:
        raise SystemExit(
            f"bad --set ({error}); this query takes {list(parsers)}"
        ) from None


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show or save its result."""
    query_fn = NAMED_QUERIES[args.name]
    _output_result(
        query_fn(spark, args.data, **_parse_parameters(query_fn, args.set)), args
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the tables of stores, and show or save its result."""
    for store_dir in args.store:
        store = Store(spark, store_dir)
        for table in store:
            store.read(table).createOrReplaceTempView(table)
    _output_result(spark.sql(args.statement), args)


def create_store(spark: SparkSession, args: Namespace) -> None:
    """Start an empty store, and choose the size of the buckets that its upserts rewrite."""
    keyed_table.create_store(
        spark, args.store, Bucketing(args.ids_per_bucket, args.hash_buckets)
    )


def list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a store that are no longer used and may be deleted."""
    for folder in Store(spark, args.store).obsolete_folders():
        print(folder)


def sales_batch(spark: SparkSession, args: Namespace) -> None:
    """Turn the two CSV exports into six CSV result tables."""
    postal_directory = TableResolver(spark, args).directory()
    result = run_sales_batch(
        spark, args.input, args.output, postal_directory, args.compression
    )
    result.control_totals().show()


def geocode(spark: SparkSession, args: Namespace) -> None:
    """Ask a geocoder about the orders' unresolved postal codes, and refresh the lookup table."""
    keys_df = postal_keys(
        deduplicate_orders(read_verified(spark, args.data, "sales_order"))
    )
    gazetteer_df = read_verified(spark, args.data, "gazetteer")
    unresolved_df = geocoding.find_unresolved_codes(keys_df, gazetteer_df)
    limits = geocoding.GeocoderLimits(args.pause, args.timeout)
    geocoding.fetch_responses(
        unresolved_df, args.geocoder, args.store, limits, args.retry_failures
    )
    postal_directory = PostalDirectory(
        gazetteer_df, Store(spark, args.store).read(geocoding.GEOCODER_RESPONSES)
    )
    geocoding.refresh_lookup(keys_df, postal_directory, args.store).groupBy(
        "source"
    ).count().show()


def stage(spark: SparkSession, args: Namespace) -> None:
    """Load a landed table into staging, divided by month."""
    source_df = read_verified(spark, args.data, args.table)
    staging.load_staging(source_df, f"{args.output}/{args.table}", args.mode)


def load_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert the orders changed since the last run."""
    versions_df = read_verified(spark, args.data, "shop_orders")
    orders.load_changed_orders(
        versions_df, args.store, args.run_no, timedelta(args.look_back_days)
    )


def refresh_margins(spark: SparkSession, args: Namespace) -> None:
    """Take a load of orders and lines into the stored monthly margin report."""
    input_dfs = [
        read_verified(spark, args.data, name)
        for name in ("sales_order", "sales_order_item")
    ]
    clean_lines.refresh_monthly_margin(*input_dfs, args.store)


def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Check the operational extracts and store the star schema."""
    job = warehouse.merge_warehouse if args.merge else warehouse.load_warehouse
    store = job(spark, args.data, args.store, TableResolver(spark, args).directory())
    warehouse.summarize(store).show(truncate=False)


def load_operational(spark: SparkSession, args: Namespace) -> None:
    """Load the extracts into tables that keep every constraint, and quarantine the rest."""
    store = operational.load_operational(spark, args.data, args.store, args.load_time)
    operational.get_validation_results(store).groupBy(
        "table_name", "reason"
    ).count().show(50)


def report_sales(spark: SparkSession, args: Namespace) -> None:
    """Report sales by week, product and city from a stored warehouse."""
    _output_result(
        warehouse.report_sales(Store(spark, args.store), args.start, args.end), args
    )


def index_sales(spark: SparkSession, args: Namespace) -> None:
    """Store a warehouse's sales for lookups by customer, order, product and place."""
    warehouse_store = Store(spark, args.warehouse)
    input_dfs = warehouse_store.read(facts.FACT_SALES), orders.ORDERS.read(
        warehouse_store
    )
    lookups.write_sales_lookups(*input_dfs, args.store, args.buckets)


def find_sales(spark: SparkSession, args: Namespace) -> None:
    """Fetch all sales of some customers, orders, products or places."""
    keys = [key.split(":") for key in args.keys]
    _output_result(lookups.find_sales(Store(spark, args.store), args.kind, keys), args)


def load_offers(spark: SparkSession, args: Namespace) -> None:
    """Add delivered competitor prices to the offer history."""
    store = offers.load_offers(spark, args.input, args.store)
    summary_df = summarize_weekly_ingestion(
        store.read(offers.HISTORY), store.read(offers.QUARANTINE)
    )
    summary_df.orderBy(summary_df.week_start.desc(), "competitor").show()


def reprice(spark: SparkSession, args: Namespace) -> None:
    """Run a pricing cycle, and store its decisions, queues and alerts."""
    policy = _build_policy(args)
    resolver = TableResolver(spark, args)
    input_dfs = resolver.price_list(), resolver.offers(), resolver.clean_lines()
    decisions_df = repricing.run_cycle(*input_dfs, args.output, args.cycle_date, policy)
    decisions_df.groupBy("decision").count().show()


def apply_prices(spark: SparkSession, args: Namespace) -> None:
    """Apply a cycle's automatic and approved decisions to the stored price list."""
    if args.data:
        repricing.open_price_list(
            read_verified(spark, args.data, "price_list"), args.store
        )
    path = repricing.get_cycle_path(args.cycles, "recommendations", args.cycle_date)
    approved_df = args.approved and read_csv(
        spark, args.approved, schema_of(product_id=TEXT)
    )
    store = repricing.apply_cycle(
        spark.read.parquet(path), args.store, args.cycle_date, approved_df
    )
    store.read(repricing.PRICE_CHANGES, [args.cycle_date]).show(truncate=False)


def apply_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Set the queued prices of a cycle that the landed price_approvals approve."""
    approvals_df = read_verified(spark, args.data, "price_approvals")
    store = repricing.apply_approvals(
        approvals_df, args.cycles, args.store, args.cycle_date
    )
    store.read(repricing.QUEUE_OUTCOMES, [args.cycle_date]).groupBy(
        "outcome"
    ).count().show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current as files arrive."""
    job, resolvers = STREAMS[args.name]
    static_tables = [resolve(TableResolver(spark, args)) for resolve in resolvers]
    trigger_config = Pace(args.interval, args.files_per_batch)
    job(
        spark, args.inbox, args.store, *static_tables, pace=trigger_config
    ).awaitTermination()
