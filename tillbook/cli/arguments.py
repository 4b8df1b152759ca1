"""The commands' arguments."""

import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import SparkSession

from tillbook.cli import commands
from tillbook.functions.keys import Bucketing
from tillbook.functions.price_rules import PricingPolicy
from tillbook.jobs import lookups
from tillbook.jobs.geocoding import PUBLIC_SERVICE_LIMITS
from tillbook.plans.index import NAMED_QUERIES
from tillbook.sources.parquet import LoadMode
from tillbook.sources.schemas import LANDING_SCHEMAS

_DATA_HELP = "landed tables, each as <table>.parquet"
_STORE_HELP = "where the job keeps its tables"
_STAGEABLE_TABLES = [
    name for name, schema in LANDING_SCHEMAS.items() if "loaded_on" in schema.names
]


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ArgumentTypeError(f"{text!r} is not a number") from None


def _add_use_option(parser: ArgumentParser) -> None:
    meaning = "prefer this store's tables to the landed ones; may be repeated"
    parser.add_argument(
        "--use", action="append", default=[], metavar="STORE", help=meaning
    )


def _add_result_options(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group()
    for option in ("--csv", "--parquet"):
        target.add_argument(
            option, metavar="DIR", help="a new folder to save the result in"
        )


def _add_policy_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("pricing policy")
    kinds = {Decimal: {"type": _decimal}, int: {"type": int}, tuple: {"nargs": "*"}}
    for field in fields(PricingPolicy):
        option = f"--{field.name.replace('_', '-')}"
        kind = kinds[type(field.default)]
        group.add_argument(
            option, default=field.default, help="default: %(default)s", **kind
        )


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``run`` to the function that carries it out."""
    parser = ArgumentParser(prog="tillbook", description="Retail analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], **folders: str
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for folder, meaning in folders.items():
            sub.add_argument(f"--{folder}", required=True, metavar="DIR", help=meaning)
        return sub

    sub = command(commands.query, data=_DATA_HELP)
    sub.add_argument(
        "name", choices=sorted(NAMED_QUERIES), metavar="name", help="%(choices)s"
    )
    sub.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    _add_result_options(sub)

    sub = command(commands.sql)
    sub.add_argument("statement")
    sub.add_argument("--store", action="append", required=True, help="may be repeated")
    _add_result_options(sub)

    exports = "holds sales_order.csv and sales_order_item.csv"
    sub = command(
        commands.sales_batch,
        input=exports,
        data=_DATA_HELP,
        output="for the six tables",
    )
    sub.add_argument(
        "--compression", choices=["none", "gzip"], default="none", help="of outputs"
    )
    _add_use_option(sub)

    sub = command(commands.geocode, data=_DATA_HELP, store=_STORE_HELP)
    sub.add_argument(
        "geocoder", type=pkgutil.resolve_name, help="a function, as module:name"
    )
    sub.add_argument(
        "--pause", type=float, default=PUBLIC_SERVICE_LIMITS.pause, metavar="SECONDS"
    )
    sub.add_argument(
        "--timeout",
        type=float,
        default=PUBLIC_SERVICE_LIMITS.timeout,
        metavar="SECONDS",
    )
    sub.add_argument(
        "--retry-failures", action="store_true", help="repeat unanswered requests"
    )

    command(commands.refresh_margins, data=_DATA_HELP, store=_STORE_HELP)

    sub = command(commands.stage, data=_DATA_HELP, output="for the staging tables")
    sub.add_argument("table", choices=_STAGEABLE_TABLES)
    sub.add_argument(
        "--mode", type=LoadMode, choices=list(LoadMode), default=LoadMode.REPLACE
    )

    sub = command(commands.load_orders, data=_DATA_HELP, store=_STORE_HELP)
    sub.add_argument(
        "--run-no", type=int, required=True, help="recorded with the rows taken"
    )
    sub.add_argument(
        "--look-back-days", type=int, default=0, help="also take rows this late"
    )

    sub = command(commands.load_warehouse, data=_DATA_HELP, store="the warehouse")
    sub.add_argument(
        "--merge", action="store_true", help="the extracts hold only new rows"
    )
    _add_use_option(sub)

    sub = command(commands.load_operational, data=_DATA_HELP, store=_STORE_HELP)
    sub.add_argument("--load-time", type=datetime.fromisoformat, default=datetime.now())

    sub = command(commands.report_sales, store="the warehouse")
    sub.add_argument(
        "--start", type=date.fromisoformat, help="the first day to include"
    )
    sub.add_argument(
        "--end", type=date.fromisoformat, help="the first day to leave out"
    )
    _add_result_options(sub)

    sub = command(
        commands.index_sales, warehouse="the store of load-warehouse", store=_STORE_HELP
    )
    sub.add_argument(
        "--buckets",
        type=int,
        default=lookups.DEFAULT_BUCKETS,
        help="folders per kind of key",
    )

    sub = command(commands.find_sales, store="the store of index-sales")
    sub.add_argument("kind", choices=lookups.LOOKUP_KEYS_BY_KIND)
    sub.add_argument("keys", nargs="+", help="ids, or places as COUNTRY:POSTAL_CODE")
    _add_result_options(sub)

    command(commands.load_offers, input="delivered CSV files", store=_STORE_HELP)

    sub = command(
        commands.reprice, data=_DATA_HELP, output="for the tables of all cycles"
    )
    sub.add_argument("--cycle-date", type=date.fromisoformat, required=True)
    _add_use_option(sub)
    _add_policy_options(sub)

    sub = command(
        commands.apply_prices, cycles="the output of reprice", store=_STORE_HELP
    )
    sub.add_argument("--cycle-date", type=date.fromisoformat, required=True)
    sub.add_argument(
        "--data", metavar="DIR", help="its price_list fills a store that has none"
    )
    sub.add_argument(
        "--approved", metavar="CSV", help="the product_id of each approved change"
    )

    sub = command(
        commands.apply_verdicts,
        data=_DATA_HELP,
        cycles="the output of reprice",
        store=_STORE_HELP,
    )
    sub.add_argument("--cycle-date", type=date.fromisoformat, required=True)

    sub = command(
        commands.stream,
        inbox="Parquet files arrive in <inbox>/<table>",
        store=_STORE_HELP,
    )
    sub.add_argument(
        "name", choices=commands.STREAMS, metavar="name", help="%(choices)s"
    )
    sub.add_argument(
        "--data", metavar="DIR", help="landed tables that the job looks things up in"
    )
    sub.add_argument(
        "--interval", help='keep running, with a batch every so often: "5 minutes"'
    )
    sub.add_argument("--files-per-batch", type=int)
    _add_use_option(sub)

    sub = command(commands.create_store, store="a new folder")
    sub.add_argument("--ids-per-bucket", type=int, default=Bucketing.ids_per_bucket)
    sub.add_argument("--hash-buckets", type=int, default=Bucketing.hash_buckets)

    command(commands.list_obsolete, store="the store to look through")
    return parser
