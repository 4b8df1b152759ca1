"""Run a corpus query: ``python -m tillbook.llm <query> --data DIR --output DIR``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and save its result as Parquet."""
    parser = ArgumentParser(
        prog="tillbook.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        parameters = inspect.signature(function).parameters
        if function.__module__ == queries.__name__ and "data_dir" in parameters:
            sub = subparsers.add_parser(name, help=function.__doc__)
            sub.set_defaults(run=function)
            sub.add_argument(
                "--data", dest="data_dir", required=True, help="holds <table>.parquet"
            )
            sub.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            if "out_dir" in parameters:
                sub.add_argument(
                    "--store", dest="out_dir", help="where to keep its own files"
                )
    options = vars(parser.parse_args(argv))
    run_query = options.pop("run")
    output_dir = options.pop("output")
    run_query(get_session(), **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
