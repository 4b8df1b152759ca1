"""Command-line interface: ``python -m tillbook <command>`` or ``spark-submit tillbook/__main__.py``."""

import logging
from collections.abc import Sequence

from tillbook.cli.arguments import build_parser
from tillbook.session import get_session
from tillbook.sources.schemas import MissingColumnError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except MissingColumnError as error:
        raise SystemExit(str(error)) from None
