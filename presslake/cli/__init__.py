"""Command-line interface. Each function in :mod:`presslake.cli.commands` is a subcommand."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from presslake.cli.arguments import build_parser
from presslake.operators.quality import QualityError
from presslake.search.filter_strings import InvalidFilter
from presslake.session import session_builder


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 on a data quality failure or invalid filter, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("presslake").setLevel(logging.INFO)
    spark = session_builder(f"presslake {command.__name__}").getOrCreate()
    try:
        command(spark, **options)
    except (QualityError, InvalidFilter) as error:
        print(f"presslake: {error}", file=sys.stderr)
        return 1
    return 0
