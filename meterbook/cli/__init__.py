"""Command-line interface, with one subcommand per scheduled job or analyst task."""

import logging

from meterbook.cli.commands import Commands
from meterbook.cli.options import parse_options
from meterbook.session import build_session


def main() -> None:
    options = parse_options()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterbook").setLevel(logging.INFO)
    with build_session() as spark:
        options.command(Commands(spark, options))
