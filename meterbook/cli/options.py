"""Argument definitions and parsing for each subcommand."""

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence
from datetime import date

from meterbook.cli.commands import Commands
from meterbook.model.measures import MEASURES
from meterbook.periods import DEFAULT_CALENDAR, Period
from meterbook.plans.catalog import REPORTS, Report
from meterbook.sources.landing import FILE_FORMATS
from meterbook.sources.warehouse import DIMENSIONS, FACTS
from meterbook.streaming.catalog import STREAMS


def _period(text: str) -> Period:
    first, _, last = text.partition(":")
    period = Period(date.fromisoformat(first), date.fromisoformat(last))
    if period.day_count == 0:
        raise argparse.ArgumentTypeError(f"{text} ends before it begins")
    return period


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PERIOD_OPTION = {"type": _period, "metavar": "FIRST:LAST"}
_PAIRS_OPTION = {"nargs": 2, "action": "append", "default": []}

_ARGUMENTS = {
    "fact": dict(choices=FACTS),
    "table": dict(choices=FACTS + DIMENSIONS),
    "stream": dict(choices=STREAMS),
    "measures": dict(
        choices=MEASURES, nargs="+", metavar="measure", help=", ".join(MEASURES)
    ),
    "--source": dict(required=True, help="the folder of delivered tables"),
    "--format": dict(
        _PAIRS_OPTION,
        metavar=("TABLE", "FORMAT"),
        help=f"how a table lands if not as Parquet: {', '.join(FILE_FORMATS)}",
    ),
    "--stored": dict(
        action="store_true", help="the source is a warehouse, with its own calendar"
    ),
    "--calendar": dict(
        _PERIOD_OPTION,
        default=DEFAULT_CALENDAR,
        help="the days that are charged (default: %(default)s)",
    ),
    "--target": dict(required=True, help="the folder of stored tables"),
    "--schema": dict(
        default="meterbook", help="the catalog schema (default: %(default)s)"
    ),
    "--run-day": dict(_DATE_OPTION, default=date.today(), help="default: today"),
    "--days": dict(_PERIOD_OPTION, required=True),
    "--landed-from": dict(_DATE_OPTION, help="default: all that ever landed"),
    "--month": dict(type=_month, metavar="YYYY-MM", help="default: every month"),
    "--every": dict(help="an interval such as '1 hour' (default: catch up and stop)"),
    "--files-per-batch": dict(type=int, default=1000, help="default: %(default)s"),
    "--by": dict(nargs="+", default=[], metavar="TABLE.COLUMN"),
    "--where": dict(
        _PAIRS_OPTION,
        metavar=("TABLE.COLUMN", "VALUE"),
        help="repeat to allow more values",
    ),
    "--output": dict(help="a new folder for the result as Parquet (default: print it)"),
}

# argparse settings for report-specific parameters, keyed by type annotation.
_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: _DATE_OPTION,
    Period: _PERIOD_OPTION,
    Collection[str]: {"nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}

_JOB_ARGUMENTS = ("--source", "--format", "--target")
_MODEL_ARGUMENTS = ("--source", "--format", "--stored", "--calendar")
_COMMAND_ARGUMENTS: dict[Callable[[Commands], None], Sequence[str]] = {
    Commands.refresh: (*_JOB_ARGUMENTS, "--run-day", "--calendar", "--schema"),
    Commands.refresh_metrics: (*_JOB_ARGUMENTS, "--run-day"),
    Commands.load: ("fact", *_JOB_ARGUMENTS, "--run-day"),
    Commands.backfill: ("fact", *_JOB_ARGUMENTS, "--days"),
    Commands.reload_late: ("fact", *_JOB_ARGUMENTS, "--landed-from"),
    Commands.audit: ("fact", *_JOB_ARGUMENTS, "--output"),
    Commands.build_mapping: _JOB_ARGUMENTS,
    Commands.ingest_responses: (*_JOB_ARGUMENTS, "--landed-from"),
    Commands.archive_responses: (*_JOB_ARGUMENTS, "--landed-from"),
    Commands.merge_responses: (*_JOB_ARGUMENTS, "--landed-from"),
    Commands.update_history: _JOB_ARGUMENTS,
    Commands.update_cost: (*_JOB_ARGUMENTS, "--calendar", "--landed-from"),
    Commands.find_faults: _JOB_ARGUMENTS,
    Commands.issue_statements: (*_MODEL_ARGUMENTS, "--target", "--month"),
    Commands.adjust_statements: (*_MODEL_ARGUMENTS, "--target", "--output"),
    Commands.stream: (
        "stream",
        *_JOB_ARGUMENTS,
        "--calendar",
        "--every",
        "--files-per-batch",
    ),
    Commands.report: (),
    Commands.pivot: ("measures", *_MODEL_ARGUMENTS, "--by", "--where", "--output"),
    Commands.status: ("--target", "--run-day"),
    Commands.preview: ("table", "--target"),
    Commands.register: ("--target", "--schema"),
    Commands.compact: ("--target",),
    Commands.list_unused: ("--target",),
}


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The result's `command` attribute is the method to run."""
    parser = argparse.ArgumentParser(prog="meterbook")
    command_parsers = parser.add_subparsers(required=True, metavar="command")
    for command, names in _COMMAND_ARGUMENTS.items():
        subparser = _add_parser(
            command_parsers, command.__name__.replace("_", "-"), command, names
        )
        subparser.set_defaults(command=command)
    report_parsers = command_parsers.choices["report"].add_subparsers(
        required=True, metavar="report"
    )
    for name, report in REPORTS.items():
        _add_parameters(
            _add_parser(report_parsers, name, report, (*_MODEL_ARGUMENTS, "--output")),
            report,
        )
    return parser.parse_args(argv)


def _add_parser(
    subparsers: argparse.Action, name: str, handler: Callable, arguments: Sequence[str]
) -> argparse.ArgumentParser:
    """Add a subparser that uses the handler's docstring as its help text."""
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for argument in arguments:
        parser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _add_parameters(parser: argparse.ArgumentParser, report: Report) -> None:
    """Expose each supported keyword-only parameter of a report as an option of the same name."""
    parameters = [
        parameter
        for parameter in inspect.signature(report).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _OPTIONS_BY_TYPE
    ]
    for parameter in parameters:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help="default: %(default)s",
            **_OPTIONS_BY_TYPE[parameter.annotation],
        )
    parser.set_defaults(
        report=report, parameters=[parameter.name for parameter in parameters]
    )
