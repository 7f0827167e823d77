"""Command-line interface. Exits with 1 if a check fails, so that a scheduler can alert or retry."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from farelake.commands import COMMANDS
from farelake.jobs.daily import BronzeNotFresh
from farelake.lake import Lake
from farelake.operators.reports import REPORTS
from farelake.periods import Period
from farelake.plans import QUERIES
from farelake.session import build_session

log = logging.getLogger(__name__)


def _add_parameter_options(parser: argparse.ArgumentParser, parameter: str) -> None:
    """Add the CLI arguments for one command parameter."""
    add = parser.add_argument
    month_kwargs = {"type": Period.parse, "metavar": "YYYY-MM"}
    match parameter:
        case "lake":
            add("--lake", required=True, help="the lake's root folder")
            add(
                "--database",
                default=Lake.database,
                help="the catalog database of its tables",
            )
        case "source":
            add(
                "--source",
                required=True,
                help="the file, or the folder of feed files, to read",
            )
        case "period":
            last_month = Period.containing(date.today()).shifted(-1)
            add(
                "--period",
                default=last_month,
                help="the month; last month if left out",
                **month_kwargs,
            )
        case "for_period":
            add(
                "--period",
                dest=parameter,
                help="the month, for a query that takes one",
                **month_kwargs,
            )
        case "first" | "last":
            add(
                f"--{parameter}",
                required=True,
                help=f"the {parameter} month",
                **month_kwargs,
            )
        case "through":
            add(
                "--through",
                help="also take the following months up to this one",
                **month_kwargs,
            )
        case "statement":
            add(parameter, help="a query in Spark SQL")
        case "incremental":
            add(
                "--incremental",
                action="store_true",
                help="rebuild only this month of the marts",
            )
        case "reload":
            add(
                "--reload",
                action="store_true",
                help="also load the months that are done",
            )
        case "as_of":
            add(
                "--as-of",
                type=datetime.fromisoformat,
                default=datetime.now(),
                help="a local time",
            )
        case "report_name":
            add(parameter, choices=REPORTS)
        case "query_name":
            add(
                parameter,
                choices=QUERIES,
                metavar="NAME",
                help="a name that `list` prints",
            )
        case "stream_name":
            add(
                parameter,
                choices=[name for name in QUERIES if name.startswith("stream_")],
            )
        case "tables":
            add(
                "--tables",
                required=True,
                help="a folder of <table>.parquet files or folders",
            )
        case "output":
            add(
                "--output",
                help="a new folder for the result as Parquet; printed if left out",
            )
        case "state":
            add(
                "--state",
                required=True,
                help="the folder of the job's checkpoints and tables",
            )
        case "interval":
            add("--interval", help='keep running, with a batch every "5 minutes", say')


def _get_docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="farelake", description="A taxi trip lake on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            _add_parameter_options(subparser, parameter)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if command is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:31}{_get_docstring_summary(query_fn)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    if "lake" in options:
        options["lake"] = Lake(options["lake"].rstrip("/"), options.pop("database"))
    try:
        passed = command(build_session(master), **options)
    except (BronzeNotFresh, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 1 if passed is False else 0
