"""Run the jobs from the command line.

A topic is a folder or kafka:NAME. A source or a reporting table is a folder or a jdbc: URL.
Credentials come from the Spark settings spark.cadreflow.*, never from these arguments.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cadreflow import commands
from cadreflow.catalog import BATCH_JOBS, SOURCE_VIEWS, TOPIC_VIEWS, get_job_parameters
from cadreflow.schemas import SOURCE_TABLES
from cadreflow.settings import PAGE_SIZE, require_positive
from cadreflow.sources.tables import SourceError

log = logging.getLogger(__name__)


def positive_number(text: str) -> int:
    """Parse a command-line argument as a positive integer."""
    require_positive(size=int(text))
    return int(text)


_OPTIONS = {
    "source": {"help": "folder with the tables as NAME.parquet, or a jdbc: URL"},
    "topic": {"help": "folder or kafka:NAME"},
    "raw-topic": {"help": "folder or kafka:NAME"},
    "curated-topic": {"help": "folder or kafka:NAME"},
    "new-topic": {"help": "folder or kafka:NAME, without messages"},
    "partitions": {
        "type": positive_number,
        "default": 8,
        "help": "partitions of the new topic",
    },
    "table": {"help": "the reporting table: a folder or a jdbc: URL"},
    "progress": {"help": "folder in which the job saves how far it has read"},
    "quarantine": {"help": "folder for rejected messages (default: inside --progress)"},
    "dead-letters": {"help": "folder for messages that aren't JSON objects"},
    "work": {
        "help": "folder for progress, the quarantine and topics that aren't given"
    },
    "output": {"help": "folder to write to"},
    "result": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
    "tables": {
        "nargs": "+",
        "default": SOURCE_TABLES,
        "help": "NAME[=TABLE] (default: all nine)",
    },
    "page-size": {
        "type": positive_number,
        "default": PAGE_SIZE,
        "help": "rows per page",
    },
    "batch-size": {"type": positive_number, "help": "messages per batch"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "time to stamp (default: the present)",
    },
    "follow": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every INTERVAL",
    },
    "statement": {
        "help": "SQL to export instead of the records; a jdbc: source runs it itself"
    },
    "statement-file": {
        "help": "file with such a statement, used if --statement is blank"
    },
    "split-by": {
        "help": "integer column by which connections share a database's result"
    },
    "order-by": {
        "nargs": "+",
        "default": (),
        "help": "columns that order a split result",
    },
    "financialyear": {"help": "year label, such as 2025"},
    "isocode": {"help": "province code, such as LSK"},
    "start": {"type": datetime.fromisoformat, "help": "earliest registration date"},
    "end": {
        "type": datetime.fromisoformat,
        "help": "first registration date that is left out",
    },
    "since-table": {"help": "export only what is newer than this reporting table"},
    "differing-from": {
        "help": "export only what this reporting table lacks or has wrong"
    },
    "loose-marking": {
        "action": "store_true",
        "help": "ignore case and trailing spaces in replies",
    },
    "changes-only": {"action": "store_true", "help": "leave out unchanged records"},
    "integer-age": {
        "action": "store_true",
        "help": "store age as an integer and not as text",
    },
    "no-create-table": {"action": "store_true", "help": "fail if the table is absent"},
    "stop-on-error": {"action": "store_true", "help": "halt at the first bad message"},
}

# (required, optional) options for each command. Commands are named after their functions.
_COMMANDS = {
    commands.export: (
        "source topic",
        "page-size statement statement-file split-by order-by since-table differing-from "
        "loose-marking clock",
    ),
    commands.curate: (
        "raw-topic curated-topic progress",
        "dead-letters changes-only batch-size follow",
    ),
    commands.consume: (
        "topic table progress",
        "quarantine batch-size no-create-table stop-on-error clock follow",
    ),
    commands.load: (
        "work table",
        "source raw-topic curated-topic page-size batch-size clock follow",
    ),
    commands.lag: ("topic table progress", ""),
    commands.redrive: ("topic table progress", "quarantine clock"),
    commands.repartition: ("topic new-topic", "partitions"),
    commands.reset: ("progress", ""),
    commands.land: ("source output", "tables"),
    commands.create_table: ("table", "source integer-age"),
    commands.create_indexes: ("table", ""),
    commands.find: ("table", "financialyear isocode start end result"),
    commands.compact: ("table", ""),
    commands.list_obsolete: ("table", ""),
    commands.watch: ("", ""),
    commands.run: ("", ""),
}


def _add_subcommand(
    subparsers, name: str, handler: Callable, required: str, optional: str
) -> ArgumentParser:
    description = inspect.getdoc(handler)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    for option in required.split():
        parser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
    for option in optional.split():
        parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _add_view_subcommands(watch_parser: ArgumentParser) -> None:
    subparsers = watch_parser.add_subparsers(required=True, dest="view", metavar="VIEW")
    for input_option, views in (("topic", TOPIC_VIEWS), ("source", SOURCE_VIEWS)):
        for name, view in views.items():
            _add_subcommand(
                subparsers,
                name,
                view,
                f"{input_option} output progress",
                "batch-size follow",
            )


def _add_job_subcommands(run_parser: ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in BATCH_JOBS.items():
        parser = _add_subcommand(
            subparsers, name, job, "", "source table raw-topic curated-topic result"
        )
        for parameter in get_job_parameters(job):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.parse,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="cadreflow", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    command_parsers = {}
    for command, options in _COMMANDS.items():
        command_parsers[command] = _add_subcommand(
            subparsers, command.__name__.replace("_", "-"), command, *options
        )
        command_parsers[command].set_defaults(command=command)
    _add_view_subcommands(command_parsers[commands.watch])
    _add_job_subcommands(command_parsers[commands.run])
    return parser


def _find_option_conflict(args: Namespace) -> str | None:
    if args.command is commands.export:
        has_statement = (args.statement or "").strip() or args.statement_file
        if has_statement and (
            args.since_table or args.differing_from or args.loose_marking
        ):
            return "a statement chooses and marks its own rows, so it takes no option for that"
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if conflict := _find_option_conflict(args):
        parser.error(conflict)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName("cadreflow").config(
        "spark.ui.enabled", args.spark_ui
    )
    spark = builder.getOrCreate()
    try:
        return args.command(spark, args) or 0
    except (SourceError, AnalysisException) as exc:
        log.error("%s", exc)
        return commands.EXIT_BAD_INPUT
