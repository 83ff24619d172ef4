"""Command-line interface: `effortbook QUERY SOURCE [options]`, with one option per query parameter."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime

from effortbook.functions.commands import Command
from effortbook.operators.labels import TooManyFlagsError
from effortbook.operators.rejects import BadValuesError
from effortbook.operators.trackers import TrackerLookupError
from effortbook.queries.catalogue import QUERIES
from effortbook.session import start_session
from effortbook.sources.ledger_csv import CSV_DIALECT
from effortbook.sources.tables import SchemaError

# Enough for a month's timesheet with several funding sources.
_MAX_DISPLAY_ROWS = 200


def command_definition(text: str) -> Command:
    """Parse a `NAME:TYPE:TAG` argument. A tag prefixed with `~` is compiled as a regex."""
    name, value_type, tag = text.split(":", 2)
    return Command(
        name, value_type, re.compile(tag[1:]) if tag.startswith("~") else tag
    )


def setting(text: str) -> tuple[str, str]:
    """Parse a `KEY=VALUE` argument into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


# Keyword arguments for `add_argument`, keyed by the query parameter's type annotation.
_OPTION_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int
    | None: {
        "type": lambda text: None if text == "all" else int(text),
        "metavar": "NUMBER|all",
    },
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Collection[str]: {"nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Sequence[Command]: {
        "type": command_definition,
        "nargs": "+",
        "metavar": "NAME:TYPE:TAG",
    },
}

# Help text by parameter name, shared across all queries.
_OPTION_HELP = {
    "apply_resets": "leave out time that a reset has voided",
    "as_of": "the day to count as today",
    "batches": "into how many batches to cut the input",
    "clusters": "the greatest number of groups",
    "columns": "each label or task to flag, with the name of its column",
    "day_hours": "the length of a paid working day",
    "days": "the length of the window",
    "definitions": "commands of type time, int, str or list; a tag that starts with ~ is a pattern",
    "first_year": "the first year of history",
    "flags": "add a column for every free label and task",
    "idle_days": "the days without activity after which a project is stale",
    "ignore_case": "accept tags and units in any case",
    "last_year": "the last year of history",
    "month": "the month of the timesheets, from 1",
    "must_match": "fail unless exactly one tracker matches",
    "name": "the person's display name, exactly as in the tracker",
    "output": "the folder to write to, instead of a new one under spark.checkpoint.dir",
    "own_kpis": "further KPIs of type time or int, each of which gets a column",
    "places": "how many projects to list per unit and year",
    "products": "the products to write",
    "refit": "fit and save a new model instead of using the saved one",
    "report_only": "start from the CSV ledger in the output folder",
    "search": "a piece of the tracker's name or path",
    "since": "learn only from projects created before this UTC time",
    "strict": "write nothing if the input has a bad value",
    "tables_only": "start from the snapshot in the output folder",
    "topics": "the number of themes",
    "tracker": "a piece of one tracker's name or path, to leave out all others",
    "until": "the UTC time up to which to count",
    "within_minutes": "the longest gap at which an equal entry counts as a repeat",
    "without": "groups of columns to leave out: metadata, labels, kpis, tasks",
    "year": "the year to cover",
    "zone": "the teams' time zone",
}


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="the folder of the input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "json", "csv"],
        default="parquet",
        help="how to save it",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default,
        help=_OPTION_HELP[parameter.name]
        + (" (default: %(default)s)" if parameter.default else ""),
        **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="effortbook",
        description="Effort and impact accounting over issue trackers.",
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_shared_options(subparser)
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, then save the result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    name, save_path, file_format, spark_conf = (
        options.pop(key) for key in ("query", "save", "format", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("effortbook").setLevel(logging.INFO)
    try:
        result_df = QUERIES[name](
            start_session(f"effortbook {name}", dict(spark_conf)), **options
        )
    except (
        BadValuesError,
        FileNotFoundError,
        SchemaError,
        TooManyFlagsError,
        TrackerLookupError,
    ) as error:
        raise SystemExit(str(error)) from error
    if save_path:
        result_df.write.save(
            save_path, file_format, **(CSV_DIALECT if file_format == "csv" else {})
        )
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
