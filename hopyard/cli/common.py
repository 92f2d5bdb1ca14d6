"""Shared CLI options and output helpers."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace, _SubParsersAction
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopyard.functions.dates import date_text
from hopyard.operators.snapshots import Dates
from hopyard.sources.exports import export_result
from hopyard.sources.lake import TABLE_FORMATS, Lake

Subparsers = _SubParsersAction
Job = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]

_LAYERS = ("bronze", "silver", "gold")


class JobFailedError(RuntimeError):
    """Raised when a job runs but does not produce its expected output."""


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring, formatted as argparse help text."""
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def add_command(
    subparsers: Subparsers,
    name: str,
    job: Job,
    *option_groups: OptionGroup,
    about: str | None = None,
) -> ArgumentParser:
    """Register a command that runs ``job``, using ``about`` or the job's docstring as help."""
    about = about or get_docstring_summary(job)
    parser = subparsers.add_parser(name, help=about, description=about)
    parser.set_defaults(run=job)
    for add_options in option_groups:
        add_options(parser)
    return parser


def add_command_group(subparsers: Subparsers, name: str, about: str) -> Subparsers:
    """Register a command group and return its subparsers."""
    parser = subparsers.add_parser(name, help=about, description=about)
    return parser.add_subparsers(metavar="NAME", required=True)


def named_value(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument into a (name, value) pair."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def lake_options(parser: ArgumentParser) -> None:
    """Add the data lake storage options read by :func:`lake_from_options`."""
    parser.add_argument(
        "--root", required=True, help="holds the folders bronze, silver and gold"
    )
    for layer in _LAYERS:
        parser.add_argument(f"--{layer}-root", help=f"keep {layer} here instead")
    parser.add_argument(
        "--dataset", default=Lake.dataset, help="folder in Bronze and Silver"
    )
    parser.add_argument(
        "--gold-dataset", default=Lake.gold_dataset, help="folder in Gold"
    )
    parser.add_argument(
        "--gold-format", default=Lake.gold_format, choices=TABLE_FORMATS
    )


def lake_from_options(options: Namespace) -> Lake:
    """Build a ``Lake`` from the options added by :func:`lake_options`."""
    roots = (
        getattr(options, f"{layer}_root") or f"{options.root}/{layer}"
        for layer in _LAYERS
    )
    return Lake(*roots, options.dataset, options.gold_dataset, options.gold_format)


def date_option(parser: ArgumentParser) -> None:
    """Add the option that selects a single snapshot date."""
    parser.add_argument(
        "--date", type=date_text, help="the latest stored date by default"
    )


def range_options(parser: ArgumentParser) -> None:
    """Add the snapshot date filters read by :func:`dates_from_options`."""
    parser.add_argument("--dates", type=date_text, nargs="+", help="only these dates")
    parser.add_argument("--first", type=date_text, help="no date before this one")
    parser.add_argument("--last", type=date_text, help="no date after this one")


def dates_from_options(options: Namespace) -> Dates:
    """Build a ``Dates`` from the options added by :func:`range_options`."""
    return Dates(options.dates, options.first, options.last)


def output_option(parser: ArgumentParser) -> None:
    """Add the option for a job's output table path."""
    parser.add_argument(
        "--output", required=True, help="the folder of the table that is written"
    )


def result_options(parser: ArgumentParser) -> None:
    """Add the result destination options read by :func:`deliver`."""
    destination = parser.add_mutually_exclusive_group()
    destination.add_argument(
        "--results", help="export the result as CSV to a new folder in here"
    )
    destination.add_argument(
        "--parquet", help="write the result to this new Parquet folder"
    )
    destination.add_argument(
        "--show", type=int, default=50, help="print this many of its rows"
    )


def deliver(df: DataFrame, options: Namespace) -> None:
    """Write the full result as CSV or Parquet, or print its first rows."""
    if options.results:
        report(exported_to=export_result(df, options.results).path)
    elif options.parquet:
        df.write.parquet(options.parquet)
        report(written_to=options.parquet)
    else:
        df.show(options.show, truncate=False)


def report(**fields: object) -> None:
    """Print ``fields`` as one line of JSON, readable by both users and the job scheduler."""
    print(json.dumps(fields))
