"""Command-line interface with one command per job. Job status is printed to stdout as JSON Lines."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hopyard.cli import analyses, events, layers, reports
from hopyard.cli.common import JobFailedError
from hopyard.quality.pages import MalformedPageError
from hopyard.session import build_session
from hopyard.sources.snapshot_table import NoSnapshotError

log = logging.getLogger(__name__)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="hopyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (layers, reports, analyses, events):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for missing or invalid input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hopyard").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(f"hopyard {options.command}"), options)
    except (JobFailedError, MalformedPageError, NoSnapshotError) as error:
        log.error("%s", error)
        return 1
    return 0
