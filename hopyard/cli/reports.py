"""The commands with which analysts ask about Silver and Gold: named tables, SQL and reports."""

from __future__ import annotations

import importlib
import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopyard.cli.common import (
    Subparsers,
    add_command,
    add_command_group,
    date_option,
    deliver,
    lake_from_options,
    lake_options,
    named_value,
    result_options,
    get_docstring_summary,
)
from hopyard.operators.snapshots import Dates
from hopyard.reports import directory
from hopyard.sources.catalog import GOLD_TABLE, SILVER_TABLE, publish_table


def add_commands(commands: Subparsers) -> None:
    """Add publish, sql, report and query."""
    add_command(commands, "publish", _publish, lake_options, _table_options)

    sql = add_command(
        commands, "sql", _sql, lake_options, _table_options, result_options
    )
    sql.add_argument("text", help="the statement, with :name for each argument")
    sql.add_argument(
        "--arg", type=named_value, action="append", default=[], help="NAME=VALUE"
    )

    _add_report_commands(
        add_command_group(
            commands, "report", "Answer an everyday question about one date."
        )
    )

    query = add_command(commands, "query", _query, result_options)
    query.add_argument(
        "query", type=_ready_made_query, help="such as reports.top_cities"
    )
    query.add_argument(
        "--extracts", required=True, help="the folder of <table>.parquet extracts"
    )


def _add_report_commands(reports: Subparsers) -> None:
    def add(question: Callable[..., DataFrame], layer: str, **parameters: dict) -> None:
        name = question.__name__.replace("_", "-")
        job = partial(_ask, question, layer, parameters)
        groups = (lake_options, date_option, result_options)
        parser = add_command(
            reports, name, job, *groups, about=get_docstring_summary(question)
        )
        for parameter, settings in parameters.items():
            parser.add_argument(f"--{parameter.replace('_', '-')}", **settings)

    def number(default: int) -> dict:
        return {"type": int, "default": default, "help": f"{default} by default"}

    optional, required = {}, {"required": True}
    add(directory.preview, "silver", country=optional, state=optional, rows=number(20))
    add(directory.largest_groups, "gold", rows=number(20))
    add(directory.types_per_state, "gold", country=required)
    add(
        directory.top_listed_states,
        "gold",
        country=required,
        states={"required": True, "nargs": "+"},
        rows=number(10),
    )
    add(
        directory.top_cities,
        "silver",
        country=required,
        state=required,
        at_least=number(3),
        rows=number(20),
    )


def _ask(
    question: Callable[..., DataFrame],
    layer: str,
    parameters: dict,
    spark: SparkSession,
    options: Namespace,
) -> None:
    table = getattr(lake_from_options(options), layer)
    date = options.date or table.latest_date(spark)
    arguments = {name: getattr(options, name) for name in parameters}
    deliver(question(table.read(spark, Dates([date])), date, **arguments), options)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Declare Silver and Gold as named tables, or bring their partitions up to date."""
    lake = lake_from_options(options)
    publish_table(
        spark, lake.silver, options.silver_table, "One cleaned row per brewery and date"
    )
    publish_table(
        spark, lake.gold, options.gold_table, "Breweries per date, state and type"
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL on the named Silver and Gold tables."""
    _publish(spark, options)
    deliver(spark.sql(options.text, dict(options.arg)), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Try one of the ready-made queries on a folder of extracts."""
    deliver(options.query(spark, options.extracts), options)


def _ready_made_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, name = text.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"hopyard.{package}.queries"), name, None
        )
    except ModuleNotFoundError:
        query = None
    if (
        not inspect.isfunction(query)
        or "folder" not in inspect.signature(query).parameters
    ):
        raise ArgumentTypeError(f"there is no query {text!r}")
    return query


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--silver-table", default=SILVER_TABLE, help="as database.table"
    )
    parser.add_argument("--gold-table", default=GOLD_TABLE, help="as database.table")
