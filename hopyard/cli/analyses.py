"""Commands for data quality checks, change tracking and analytics on the data lake."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopyard.cli.common import (
    Subparsers,
    OptionGroup,
    add_command,
    add_command_group,
    date_option,
    dates_from_options,
    deliver,
    lake_from_options,
    lake_options,
    output_option,
    range_options,
    report,
    result_options,
    get_docstring_summary,
)
from hopyard.geo import neighbours, positions, territories
from hopyard.history import changes
from hopyard.history.directory import CurrentDirectory
from hopyard.history.renames import write_restatement
from hopyard.history.versions import write_version_history
from hopyard.learning.brewery_type import predict_types
from hopyard.learning.holdout import Predictions
from hopyard.learning.location import predict_locations
from hopyard.matching import duplicates, entities
from hopyard.operators.snapshots import Dates, listings
from hopyard.quality import gold, pages, records, silver
from hopyard.reports import directory, estimates, sampling
from hopyard.schemas import STATE_LIST_ENTRY_SCHEMA
from hopyard.sources.lake import FIRST_SERVED_DATE

_DATE_RANGE_OPTIONS = (lake_options, range_options, result_options)


@dataclass(frozen=True)
class _InputSource:
    """A data lake reader paired with its date selection options."""

    read: Callable[[SparkSession, Namespace], DataFrame]
    date_options: OptionGroup = range_options

    def add(
        self,
        subparsers: Subparsers,
        name: str,
        analysis: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Register a command that applies ``analysis`` to this input."""

        def job(spark: SparkSession, options: Namespace) -> None:
            deliver(analysis(self.read(spark, options)), options)

        option_groups = (lake_options, self.date_options, result_options)
        add_command(
            subparsers, name, job, *option_groups, about=get_docstring_summary(analysis)
        )


def _read_listings(spark: SparkSession, options: Namespace) -> DataFrame:
    table = lake_from_options(options).silver
    return listings(
        table.read(spark, Dates([options.date or table.latest_date(spark)]))
    )


_PAGES = _InputSource(
    lambda spark, opts: lake_from_options(opts).bronze.read_pages(
        spark, dates_from_options(opts)
    )
)
_RECORDS = _InputSource(
    lambda spark, opts: lake_from_options(opts).bronze.read_records(
        spark, dates_from_options(opts)
    )
)
_SILVER = _InputSource(
    lambda spark, opts: lake_from_options(opts).silver.read(
        spark, dates_from_options(opts)
    )
)
_GOLD = _InputSource(
    lambda spark, opts: lake_from_options(opts).gold.read(
        spark, dates_from_options(opts)
    )
)
_LISTINGS = _InputSource(_read_listings, date_option)


def add_commands(subparsers: Subparsers) -> None:
    """Register the check, summary, history, geo, match and predict command groups."""
    _add_check_commands(
        add_command_group(subparsers, "check", "Look for defects in the layers.")
    )
    _add_summary_commands(
        add_command_group(
            subparsers, "summary", "Rank, total and sample over many dates."
        )
    )
    _add_history_commands(
        add_command_group(
            subparsers, "history", "Follow breweries from snapshot to snapshot."
        )
    )

    geo_group = add_command_group(subparsers, "geo", "Analyse where breweries are.")
    _SILVER.add(geo_group, "density", positions.density_grid)
    _LISTINGS.add(geo_group, "nearest", neighbours.nearest_brewery)
    _LISTINGS.add(geo_group, "neighbours", neighbours.neighbours_within)
    _LISTINGS.add(geo_group, "districts", neighbours.districts)
    _LISTINGS.add(geo_group, "territories", territories.territories)

    match_group = add_command_group(
        subparsers, "match", "Find listings that belong together."
    )
    _LISTINGS.add(match_group, "duplicates", duplicates.duplicate_pairs)
    _LISTINGS.add(match_group, "operators", duplicates.linked_groups)
    _SILVER.add(match_group, "members", entities.entity_members)
    _SILVER.add(match_group, "entities", entities.resolve_entities)

    predict_group = add_command_group(
        subparsers, "predict", "Suggest values for gaps in the directory."
    )
    for name, model in (("type", predict_types), ("location", predict_locations)):
        option_groups = (lake_options, date_option, result_options)
        add_command(
            predict_group,
            name,
            partial(_predict, model),
            *option_groups,
            about=get_docstring_summary(model),
        )


def _add_check_commands(subparsers: Subparsers) -> None:
    pages_parser = add_command(
        subparsers, "pages", _check_pages, *_DATE_RANGE_OPTIONS, output_option
    )
    pages_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed page"
    )
    add_command(subparsers, "manifests", _check_manifests, lake_options, result_options)
    add_command(subparsers, "coverage", _check_coverage, *_DATE_RANGE_OPTIONS)
    _PAGES.add(subparsers, "schema", pages.schema_drift)
    _RECORDS.add(subparsers, "columns", records.column_profile)
    _RECORDS.add(subparsers, "repeats", records.dedup_audit)
    _RECORDS.add(subparsers, "volume", records.volume_anomalies)
    _RECORDS.add(subparsers, "row-counts", records.stage_row_counts)
    add_command(
        subparsers, "silver", _check_silver, *_DATE_RANGE_OPTIONS, output_option
    )
    _SILVER.add(subparsers, "spellings", silver.spelling_variants)
    add_command(subparsers, "gold", _check_gold, *_DATE_RANGE_OPTIONS)


def _add_summary_commands(subparsers: Subparsers) -> None:
    _GOLD.add(subparsers, "rollup", directory.gold_rollup)
    _GOLD.add(subparsers, "top-types", directory.top_types_per_state)
    _SILVER.add(subparsers, "top-cities", directory.top_cities_per_state)
    _SILVER.add(subparsers, "sample", sampling.stratified_sample)
    _RECORDS.add(subparsers, "websites", estimates.frequent_values)
    distinct_parser = add_command(
        subparsers, "distinct", _count_distinct, *_DATE_RANGE_OPTIONS, output_option
    )
    distinct_parser.add_argument(
        "--reload", action="store_true", help="also redo stored sketches"
    )
    state_lists_parser = add_command(
        subparsers, "state-lists", _aggregate_state_lists, *_DATE_RANGE_OPTIONS
    )
    state_lists_parser.add_argument(
        "--lists", required=True, help="Parquet: list_name, country, state"
    )


def _add_history_commands(subparsers: Subparsers) -> None:
    _SILVER.add(subparsers, "changes", changes.change_feed)
    _SILVER.add(subparsers, "growth", changes.state_growth)
    _SILVER.add(subparsers, "transitions", changes.type_transitions)
    _SILVER.add(subparsers, "retention", changes.cohort_retention)
    add_command(
        subparsers,
        "versions",
        _write_versions,
        lake_options,
        range_options,
        output_option,
    )
    add_command(subparsers, "directory", _update_directory, lake_options, output_option)
    add_command(subparsers, "restate", _restate, *_DATE_RANGE_OPTIONS, output_option)


def _check_pages(spark: SparkSession, options: Namespace) -> None:
    """Validate each Bronze page and copy malformed pages to the output quarantine table."""
    quarantine = pages.quarantine_table(options.output)
    deliver(
        pages.validate_pages(_PAGES.read(spark, options), quarantine, options.strict),
        options,
    )


def _check_manifests(spark: SparkSession, options: Namespace) -> None:
    """Reconcile each date's manifest with the stored pages."""
    deliver(pages.audit_manifests(spark, lake_from_options(options).bronze), options)


def _check_coverage(spark: SparkSession, options: Namespace) -> None:
    """Report whether each date is loaded in Silver, pending in Bronze or not ingested."""
    layer_dfs = _RECORDS.read(spark, options), _SILVER.read(spark, options)
    deliver(
        records.snapshot_coverage(*layer_dfs, options.first or FIRST_SERVED_DATE),
        options,
    )


def _check_silver(spark: SparkSession, options: Namespace) -> None:
    """Count data quality violations in Silver and copy the failing rows to the output table."""
    review_table = silver.review_table(options.output)
    deliver(silver.check_silver(_SILVER.read(spark, options), review_table), options)


def _check_gold(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the stored Gold counts with counts recomputed from Silver."""
    deliver(
        gold.reconcile_gold(_GOLD.read(spark, options), _SILVER.read(spark, options)),
        options,
    )


def _count_distinct(spark: SparkSession, options: Namespace) -> None:
    """Estimate distinct brewery counts per location from daily sketches."""
    sketch_table = estimates.id_sketch_table(options.output)
    dates = dates_from_options(options)
    pending_dates = (
        dates if options.reload else dates.without(sketch_table.finished_dates(spark))
    )
    estimates.write_id_sketches(
        lake_from_options(options).silver.read(spark, pending_dates), sketch_table
    )
    deliver(estimates.estimate_distinct_breweries(spark, sketch_table, dates), options)


def _aggregate_state_lists(spark: SparkSession, options: Namespace) -> None:
    """Compute daily totals for each state in the analyst-supplied lists."""
    state_lists_df = spark.read.schema(STATE_LIST_ENTRY_SCHEMA).parquet(options.lists)
    deliver(
        directory.state_list_totals(_GOLD.read(spark, options), state_lists_df), options
    )


def _write_versions(spark: SparkSession, options: Namespace) -> None:
    """Write a new SCD Type 2 table with one row per brewery version and its validity period."""
    report(
        versions=write_version_history(
            _SILVER.read(spark, options), options.output
        ).count()
    )


def _update_directory(spark: SparkSession, options: Namespace) -> None:
    """Merge new snapshots into the stored directory of all breweries ever listed."""
    current_directory = CurrentDirectory(options.output)
    unmerged_df = lake_from_options(options).silver.read(
        spark, Dates().without(current_directory.merged_dates(spark))
    )
    report(merged=current_directory.catch_up(unmerged_df))


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Detect renamed states and restate historical counts under their current names."""
    deliver(write_restatement(_SILVER.read(spark, options), options.output), options)


def _predict(
    model: Callable[[DataFrame], Predictions], spark: SparkSession, options: Namespace
) -> None:
    predictions = model(_read_listings(spark, options))
    report(accuracy=predictions.accuracy, baseline=predictions.baseline)
    deliver(predictions.rows, options)
