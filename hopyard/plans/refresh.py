"""End-to-end refresh: run all stages on the same dates in one application, failing fast."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from hopyard.operators.counting import sum_counts
from hopyard.operators.snapshots import Dates, get_distinct_dates
from hopyard.plans.gold import load_gold
from hopyard.plans.ingest import land_runs
from hopyard.plans.silver import load_silver
from hopyard.schemas import build_schema
from hopyard.session import create_local_df
from hopyard.sources.lake import Lake
from hopyard.sources.paged import PER_PAGE, RUN_KEYS, PageSource, Run, collect_runs

_COUNT_COLUMNS = ("pages", "records", "silver_rows")
_OUTCOME_SCHEMA = build_schema(
    (*RUN_KEYS, "outcome", *_COUNT_COLUMNS),
    attempt=LongType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)


def reload_dates(
    records: DataFrame, lake: Lake, dates: Collection[str] | None = None
) -> dict[str, int]:
    """Fully overwrite ``dates`` (default: those in the raw ``records``) in Silver and then in Gold.

    Returns the number of Silver rows written per date.
    """
    target_dates = (
        get_distinct_dates(records, "run_date") if dates is None else list(dates)
    )
    rows_written = load_silver(records, lake.silver, target_dates)
    load_gold(
        lake.silver.read(records.sparkSession, Dates(target_dates)),
        lake.gold,
        target_dates,
    )
    return rows_written


def refresh(
    spark: SparkSession, source: PageSource, lake: Lake, per_page: int = PER_PAGE
) -> DataFrame:
    """Process each date of ``source`` through Bronze, Silver and Gold.

    A date's attempts run in order until one succeeds. A failed attempt writes nothing, so it cannot
    corrupt an existing snapshot of that date or leave stale pages for the retry. An empty run
    writes only its manifest. Any other run overwrites the date in all three layers.

    Returns one row per attempted run: its ``outcome`` (failed, empty or loaded), the ``pages`` and
    ``records`` it fetched, and the ``silver_rows`` and ``gold_total`` it stored.
    """
    responses = source.responses(spark, per_page)
    runs = _take_until_first_success(collect_runs(responses))
    loaded_runs = [run for run in runs if run.outcome == "loaded"]
    land_runs(responses, loaded_runs, lake.bronze, per_page, replace_date=True)
    if empty_runs := [run for run in runs if run.outcome == "empty"]:
        land_runs(responses, empty_runs, lake.bronze, per_page, replace_date=False)
    loaded_dates = [run.run_date for run in loaded_runs]
    rows_written = reload_dates(
        lake.bronze.read_records(spark, Dates(loaded_dates)), lake, loaded_dates
    )

    def build_outcome_row(run: Run) -> tuple:
        silver_rows = rows_written[run.run_date] if run in loaded_runs else 0
        return (
            run.run_date,
            run.attempt,
            run.outcome,
            run.pages,
            run.records,
            silver_rows,
        )

    gold_totals = sum_counts(
        lake.gold.read(spark, Dates(loaded_dates)), ["ingestion_date"], "gold_total"
    )
    run_totals = gold_totals.selectExpr(
        "ingestion_date AS run_date", "'loaded' AS outcome", "gold_total"
    )
    return (
        create_local_df(spark, map(build_outcome_row, runs), _OUTCOME_SCHEMA)
        .join(run_totals, ["run_date", "outcome"], "left")
        .select(*_OUTCOME_SCHEMA.names, "gold_total")
        .fillna(0)
    )


def _take_until_first_success(runs: Sequence[Run]) -> list[Run]:
    """Return each date's attempts through its first success. ``runs`` must be in attempt order."""
    attempted_runs, completed_dates = [], set()
    for run in runs:
        if run.run_date not in completed_dates:
            attempted_runs.append(run)
        if run.ok:
            completed_dates.add(run.run_date)
    return attempted_runs
