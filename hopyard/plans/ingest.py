"""Source to Bronze: write each run's pages and, if the run completed, its manifest."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, try_element_at
from pyspark.sql.types import BooleanType, LongType

from hopyard.functions.json import restore_number_text, keep_number_text, parse_array
from hopyard.schemas import build_schema
from hopyard.session import create_local_df
from hopyard.sources.bronze import Bronze, page_folder
from hopyard.sources.paged import (
    PER_PAGE,
    RUN_KEYS,
    PageSource,
    Run,
    filter_accepted_pages,
    collect_runs,
)

log = logging.getLogger(__name__)

INGEST_REPORT_SCHEMA = build_schema(
    (*RUN_KEYS, "ok", "per_page", "pages", "records"),
    attempt=LongType(),
    ok=BooleanType(),
    per_page=LongType(),
    pages=LongType(),
    records=LongType(),
)


def ingest(
    spark: SparkSession,
    source: PageSource,
    bronze: Bronze,
    per_page: int = PER_PAGE,
    replace_date: bool = False,
) -> DataFrame:
    """Ingest every run of ``source`` and return one row of totals per run.

    Runs are batched by attempt: the first attempts of all dates, then the second, and so on. Pages
    are overwritten by page number, so a shorter rerun leaves stale trailing pages. With
    ``replace_date``, each run starts from an empty folder instead.
    """
    responses = source.responses(spark, per_page)
    runs = collect_runs(responses)
    for attempt in sorted({run.attempt for run in runs}):
        attempt_runs = [run for run in runs if run.attempt == attempt]
        land_runs(responses, attempt_runs, bronze, per_page, replace_date)
    totals = [
        (run.run_date, run.attempt, run.ok, per_page, run.pages, run.records)
        for run in runs
    ]
    return create_local_df(spark, totals, INGEST_REPORT_SCHEMA)


def land_runs(
    responses: DataFrame,
    runs: Sequence[Run],
    bronze: Bronze,
    per_page: int,
    replace_date: bool,
) -> None:
    """Write the accepted pages of ``runs`` to Bronze. The runs must have distinct dates.

    The manifest is written last, and only for successful runs, so it never refers to pages that
    have not been written.
    """
    pages = filter_accepted_pages(responses, runs)
    if replace_date:
        bronze.replace_dates(pages, [run.run_date for run in runs])
    else:
        bronze.write_pages(pages)
    for run in runs:
        if run.ok:
            bronze.write_manifest(
                responses.sparkSession, {**run._asdict(), "per_page": per_page}
            )
        log.info(
            "Bronze %s: %d pages, %d records", run.run_date, run.pages, run.records
        )


def build_page_inventory(pages: DataFrame) -> DataFrame:
    """Return each page's folder, record count and first and last ids, to trace it to its run."""
    records = col("parsed")
    return (
        pages.withColumn("body", keep_number_text(col("body")))
        .withColumn("parsed", parse_array(col("body"), build_schema(["id"])))
        .select(
            "run_date",
            page_folder(col("page")).alias("page_folder"),
            array_size(records).cast("long").alias("records"),
            restore_number_text(try_element_at(records, lit(1))["id"]).alias(
                "first_id"
            ),
            restore_number_text(try_element_at(records, lit(-1))["id"]).alias(
                "last_id"
            ),
        )
    )
