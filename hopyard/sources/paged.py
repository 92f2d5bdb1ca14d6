"""Read a paginated JSON source whose total page count is unknown.

A run, keyed by ``(run_date, attempt)``, accepts pages from 1 upward and stops at the first missing,
empty or error page. Only an error fails the run, and any later pages are ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType

from hopyard.functions.json import (
    array_length,
    restore_number_fields,
    keep_number_text,
    parse_array,
)
from hopyard.schemas import RECORD_SCHEMA, build_schema
from hopyard.session import create_local_df

log = logging.getLogger(__name__)

PER_PAGE = 200
RUN_KEYS = ("run_date", "attempt")

_PAGES_PER_BLOCK = 65_536
_LAST_PAGE_SCHEMA = build_schema(
    (*RUN_KEYS, "last_page"), attempt=LongType(), last_page=LongType()
)


class Run(NamedTuple):
    """Summary of a run: accepted page and record counts, and the failed page, if any."""

    run_date: str
    attempt: int
    ok: bool
    pages: int
    records: int
    failed_page: int | None

    @property
    def outcome(self) -> str:
        """The run status: ``failed``, ``empty`` or ``loaded``."""
        if not self.ok:
            return "failed"
        return "loaded" if self.pages else "empty"


class PageSource(Protocol):
    """Interface for sources of paginated responses."""

    def responses(self, spark: SparkSession, per_page: int) -> DataFrame:
        """Return ``RESPONSE_SCHEMA`` rows, at least through the page that ends each run."""


@dataclass(frozen=True)
class RecordedSource:
    """Page source that replays recorded responses for any number of runs."""

    recorded: DataFrame

    def responses(self, spark: SparkSession, per_page: int) -> DataFrame:
        """Return the recorded responses, ignoring ``per_page``."""
        return self.recorded


def record_count() -> Column:
    """Return the number of records in a response, or null for an error response."""
    return when(col("http_status") == 200, array_length(col("body")))


def _merge_leading_spans(spans: Column) -> Column:
    """Merge contiguous page spans, from the lowest page up to the first gap."""
    sorted_spans = sort_array(spans)

    def merge_adjacent(acc: Column, span: Column) -> Column:
        merged_span = span.withField("first", acc["first"]).withField(
            "records", acc["records"] + span["records"]
        )
        return when(span["first"] == acc["stop"], merged_span).otherwise(acc)

    return aggregate(sorted_spans, get(sorted_spans, 0), merge_adjacent)


def summarise_runs(responses_df: DataFrame) -> DataFrame:
    """Return one row per run: ``ok``, accepted ``pages`` and ``records``, and ``failed_page``.

    Each response maps to a one-page span, or an empty span if it ends the run. Spans are
    pre-aggregated within blocks of page numbers, so no task processes every page of a long run.
    """
    page, records = col("page"), col("records")
    page_span = struct(
        page.alias("first"),
        when(records > 0, page + 1).otherwise(page).alias("stop"),
        coalesce(records, lit(0)).alias("records"),
        records.isNull().alias("failed"),
    )
    merged_span = _merge_leading_spans(collect_list("span")).alias("span")
    spans_df = (
        responses_df.select(*RUN_KEYS, "page", record_count().alias("records"))
        .select(*RUN_KEYS, "page", when(page >= 1, page_span).alias("span"))
        .groupBy(*RUN_KEYS, floor(page / _PAGES_PER_BLOCK))
        .agg(merged_span)
        .groupBy(*RUN_KEYS)
        .agg(merged_span)
    )
    accepted_span = when(col("span.first") == 1, col("span"))
    return spans_df.select(
        *RUN_KEYS,
        coalesce(~accepted_span["failed"], lit(True)).alias("ok"),
        coalesce(accepted_span["stop"] - 1, lit(0)).alias("pages"),
        coalesce(accepted_span["records"], lit(0)).alias("records"),
        when(accepted_span["failed"], accepted_span["stop"]).alias("failed_page"),
    )


def collect_runs(responses_df: DataFrame) -> list[Run]:
    """Collect sorted run summaries (only a few per day) and log a warning for each failed run."""
    runs = sorted(Run(**row.asDict()) for row in summarise_runs(responses_df).collect())
    for run in runs:
        if not run.ok:
            log.warning(
                "Run %s/%d failed at page %d",
                run.run_date,
                run.attempt,
                run.failed_page,
            )
    return runs


def filter_accepted_pages(responses_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Keep the responses from page 1 through the last accepted page of each run in ``runs``."""
    last_page_rows = [(run.run_date, run.attempt, run.pages) for run in runs]
    last_pages_df = create_local_df(
        responses_df.sparkSession, last_page_rows, _LAST_PAGE_SCHEMA
    )
    return (
        # These two filters are redundant with the join, but can be pushed down to the scan.
        responses_df.filter(col("run_date").isin({run.run_date for run in runs}))
        .filter(col("attempt").isin({run.attempt for run in runs}))
        .join(broadcast(last_pages_df), list(RUN_KEYS))
        .filter(col("page").between(1, col("last_page")))
        .select(*RUN_KEYS, "page", "body")
    )


def read_records(
    spark: SparkSession, source: PageSource, per_page: int = PER_PAGE
) -> DataFrame:
    """Read records with their run keys, ``page``, ``pos`` and raw fields, skipping failed runs."""
    responses_df = source.responses(spark, per_page)
    records = posexplode(parse_array(col("body"), RECORD_SCHEMA)).alias("pos", "record")
    return (
        filter_accepted_pages(
            responses_df, [run for run in collect_runs(responses_df) if run.ok]
        )
        .withColumn("body", keep_number_text(col("body")))
        .select(*RUN_KEYS, "page", records)
        .select(
            *RUN_KEYS,
            "page",
            col("pos").cast("long"),
            *restore_number_fields("record", RECORD_SCHEMA),
        )
    )
