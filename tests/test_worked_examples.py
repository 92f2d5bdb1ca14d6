"""Test the built-in queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from hashlib import sha256
from itertools import count

import pytest

from hopyard.events import queries as events
from hopyard.geo import queries as geo
from hopyard.history import queries as history
from hopyard.quality import queries as quality
from hopyard.reports import queries as reports
from hopyard.streaming import queries as streaming
from tests.building import (
    DEFAULT_DATE,
    make_event_time,
    deliveries,
    event,
    make_landed_record,
    listing,
    page,
    record,
    make_response,
    write_extracts,
)
from tests.comparing import assert_rows_equal

D1, D2, D3, D4, D5 = (f"2024-01-0{day}" for day in range(1, 6))
PARTITION_COLUMNS = ("ingestion_date", "country", "state")


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_extracts(tmp_path, **tables))


def make_listings_with_value_counts(
    column: str, value_counts: dict, **fields
) -> list[dict]:
    """Build listings whose `column` values have the frequencies given in `value_counts`."""
    values = (
        value for value, row_count in value_counts.items() for _ in range(row_count)
    )
    return [
        listing(f"b{n}", **{column: value}, **fields)
        for n, value in zip(count(), values)
    ]


def log(*event_specs: tuple[str, int, str]) -> list[dict]:
    """Build an event log in reverse order, with every event delivered twice."""
    return deliveries([event(*spec, machine="m") for spec in reversed(event_specs)] * 2)


def test_type_transitions(run):
    types_by_id = {
        "a": ("plan", "open"),
        "b": ("plan", "open"),
        "c": ("plan", None),
        "d": (None, None),
    }
    rows = [
        listing(brewery_id, day, brewery_type=t)
        for brewery_id in types_by_id
        for day, t in zip((D1, D3), types_by_id[brewery_id])
    ]
    assert_rows_equal(
        run(history.type_transitions, silver_snapshots=[*rows, listing("new", D3)]),
        [
            (D3, "plan", "open", 2, 2 / 3),
            (D3, "plan", None, 1, 1 / 3),
            (D3, None, None, 1, 1.0),
        ],
    )


def test_cohort_retention(run):
    ids_by_date = {D1: ["a", "b"], D2: ["c", None], D3: ["a"]}
    rows = [
        listing(brewery_id, day)
        for day in ids_by_date
        for brewery_id in ids_by_date[day]
    ]
    first_cohort = [(D1, D1, 2, 2, 1.0), (D1, D2, 2, 0, 0.0), (D1, D3, 2, 1, 0.5)]
    second_cohort = [(D2, D2, 1, 1, 1.0), (D2, D3, 1, 0, 0.0)]
    assert_rows_equal(
        run(history.listing_cohort_retention, silver_snapshots=rows),
        first_cohort + second_cohort,
    )


def test_daily_failure_rates(run):
    seconds_per_day = 86_400
    event_specs = [
        ("FAILED", 0, "a"),
        ("SUCCEEDED", 5, "b"),
        ("RUNNING", seconds_per_day, "c"),
    ]
    event_specs += [
        ("ABORTED", 6 * seconds_per_day, "c"),
        ("SUCCEEDED", 7 * seconds_per_day, "d"),
    ]
    assert_rows_equal(
        run(events.daily_failure_rates, status_events=log(*event_specs)),
        [
            ("m", "2025-03-09", 2, 1, 0.5, 0.5),
            ("m", "2025-03-15", 1, 1, 1.0, 2 / 3),
            ("m", "2025-03-16", 1, 0, 0.0, 0.5),
        ],
    )


SAMPLE_EVENT_LOG = log(
    ("RUNNING", 0, "a"),
    ("FAILED", 10, "a"),
    ("RUNNING", 20, "a"),
    ("ABORTED", 50, "a"),
    ("SUCCEEDED", 50, "a"),
    ("TIMED_OUT", 3600, "b"),
    ("RUNNING", 3601, "b"),
    ("RUNNING", 3700, "c"),
    ("PENDING", 3800, "c"),
)


def test_execution_outcomes(run):
    assert_rows_equal(
        run(events.execution_outcomes, status_events=SAMPLE_EVENT_LOG),
        [
            ("m", "x:a", 2, make_event_time(0), make_event_time(50), "SUCCEEDED", 50),
            (
                "m",
                "x:b",
                1,
                make_event_time(3601),
                make_event_time(3600),
                "TIMED_OUT",
                None,
            ),
            ("m", "x:c", 1, make_event_time(3700), None, "OPEN", None),
        ],
    )


def test_failure_recovery_times(run):
    expected = [
        ("m", 1, 2, make_event_time(10), make_event_time(50), 40),
        ("m", 2, 1, make_event_time(3600), None, None),
    ]
    assert_rows_equal(
        run(events.failure_recovery_times, status_events=SAMPLE_EVENT_LOG), expected
    )


def test_hourly_failures(run):
    expected = [
        ("m", "2025-03-09T01:00:00Z", 1, 0, 1),
        ("m", "2025-03-09T02:00:00Z", 0, 1, 0),
    ]
    assert_rows_equal(
        run(streaming.hourly_failures_stream, status_events=SAMPLE_EVENT_LOG), expected
    )


def test_execution_status(run):
    assert_rows_equal(
        run(streaming.execution_status_stream, status_events=SAMPLE_EVENT_LOG),
        [
            ("m", "x:a", "SUCCEEDED", make_event_time(50), 5),
            ("m", "x:b", "RUNNING", make_event_time(3601), 2),
            ("m", "x:c", "RUNNING", make_event_time(3700), 1),
        ],
    )


def test_schema_drift(run):
    pages = [
        page(1, '[{"zip": "1", "Zip": [1]}, {"zip": "true"}]', D1),
        page(1, '[{"zip": 1', D2),
        page(
            1,
            '[{"zip": "x", "zip": 1.50, "o": {"k": 1, "k": 2}}, {"o": null, "": false}]',
            D3,
        ),
    ]
    assert_rows_equal(
        run(quality.bronze_schema_drift, bronze_pages=pages),
        [
            (D1, "zip", "string", 2, None),
            (D1, "Zip", "array", 1, None),
            (D3, "zip", "string", 0, 2),
            (D3, "Zip", "array", 0, 1),
            (D3, "zip", "number", 1, 0),
            (D3, "o", "object", 1, 0),
            (D3, "o", "null", 1, 0),
            (D3, "", "boolean", 1, 0),
        ],
    )


def test_column_profile(run):
    rows = [
        make_landed_record("a", city=city)
        for city in (None, "", "  ", " 🍺é", "Ry\t", "Ry\t")
    ]
    profile_df = run(quality.bronze_column_profile, bronze_records=rows)
    expected = [
        (DEFAULT_DATE, "city", 6, 1, 2, 1, 4, 3),
        (DEFAULT_DATE, "phone", 6, 6, 0, 0, 0, None),
    ]
    assert_rows_equal(profile_df.filter("field IN ('city', 'phone')"), expected)


def test_dedup_audit(run):
    rows = [
        make_landed_record(brewery_id, name="A", updated_at="2")
        for brewery_id in ("a", " a ", "once")
    ]
    rows += [make_landed_record("a", name="A", updated_at="2", phone="5", page=2)]
    rows += [
        make_landed_record("a", name="Z", updated_at="1", state=None),
        make_landed_record(None),
        make_landed_record(None),
    ]
    expected = [
        (DEFAULT_DATE, "a", 4, 2, 3, 2, "2", 2),
        (DEFAULT_DATE, None, 2, 1, 1, 1, None, 1),
    ]
    assert_rows_equal(run(quality.dedup_audit, bronze_records=rows), expected)


def test_manifest_audit(run):
    one_record = [record("a")]
    two_records = [record("a"), record("b")]
    responses = [make_response(1, two_records, date=D1)]
    responses += [
        make_response(1, two_records, date=D2),
        make_response(2, two_records, date=D2),
    ]
    responses += [make_response(1, one_record, attempt=2, date=D2)]
    responses += [
        make_response(1, one_record, date=D3),
        make_response(2, one_record, 500, date=D3),
    ]
    assert_rows_equal(
        run(quality.manifest_audit, source_responses=responses),
        [
            (D1, 1, 2, 1, 2, "match"),
            (D2, 1, 1, 2, 3, "mismatch"),
            (D3, None, None, 1, 1, "no_manifest"),
        ],
    )


def test_stage_row_counts(run):
    rows = [
        make_landed_record("a"),
        make_landed_record("a ", page=2),
        make_landed_record("b"),
        make_landed_record("c", brewery_type=None),
    ]
    rows += [
        make_landed_record("d", state=" "),
        make_landed_record("d", state="Old", name="A"),
    ]
    assert_rows_equal(
        run(quality.stage_row_counts, bronze_records=rows),
        [(DEFAULT_DATE, 2, 6, 4, 2, 2, 3, 4)],
    )


def test_snapshot_coverage(run):
    records = [
        make_landed_record("a", D2),
        make_landed_record("a", D4),
        make_landed_record("a", D4),
    ]
    snapshots = [listing("a", "2023-12-31"), listing("a", D2)]
    assert_rows_equal(
        run(
            quality.snapshot_coverage,
            bronze_records=records,
            silver_snapshots=snapshots,
        ),
        [
            (D1, 0, 0, "missing", None),
            (D2, 1, 1, "loaded", D2),
            (D3, 0, 0, "missing", D2),
            (D4, 2, 0, "pending", D2),
        ],
    )


def test_volume_anomalies(run):
    counts_by_date = {D1: 4, D2: 6, D3: 2, D4: 7, D5: 3}
    rows = [
        make_landed_record("a", day, country=None)
        for day in counts_by_date
        for _ in range(counts_by_date[day])
    ]
    assert_rows_equal(
        run(quality.snapshot_volume_anomalies, bronze_records=rows),
        [
            (D1, "Unknown", 4, None, False),
            (D2, "Unknown", 6, 4.0, False),
            (D3, "Unknown", 2, 5.0, True),
            (D4, "Unknown", 7, 4.0, True),
            (D5, "Unknown", 3, 6.0, False),
        ],
    )


def test_gold_rollup(run):
    rows = [listing("a"), listing("b", state=None), listing("c", brewery_type=None)]
    assert_rows_equal(
        run(reports.gold_rollup, silver_snapshots=rows).drop("ingestion_date"),
        [
            ("state", "Tessa", "North", None, 2),
            ("state", "Tessa", None, None, 1),
            ("country_type", "Tessa", None, "micro", 2),
            ("country_type", "Tessa", None, None, 1),
            ("country", "Tessa", None, None, 3),
            ("type", None, None, "micro", 2),
            ("type", None, None, None, 1),
            ("all", None, None, None, 3),
        ],
    )


def test_top_types_per_state(run):
    rows = make_listings_with_value_counts(
        "brewery_type", {None: 2, "a": 2, "B": 2, "z": 4}
    )
    top_types_df = run(reports.top_types_per_state, silver_snapshots=rows).drop(
        *PARTITION_COLUMNS
    )
    assert_rows_equal(
        top_types_df, [("z", 4, 1, 0.4), ("B", 2, 2, 0.2), ("a", 2, 3, 0.2)]
    )


def test_top_cities_per_state(run):
    rows = make_listings_with_value_counts(
        "city", {None: 3, "rye": 3, "Rye": 3, "Wye": 4, "Ash": 2}
    )
    top_cities_df = run(reports.top_cities_per_state, silver_snapshots=rows).drop(
        *PARTITION_COLUMNS
    )
    assert_rows_equal(
        top_cities_df, [("Wye", 4, 1), ("Rye", 3, 2), ("rye", 3, 3), (None, 3, 4)]
    )


def test_state_list_totals(run):
    rows = make_listings_with_value_counts("state", {"North": 3, "South": 1, None: 2})
    states = ("North", "North", "south", None, "West")
    state_list_rows = [
        {"list_name": "l", "country": "Tessa", "state": state} for state in states
    ]
    totals_df = run(
        reports.state_list_totals, silver_snapshots=rows, state_lists=state_list_rows
    )
    assert_rows_equal(totals_df, [("l", DEFAULT_DATE, "Tessa", "North", 2, 6)])


def test_review_sample(run):
    rows = [
        *make_listings_with_value_counts("state", {"Big": 25, None: 1}),
        listing(None, state=None),
    ]
    hash_ordered_ids = sorted(
        (f"b{n}" for n in range(25)),
        key=lambda brewery_id: sha256(brewery_id.encode()).digest(),
    )
    sample_df = run(reports.stratified_review_sample, silver_snapshots=rows).select(
        "id", "weight"
    )
    assert_rows_equal(
        sample_df,
        [*((brewery_id, 2.5) for brewery_id in hash_ordered_ids[:10]), ("b25", 1.0)],
    )


def test_density_grid(run):
    rows = make_listings_with_value_counts(
        "brewery_type", {None: 3, "b": 1, "a": 1}, latitude=-0.1, longitude=0.25
    )
    coordinates_by_id = {
        "edge": (90.0, -180.0),
        "nowhere": (0.0, 0.0),
        "beyond": (91.0, 1.0),
    }
    rows += [
        listing(brewery_id, latitude=lat, longitude=lon, brewery_type=None)
        for brewery_id, (lat, lon) in coordinates_by_id.items()
    ]
    grid_df = run(geo.brewery_density_grid, silver_snapshots=rows)
    assert_rows_equal(
        grid_df, [(DEFAULT_DATE, -1, 1, 5, "a"), (DEFAULT_DATE, 360, -720, 1, None)]
    )
