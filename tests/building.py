"""Test data builders. All names, numbers, accounts and malformed payloads are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopyard.events.queries import MONITORED_STATE_MACHINE
from hopyard.schemas import RECORD_FIELDS, SILVER_SCHEMA
from hopyard.sources.tables import SCHEMAS

DEFAULT_DATE = "2025-08-16"


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_extracts(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every extract as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def list_data_files(directory: str) -> set[str]:
    """Recursively list data files by relative path. Spark gives each new file a unique name."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def record(key: str | None, **fields: object) -> dict:
    """Build a raw record with defaults for unspecified fields."""
    location = {
        "country": "Tessa",
        "state": "North",
        "latitude": "1.5",
        "longitude": "2.5",
    }
    return {
        "id": key,
        "name": f"Brewery {key}",
        "brewery_type": "micro",
        **location,
        **fields,
    }


def make_landed_record(
    key: str | None, date: str = DEFAULT_DATE, **fields: object
) -> dict:
    return {"run_date": date, "page": 1, "pos": 0, **record(key, **fields)}


def listing(key: str | None, date: str = DEFAULT_DATE, **fields: object) -> dict:
    """Build a Silver row with defaults for unspecified fields."""
    return record(
        key, **{"ingestion_date": date, "latitude": 1.5, "longitude": 2.5, **fields}
    )


def silver(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, SILVER_SCHEMA, rows)


def page(page_number: int, content: list | str, date: str = DEFAULT_DATE) -> dict:
    body = (
        content if isinstance(content, str) else json.dumps(content, ensure_ascii=False)
    )
    return {"run_date": date, "page": page_number, "body": body}


def make_response(
    page_number: int,
    content: list | str,
    status: int | None = 200,
    attempt: int = 1,
    date: str = DEFAULT_DATE,
) -> dict:
    return {
        **page(page_number, content, date),
        "attempt": attempt,
        "http_status": status,
    }


def make_event_time(offset_seconds: int) -> str:
    """Return an event timestamp. Offset 0 is shortly before US daylight saving time starts."""
    return f"{dt.datetime(2025, 3, 9, 1) + dt.timedelta(seconds=offset_seconds):%Y-%m-%dT%H:%M:%SZ}"


def event(
    status: str | None,
    offset_seconds: int = 0,
    run: str = "run-1",
    machine=MONITORED_STATE_MACHINE,
) -> dict:
    """Build a valid Step Functions execution status event."""
    detail = {
        "stateMachineArn": machine,
        "executionArn": f"x:{run}",
        "name": run,
        "status": status,
    }
    return {
        "id": f"{run} {status}",
        "source": "aws.states",
        "detail-type": "Step Functions Execution Status Change",
        "time": make_event_time(offset_seconds),
        "account": "007",
        "region": "xx-east-1",
        "detail": detail,
    }


def deliveries(payloads: Iterable[dict | str | None], first_id: int = 1) -> list[dict]:
    received_at = dt.datetime(2025, 8, 16, tzinfo=dt.UTC)
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return [
        {"delivery_id": delivery_id, "received_at": received_at, "payload": text}
        for delivery_id, text in enumerate(texts, first_id)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all extracts from a few edge-case values, so nulls, ties and duplicates are common."""
    rng = random.Random(seed)
    return {
        "source_responses": _generate_edge_case_responses(rng),
        "bronze_pages": _generate_edge_case_pages(rng),
        "bronze_records": [
            {
                "run_date": date,
                "page": pos // 25 + 1,
                "pos": pos % 25,
                **_generate_edge_case_record(rng),
            }
            for date, num_records in (
                ("2025-08-16", 90),
                ("2025-08-18", 12),
                ("2025-08-19", 60),
            )
            for pos in range(num_records)
        ],
        "silver_snapshots": _generate_edge_case_snapshots(rng),
        "status_events": deliveries(
            generate_edge_case_payload(rng) for _ in range(900)
        ),
        "alert_rules": [
            dict(
                zip(
                    ("rule_name", "field_path", "allowed_values"),
                    condition,
                    strict=True,
                )
            )
            for condition in _EDGE_CASE_CONDITIONS
        ],
        "state_lists": [
            dict(
                zip(
                    ("list_name", "country", "state"),
                    (name, *rng.choice(_LOCATIONS)),
                    strict=True,
                )
            )
            for name in "aab" * 6
        ],
    }


_IDS = (
    None,
    "",
    "b0",
    "b1",
    "b2",
    "B3",
    "b4",
    "b5",
    "é6",
    "b7\t",
    "🍺8",
    "￮9",
    "ba",
    "bb",
)
_NAMES = (
    None,
    "",
    "Alder",
    "alder",
    "Älder",
    "Alders",
    'Say "ale", \\ok',
    "two\nlines",
    "\tTab",
)
_TYPES = (None, "", "micro", "micro", "Micro", "nano")
_LOCATIONS = (
    *[("United States", "California")] * 3,
    ("United States", "Texas"),
    ("united  states", "Ｔexas\t"),
    ("United States", None),
    (None, "01"),
    ("Unknown", "a/b: c=%41"),
)
_COORDINATES = (
    *[
        (10.0, 180.0),
        (10.0, -180.0),
        (10.001, -179.999),
        (10.004, 179.995),
        (10.012, 179.995),
    ]
    * 2,
    *[(None, 3.0), (0.0, 0.0), (999.0, 1.0), (90.0, 5.0), (-0.25, 0.00012)],
)
_EDGE_CASE_CONDITIONS = (
    ("failed", "source", ["aws.states"]),
    ("failed", "detail.status", ["FAILED", "FAILED", None, "ABORTED"]),
    ("seventh", "account", ["7", "007", "true"]),
    ("never", "source", ["aws.states"]),
    ("never", "region", []),
    ("deep", "detail.owner.team", ["night"]),
    ("flat", "detail", ["gone", "{}"]),
)


def _generate_edge_case_record(rng: random.Random) -> dict:
    country, state = rng.choice([*_LOCATIONS, ("", "Texas"), ("United States", "")])
    values = dict.fromkeys(RECORD_FIELDS) | {
        "id": rng.choice(_IDS),
        "name": rng.choice(_NAMES[:5]),
        "brewery_type": rng.choice(_TYPES),
        "street": rng.choice(_NAMES[5:]),
        "country": country,
        "state": state,
        "phone": rng.choice((None, "555 ")),
        "website_url": rng.choice(
            (None, "", " ", "a.example", "A.example", "\ta.example")
        ),
        "latitude": rng.choice((None, "", "n/a", "1,5", "999", "-1.25")),
        "longitude": rng.choice((None, "0", "1e2")),
        "updated_at": rng.choice((None, "2025-08-01", "2025-08-01T10:00:00Z")),
    }
    padded_field = rng.choice(RECORD_FIELDS)
    return values | {
        padded_field: values[padded_field] and f" {values[padded_field]}  "
    }


def _generate_edge_case_body(rng: random.Random, num_records: int) -> str:
    def generate_record() -> dict:
        fields = [
            item
            for item in _generate_edge_case_record(rng).items()
            if rng.random() < 0.9
        ]
        rng.shuffle(fields)
        overrides = (
            {"latitude": 0.00012},
            {"postal_code": 501},
            {"phone": 5551234567.0},
        )
        overrides += (
            {"city": True},
            {"tags": [{"id": "x"}]},
            {"ID": {"state": None}},
            {},
        )
        return dict(fields) | rng.choice(overrides)

    records = [generate_record() for _ in range(num_records)]
    return json.dumps(
        records, ensure_ascii=rng.random() < 0.5, indent=rng.choice((None, 1))
    )


def _generate_edge_case_pages(rng: random.Random) -> list[dict]:
    valid_body = _generate_edge_case_body(rng, 3)
    edge_cases = [
        "",
        "[]",
        "null",
        "[1]",
        '[{"id": "b1"}, null]',
        '{"id": "lone"}',
        "[{'id': 'b2'}]",
    ]
    edge_cases += [
        valid_body[:-20],
        valid_body + " tail",
        valid_body + valid_body,
        valid_body + "]",
    ]
    bodies_by_date = {
        "2025-08-23": ["[ ]"],
        "2025-08-24": [_generate_edge_case_body(rng, 20), "[{}]"],
        "2025-08-25": [
            _generate_edge_case_body(rng, 30),
            _generate_edge_case_body(rng, 30),
            *edge_cases,
        ],
        "2025-08-26_copy": [valid_body],
        "2025-08-27\n": [valid_body],
        "tmp": ["{"],
    }
    return [
        page(page_number, body, date)
        for date, bodies in bodies_by_date.items()
        for page_number, body in enumerate(bodies, 9_999)
    ]


def _generate_edge_case_responses(rng: random.Random) -> list[dict]:
    def make_ok_pages(*page_numbers: int) -> dict:
        return {
            number: (200, _generate_edge_case_body(rng, rng.randint(1, 12)))
            for number in page_numbers
        }

    runs = {
        ("2025-08-26", 1): {1: (None, "[]")},
        ("2025-08-27", 1): make_ok_pages(1, 2, 3),
        ("2025-08-27", 2): make_ok_pages(1, 3) | {2: (200, " [\n] "), 4: (500, "")},
        ("2025-08-28", 1): make_ok_pages(2, 3),
        ("2025-08-29", 1): make_ok_pages(1, 2, 4) | {3: (200, '{"message": "wait"}')},
        ("2025-08-29", 2): make_ok_pages(1) | {2: (200, '[{"id": "b1"}] ]')},
        ("2025-08-29", 4): make_ok_pages(1, 2, 4) | {5: (404, "[]")},
    }
    return [
        make_response(page_number, body, status, attempt, date)
        for (date, attempt), pages in runs.items()
        for page_number, (status, body) in pages.items()
    ]


def _generate_edge_case_snapshots(rng: random.Random) -> list[dict]:
    def generate_attributes() -> dict:
        coordinates = dict(
            zip(("latitude", "longitude"), rng.choice(_COORDINATES), strict=True)
        )
        return coordinates | {
            "name": rng.choice(_NAMES),
            "brewery_type": rng.choice(_TYPES),
            "city": rng.choice((None, "", "Rye", "Rye", "Rye", "RYE")),
            "phone": rng.choice(
                (None, "n/a", "555-01", "555-0100", "(555) 0100", "5550111")
            ),
            "website_url": rng.choice(
                (
                    None,
                    None,
                    "",
                    "http://",
                    "HTTPS://WWW.A.example/x",
                    "a.example?q",
                    "5550111",
                )
            ),
        }

    rows = {}
    for key in _IDS:
        attributes = generate_attributes()
        location = rng.choice(_LOCATIONS)
        for date in ("2023-12-30", "2025-08-02", "2025-08-15", "2025-08-16"):
            attributes = generate_attributes() if rng.random() < 0.25 else attributes
            location = rng.choice(_LOCATIONS) if rng.random() < 0.25 else location
            locations = rng.choice(
                [[], *[[location]] * 5, [location, rng.choice(_LOCATIONS)]]
            )
            for country, state in locations:
                row = listing(key, date, **attributes, country=country, state=state)
                rows[key, date, country, state] = row
    return list(rows.values())


def generate_edge_case_payload(rng: random.Random) -> str | None:
    """Generate a status event that may be a duplicate, tied on timestamp, incomplete or malformed."""
    statuses = (
        "RUNNING",
        "RUNNING",
        "SUCCEEDED",
        "FAILED",
        "TIMED_OUT",
        "ABORTED",
        "failed",
        None,
    )
    offset_seconds = (
        rng.choice((0, 1, 1800, 3599, 3600, 3601, 7200))
        + rng.choice((0, 6, 7, 9)) * 86_400
    )
    machine = rng.choice(
        (
            MONITORED_STATE_MACHINE,
            MONITORED_STATE_MACHINE,
            MONITORED_STATE_MACHINE + "-old",
            "",
            None,
        )
    )
    payload = event(
        rng.choice(statuses), offset_seconds, f"run-{rng.randrange(12)}", machine
    )
    detail = payload["detail"]
    job_detail = {
        "jobName": "gold",
        "state": rng.choice(("FAILED", "TIMEOUT", "STOPPED")),
    }
    payload |= rng.choice(
        [
            *[{}] * 16,
            {
                "source": "aws.glue",
                "detail-type": "Glue Job State Change",
                "detail": job_detail,
            },
            {"source": "AWS.STATES"},
            {
                "time": rng.choice(
                    (None, "", "2025-02-30T00:00:00Z", "2025-03-09 01:00:00Z")
                )
            },
            {"time": payload["time"] + "\n"},
            {"account": rng.choice((7, True, None, 0.00012, [1, "a"]))},
            {"detail": rng.choice(("gone", None, [], {}, 3, json.dumps(detail)))},
            {"detail": detail | {"name": 'a "b"\n🍺', "owner": {"team": "night"}}},
            {"detail": {}, "detail.status": "FAILED", "Detail": detail},
        ]
    )
    text = json.dumps(payload)
    malformed = (
        None,
        "ping",
        text[:-1],
        text + "}",
        text + text,
        f"[{text}]",
        text.replace('"', "'"),
    )
    return rng.choice(
        [*[text] * 30, text.replace("FAILED", "\\u0046AILED"), *malformed]
    )
