"""Explicit schemas for every layer.

All reads use these schemas. Schema inference would require an extra pass over the data and would
convert the partition value ``01`` to the integer 1.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(names: Iterable[str], **types: DataType) -> StructType:
    """Build a schema from column names, using ``StringType`` unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


# Placeholder stored in Silver when the source country or state is missing.
UNKNOWN = "Unknown"

# Fields of a raw directory record from the source.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "street",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state",
    "state_province",
    "postal_code",
    "country",
    "phone",
    "website_url",
    "latitude",
    "longitude",
    "updated_at",
)

# Brewery attributes stored in Silver in addition to id, country and state.
DETAIL_COLUMNS = (
    "name",
    "brewery_type",
    "street",
    "city",
    "postal_code",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)
LOCATION = ("country", "state")
ATTRIBUTE_COLUMNS = (*DETAIL_COLUMNS, *LOCATION)
PARTITION_KEYS = ("ingestion_date", *LOCATION)

RECORD_SCHEMA = build_schema(RECORD_FIELDS)
RESPONSE_SCHEMA = build_schema(
    ("run_date", "attempt", "page", "http_status", "body"),
    attempt=LongType(),
    page=LongType(),
    http_status=IntegerType(),
)
PAGE_SCHEMA = build_schema(("run_date", "page", "body"), page=LongType())
LANDED_RECORD_SCHEMA = build_schema(
    ("run_date", "page", "pos", *RECORD_FIELDS), page=LongType(), pos=LongType()
)
MANIFEST_SCHEMA = build_schema(
    ("run_date", "per_page", "pages", "records"),
    per_page=LongType(),
    pages=LongType(),
    records=LongType(),
)
SILVER_SCHEMA = build_schema(
    ("id", *DETAIL_COLUMNS, *PARTITION_KEYS),
    longitude=DoubleType(),
    latitude=DoubleType(),
)
GOLD_SCHEMA = build_schema(
    (*PARTITION_KEYS, "brewery_type", "breweries_count"), breweries_count=LongType()
)
DELIVERY_SCHEMA = build_schema(
    ("delivery_id", "received_at", "payload"),
    delivery_id=LongType(),
    received_at=TimestampType(),
)
RULE_CONDITION_SCHEMA = build_schema(
    ("rule_name", "field_path", "allowed_values"),
    allowed_values=ArrayType(StringType()),
)
STATE_LIST_ENTRY_SCHEMA = build_schema(("list_name", *LOCATION))
