"""Readers for a folder of flat Parquet extracts, one ``<name>.parquet`` file or folder per table.

The functions in each package's ``queries`` module take such a folder as job input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hopyard import schemas

SCHEMAS = {
    "source_responses": schemas.RESPONSE_SCHEMA,
    "bronze_pages": schemas.PAGE_SCHEMA,
    "bronze_records": schemas.LANDED_RECORD_SCHEMA,
    "silver_snapshots": schemas.SILVER_SCHEMA,
    "status_events": schemas.DELIVERY_SCHEMA,
    "alert_rules": schemas.RULE_CONDITION_SCHEMA,
    "state_lists": schemas.STATE_LIST_ENTRY_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract as a stream."""
    # The file stream source rejects a single file's path but accepts a glob that matches it.
    return stream_parquet(spark, f"{folder}/{{{name}.parquet}}", SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream the Parquet files at ``path``, processing any backlog in bounded micro-batches."""
    reader = (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
    )
    return reader.parquet(path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that ingests all new files, even moved or restored ones with old timestamps.

    By default, Spark ignores files more than a week older than the newest one. Lifting that limit
    means it has to keep track of every file name it has seen.
    """
    return spark.readStream.option("maxFileAge", "365000d")
