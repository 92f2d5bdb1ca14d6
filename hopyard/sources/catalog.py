"""Register Silver and Gold as catalog tables so they can be queried by name in SQL."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from hopyard.sources import folders
from hopyard.sources.lake import check_table_format
from hopyard.sources.snapshot_table import SnapshotTable

SILVER_TABLE = "silver.breweries"
GOLD_TABLE = "gold.brewery_counts"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _build_ddl_clause(keyword: str, value: str | None) -> str:
    """Build a DDL clause with an escaped string literal. The clause is empty if ``value`` is None."""
    if value is None:
        return ""
    return keyword + " '" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(
    spark: SparkSession,
    table: SnapshotTable,
    name: str,
    comment: str | None = None,
    database_location: str | None = None,
) -> None:
    """Register existing data in the catalog as ``database.table`` and sync its partitions.

    The database is created if it does not exist. The table is external, so dropping it keeps the
    files. Republishing only syncs partitions. Raises ``ValueError`` if the name is already
    registered with a different location.
    """
    table_format = check_table_format(table.format)
    # The catalog would resolve a relative path against the database location.
    path = folders.qualify_path(spark, table.path)
    if database := name.rpartition(".")[0]:
        location_clause = _build_ddl_clause("LOCATION", database_location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
        )
    if not spark.catalog.tableExists(_quote_identifier(name)):
        spark.sql(f"""
            CREATE TABLE {_quote_identifier(name)} ({table.schema.toDDL()})
            USING {table_format}
            PARTITIONED BY ({", ".join(map(_quote_identifier, table.partition_keys))})
            {_build_ddl_clause("LOCATION", path)}
            {_build_ddl_clause("COMMENT", comment)}
            """)
    elif (existing_location := _get_table_location(spark, name)) != path:
        raise ValueError(
            f"{name} is already a table over {existing_location}, not over {path}"
        )
    sync_partitions(spark, table, name)


def _get_table_location(spark: SparkSession, name: str) -> str:
    metadata_json = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_identifier(name)} AS JSON"
    ).first()[0]
    return folders.qualify_path(spark, json.loads(metadata_json)["location"])


def sync_partitions(spark: SparkSession, table: SnapshotTable, name: str) -> None:
    """Refresh a catalog table to pick up partitions added, replaced or removed in storage."""
    if table.format == "parquet" and folders.exists(spark, table.path):
        spark.sql(f"MSCK REPAIR TABLE {_quote_identifier(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(_quote_identifier(name))
