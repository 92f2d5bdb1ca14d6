"""Export query results as CSV files that round-trip losslessly."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 with LF line endings. Null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Export:
    """A CSV export's path, schema and null sentinel (a string that never occurs in the data)."""

    path: str
    schema: StructType
    null_text: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported rows."""
        # Spark also reads "" as null unless nullValue is set to a different string.
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine="true", nullValue=self.null_text
        )
        return reader.schema(self.schema).csv(self.path)


def export_result(df: DataFrame, output_dir: str) -> Export:
    """Write ``df`` in parallel to a new directory under ``output_dir``, keeping earlier exports."""
    export_id = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
    export = Export(
        f"{output_dir}/{export_id}", df.schema, null_text=f"null-{export_id}"
    )
    # A single-column null row would be a blank line, which CSV readers skip, so use the sentinel.
    null_value = export.null_text if len(df.columns) == 1 else ""
    df.write.options(**_CSV_OPTIONS, nullValue=null_value).csv(export.path)
    return export


def export_query(
    spark: SparkSession,
    sql: str,
    output_dir: str,
    params: Mapping[str, object] | None = None,
    **tables: DataFrame,
) -> Export:
    """Run a Spark SQL query and export the full result.

    ``params`` binds the ``:name`` parameter markers, and ``tables`` the ``{name}`` placeholders.
    """
    return export_result(spark.sql(sql, dict(params or {}), **tables), output_dir)
