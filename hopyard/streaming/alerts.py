"""Streaming jobs that write alert messages as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from hopyard.events.alerts import AlertRule, alert_messages
from hopyard.schemas import build_schema
from hopyard.session import create_local_df
from hopyard.sources import folders
from hopyard.streaming.runner import StreamRunner, deduplicate_stream

ALERT_SCHEMA = build_schema(("delivery_id", "message"), delivery_id=LongType())
DISTINCT_ALERT_SCHEMA = build_schema(("message",))


def start_alerts(
    deliveries: DataFrame, rule: AlertRule, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append one alert per matching delivery to ``path``. Malformed payloads are skipped."""
    return runner.append_to(alert_messages(deliveries, rule), path)


def start_distinct_alerts(
    deliveries: DataFrame, rule: AlertRule, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Append each distinct message to ``path`` once, even if its event is redelivered."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    messages_df = alert_messages(deliveries, rule).select("message")
    return runner.for_each_batch(deduplicate_stream(messages_df), write_batch)


def read_alerts(
    spark: SparkSession, path: str, schema: StructType = ALERT_SCHEMA
) -> DataFrame:
    """Read the alerts written so far, or return an empty DataFrame if ``path`` does not exist."""
    if not folders.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
