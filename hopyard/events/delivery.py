"""Event delivery latency and redelivery metrics, used to assess alert reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_seconds

from hopyard.events.fields import extract_fields
from hopyard.functions.dates import format_epoch_day, epoch_day, epoch_second

_ENVELOPE_FIELDS = {"event_id": "id", "source": "source", "event_time": "time"}


def delivery_delays(deliveries: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Count late and redelivered events per source and UTC event date.

    Events are keyed by id, source and time; payloads missing any of these are dropped. Delay is
    measured from the event time to the first delivery.
    """
    delay = F.min("received") - col("second")
    events_df = (
        extract_fields(deliveries.select("received_at", "payload"), _ENVELOPE_FIELDS)
        .withColumn("second", epoch_second(col("event_time")))
        .withColumn("received", unix_seconds("received_at"))
        .dropna()
        .groupBy("event_id", "source", "second")
        .agg(count("*").alias("deliveries"), delay.alias("delay"))
    )
    return events_df.groupBy(
        "source", format_epoch_day(epoch_day(col("second"))).alias("event_date")
    ).agg(
        count("*").alias("events"),
        F.sum("deliveries").alias("deliveries"),
        count_if(col("deliveries") > 1).alias("repeated_events"),
        count_if(col("delay") > late_after_seconds).alias("late_events"),
        F.max("delay").alias("longest_delay_seconds"),
    )
