"""Per-brewery timelines across snapshots, shared by the history jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, broadcast, col, inline, lead, lit, struct, when

from hopyard.operators.snapshots import get_distinct_dates, listings
from hopyard.schemas import LOCATION, build_schema
from hopyard.session import create_local_df

_CALENDAR_SCHEMA = build_schema(("previous_date", "ingestion_date", "next_date"))


def build_timeline(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per id and snapshot in which it appears.

    ``values`` is a struct of ``columns``. ``previous_values`` and ``next_values`` hold the same
    struct for ``previous_date`` and ``next_date``, or null if the id is absent from that snapshot.

    The full history needs a single shuffle on id. There are no hot keys to cause skew: null ids are
    filtered out, and every other id has at most one row per Silver partition.
    """
    dates = get_distinct_dates(silver)
    adjacent_dates = zip([None, *dates], dates, [*dates[1:], None], strict=False)
    calendar = create_local_df(silver.sparkSession, adjacent_dates, _CALENDAR_SCHEMA)
    projected = silver.select(
        "id", "ingestion_date", *dict.fromkeys([*columns, *LOCATION])
    )
    id_window = Window.partitionBy("id").orderBy("ingestion_date")

    def get_adjacent_values(date_column: str, offset: int) -> Column:
        is_listed = lead("ingestion_date", offset).over(id_window) == col(date_column)
        return when(is_listed, lead("values", offset).over(id_window))

    return (
        listings(projected.repartition("id"), within=["ingestion_date"])
        .select("id", "ingestion_date", struct(*columns).alias("values"))
        # The calendar has at most one row per day, so it is small enough to broadcast.
        .join(broadcast(calendar), "ingestion_date")
        .withColumns(
            {
                "previous_values": get_adjacent_values("previous_date", -1),
                "next_values": get_adjacent_values("next_date", 1),
            }
        )
    )


def steps(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair of consecutive snapshots and id present in either snapshot.

    ``before`` holds the column values on ``previous_date`` and is null for an added id. ``after``
    holds the values on ``ingestion_date`` and is null for a removed id.
    """
    timeline = build_timeline(silver, columns)
    null_values = lit(None).cast(timeline.schema["values"].dataType)

    def build_transition(
        from_date_column: str, to_date_column: str, before: Column, after: Column
    ) -> Column:
        return struct(
            col(to_date_column).alias("ingestion_date"),
            col(from_date_column).alias("previous_date"),
            before.alias("before"),
            after.alias("after"),
        )

    incoming_transition = when(
        col("previous_date").isNotNull(),
        build_transition(
            "previous_date", "ingestion_date", col("previous_values"), col("values")
        ),
    )
    removal_transition = when(
        col("next_date").isNotNull() & col("next_values").isNull(),
        build_transition("ingestion_date", "next_date", col("values"), null_values),
    )
    transitions = timeline.select(
        "id", inline(array(incoming_transition, removal_transition))
    )
    return transitions.filter(col("ingestion_date").isNotNull())
