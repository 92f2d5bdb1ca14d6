"""Standard brewery directory reports built on Silver and Gold.

Each snapshot is a full copy of the directory, so reports filter or group by date and never sum
across dates. Rankings break ties on their keys to keep results deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col

from hopyard.functions.dates import DateLike
from hopyard.operators.counting import aggregate_levels, count_by, sum_counts
from hopyard.operators.ranking import top_n_per_group, build_ranking_order, top_k
from hopyard.operators.snapshots import filter_partition
from hopyard.schemas import LOCATION, PARTITION_KEYS, build_schema
from hopyard.session import create_local_df

ROLLUP_LEVELS = {
    "state": ("country", "state"),
    "country_type": ("country", "brewery_type"),
    "country": ("country",),
    "type": ("brewery_type",),
    "all": (),
}


def preview(
    silver: DataFrame,
    date: DateLike,
    country: str | None = None,
    state: str | None = None,
    rows: int = 20,
) -> DataFrame:
    """Return arbitrary rows for a date and optional location. The scan stops at the row limit."""
    return filter_partition(silver, date, country, state).limit(rows)


def largest_groups(gold: DataFrame, date: DateLike, rows: int = 20) -> DataFrame:
    """Return the largest Gold groups for a date, given as a string or a date object."""
    group_columns = (*LOCATION, "brewery_type")
    group_counts = filter_partition(gold, date).select(
        *group_columns, "breweries_count"
    )
    return top_k(group_counts, rows, "breweries_count", *group_columns)


def join_listed_states(gold: DataFrame, states: Sequence[str]) -> DataFrame:
    """Inner join Gold to a list of states. Duplicate list entries produce duplicate rows."""
    state_lookup = create_local_df(
        gold.sparkSession, zip(states), build_schema(["state"])
    )
    # The filter is logically redundant, but unlike the join it is pushed down to the scan.
    return gold.filter(col("state").isin(list(states))).join(
        broadcast(state_lookup), "state"
    )


def top_listed_states(
    gold: DataFrame, date: DateLike, country: str, states: Sequence[str], rows: int = 10
) -> DataFrame:
    """Rank the given states of a country by brewery count."""
    matched_rows = join_listed_states(filter_partition(gold, date, country), states)
    return top_k(
        sum_counts(matched_rows, ["state"], "total_breweries"),
        rows,
        "total_breweries",
        "state",
    )


def top_cities(
    silver: DataFrame,
    date: DateLike,
    country: str,
    state: str,
    at_least: int = 3,
    rows: int = 20,
) -> DataFrame:
    """Return a state's top cities by brewery count, excluding counts below ``at_least``."""
    city_counts = count_by(
        filter_partition(silver, date, country, state), ["city"], "breweries", at_least
    )
    return top_k(city_counts, rows, "breweries", "city")


def types_per_state(gold: DataFrame, date: DateLike, country: str) -> DataFrame:
    """Count a country's breweries by state and type, with each state's most common type first."""
    totals = sum_counts(
        filter_partition(gold, date, country), ["state", "brewery_type"], "total"
    )
    return totals.orderBy(
        asc_nulls_last("state"), *build_ranking_order("total", "brewery_type")
    )


def state_list_totals(gold: DataFrame, state_lists: DataFrame) -> DataFrame:
    """Return brewery totals per state list, date and state, omitting states with no data.

    Each total is multiplied by the state's number of ``entries`` in the list. Both sides are
    pre-aggregated to state level, so duplicate entries do not cause join fan-out.
    """
    entry_counts = count_by(state_lists, ["list_name", *LOCATION], "entries")
    total = (col("entries") * col("breweries")).alias("total_breweries")
    return (
        sum_counts(gold, PARTITION_KEYS, "breweries")
        .join(entry_counts, list(LOCATION))
        .select("list_name", *PARTITION_KEYS, "entries", total)
    )


def top_types_per_state(gold: DataFrame, types: int = 3) -> DataFrame:
    """Return the top brewery types per state and date, with their share of the state total."""
    state_total = F.sum("breweries_count").over(Window.partitionBy(*PARTITION_KEYS))
    shares = gold.withColumn("share", col("breweries_count") / state_total)
    order = build_ranking_order("breweries_count", "brewery_type")
    top_types = top_n_per_group(shares, PARTITION_KEYS, order, types, "type_rank")
    return top_types.select(*gold.columns, "type_rank", "share")


def top_cities_per_state(
    silver: DataFrame, at_least: int = 3, cities: int = 20
) -> DataFrame:
    """Return the top cities by brewery count for each state and date."""
    city_counts = count_by(silver, [*PARTITION_KEYS, "city"], "breweries", at_least)
    order = build_ranking_order("breweries", "city")
    return top_n_per_group(city_counts, PARTITION_KEYS, order, cities, "city_rank")


def gold_rollup(gold: DataFrame) -> DataFrame:
    """Compute each date's totals at all ``ROLLUP_LEVELS`` in a single pass over Gold."""
    total = F.sum("breweries_count").alias("total")
    return aggregate_levels(gold, ROLLUP_LEVELS, total, within=["ingestion_date"])
