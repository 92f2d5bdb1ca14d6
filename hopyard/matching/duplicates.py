"""Find likely duplicate breweries with different ids, and group listings by operator.

The input must have one row per id, as returned by ``get_latest_listings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    struct,
)

from hopyard.functions.text import phone_digits, website_host
from hopyard.operators.components import connected_components, build_star_edges
from hopyard.operators.counting import count_by
from hopyard.operators.joins import salted_join
from hopyard.operators.similar_text import find_similar_texts
from hopyard.schemas import LOCATION
from hopyard.session import frees_scratch, materialize

# The pair count is quadratic in the listings that share a name, so use a low salting threshold.
_SAME_NAME_ROWS_PER_TASK = 1_000


@frees_scratch
def duplicate_pairs(listings: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all same-city listing pairs whose lowercased names are within ``max_edits`` edits.

    Distinct names are matched first, and listings are joined only to the matching names. This
    avoids generating pairs of listings that do not match.
    """
    valid_df = listings.filter((col("name") != "") & (col("city") != ""))
    blocking_key = struct(*LOCATION, lower("city").alias("city")).alias("block")
    listing_names = materialize(
        valid_df.select("id", blocking_key, lower("name").alias("text")), "named"
    )
    name_counts = materialize(
        count_by(listing_names, ["block", "text"], "listings"), "names"
    )

    exact_matches = name_counts.filter(col("listings") > 1).select(
        "block", "text", "text", lit(0)
    )
    matches = find_similar_texts(name_counts, max_edits).union(exact_matches)
    for suffix, text_col in (("a", "text"), ("b", "other_text")):
        ids_by_name = listing_names.toDF(f"id_{suffix}", "block", text_col)
        join_keys = ["block", text_col]
        matches = salted_join(
            ids_by_name,
            matches,
            join_keys,
            "inner",
            _SAME_NAME_ROWS_PER_TASK,
            sizes=name_counts,
        )
    return matches.filter((col("edits") > 0) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "edits",
    )


@frees_scratch
def linked_groups(listings: DataFrame) -> DataFrame:
    """Group listings that are transitively linked by a shared phone number or website.

    ``group_id`` is the minimum id in the group. An unlinked listing forms a singleton group.
    """
    contacts = array(phone_digits(col("phone")), website_host(col("website_url")))
    contacts_df = materialize(
        listings.select("id", contacts.alias("contacts")), "contacts"
    )
    members = (
        contacts_df.select("id", posexplode("contacts").alias("kind", "contact"))
        .filter(col("contact").isNotNull())
        .select(col("id").alias("node"), struct("kind", "contact").alias("key"))
    )
    groups = connected_components(build_star_edges(members)).toDF("id", "group_id")
    group_sizes = materialize(
        count_by(groups, ["group_id"], "group_size"), "group-sizes"
    )
    groups_with_size = salted_join(groups, group_sizes, ["group_id"], sizes=group_sizes)
    return contacts_df.join(groups_with_size, "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
