"""Entity resolution: match listings across ids and dates and build a master record per brewery.

Two listings match if the weights of their matching attributes reach a threshold. Rather than score
pairs, the job derives every minimal attribute combination that reaches it and uses each as a join
key. This finds all matches without pairing the many branches of a chain that share only a website.
A match is then dropped if too many other attributes conflict. Listings with the same id belong to
the same brewery, and matches are transitive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations, product
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    inline,
    least,
    length,
    lit,
    md5,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from hopyard.functions.sphere import (
    AXES,
    grid_cell,
    is_plausible_position,
    squared_length,
    to_cartesian,
)
from hopyard.functions.text import blank_to_null, phone_digits, website_host, words
from hopyard.operators.components import connected_components, build_star_edges
from hopyard.operators.joins import salted_join
from hopyard.operators.similar_text import find_similar_texts
from hopyard.operators.snapshots import get_distinct_dates
from hopyard.quality.silver import has_unknown_location
from hopyard.schemas import ATTRIBUTE_COLUMNS, LOCATION
from hopyard.session import frees_scratch, materialize

_COORDINATES = ("longitude", "latitude")
# Points closer than a quarter of a cell share a cell in at least one of four staggered grids.
_GRID_SHIFTS = (0.0, 0.25, 0.5, 0.75)
# Generic words that describe the type of business rather than identify it.
_INDUSTRY_STOP_WORDS = (
    "ale ales and beer beers brasserie brauerei brew brewers brewery brewhouse brewing brewpub "
    "co company craft inc llc ltd pub taproom works"
).split()


@dataclass(frozen=True)
class MatchPolicy:
    """Weights and thresholds that decide whether two listings are the same brewery.

    By default a match needs a similar name plus the address, the position, or both phone and
    website. If the name differs, as after a rename, it needs address, position and a contact field.

    Attributes:
        weights: match weights for name, address, position, phone and website.
        threshold: minimum total weight for two listings to match.
        veto: total weight of conflicting address, position, phone and website that rejects a match.
        name_edits: maximum edit distance between names, ignoring case, punctuation and "the".
        letters_per_edit: letters required per edit, excluding stop words such as "brewing".
        position_km: positions within this distance always match; those seven times as far never do.
        conflict_km: positions further apart than this conflict.
    """

    weights: Mapping[str, int] = field(
        default_factory=lambda: {
            "name": 3,
            "address": 2,
            "position": 2,
            "phone": 1,
            "website": 1,
        }
    )
    threshold: int = 5
    veto: int = 3
    name_edits: int = 2
    letters_per_edit: int = 4
    position_km: float = 0.06
    conflict_km: float = 1.0

    def __post_init__(self) -> None:
        if not self.sufficient_evidence():
            raise ValueError(f"No combination of weights just reaches {self.threshold}")

    def sufficient_evidence(self) -> list[tuple[str, ...]]:
        """Return the minimal attribute combinations whose total weight reaches the threshold."""
        get_weight = self.weights.__getitem__
        return [
            attrs
            for size in range(1, len(self.weights) + 1)
            for attrs in combinations(self.weights, size)
            if 0
            <= sum(map(get_weight, attrs)) - self.threshold
            < min(map(get_weight, attrs))
        ]


DEFAULT_POLICY = MatchPolicy()


@frees_scratch
def resolve_entities(
    silver: DataFrame, policy: MatchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build one master record per brewery from its listings across all ids and dates.

    Each attribute comes from the latest listing that has it. Coordinates are taken as a pair, as
    are country and state. ``listings`` counts the entity's members, as in :func:`entity_members`,
    and ``active`` indicates whether any of them appear in the latest snapshot.
    """
    variants = _materialize_variants(silver)
    master_df = _build_master_records(
        variants.join(_assign_entity_ids(variants, policy).drop("id"), "listing")
    )
    return master_df.withColumn(
        "active", col("last_seen").isin(get_distinct_dates(silver)[-1:])
    )


@frees_scratch
def entity_members(
    silver: DataFrame, policy: MatchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``id``, ``entity_id`` and ``listing`` for every listing in any snapshot.

    ``listing`` is the id or, if the id is null or empty, a surrogate key made of "~" and a hash of
    the row's values. ``entity_id`` is the entity's minimum ``listing``.
    """
    return _assign_entity_ids(_materialize_variants(silver), policy)


def _materialize_variants(silver: DataFrame) -> DataFrame:
    """Materialize each id's distinct versions and their date ranges: far fewer rows than Silver."""
    date = col("ingestion_date").try_cast("date")
    surrogate_key = concat(lit("~"), md5(to_json(struct("id", *ATTRIBUTE_COLUMNS))))
    variants = (
        silver.groupBy("id", *ATTRIBUTE_COLUMNS)
        .agg(F.min(date).alias("first_seen"), F.max(date).alias("last_seen"))
        .withColumn("listing", coalesce(blank_to_null(col("id")), surrogate_key))
    )
    return materialize(variants, "variants")


def _assign_entity_ids(variants: DataFrame, policy: MatchPolicy) -> DataFrame:
    profiles = materialize(_build_match_profiles(variants, policy), "profiles")
    match_keys = _filter_shared_keys(
        _build_match_keys(profiles, policy.sufficient_evidence())
    )
    edges = _build_match_edges(match_keys, policy).toDF("one", "other")
    valid_edges = edges.filter(
        _conflict_weight(col("one"), col("other"), policy) < policy.veto
    )
    entities = connected_components(valid_edges.select("one.listing", "other.listing"))
    return (
        variants.select("listing", "id")
        .distinct()
        .join(entities.toDF("listing", "entity_id"), "listing", "left")
        .select("id", coalesce("entity_id", "listing").alias("entity_id"), "listing")
    )


def _conflict_weight(left: Column, right: Column, policy: MatchPolicy) -> Column:
    """Sum the weights of the attributes that are non-null in both nodes and conflict."""
    conflicts = {
        attr: left[attr] != right[attr] for attr in ("address", "phone", "website")
    }
    deltas = (left["point"][axis] - right["point"][axis] for axis in AXES)
    conflicts["position"] = squared_length(deltas) > policy.conflict_km**2
    penalties = (
        when(conflicts[attr], policy.weights.get(attr, 0)).otherwise(0)
        for attr in conflicts
    )
    return reduce(add, penalties)


def _build_master_records(variants: DataFrame) -> DataFrame:
    independent_cols = [
        column for column in ATTRIBUTE_COLUMNS if column not in _COORDINATES + LOCATION
    ]
    validity_checks = {
        **{(column,): col(column) != "" for column in independent_cols},
        _COORDINATES: is_plausible_position(col("latitude"), col("longitude")),
        LOCATION: ~has_unknown_location(),
    }
    latest_values = {
        column: F.max(struct(coalesce(is_valid, lit(False)), "last_seen", *columns))[
            column
        ]
        for columns, is_valid in validity_checks.items()
        for column in columns
    }
    return variants.groupBy("entity_id").agg(
        *(latest_values[column].alias(column) for column in ATTRIBUTE_COLUMNS),
        count_distinct("listing").alias("listings"),
        F.min("first_seen").cast("string").alias("first_seen"),
        F.max("last_seen").cast("string").alias("last_seen"),
    )


def _build_match_profiles(variants: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Normalise the attributes used for matching."""
    latitude = col("latitude")
    longitude = col("longitude")

    def normalise_text(column: str) -> Column:
        return blank_to_null(array_join(array_remove(words(col(column)), "the"), " "))

    def get_position_cell(shift: float) -> Column:
        cell = grid_cell(policy.position_km * len(_GRID_SHIFTS), shift)
        return when(is_plausible_position(latitude, longitude), cell)

    region = concat_ws(", ", *map(normalise_text, LOCATION))
    return variants.withColumns(to_cartesian(latitude, longitude)).select(
        "listing",
        normalise_text("name").alias("name"),
        concat(
            normalise_text("street"),
            lit(", "),
            normalise_text("city"),
            lit(", "),
            region,
        ).alias("address"),
        when(is_plausible_position(latitude, longitude), struct(*AXES)).alias("point"),
        array(*map(get_position_cell, _GRID_SHIFTS)).alias("position"),
        phone_digits(col("phone")).alias("phone"),
        website_host(col("website_url")).alias("website"),
    )


def _build_match_keys(
    profiles: DataFrame, rules: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Return ``node``, ``key`` and ``name`` per profile and rule whose attributes are all non-null.

    The key is a hash of the rule's attributes other than the name. Two nodes match if they have the
    same key and similar names; the name is empty for rules that do not use it. A node is a struct
    of the listing and the attributes checked for conflicts.
    """

    def get_key_columns(attr: str) -> list[Column]:
        if attr == "position":
            return [col(attr)[grid_idx] for grid_idx in range(len(_GRID_SHIFTS))]
        return [col(attr)]

    key_structs = []
    for rule in rules:
        name = col("name") if "name" in rule else lit("")
        for key_parts in product(
            *(get_key_columns(attr) for attr in rule if attr != "name")
        ):
            is_complete = reduce(
                and_, (part.isNotNull() for part in key_parts), lit(True)
            )
            key = when(is_complete, xxhash64(lit(len(key_structs)), *key_parts))
            key_structs.append(struct(key.alias("key"), name.alias("name")))
    node = struct("listing", "address", "point", "phone", "website").alias("node")
    return profiles.select(node, inline(array(*key_structs))).dropna()


def _filter_shared_keys(match_keys: DataFrame) -> DataFrame:
    """Drop keys that belong to a single listing, which is the case for nearly all keys."""
    listing_hash = xxhash64("node.listing")
    key_flags = match_keys.groupBy("key").agg(
        (F.min(listing_hash) < F.max(listing_hash)).alias("several")
    )
    shared_keys = materialize(key_flags.filter("several").select("key"), "shared-keys")
    return match_keys.join(shared_keys, "key", "left_semi")


def _build_match_edges(match_keys: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Build edges between nodes that share a key and have equal or similar names."""

    def count_significant_letters(name_col: str) -> Column:
        significant_words = F.filter(
            split(name_col, " "), lambda word: ~word.isin(_INDUSTRY_STOP_WORDS)
        )
        return length(array_join(significant_words, ""))

    keyed_nodes = match_keys.selectExpr(
        "node", "struct(key AS block, name AS text) AS key"
    )
    members = materialize(keyed_nodes, "namesakes")
    min_nodes = (
        members.groupBy("key").agg(F.min("node").alias("node")).select("key.*", "node")
    )
    names = materialize(min_nodes, "names")
    min_letters = col("edits") * policy.letters_per_edit
    matches = find_similar_texts(names.drop("node"), policy.name_edits)
    matches = matches.filter(
        least(
            count_significant_letters("text"), count_significant_letters("other_text")
        )
        >= min_letters
    )
    for text_col, node_col in (("text", "node"), ("other_text", "other_node")):
        nodes_by_name = names.toDF("block", text_col, node_col)
        matches = salted_join(
            materialize(matches, "similar-names"), nodes_by_name, ["block", text_col]
        )
    return build_star_edges(members).union(matches.select("node", "other_node"))
