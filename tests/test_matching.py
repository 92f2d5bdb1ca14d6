"""Tests for fuzzy matching, connected components and entity resolution.

All names and contact details are synthetic.
"""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from hopyard.history.queries import LATEST_LISTINGS_SQL
from hopyard.matching.duplicates import duplicate_pairs
from hopyard.matching.entities import MatchPolicy, entity_members, resolve_entities
from hopyard.matching.queries import brewery_entity_resolution, duplicate_listing_pairs
from hopyard.operators.components import connected_components
from hopyard.operators.joins import salted_join
from hopyard.operators.similar_text import find_similar_texts
from hopyard.schemas import build_schema
from hopyard.session import create_local_df
from tests.building import DEFAULT_DATE, listing, silver
from tests.comparing import assert_rows_equal, connect_duckdb, find_connected_components


def edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowded_above", "rows_per_task"),
    [
        (2, 1000, 9999),
        (2, 12, 9999),
        (1, 4, 9999),
        (3, 60, 9999),
        (2, 1000, 7),
        (1, 12, 3),
    ],
)
def test_similar_texts_match_brute_force(
    spark, max_edits, crowded_above, rows_per_task
):
    rng = random.Random(max_edits)

    def generate_text() -> str:
        stem = "".join(rng.choices("aé🍺 ", k=rng.randint(0, 6)))
        return rng.choice(("{}", "{} ales", "old {}")).format(stem)

    texts = sorted({(rng.choice("xy"), generate_text()) for _ in range(500)})
    pairs = (
        (block, left, right, edits(left, right))
        for (block, left), (other_block, right) in combinations(texts, 2)
        if block == other_block
    )
    texts_df = create_local_df(spark, texts, build_schema(["block", "text"]))
    actual = find_similar_texts(
        texts_df, max_edits, crowded_above, rows_per_task
    ).collect()
    assert_rows_equal(
        [
            (block, *sorted((left, right)), distance)
            for block, left, right, distance in actual
        ],
        [pair for pair in pairs if pair[3] <= max_edits],
    )


def test_unsplit_bucket_is_compared_in_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(
        "hopyard.operators.similar_text._compare", lambda entries_df, _: entries_df
    )
    texts_df = spark.range(1000, 3000).selectExpr(
        "'x' AS block", "concat('ales', id) AS text"
    )
    entries_df = find_similar_texts(texts_df, 1, crowded_above=9999, rows_per_task=200)
    assert entries_df.groupBy("bucket").count().agg(F.max("count")).first()[0] < 600


def test_duplicate_pairs_match_brute_force(spark, extracts):
    listings_by_city = defaultdict(list)
    sql = f"SELECT id, name, country, state, city FROM ({LATEST_LISTINGS_SQL}) ORDER BY id"
    for listing_id, name, country, state, city in (
        connect_duckdb(extracts).execute(sql).fetchall()
    ):
        if name and city:
            listings_by_city[country, state, city.lower()].append(
                (listing_id, name.lower())
            )
    pairs = [
        (id_a, id_b, edits(name_a, name_b))
        for city_listings in listings_by_city.values()
        for (id_a, name_a), (id_b, name_b) in combinations(city_listings, 2)
    ]
    assert_rows_equal(
        duplicate_listing_pairs(spark, extracts),
        [pair for pair in pairs if pair[2] <= 2],
    )


def test_returns_all_duplicate_pairs_for_high_frequency_name(spark):
    names = ["Chain"] * 1_500 + ["chains"] * 3 + ["Other"]
    rows = [listing(f"b{n}", name=name, city="Rye") for n, name in enumerate(names)]
    pairs_df = duplicate_pairs(silver(spark, rows)).filter("id_a < id_b")
    assert_rows_equal(
        pairs_df.groupBy("edits").count(), [(0, 1_500 * 1_499 // 2 + 3), (1, 4_500)]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(
        [f"{prefix}{n}" for prefix in "aé￮🍺" for n in range(250)], 1_000
    )
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[301:600])]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(220)]
    edges_df = create_local_df(
        spark, [*edges, *edges[:9], ("loop", "loop")], build_schema("ab")
    )
    assert_rows_equal(
        connected_components(edges_df), find_connected_components(edges).items()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    skewed_df = spark.range(3_000).withColumn("key", join_key)
    lookup_df = spark.range(60).select(
        (col("id") % 30).alias("key"), col("id").alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_task=100)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter("key = 0")
    assert hot_key_df.select("task").distinct().count() >= 4


def test_salted_join_distributes_hundreds_of_hot_keys(spark):
    skewed_df = spark.range(30_000).withColumn("key", col("id") % 300)
    joined_df = salted_join(
        skewed_df, spark.range(300).toDF("key"), ["key"], rows_per_task=10
    )
    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partition_counts_df.filter("count > 1").count() == 300


def test_default_match_policy_requires_more_than_name_or_contact():
    assert MatchPolicy().sufficient_evidence() == [
        ("name", "address"),
        ("name", "position"),
        ("name", "phone", "website"),
        ("address", "position", "phone"),
        ("address", "position", "website"),
    ]


def test_match_policy_rejects_unreachable_threshold():
    with pytest.raises(ValueError, match="reaches 10"):
        MatchPolicy(threshold=10)


def test_entity_resolution_merges_duplicates_but_not_chains_or_neighbours(spark):
    def make_location(n: float) -> dict:
        return {
            "street": f"{n} Mill St",
            "city": "Rye",
            "latitude": 40 + n,
            "longitude": 9.0,
        }

    chain_fields = {"name": "Kettles", "website_url": "http://kettles.example"}
    silver_df = silver(
        spark,
        [
            listing(
                "a1",
                "2025-01-01",
                name="Otter Ales",
                phone="555 0100",
                **make_location(1),
            ),
            listing(
                "a2",
                name="THE OTER ALES",
                street="1 mill st.",
                city="RYE",
                latitude=None,
            ),
            listing(
                "a3",
                name="Otter-Ales",
                latitude=41.0003,
                longitude=9.0,
                state="Unknown",
            ),
            listing(
                "r1",
                "2025-01-01",
                name="Old Name",
                phone="555-0111",
                **make_location(2),
            ),
            listing(
                "r2",
                "2025-01-01",
                name="Renamed",
                phone="(555) 0111",
                **make_location(2),
            ),
            listing("n1", name="Next Door", **make_location(1)),
            listing("c1", **chain_fields, **make_location(3)),
            listing("c2", **chain_fields, **make_location(4)),
            *(
                listing(listing_id, name=None, latitude=0.0, longitude=0.0)
                for listing_id in ("z1", "z2", None)
            ),
        ],
    )
    members_df = entity_members(silver_df)
    expected_merges = {"a2": "a1", "a3": "a1", "r2": "r1"}
    assert_rows_equal(
        members_df.filter("id != entity_id").drop("listing"), expected_merges.items()
    )

    master_records = {
        row.entity_id: row for row in resolve_entities(silver_df).collect()
    }
    [null_id_member] = members_df.filter("id IS NULL").collect()
    assert set(master_records) == {
        "a1",
        "r1",
        "n1",
        "c1",
        "c2",
        "z1",
        "z2",
        null_id_member.entity_id,
    }
    otter_ales = master_records["a1"]
    assert (otter_ales.listings, otter_ales.first_seen, otter_ales.last_seen) == (
        3,
        "2025-01-01",
        DEFAULT_DATE,
    )
    assert (otter_ales.phone, otter_ales.latitude, otter_ales.state) == (
        "555 0100",
        41.0003,
        "North",
    )
    assert otter_ales.active and not master_records["r1"].active


def test_coincidental_and_conflicting_matches_are_not_merged(spark):
    def make_listing(
        listing_id: str, name: str, latitude: float | None, **overrides
    ) -> dict:
        return listing(
            listing_id, name=name, latitude=latitude, city="Springfield", **overrides
        )

    def make_contact(n: int) -> dict:
        return {
            "street": f"{n} Elm St",
            "phone": f"555 010{n}",
            "website_url": f"{n}.example",
        }

    rows = [
        make_listing("k1", "Kettles", None, street="100 Main St", state="Illinois"),
        make_listing(
            "k2", "Kettles", None, street="100 Main St", state="Massachusetts"
        ),
        make_listing("s1", "Elk Brewing", 10.0),
        make_listing("s2", "Oak Brewing", 10.0001),
        make_listing("v1", "Harbour Ales", 20.0, **make_contact(1)),
        make_listing("v2", "Harbor Ales", 20.0001, **make_contact(2)),
        make_listing("t1", "Meadow Ales", 30.0, **make_contact(3)),
        make_listing(
            "t2", "Medow Ales", 30.0001, **make_contact(3) | {"phone": "555 0199"}
        ),
    ]
    members_df = entity_members(silver(spark, rows))
    assert_rows_equal(
        members_df.filter("id != entity_id").select("id", "entity_id"), [("t2", "t1")]
    )


def test_listings_without_id_are_resolved_by_content(spark):
    rows = [
        listing(listing_id, name=f"{name} Brewing", latitude=float(n), state=name)
        for n, (listing_id, name) in enumerate(
            [("", "Fir"), ("", "Ash"), (None, "Yew"), (None, "Box")], 1
        )
    ]
    rows += [rows[0] | {"ingestion_date": "2025-01-01"}, rows[2] | {"id": "yew"}]
    master_df = resolve_entities(silver(spark, rows))
    expected = [
        ("Fir", 1, "2025-01-01"),
        ("Ash", 1, DEFAULT_DATE),
        ("Yew", 2, DEFAULT_DATE),
        ("Box", 1, DEFAULT_DATE),
    ]
    assert_rows_equal(master_df.select("state", "listings", "first_seen"), expected)


def test_every_listing_belongs_to_exactly_one_master_record(spark, extracts):
    sql = """
    SELECT count(DISTINCT nullif(id, '')) + count(*) FILTER (coalesce(id, '') = '')
    FROM (SELECT DISTINCT * EXCLUDE (ingestion_date) FROM silver_snapshots)
    """
    [(listing_count,)] = connect_duckdb(extracts).execute(sql).fetchall()
    master_records = brewery_entity_resolution(spark, extracts).collect()
    assert sum(row.listings for row in master_records) == listing_count
    assert len({row.entity_id for row in master_records}) == len(master_records)
