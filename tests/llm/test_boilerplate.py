"""Tests for per-site boilerplate removal and HTML text extraction, on synthetic hosts and pages."""

from __future__ import annotations

import random

import pytest

from hopyard.llm.boilerplate import drop_boilerplate
from hopyard.llm.markup import extract_host, extract_visible_text
from hopyard.session import session_defaults
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import reference_remove_boilerplate
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_extra_columns

SCHEMA = "doc_id long, host string, text string"


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    rows = [
        (1, "shop", "Menu\nfirst\n\nhalf"),
        (2, "shop", " Menu\r\nsecond\n\nhalf\nMenu"),
        (3, "shop", "Menu"),
        (4, "shop", "echo\necho\necho\n"),
        (5, "blog", "Menu\npost"),
    ]
    assert_rows_equal(
        drop_boilerplate(
            create_df(spark, SCHEMA, rows), "host", max_ratio=0.5, min_pages=2
        ),
        [
            (1, "shop", "first\n\nhalf", 1),
            (2, "shop", "second\n\nhalf", 2),
            (3, "shop", "", 1),
            (4, "shop", "echo\necho\necho\n", 0),
            (5, "blog", "Menu\npost", 0),
        ],
    )


@pytest.mark.parametrize("copies_as_one", [False, True])
@pytest.mark.parametrize("broadcast_below", ["-1", "10m"])
def test_edge_case_pages_match_brute_force(
    spark, monkeypatch, broadcast_below, copies_as_one
):
    if broadcast_below == "-1":
        monkeypatch.setattr("hopyard.llm.boilerplate.MOST_BROADCAST_KEYS", 0)
    rng = random.Random(0)
    lines = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        f"line {n}" for n in range(20)
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(300)]
    texts += [None, "\n".join(f"line {n}" for n in range(30_000))]
    hosts = ["big"] * 5 + ["small", "small", None]
    rows = [
        (rng.choice((n, n, 7, None)), rng.choice(hosts), t) for n, t in enumerate(texts)
    ]
    rows += rows[:20]
    extra_columns = ("page", "doomed", "kept", "site", "lines", "count")
    pages = with_extra_columns(
        create_df(spark, SCHEMA, rows), "lines_dropped", *extra_columns
    )
    with session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_below}
    ):
        actual = drop_boilerplate(
            pages, "host", 0.09, 4, copies_as_one=copies_as_one
        ).collect()
    expected = reference_remove_boilerplate(rows, 0.09, 4, copies_as_one)
    assert 100 < sum(row[3] > 0 for row in expected) < 300
    assert_rows_equal(
        actual, [(*row, *["clutter"] * len(extra_columns)) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(create_df(spark, SCHEMA, []), "host").collect() == []


def test_extracts_normalized_host_from_url(spark):
    expected_hosts = {
        "HTTPS://WWW.Shop.example:8080/a?b#c": "shop.example",
        "http://user@m.shop.example?to=x@y": "m.shop.example",
        "//[::1]/a": "[::1]",
        "/no/host": None,
        None: None,
    }
    urls = create_df(spark, "url string", zip(expected_hosts))
    assert_rows_equal(urls.select("url", extract_host("url")), expected_hosts.items())


def test_extracts_one_line_per_html_block(spark):
    expected_texts = {
        '<title>T</title><script>a="</p>"</script><P>One <b>bold</b> <a href="/">link</a>': (
            "One bold link"
        ),
        "<li>a</li>\n <li>b<br>c<!-- <p>unseen --></li>": "a\nb\nc",
        "1 < 2 &amp;lt; &copy; 3 > 2": "1 < 2 &lt; © 3 > 2",
        "open<style>never closed": "open",
        "<p>" * 20_000 + "deep": "deep",
        "": "",
        None: None,
    }
    pages = create_df(spark, "html string", zip(expected_texts))
    assert_rows_equal(
        pages.select("html", extract_visible_text("html")), expected_texts.items()
    )
