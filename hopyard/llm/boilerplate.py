"""Line deduplication by site-relative frequency.

A line that appears on a large fraction of a site's pages is treated as boilerplate, such as a menu,
footer or notice. The same line is kept on sites where it is rare. Lines are counted by hash, with
partial aggregation before the shuffle.

The boilerplate table grows with the number of sites, not pages. When small enough, it is broadcast
to avoid shuffling the text. Otherwise it is joined by page, so that large sites do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hopyard.llm.frames import MOST_BROADCAST_KEYS, unique_column_name
from hopyard.session import frees_scratch, materialize

_TRIM_CHARACTERS = " \t\r\x0b\x0c"
# Each line lookup scans its site's entire list. Above this length, a shuffle is cheaper.
_MAX_BROADCAST_LINES_PER_SITE = 500


def drop_boilerplate(
    pages: DataFrame,
    site: str,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    key: str = "doc_id",
    text: str = "text",
    count_as: str = "lines_dropped",
    copies_as_one: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their site's pages.

    A line must also appear on at least ``min_pages`` pages, since on a tiny site any line exceeds
    the ratio. Lines are split on line feeds, trimmed for comparison and counted once per page.
    Blank lines are always kept.

    All rows and columns are returned, with the cleaned text. The number of removed lines is written
    to ``count_as``, replacing that column if it exists. Each row counts as a page, including
    duplicates and rows with a null id. Null text stays null, a page containing only boilerplate
    becomes empty, and pages with a null site are grouped as one site.

    With ``copies_as_one``, pages with the same lines within a site count as a single page. Enable
    it when running before deduplication, or heavily duplicated text is removed as boilerplate.
    """
    # Page hash collisions within a site are harmless: they only add boilerplate the page lacks.
    page_key = struct(
        xxhash64(site).alias("site"), xxhash64(key, text).alias("content")
    )
    nonblank_lines = F.filter(split(text, "\n"), lambda line: _trim_line(line) != "")
    line_hashes = array_distinct(transform(nonblank_lines, _line_hash))
    hashed = pages.select(page_key.alias("page"), line_hashes.alias("lines"))
    boilerplate = _lines_to_drop(hashed, max_ratio, min_pages, copies_as_one)

    join_key, boilerplate_col, lines_col, retained_col = (
        unique_column_name(pages, name) for name in ("page", "doomed", "lines", "kept")
    )
    by_site = "site" in boilerplate.columns
    lookup = boilerplate.toDF(join_key, boilerplate_col).hint(
        "broadcast" if by_site else "shuffle_hash"
    )
    joined = (
        pages.withColumn(join_key, page_key["site"] if by_site else page_key)
        .join(lookup, join_key, "left")
        .withColumn(
            lines_col, when(col(boilerplate_col).isNotNull(), split(text, "\n"))
        )
        .withColumn(
            retained_col,
            F.filter(
                lines_col,
                lambda line: ~array_contains(boilerplate_col, _line_hash(line)),
            ),
        )
    )
    num_dropped = coalesce(array_size(lines_col) - array_size(retained_col), lit(0))
    cleaned_text = when(num_dropped > 0, array_join(retained_col, "\n")).otherwise(
        col(text)
    )
    return joined.withColumns({text: cleaned_text, count_as: num_dropped}).drop(
        join_key, boilerplate_col, lines_col, retained_col
    )


@frees_scratch
def _lines_to_drop(
    hashed: DataFrame, max_ratio: float, min_pages: int, copies_as_one: bool
) -> DataFrame:
    """Return boilerplate ``lines`` per ``site`` if small enough to broadcast, else per ``page``."""
    hashed = materialize(hashed, "line-hashes")
    page_lines = hashed.select("page.site", "lines")
    if copies_as_one:
        page_lines = materialize(page_lines.distinct(), "distinct-pages")
    boilerplate = materialize(
        _find_frequent_lines(page_lines, max_ratio, min_pages), "boilerplate"
    )

    per_site = boilerplate.groupBy("site")
    total, max_per_site = per_site.count().agg(F.sum("count"), F.max("count")).first()
    if not total or (
        total <= MOST_BROADCAST_KEYS and max_per_site <= _MAX_BROADCAST_LINES_PER_SITE
    ):
        return per_site.agg(collect_list("line").alias("lines"))
    occurrences = hashed.select("page", "page.site", explode("lines").alias("line"))
    matches = occurrences.join(boilerplate, ["site", "line"], "left_semi")
    return matches.groupBy("page").agg(collect_set("line").alias("lines"))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site``, ``line`` pairs that are too frequent in the materialized ``pages``."""
    page_counts = materialize(
        pages.groupBy("site").agg(count("*").alias("pages")), "sites"
    )
    line_counts = (
        pages.select("site", explode("lines").alias("line"))
        .groupBy("site", "line")
        .count()
    )
    # Spark broadcasts materialized tables if they are small; otherwise it splits skewed join keys.
    frequent = line_counts.filter(col("count") >= min_pages).join(page_counts, "site")
    return frequent.filter(col("count") / col("pages") > max_ratio).select(
        "site", "line"
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARACTERS))


def _line_hash(line: Column) -> Column:
    return xxhash64(_trim_line(line))
