"""Column expressions that extract the host and visible text of a raw web page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)

# Inline elements do not break a line of text; any other tag does.
_INLINE_TAGS = "a|abbr|b|cite|code|em|font|i|mark|small|span|strong|sub|sup|u"
_HIDDEN_CONTENT_PATTERN = (
    r"<(?:(script|style|title)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
_TAG_PATTERN = r"<[a-z/!?][^<>]*+>"

# Common HTML entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url_col: str) -> Column:
    """Return the URL's lowercase host without user info, port or ``www.``; null if it has none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return nullif(regexp_extract(lower(url_col), pattern, 1), lit(""))


def extract_visible_text(html_col: str) -> Column:
    """Return the page text, one line per block, stripped of tags, scripts, styles and comments."""
    without_inline_tags = regexp_replace(
        html_col, rf"(?i)</?(?:{_INLINE_TAGS})(?:\s[^<>]*+)?>", ""
    )
    lines = regexp_replace(
        without_inline_tags,
        rf"(?is)(?=<)(?:(?:{_HIDDEN_CONTENT_PATTERN}|{_TAG_PATTERN})\s*+)++",
        "\n",
    )
    for entity, character in _ENTITIES.items():
        lines = replace(lines, lit(entity), lit(character))
    return btrim(lines, lit("\n"))
