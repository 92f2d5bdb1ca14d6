"""String templating and text normalisation for matching."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    reflect,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Replace each ``<name>`` placeholder with its field's value; nulls become empty strings."""
    parts = re.split(r"<(\w+)>", template)
    missing_fields = sorted(set(parts[1::2]) - set(fields))
    if missing_fields:
        raise ValueError(
            f"The template has slots without a field: {', '.join(missing_fields)}"
        )
    return concat_ws(
        "",
        *(fields[part] if index % 2 else lit(part) for index, part in enumerate(parts)),
    )


def normalise_text(text: Column) -> Column:
    """Normalise text to Unicode NFKC, lowercase it, and collapse and trim whitespace."""
    # Spark has no built-in NFKC function, but it bundles the ICU library for collations.
    nfkc = reflect(lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True))
    lowercased = lower(when(text.isNotNull(), nfkc))
    return trim(regexp_replace(lowercased, r"\p{IsWhite_Space}+", " "))


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def phone_digits(phone: Column, min_digits: int = 7) -> Column:
    """Extract the digits of a phone number, or null if there are fewer than ``min_digits``."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= min_digits, digits)


def website_host(url: Column) -> Column:
    """Extract the lowercase host of a URL without ``www.``, or null if there is none."""
    return blank_to_null(
        regexp_extract(lower(url), r"\A(?:https?://)?(?:www\.)?([^/?#]*)", 1)
    )
