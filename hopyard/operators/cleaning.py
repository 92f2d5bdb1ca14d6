"""Normalise raw directory records and deduplicate them by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, trim

from hopyard.operators.ranking import top_n_per_group
from hopyard.schemas import LOCATION, RECORD_FIELDS, UNKNOWN


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one record type. Any column that is not ``required`` may be absent.

    Attributes:
        key: deduplication key; all records with a null key are treated as duplicates of each other.
        version: the record with the highest value is kept. Values are compared without parsing.
        required: columns that must exist, although they may contain nulls.
        trimmed: columns to cast to string and trim.
        numeric: columns to cast to double.
        defaults: replacement values for nulls, by column.
        output: output columns. They also break ties on ``version``, in this order.
    """

    key: str
    version: str
    required: tuple[str, ...]
    trimmed: tuple[str, ...]
    numeric: tuple[str, ...]
    defaults: Mapping[str, str]
    output: tuple[str, ...]

    @property
    def precedence(self) -> tuple[str, ...]:
        """The sort columns used to rank records with the same key."""
        return (self.version, *(column for column in self.output if column != self.key))


_COORDINATES = ("longitude", "latitude")

BREWERY_RULES = CleaningRules(
    key="id",
    version="updated_at",
    required=("id", "name", *LOCATION, *_COORDINATES),
    trimmed=tuple(
        name for name in RECORD_FIELDS if name not in (*_COORDINATES, "updated_at")
    ),
    numeric=_COORDINATES,
    defaults=dict.fromkeys(LOCATION, UNKNOWN),
    # The columns of a cleaned brewery record.
    output=(
        "id",
        "name",
        "brewery_type",
        "street",
        "city",
        "state",
        "postal_code",
        "country",
        "longitude",
        "latitude",
        "phone",
        "website_url",
    ),
)

# Records that tie on all columns through ``country`` fall into the same Gold group whichever is
# kept, so count-only jobs can prune the remaining columns before the shuffle.
COUNTING_RULES = replace(
    BREWERY_RULES,
    output=BREWERY_RULES.output[: BREWERY_RULES.output.index("country") + 1],
)


def _get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    existing = set(df.columns)
    return [column for column in columns if column in existing]


def trim_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to string and trim ASCII spaces. Tabs and other whitespace are preserved."""
    return df.withColumns(
        {c: trim(col(c).cast("string")) for c in _get_existing_columns(df, columns)}
    )


def cast_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to double. Non-numeric values become null, regardless of ANSI mode."""
    return df.withColumns(
        {c: col(c).try_cast("double") for c in _get_existing_columns(df, columns)}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Fill nulls with each column's default. Empty strings are left unchanged."""
    return df.withColumns(
        {c: coalesce(c, lit(defaults[c])) for c in _get_existing_columns(df, defaults)}
    )


def select_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(*_get_existing_columns(df, columns))


def keep_best(
    df: DataFrame, keys: Sequence[str], precedence: Iterable[str]
) -> DataFrame:
    """Keep the top row per key by the existing ``precedence`` columns (descending, nulls last)."""
    return top_n_per_group(
        df, keys, [desc_nulls_last(c) for c in _get_existing_columns(df, precedence)]
    )


def normalise(df: DataFrame, rules: CleaningRules = BREWERY_RULES) -> DataFrame:
    """Apply the row-level cleaning steps: trim, cast and fill defaults."""
    missing = [column for column in rules.required if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The records lack required columns: {', '.join(missing)}"
        )
    return (
        df.transform(trim_strings, rules.trimmed)
        .transform(cast_numbers, rules.numeric)
        .transform(fill_defaults, rules.defaults)
    )


def clean_records(
    df: DataFrame, rules: CleaningRules = BREWERY_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Normalise the records and deduplicate them by key, with a single shuffle.

    ``within`` names columns, such as the run date, whose groups are cleaned independently. An input
    with no columns, which schema inference produces for empty data, is returned unchanged.
    """
    if not df.columns:
        return df
    return (
        normalise(df, rules)
        .transform(keep_best, [rules.key, *within], rules.precedence)
        .transform(select_present, [*within, *rules.output])
    )
