"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes, ignores content after the first value and returns
partial results for truncated input. These parsers return null unless the input is exactly one
complete document. If an object has duplicate keys, the last value is used.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from hopyard.schemas import build_schema

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_ANY_OBJECT = StructType([])
MEMBERS_TYPE = MapType(StringType(), StringType())

# Marks content inserted before parsing. It is random so that input data cannot spoof it.
_SENTINEL = secrets.token_hex(8)

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_END_OF_VALUE = r"\s*+[,}\]]"
# Integers and short decimals of moderate magnitude, which round-trip through Spark unchanged.
_PLAIN_NUMBER = r"(?:0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}\.(?:0|\d{0,7}[1-9]))"
_LOSSY_NUMBER = (
    rf"(?=[-\d])(?!{_PLAIN_NUMBER}{_END_OF_VALUE}){_NUMBER}(?={_END_OF_VALUE})"
)

STRING_TAG = "'"
# Maps the first character of a non-numeric tagged value to its JSON type.
_JSON_TYPES = {
    STRING_TAG: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _parse_in_envelope(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as the first of two sentinel-keyed members in an envelope object.

    The object has exactly those two members only if ``text`` is a single JSON value.
    """
    envelope_schema = build_schema(
        ("members", "rejected"), members=MapType(StringType(), data_type)
    )
    prefix = f'{{"members":{{"{_SENTINEL}<":'
    suffix = f',"{_SENTINEL}>":null}}}}'
    return from_json(
        concat(lit(prefix), text, lit(suffix)), envelope_schema, _STRICT_OPTIONS
    )


def _is_valid_envelope(envelope: Column) -> Column:
    keys_match = map_keys(envelope["members"]) == lit(
        [f"{_SENTINEL}<", f"{_SENTINEL}>"]
    )
    return keys_match & envelope["rejected"].isNull()


def _unwrap_envelope(envelope: Column) -> Column:
    return envelope["members"][f"{_SENTINEL}<"]


def parse_document(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as exactly one valid JSON document of ``data_type``, or return null."""
    return _evaluate_once(
        _parse_in_envelope(text, data_type),
        lambda envelope: when(_is_valid_envelope(envelope), _unwrap_envelope(envelope)),
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse like :func:`parse_document`, but a type mismatch nulls only the affected field."""
    is_object = _evaluate_once(
        _parse_in_envelope(text, _ANY_OBJECT), _is_valid_envelope
    )
    return _evaluate_once(
        _parse_in_envelope(text, schema),
        lambda envelope: when(
            _is_valid_envelope(envelope) | is_object, _unwrap_envelope(envelope)
        ),
    )


def parse_object_array(text: Column, element_type: DataType) -> Column:
    """Parse a JSON array containing only objects; return null for any other input."""
    return _evaluate_once(
        parse_document(text, ArrayType(element_type)),
        lambda objects: when(~exists(objects, lambda item: item.isNull()), objects),
    )


def parse_objects(text: Column, schema: StructType) -> Column:
    """Parse like :func:`parse_object_array`, treating a single object as a one-element array."""
    singleton_array = _evaluate_once(
        parse_document(text, schema), lambda item: when(item.isNotNull(), array(item))
    )
    return coalesce(parse_object_array(text, schema), singleton_array)


def parse_array(text: Column, schema: StructType) -> Column:
    """Parse a JSON array, with non-object elements as null; return null for any other input."""
    parsed_elements = transform(
        parse_document(text, ArrayType(StringType())),
        lambda item: parse_document(item, schema),
    )
    return coalesce(parse_document(text, ArrayType(schema)), parsed_elements)


def array_length(text: Column) -> Column:
    """Return the length of a JSON array, or null for any other input."""
    return array_size(parse_array(text, _ANY_OBJECT)).cast("long")


def keep_number_text(text: Column) -> Column:
    """Encode numbers as sentinel-prefixed strings if reading them as text would alter them.

    Spark converts such numbers via a double, so ``0.00012`` would become ``1.2E-4``. Every field
    parsed from the result must be passed through :func:`restore_number_text`.
    """
    # Each match is anchored to the end of the previous one and skips over string literals.
    skip_pattern = rf'(?:[^":,\[]++|"{_REST_OF_STRING}|[:,\[](?!\s*+{_LOSSY_NUMBER}))*+'
    encoded = regexp_replace(
        text, rf"\G({skip_pattern}[:,\[]\s*+)({_NUMBER})", f'$1"{_SENTINEL}$2"'
    )
    # Few documents contain such numbers, and a regex search is much cheaper than a replace.
    return when(text.rlike(rf"[:,\[]\s*+{_LOSSY_NUMBER}"), encoded).otherwise(text)


def restore_number_text(field: Column) -> Column:
    """Restore numbers encoded by :func:`keep_number_text` at any depth in a string field."""
    restored = regexp_replace(field, f'"{_SENTINEL}([^"]*)"|{_SENTINEL}', "$1")
    return when(field.contains(_SENTINEL), restored).otherwise(field)


def restore_number_fields(struct_column: str, schema: StructType) -> list[Column]:
    """Expand a struct's string fields into columns, applying :func:`restore_number_text`."""
    return [
        restore_number_text(col(struct_column)[name]).alias(name)
        for name in schema.names
    ]


def tag_strings(text: Column) -> Column:
    """Prefix every string and key with ``STRING_TAG`` so values read as text keep their type."""
    return regexp_replace(text, f'"({_REST_OF_STRING}?)', f'"{STRING_TAG}$1')


def json_type(tagged: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    type_map = create_map(
        *(lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    type_name = coalesce(type_map[substring(tagged, 1, 1)], lit("number"))
    return when(tagged.isNull(), "null").otherwise(type_name)


def deduplicate_keys(members: Column) -> Column:
    """Deduplicate the keys of a parsed object, keeping the last value for each."""

    def keep_last_entries(parsed: Column) -> Column:
        keys, count = map_keys(parsed), size(parsed)
        last_entries = F.filter(
            map_entries(parsed),
            lambda entry, index: array_position(reverse(keys), entry["key"])
            == count - index,
        )
        has_duplicates = size(array_distinct(keys)) < count
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(parsed)

    return _evaluate_once(members, keep_last_entries)


def schema_for_paths(paths: Iterable[str]) -> StructType:
    """Build the minimal nested schema with a string field at each dotted path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, dot, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).extend([subpath] if dot else [])
    schema = StructType()
    for key, subpaths in subpaths_by_key.items():
        schema.add(key, schema_for_paths(subpaths) if subpaths else StringType())
    return schema
