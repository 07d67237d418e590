"""Lenient, typed parsing of untrusted JSON using only built-in Spark functions.

With a typed schema, ``from_json`` parses quoted numbers as null, and one malformed value can
invalidate other fields. To avoid this, values are extracted as text one nesting level at a time
and then cast individually.

As text, the string ``"true"`` is indistinguishable from a boolean, and ``"{}"`` from an object.
``add_string_markers`` therefore prefixes every JSON string with a space, so that a value's first
character identifies its type. It also quotes numbers that the parser would reformat, such as
``1.50``, without adding the marker. All other functions in this module expect marked text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hashmark.functions.arrays import let
from hashmark.functions.numbers import finite_or_null

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_ARRAY_TYPE = ArrayType(StringType())
_STRING_MAP_TYPE = MapType(StringType(), StringType())

_INTEGER_PATTERN = r"\A *-?(?:0|[1-9][0-9]*) *\z"
_NUMBER_PATTERN = r"\A *-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
# Groups: unchanged text since the previous match, and the next number to quote (unless it is a key).
_REFORMATTED_NUMBER_PATTERN = (
    r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]))*+)"""
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
_UTC_TIMESTAMP_PATTERN = r"\A \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
# Groups: year, month, day, hour, minute, second, fraction, offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A (\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def add_string_markers(raw_json: Column) -> Column:
    """Prefix each JSON string with a space; spaces added after closing quotes are insignificant."""
    spaced = F.replace(raw_json, F.lit('"'), F.lit('" '))
    marked = F.replace(spaced, F.lit('\\" '), F.lit('\\"'))
    return F.regexp_replace(marked, _REFORMATTED_NUMBER_PATTERN, '$1"$2"')


def remove_string_markers(value: Column) -> Column:
    """Convert a marked array element or object member back to plain JSON text."""
    wrapped = F.to_json(F.array(content(value)))
    return (
        F.when(value.isNull(), "null")
        .when(is_string(value), F.regexp_extract(wrapped, r"(?s)\A\[(.*)\]\z", 1))
        .otherwise(_remove_nested_markers(value))
    )


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one strictly valid JSON value."""
    return _parse_with_sentinel(text, '"end"', StringType(), F.lit("end")).isNotNull()


def parse_strict_value(text: Column) -> Column:
    """Parse exactly one JSON value, dropping surrounding whitespace; null if invalid."""
    return _parse_with_sentinel(text, '"end"', StringType(), F.lit("end"))[0]


def parse_strict_array(text: Column) -> Column:
    """Parse exactly one strictly valid JSON array into its elements; null for any other text."""
    return _parse_with_sentinel(
        text, '["end"]', _STRING_ARRAY_TYPE, F.array(F.lit("end"))
    )[0]


def parse_strict_document(text: Column, keys: Sequence[str]) -> Column:
    """Like ``parse_strict_array``, but wrap a single object with any of ``keys`` in an array."""
    return let(
        parse_strict_value(text),
        lambda value: F.when(has_any_member(value, keys), F.array(value)),
    )


def has_any_member(value: Column, keys: Sequence[str]) -> Column:
    """Check whether the value is an object containing any of ``keys``, even with a null value."""
    object_keys = F.map_keys(F.from_json(value, _STRING_MAP_TYPE))
    return is_object(value) & F.arrays_overlap(
        object_keys, F.lit([_STRING_MARKER + key for key in keys])
    )


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return value.startswith(_STRING_MARKER)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return value.startswith("{")


def is_array(value: Column) -> Column:
    """Check whether the value is a JSON array."""
    return value.startswith("[")


def is_boolean(value: Column) -> Column:
    """Check whether the value is an unquoted JSON boolean."""
    return value.isin("true", "false")


def is_number(value: Column) -> Column:
    """Check whether the value is a JSON number or a numeric string, optionally space-padded."""
    return value.rlike(_NUMBER_PATTERN)


def parse_elements(value: Column) -> Column:
    """Parse a JSON array into its elements; null for non-arrays."""
    return F.when(is_array(value), F.from_json(value, _STRING_ARRAY_TYPE))


def parse_members(value: Column, keys: Iterable[str]) -> Column:
    """Parse the given object members into a struct for ``get_member``; null for non-objects."""
    schema = StructType(
        [StructField(_STRING_MARKER + key, StringType()) for key in keys]
    )
    return F.when(is_object(value), F.from_json(value, schema))


def get_member(parsed: Column, key: str) -> Column:
    """Look up a key in the result of ``parse_members`` or ``parse_all_members``."""
    return parsed[_STRING_MARKER + key]


def parse_all_members(value: Column) -> Column:
    """Parse all object members into a map for ``get_member``; null for non-objects.

    Duplicate keys keep their last value.
    """

    def deduplicate_keys(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        unique_entries = F.filter(
            F.map_entries(parsed),
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry.key
            ),
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(has_duplicates, F.map_from_entries(unique_entries)).otherwise(
            parsed
        )

    return F.when(
        is_object(value), let(F.from_json(value, _STRING_MAP_TYPE), deduplicate_keys)
    )


def member_names(value: Column) -> Column:
    """Return the keys of a JSON object; null for non-objects."""
    return F.when(
        is_object(value),
        F.transform(F.map_keys(F.from_json(value, _STRING_MAP_TYPE)), content),
    )


def content(string: Column) -> Column:
    """Strip the marker from a string value or object key."""
    return F.substr(string, F.lit(len(_STRING_MARKER) + 1))


def read_as(value: Column, data_type: DataType, strict_text: bool = False) -> Column:
    """Cast a value to a Spark type. Invalid values become null without affecting other fields.

    Numbers may be quoted and space-padded. Integers must have no fraction or exponent. Timestamps
    are ISO 8601 strings, in UTC unless they have an offset. For string columns, JSON strings are
    preserved exactly. Other values become compact JSON text with their original number formatting,
    or null if ``strict_text`` is set.
    """
    if isinstance(data_type, StringType):
        string = F.when(is_string(value), content(value))
        return (
            string if strict_text else string.otherwise(_remove_nested_markers(value))
        )
    if isinstance(data_type, IntegralType):
        return F.when(
            ~is_string(value) | value.rlike(_INTEGER_PATTERN), value.try_cast(data_type)
        )
    if isinstance(data_type, FractionalType):
        return F.when(is_number(value), finite_or_null(value.try_cast(data_type)))
    if isinstance(data_type, BooleanType):
        return F.when(is_boolean(value), value == "true")
    if isinstance(data_type, TimestampType):
        return _read_timestamp(value)
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return F.transform(
            parse_elements(value), lambda item: read_as(item, element_type, strict_text)
        )
    if isinstance(data_type, StructType):
        parsed = parse_members(value, data_type.names)
        typed_struct = let(
            parsed,
            lambda members: F.struct(*read_members(members, data_type, strict_text)),
        )
        return F.when(is_object(value), typed_struct)
    raise TypeError(f"cannot read JSON as {data_type.simpleString()}")


def read_members(
    parsed: Column, fields: Iterable[StructField], strict_text: bool = False
) -> list[Column]:
    """Return one typed, aliased column per field, extracted with ``get_member``."""
    return [
        read_as(get_member(parsed, f.name), f.dataType, strict_text).alias(f.name)
        for f in fields
    ]


def _remove_nested_markers(value: Column) -> Column:
    return F.regexp_replace(value, r'(?<!\\)(?:(") |"(-?[0-9][0-9.eE+-]*)")', "$1$2")


def _parse_with_sentinel(
    text: Column, sentinel_json: str, data_type: DataType, sentinel: Column
) -> Column:
    """Parse ``[text, sentinel]``, returning null unless it yields exactly those two values.

    ``from_json`` ignores trailing content after the first value. The sentinel is unmarked, so it
    cannot collide with marked text, and reaching it proves that the text was one complete value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]"))
    parsed = F.from_json(wrapped, ArrayType(data_type), _STRICT_JSON_OPTIONS)
    return let(
        parsed,
        lambda pair: F.when((F.size(pair) == 2) & (F.get(pair, 1) == sentinel), pair),
    )


def _read_timestamp(value: Column) -> Column:
    """Parse an ISO 8601 timestamp, normalizing uncommon formats to one Spark casts reliably."""

    def extract_group(group: int, default: str) -> Column:
        matched = F.nullif(
            F.regexp_extract(value, _ISO_TIMESTAMP_PATTERN, group), F.lit("")
        )
        return F.coalesce(matched, F.lit(default))

    date = F.when(
        value.rlike(_ISO_TIMESTAMP_PATTERN),
        F.regexp_replace(value, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T"),
    )
    time = F.concat_ws(
        ":", extract_group(4, "00"), extract_group(5, "00"), extract_group(6, "00")
    )
    normalized = F.concat(
        date, time, F.lit("."), extract_group(7, "0"), extract_group(8, "Z")
    )
    return (
        F.when(value.rlike(_UTC_TIMESTAMP_PATTERN), value)
        .otherwise(normalized)
        .try_cast(TimestampType())
    )
