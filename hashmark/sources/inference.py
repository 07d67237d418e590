"""Schema inference and drift detection for feeds, since the API declares no schema."""

from __future__ import annotations

import enum
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from hashmark.functions import json_text
from hashmark.operators.joins import lookup
from hashmark.sources.responses import ScreenedResponses, screen_responses
from hashmark.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    RAW_FEEDS,
    STRING,
    TIMESTAMP,
    Feed,
)
from hashmark.storage import materialize, rolling_stage

# Strings that the API sends in place of a missing number.
PLACEHOLDERS = ("", "n/a", "--", "NaN")

_DRIFT_KINDS = ("numbers", "quoted_numbers", "strings", "booleans", "nested", "nulls")

# The path to a value within a record, as field names; None represents array elements.
_Path = tuple[str | None, ...]


class _ValueKind(enum.IntFlag):
    """Flags for the value types observed at a path, combined with bitwise OR."""

    INTEGER = enum.auto()
    FRACTION = enum.auto()
    BOOLEAN = enum.auto()
    TIMESTAMP = enum.auto()
    TEXT = enum.auto()
    OBJECT = enum.auto()
    ARRAY = enum.auto()


# Any other combination of types falls back to string.
_SCALAR_TYPES = {
    _ValueKind.INTEGER: BIGINT,
    _ValueKind.FRACTION: DOUBLE,
    _ValueKind.INTEGER | _ValueKind.FRACTION: DOUBLE,
    _ValueKind.BOOLEAN: BOOLEAN,
    _ValueKind.TIMESTAMP: TIMESTAMP,
}


def schema_drift(responses: DataFrame, feeds: Sequence[Feed] = RAW_FEEDS) -> DataFrame:
    """Count accepted records by value type, for each dataset and top-level field.

    ``absent`` counts the records missing the field, and ``responses_with`` counts the responses in
    which at least one record has it. Document feeds have no records and are excluded.
    """
    feeds = [feed for feed in feeds if feed.required]
    screened = screen_responses(
        responses.filter(F.col("dataset").isin([f.name for f in feeds])), feeds
    )
    value = F.col("value")
    kind = (
        F.when(value.isNull(), "nulls")
        .when(json_text.is_object(value) | json_text.is_array(value), "nested")
        .when(json_text.is_boolean(value), "booleans")
        .when(~json_text.is_string(value), "numbers")
        .when(json_text.is_number(value), "quoted_numbers")
        .otherwise("strings")
    )
    field_counts = materialize(
        screened.accepted()
        .select(
            "dataset",
            "response_id",
            F.explode(json_text.parse_all_members(F.col("record"))),
        )
        .withColumn("kind", kind)
        .groupBy("dataset", "key", "response_id")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in _DRIFT_KINDS))
        .groupBy("dataset", json_text.content(F.col("key")).alias("field"))
        .agg(
            *(F.sum(name).alias(name) for name in _DRIFT_KINDS),
            F.count("*").alias("responses"),
        )
        .withColumn("present", sum(map(F.col, _DRIFT_KINDS)))
    )
    # Every accepted record has the required field, so the highest field count is the record count.
    record_counts = field_counts.groupBy("dataset").agg(
        F.max("present").alias("records")
    )
    return lookup(field_counts, record_counts, ["dataset"]).select(
        "dataset",
        "field",
        *_DRIFT_KINDS,
        (F.col("records") - F.col("present")).alias("absent"),
        F.col("responses").alias("responses_with"),
    )


def screen_without_schema(responses: DataFrame, dataset: str) -> ScreenedResponses:
    """Validate one dataset's responses; for an unknown dataset, accept any object as a record."""
    feeds_by_name = {feed.name: feed for feed in RAW_FEEDS}
    feed = feeds_by_name.get(dataset, Feed(dataset, StructType()))
    return screen_responses(
        responses.filter(F.col("dataset") == dataset), [feed]
    ).materialized()


def infer_schema(screened: ScreenedResponses) -> StructType:
    """Infer each field's type per response, then widen the types to fit all responses.

    Quoted numbers are treated as numbers and ``PLACEHOLDERS`` as null. Integers widen to doubles,
    and other type conflicts widen to string. Objects and arrays are traversed one level per pass.
    """
    values_df = screened.accepted().select(
        "response_id",
        F.array().cast("array<string>").alias("path"),
        F.col("record").alias("value"),
    )
    kinds_by_path: dict[_Path, _ValueKind] = {}
    value = F.col("value")
    with rolling_stage() as stage:
        while True:
            # Keep only nested values, as input for the next pass.
            nested_value = F.when(
                json_text.is_object(value) | json_text.is_array(value), value
            )
            values_df = stage(
                _explode_children(values_df).withColumns(
                    {"seen": _classify_value(value), "value": nested_value}
                )
            )
            path_stats = (
                values_df.groupBy("response_id", "path")
                .agg(F.bit_or("seen").alias("seen"), F.min("place").alias("place"))
                .groupBy("path")
                .agg(F.bit_or("seen").alias("seen"), F.avg("place").alias("place"))
                .orderBy("place", "path")
                .collect()
            )
            kinds_by_path.update(
                {tuple(row.path): _ValueKind(row.seen) for row in path_stats}
            )
            if not any(
                row.seen in (_ValueKind.OBJECT, _ValueKind.ARRAY) for row in path_stats
            ):
                return StructType(_infer_child_fields((), kinds_by_path))


def decode_with_inferred_schema(screened: ScreenedResponses) -> DataFrame:
    """Return one typed row per accepted record: request columns, then one column per field.

    All-null request columns are dropped. Fields whose names collide with another column
    (case-insensitively) get a numeric suffix.
    """
    accepted_df = screened.accepted()
    request_columns = [
        name for name in accepted_df.columns if name not in ("dataset", "record")
    ]
    non_null_counts = accepted_df.agg(
        *(F.count(name).alias(name) for name in request_columns)
    ).first()
    key_columns = ["response_id", "record_index"]
    request_columns = key_columns + [
        name
        for name in request_columns
        if non_null_counts[name] and name not in key_columns
    ]

    schema = infer_schema(screened)
    return (
        accepted_df.withColumn("record", json_text.parse_all_members(F.col("record")))
        .select(*request_columns, *json_text.read_members(F.col("record"), schema))
        .toDF(*request_columns, *_make_unique_names(schema.names, request_columns))
    )


def _explode_children(values_df: DataFrame) -> DataFrame:
    """Explode JSON objects and arrays into one row per member or element."""
    value = F.col("value")
    elements = json_text.parse_elements(value)
    null_keys = F.array_repeat(F.lit(None).cast(STRING), F.size(elements))
    children = F.coalesce(
        F.map_entries(json_text.parse_all_members(value)),
        F.arrays_zip(null_keys.alias("key"), elements.alias("value")),
    )
    path = F.array_append("path", json_text.content(F.col("child.key"))).alias("path")
    exploded_df = values_df.select(
        "response_id", "path", F.posexplode(children).alias("place", "child")
    )
    return exploded_df.select("response_id", path, "place", "child.value")


def _classify_value(value: Column) -> Column:
    is_integer = ~value.contains(".") & json_text.read_as(value, BIGINT).isNotNull()
    numeric_kind = F.when(is_integer, _ValueKind.INTEGER.value).otherwise(
        _ValueKind.FRACTION.value
    )
    return (
        F.when(value.isNull(), 0)
        .when(json_text.is_object(value), _ValueKind.OBJECT.value)
        .when(json_text.is_array(value), _ValueKind.ARRAY.value)
        .when(json_text.is_boolean(value), _ValueKind.BOOLEAN.value)
        .when(json_text.is_number(value), numeric_kind)
        .when(F.trim(json_text.read_as(value, STRING)).isin(*PLACEHOLDERS), 0)
        .when(
            json_text.read_as(value, TIMESTAMP).isNotNull(), _ValueKind.TIMESTAMP.value
        )
        .otherwise(_ValueKind.TEXT.value)
    )


def _infer_child_fields(
    parent: _Path, kinds_by_path: dict[_Path, _ValueKind]
) -> list[StructField]:
    child_paths = [
        path for path in kinds_by_path if path[:-1] == parent and path[-1] is not None
    ]
    return [
        StructField(path[-1], _infer_type(path, kinds_by_path)) for path in child_paths
    ]


def _infer_type(path: _Path, kinds_by_path: dict[_Path, _ValueKind]) -> DataType:
    if kinds_by_path[path] == _ValueKind.ARRAY and (*path, None) in kinds_by_path:
        return ArrayType(_infer_type((*path, None), kinds_by_path))
    if kinds_by_path[path] == _ValueKind.OBJECT:
        fields = _infer_child_fields(path, kinds_by_path)
        if fields and len({field.name.lower() for field in fields}) == len(fields):
            return StructType(fields)
    return _SCALAR_TYPES.get(kinds_by_path[path], STRING)


def _make_unique_names(
    names: Iterable[str], reserved_names: Iterable[str]
) -> Iterator[str]:
    used_names = {name.lower() for name in reserved_names}
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        yield candidate
