"""Tests for schema inference and schema drift reporting. All response bodies are synthetic."""

import re

from hashmark.plans import ingest
from hashmark.sources import inference
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import PLAYS, RESPONSES
from tests.builders import at, feed, response
from tests.compare import assert_same_rows, collect_dicts, collect_by_key


def screen_weather_responses(spark, *bodies):
    rows = [
        response(response_id, body, "weather")
        for response_id, body in enumerate(bodies)
    ]
    return inference.screen_without_schema(feed(spark, "responses", rows), "weather")


def test_inferred_and_declared_schemas_decode_same_plays(spark, medium_data):
    declared_df = ingest.decoded_responses(spark, medium_data, "plays")
    inferred_df = ingest.ingest_with_inferred_schema(spark, medium_data)
    widened_columns = {
        name: declared_df[name].cast(re.sub(r"\bint\b", "bigint", dtype))
        for name, dtype in declared_df.drop("record_index", *PLAYS.request).dtypes
    }
    assert_same_rows(
        inferred_df.select(*declared_df.columns),
        declared_df.withColumns(widened_columns),
    )


def test_responses_with_different_schemas_are_unioned_by_name(spark):
    screened = screen_weather_responses(
        spark,
        [
            {
                "wind": "3",
                "code": 1,
                "dome": True,
                "gusts": [1, "2"],
                "Week": 9,
                "a.b": "--",
            }
        ],
        [
            {"wind": 2.5, "code": "x", "seen": at(), "sky": {"cloud": "n/a"}},
            {"sky": {"cloud": 4}},
        ],
        "<html>",
    )
    records_df = inference.decode_with_inferred_schema(screened)
    assert dict(records_df.dtypes[6:]) == {
        "wind": "double",
        "code": "string",
        "dome": "boolean",
        "gusts": "array<bigint>",
        "Week_2": "bigint",
        "a.b": "string",
        "seen": "timestamp",
        "sky": "struct<cloud:bigint>",
    }
    first, second, third = collect_dicts(
        records_df.orderBy("response_id", "record_index")
    )
    assert (first["wind"], first["code"], first["gusts"], first["sky"]) == (
        3.0,
        "1",
        [1, 2],
        None,
    )
    assert (second["seen"], second["sky"], second["week"]) == (at(), {"cloud": None}, 1)
    assert (third["sky"], third["wind"]) == ({"cloud": 4}, None)


def test_infers_leaf_types_of_nested_documents(spark, small_data):
    screened = inference.screen_without_schema(
        read_feed(spark, small_data, RESPONSES), "box_scores"
    )
    element_type = (
        inference.infer_schema(screened)["teams"]
        .dataType["explosive"]
        .dataType.elementType
    )
    assert element_type["overall"].dataType["total"].dataType.simpleString() == "double"


def test_dataset_without_records_returns_empty_dataframe(spark):
    assert (
        inference.decode_with_inferred_schema(
            screen_weather_responses(spark, [])
        ).collect()
        == []
    )


def test_schema_inference_has_no_field_limit(spark):
    screened = screen_weather_responses(spark, [{f"f{n}": 1} for n in range(2500)])
    assert len(inference.infer_schema(screened)) == 2500


def test_infers_leaf_type_through_ten_nesting_levels(spark):
    raw, expected = "7", 7
    for level in range(10):
        raw, expected = (
            ([raw], [expected]) if level % 3 == 0 else ({"a": raw}, {"a": expected})
        )
    [record] = collect_dicts(
        inference.decode_with_inferred_schema(
            screen_weather_responses(spark, [{"deep": raw}])
        )
    )
    assert record["deep"] == expected


def test_schema_drift_counts_only_last_value_of_duplicate_key(spark):
    body = '[{"play_id": 1, "x": 1, "X": "true", "x": "2"}, {"play_id": 2, "x": null}, {"x": 1}]'
    drift = collect_by_key(
        inference.schema_drift(feed(spark, "responses", [response(1, body)])), "field"
    )
    counted_once = {
        field: {k for k, v in row.items() if v == 1} for field, row in drift.items()
    }
    assert counted_once["x"] == {"quoted_numbers", "nulls", "responses_with"}
    assert counted_once["X"] == {"strings", "absent", "responses_with"}
