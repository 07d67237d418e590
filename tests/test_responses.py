"""Tests for raw response validation and decoding. All bodies are synthetic, many deliberately corrupted."""

import json
import random
import re
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hashmark.functions import json_text
from hashmark.plans import ingest
from hashmark.sources.datasets import Dataset
from hashmark.sources.responses import BadResponseError, decode, validate
from hashmark.sources.schemas import BOOLEAN, PLAYS, struct
from tests.builders import (
    feed,
    make_df,
    play,
    response,
    to_json,
    write_feeds,
    write_file,
)
from tests.compare import assert_same_rows, collect_dicts, collect_by_key

SAMPLE_TIMESTAMP = datetime(2019, 9, 7, 19, 30, tzinfo=UTC)

PARSE_CASES_BY_TYPE = {
    "int": {
        "7": 7,
        '" -7 "': -7,
        '"\\u0037"': 7,
        "-0": 0,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["2147483648", "7.0", '"7.0"', "1e2", '"07"', '"+7"', '"7\\n"', '"\\t7"']
        ),
        **dict.fromkeys(['""', '"--"', '"٧"', "true", "[7]", "null"]),
    },
    "double": {
        "7": 7.0,
        '"-1.5e2"': -150.0,
        "0.1234567890123456789": 0.1234567890123456789,
        "123456789012345678901234567890": 1.2345678901234568e29,
        **dict.fromkeys(
            ['"NaN"', '"Infinity"', '"1e999"', "1e999", '".5"', '"5."', '"1d"']
        ),
    },
    "string": {
        '" a \\"b\\" \\\\"': ' a "b" \\',
        '"\\u0022 \\ud83d\\ude00\\n"': '" 😀\n',
        '""': "",
        '"null"': "null",
        "null": None,
        **{
            number: number
            for number in ("7.0", "1.50", "1e2", "-0", "1e999", "9" * 1001)
        },
        "12345678901234567890.5": "12345678901234567890.5",
        '[1.50, "1.50", "\\"2.0\\"", "\\\\", {"3.0": -1E+2}]': (
            '[1.50,"1.50","\\"2.0\\"","\\\\",{"3.0":-1E+2}]'
        ),
        "false": "false",
        '{"b": ["x \\" y"], "a": ""}': '{"b":["x \\" y"],"a":""}',
    },
    "boolean": {"true": True, "false": False, '"true"': None, "1": None},
    "timestamp": {
        '"2019-09-07T19:30:00Z"': SAMPLE_TIMESTAMP,
        '"2019-09-07T19:30Z"': SAMPLE_TIMESTAMP,
        '"2019-09-07T19:30:00"': SAMPLE_TIMESTAMP,
        '"20190907T203000+0100"': SAMPLE_TIMESTAMP,
        '"2019-09-07T19:30:00,5Z"': SAMPLE_TIMESTAMP.replace(microsecond=500_000),
        '"2019-09-07T19Z"': SAMPLE_TIMESTAMP.replace(minute=0),
        '"2019-09-07T21:30:00.000001+02:00"': SAMPLE_TIMESTAMP.replace(microsecond=1),
        '"2019-09-07"': SAMPLE_TIMESTAMP.replace(hour=0, minute=0),
        **dict.fromkeys(
            ['"2019"', '"2019-02-30T00:00:00Z"', '"now"', '""', "1567884600"]
        ),
    },
    "struct<a: int, b: array<int>>": {
        '{"b": [1, "2", {}, null], "a": 1, "a": "3"}': {
            "a": 3,
            "b": [1, 2, None, None],
        },
        '{"A": 1, "b": "[1]"}': {"a": None, "b": None},
        **dict.fromkeys(['"{\\"a\\": 1}"', '[{"a": 1}]', "3"]),
    },
}

BODIES_BY_STATUS = {
    "no_body": [None, "", " \t\r\n\x0b\x0c"],
    "empty": ["[]", " [ ]\n"],
    "wrong_shape": ["null", "7", '"[]"', '{"error": "busy"}', '{"play_id": 1}'],
    "malformed": [
        *[
            "[1] x",
            "[1]]",
            "[1],[2]",
            '[1],["end"]]',
            '1,"end"]',
            "[1,]",
            '[{"play_id": 1}',
        ],
        *[
            "[{1.5: 1}]",
            "[{1.5 : 1}]",
            "[1.]",
            "[1.5.5]",
            "[-]",
            "[1e]",
            "[-01.5]",
            '[1.5"a"]',
        ],
        *["[NaN]", "[01]", "['a']", '["a\tb"]', "[1] // note", "﻿[1]", " ", "<html>"],
    ],
    "ok": ["[null]", '[{"play_id": 1, "play_id": 2}]'],
}


@pytest.mark.parametrize("kind", PARSE_CASES_BY_TYPE)
def test_coerces_compatible_values_and_returns_null_otherwise(spark, kind):
    text_df = make_df(
        spark, "text string", [(text,) for text in PARSE_CASES_BY_TYPE[kind]]
    )
    value = json_text.parse_strict_value(json_text.add_string_markers(F.col("text")))
    parsed_df = text_df.withColumn(
        "value", json_text.read_as(value, DataType.fromDDL(kind))
    )
    assert {
        row["text"]: row["value"] for row in collect_dicts(parsed_df)
    } == PARSE_CASES_BY_TYPE[kind]


def test_assigns_first_matching_status_to_each_body(spark):
    cases = [
        ("plays", body, status)
        for status, bodies in BODIES_BY_STATUS.items()
        for body in bodies
    ]
    cases += [
        ("Plays", None, "unknown_dataset"),
        ("box_scores", ' {"teams": null}', "ok"),
        ("box_scores", '{"error": {"teams": 1}}', "wrong_shape"),
        ("box_scores", '[{"teams": {}}]', "wrong_shape"),
        ("box_scores", "[]", "wrong_shape"),
        ("box_scores", '{"teams": {}}}', "malformed"),
    ]
    rows = [
        response(response_id, body, dataset)
        for response_id, (dataset, body, _) in enumerate(cases)
    ]
    actual = collect_by_key(
        validate(feed(spark, "responses", rows)).summary(), "response_id"
    )
    assert [
        (dataset, body, actual[n]["status"])
        for n, (dataset, body, _) in enumerate(cases)
    ] == cases


def get_expected_parse_result(body):
    """Return (status, accepted count, rejected count) for a plays body, using Python's JSON parser."""

    def is_valid_record(element):
        play_id = element.get("play_id") if isinstance(element, dict) else None
        return type(play_id) in (int, str) and bool(
            re.fullmatch(r" *-?(0|[1-9]\d*) *", str(play_id))
        )

    try:
        payload = json.loads(body)
    except ValueError:
        return "malformed", 0, 0
    if not isinstance(payload, list):
        return "wrong_shape", 0, 0
    accepted_count = sum(map(is_valid_record, payload))
    return "ok" if payload else "empty", accepted_count, len(payload) - accepted_count


def test_fuzzed_body_classification_matches_strict_parser(spark):
    rng = random.Random(3)
    original = to_json(
        [{"play_id": 10, "t": 'a"\\'}, {"play_id": "2"}, '{"play_id":3}', [], None]
    )
    bodies = []
    for _ in range(3000):
        body = original
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", *'"\\[]{},: 0.e-'])
            body = body[:offset] + replacement + body[offset + rng.randrange(3) :]
        bodies.append(body)
    responses_df = feed(
        spark, "responses", [response(n, body) for n, body in enumerate(bodies)]
    )
    for row in validate(responses_df).summary().collect():
        body = bodies[row.response_id]
        assert (row.status, row.accepted, row.rejected) == get_expected_parse_result(
            body
        ), body


def test_plays_with_large_text_round_trip_through_json(spark):
    plays = [
        play(1, play_text='é "x"\n' * 400_000 + "run"),
        play(2, clock={"minutes": None}),
    ]
    raw_response = response(1, plays, fetched_at=plays[0]["fetched_at"])
    records_df = decode(feed(spark, "responses", [raw_response]), PLAYS).records(PLAYS)
    assert_same_rows(
        records_df.select(*PLAYS.schema.names), feed(spark, "plays", plays)
    )


def test_failures_are_quarantined_and_strict_mode_reports_first_failure(
    spark, tmp_path
):
    invalid_elements = [None, 'a "b"', {"play_id": "n/a"}]
    rows = [
        response(1, []),
        response(2, "<html>"),
        response(3, [{"play_id": 1}, *invalid_elements]),
    ]
    data_dir = write_feeds(tmp_path / "in", responses=rows)
    output_dir = str(tmp_path / "out")
    with pytest.raises(BadResponseError, match="response 2 of plays: malformed"):
        ingest.validate_responses(spark, data_dir, output_dir, strict=True)

    failed_df = Dataset(
        spark, f"{output_dir}/quarantine/failed_responses.parquet"
    ).read()
    assert failed_df.select("response_id", "status", "body").collect() == [
        (2, "malformed", "<html>")
    ]
    rejected_rows = (
        Dataset(spark, f"{output_dir}/quarantine/rejected_elements.parquet")
        .read()
        .collect()
    )
    actual = {
        (row.response_id, row.record_index): json.loads(row.element)
        for row in rejected_rows
    }
    assert actual == {
        (3, index): element for index, element in enumerate(invalid_elements, start=1)
    }


def test_strict_mode_raises_on_rejected_elements_but_allows_empty_responses(spark):
    valid_responses = [response(1, []), response(2, [{"play_id": 1}])]
    validate(feed(spark, "responses", valid_responses)).require_clean()
    with pytest.raises(BadResponseError, match="response 3 of plays: element 0"):
        validate(
            feed(spark, "responses", [*valid_responses, response(3, [{}])])
        ).require_clean()


def test_ingests_files_with_body_only_schema(spark, tmp_path):
    partition_dir = tmp_path / "responses/dataset=plays/year=2019"
    write_file(
        partition_dir / "a.json",
        '[{"play_id": "5", "verified": true}, {"verified": false}]',
    )
    custom_feed = replace(PLAYS, schema=struct(verified=BOOLEAN))
    stored_df = ingest.ingest_play_responses(spark, str(tmp_path), feed=custom_feed)
    assert stored_df.select("verified", "year", "week").collect() == [
        (True, 2019, None)
    ]


def test_box_score_type_mismatches_become_null(spark, tmp_path):
    teams = {
        "s1": [{"team": 7, "m1": "1.5"}, 3],
        "s2": {"m2": 1},
        "ppa": [{"overall": 0.5}],
    }
    data_dir = write_feeds(
        tmp_path, responses=[response(1, {"teams": teams}, "box_scores", game_id=9)]
    )
    box_scores_df = ingest.ingest_box_score_responses(spark, data_dir).orderBy(
        "position"
    )
    rows = box_scores_df.select("team", "m1", "m2", "overall_ppa").collect()
    assert rows == [(None, 1.5, None, None), (None, None, None, None)]


def test_rerun_overwrites_stored_plays_and_profiles(spark, tmp_path):
    rows = [
        response(1, [play(1, offense="Z"), play(2, offense="M")]),
        response(2, [play(3, offense="Q")], week=2),
    ]
    data_dir = write_feeds(tmp_path / "in", responses=rows)
    output_dir = str(tmp_path / "out")
    first_run_df = ingest.season_profiles_from_responses(spark, data_dir, output_dir)
    assert [row.team for row in first_run_df.collect()] == ["M", "Q", "Z"]
    ingest.season_profiles_from_responses(spark, data_dir, output_dir, week_start=2)
    assert list(
        collect_by_key(Dataset(spark, f"{output_dir}/plays.parquet").read(), "play_id")
    ) == [3]
    assert list(
        collect_by_key(
            Dataset(spark, f"{output_dir}/team_profiles.parquet").read(), "team"
        )
    ) == ["Q"]
