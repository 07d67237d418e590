"""Tests for reading and filtering feeds in each storage format."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hashmark.analytics.plays import REQUIRED_COLUMNS
from hashmark.analytics.profiles import profile_teams
from hashmark.plans import feeds
from hashmark.plans.box_scores import team_box_scores
from hashmark.plans.maintenance import copy_feed
from hashmark.plans.players import player_efficiency
from hashmark.plans.plays import play_filter_audit
from hashmark.plans.teams import team_profiles
from hashmark.sources.feeds import feed_dataset, feed_table, read_feed
from hashmark.sources.schemas import (
    BIGINT,
    PLAYS,
    RESPONSES,
    STORED_FEEDS,
    STRING,
    struct,
)
from tests.builders import NAN, WEEK, feed, game, play, to_json, write_feeds, write_file
from tests.chaos import generate_fuzzed_feeds
from tests.compare import assert_same_rows, collect_dicts, final_plan, collect_by_key

WEEK_FOLDER = "year=2019/season_type=regular/week=1"


def values(df, column):
    return sorted(row[0] for row in df.select(column).collect())


def nan_to_none(value):
    if isinstance(value, dict):
        return {key: nan_to_none(item) for key, item in value.items()}
    if isinstance(value, list):
        return [nan_to_none(item) for item in value]
    return None if value is NAN else value


@pytest.mark.parametrize(
    ("weeks", "expected"),
    [
        ({}, [1, 3, 14]),
        ({"week_start": 3, "week_end": None}, [3]),
        ({"week_start": 0, "week_end": 3}, [0, 1]),
        ({"week_start": 3, "week_end": 3}, []),
    ],
)
def test_week_range_end_is_exclusive(spark, tmp_path, weeks, expected):
    data_dir = write_feeds(
        tmp_path, plays=[play(week, week=week) for week in (0, 1, 3, 14, 15)]
    )
    actual = feeds.season_plays(spark, data_dir, **weeks)
    assert (values(actual, "week"), actual.columns) == (expected, PLAYS.schema.names)


def test_zero_and_empty_string_are_valid_filter_values(spark, tmp_path):
    play_stats = [
        {"play_id": 1, "year": 2019, "week": 0, "team": ""},
        {"play_id": 2, "year": 2019, "week": 0, "team": None},
        {"play_id": 3, "year": 2019, "week": 1, "team": "A&M"},
    ]
    data_dir = write_feeds(tmp_path, play_stats=play_stats)
    assert values(feeds.search_play_stats(spark, data_dir), "play_id") == [1, 2, 3]
    assert values(feeds.search_play_stats(spark, data_dir, week=0), "play_id") == [1, 2]
    assert values(feeds.search_play_stats(spark, data_dir, team=""), "play_id") == [1]
    assert values(feeds.search_play_stats(spark, data_dir, team="A&M"), "play_id") == [
        3
    ]
    assert feeds.game_play_stats(spark, data_dir, year=1999).isEmpty()


def test_win_probability_accepts_multiple_id_and_flag_types(spark, tmp_path):
    rows = [
        {
            "game_id": game_id,
            "spread_adjusted": flag,
            "play_number": game_id * 10 + len(flag),
        }
        for game_id in (1, 2, 3)
        for flag in ("true", "false")
    ]
    data_dir = write_feeds(tmp_path, win_probability=rows, games=[game(3), game(3)])

    def get_play_numbers(*args):
        return values(feeds.game_win_probability(spark, data_dir, *args), "play_number")

    assert get_play_numbers(1, True) == get_play_numbers([1], "true") == [14]
    assert get_play_numbers([1, 2, 2]) == [15, 25]
    assert (get_play_numbers(), get_play_numbers([])) == ([35], [])


@pytest.mark.parametrize(
    "declared", [f for f in STORED_FEEDS if f is not RESPONSES], ids=repr
)
def test_payload_files_match_table_rows(spark, tmp_path, declared):
    name = declared.name
    rows = nan_to_none(generate_fuzzed_feeds(seed=2)[name][:30])
    partition_cols = declared.partition_by
    for i, row in enumerate(rows):
        partition_dir = tmp_path.joinpath(
            name, *(f"{column}={row[column]}" for column in partition_cols)
        )
        record = {
            column: value
            for column, value in row.items()
            if column not in partition_cols
        }
        payload = record if declared.sections else [record]
        write_file(partition_dir / f"{i}.json", to_json(payload, indent=1))
    assert_same_rows(read_feed(spark, str(tmp_path), declared), feed(spark, name, rows))


def test_payloads_allow_quoted_numbers_missing_fields_and_duplicates(spark, tmp_path):
    records = [{"play_id": 1, "ppa": "0.5", "week": 9}, {"play_id": 2, "ppa": 0.25}] * 2
    write_file(
        tmp_path / "plays" / WEEK_FOLDER / "a.json", to_json([*records, None, {}])
    )
    write_file(tmp_path / "plays" / WEEK_FOLDER / "b.json", "[]")
    actual = read_feed(spark, str(tmp_path), PLAYS).select(
        "play_id", "ppa", "week", "down"
    )
    assert (
        sorted(actual.collect()) == [(1, 0.5, 1, None)] * 2 + [(2, 0.25, 1, None)] * 2
    )
    expected_columns = ["play_id", "year", "season_type", "week", "ppa", "fetched_at"]
    assert feeds.season_plays(spark, str(tmp_path)).columns == expected_columns


# Synthetic payloads, deliberately corrupted.
@pytest.mark.parametrize("payload", ['{"error": "busy"}', '[{"play_id": 1}, {"pl'])
def test_corrupt_payload_raises_with_file_path_unless_partition_is_pruned(
    spark, tmp_path, payload
):
    write_file(tmp_path / "plays" / WEEK_FOLDER / "good.json", '[{"play_id": 1}]')
    write_file(
        tmp_path / "plays/year=2019/season_type=regular/week=2/bad.json", payload
    )
    assert values(
        feeds.season_plays(spark, str(tmp_path), week_end=None), "play_id"
    ) == [1]
    with pytest.raises(Exception, match=r"week=2/bad\.json"):
        feeds.season_plays(spark, str(tmp_path)).count()


def test_declared_schema_can_be_overridden(spark, tmp_path):
    write_file(tmp_path / "plays" / "a.json", '[{"play_id": "4", "weather": "rain"}]')
    custom_feed = replace(PLAYS, schema=struct(play_id=BIGINT, weather=STRING))
    assert collect_dicts(read_feed(spark, str(tmp_path), custom_feed)) == [
        {"play_id": 4, "weather": "rain"}
    ]


def test_responses_parse_request_parameters_from_partition_paths(spark, tmp_path):
    data_dir = tmp_path / "dataset=football" / "year=2024"
    write_file(data_dir / "responses/dataset=plays" / WEEK_FOLDER / "a b+.json", "[1]")
    write_file(data_dir / "responses/dataset=box_scores/game_id=7/a.json", "{}")
    actual = collect_by_key(read_feed(spark, str(data_dir), RESPONSES), "dataset")
    plays = actual["plays"]
    box_score = actual["box_scores"]
    assert (plays["year"], plays["week"], plays["game_id"], plays["body"]) == (
        2019,
        1,
        None,
        "[1]",
    )
    assert (box_score["year"], box_score["game_id"]) == (None, 7)
    assert plays["response_id"] != box_score["response_id"]


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_copied_feed_round_trips_with_partition_pruning(
    spark, configure, tmp_path, format
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    source_dir = write_feeds(
        tmp_path / "in", plays=[play(n, week=n % 3) for n in range(9)]
    )
    copy_feed(spark, source_dir, str(tmp_path / "out"), "plays", format)
    stored_df = feeds.season_plays(spark, str(tmp_path / "out"))
    assert_same_rows(stored_df, feeds.season_plays(spark, source_dir))
    assert (
        "< 15"
        in final_plan(stored_df).split("PartitionFilters")[1].split("PushedFilters")[0]
    )


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(
    spark, configure, small_data
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert "EqualTo(year,2019)" in final_plan(feeds.season_plays(spark, small_data))
    scan_plan = final_plan(team_box_scores(spark, small_data, game_id=5)).split(
        "PushedFilters"
    )[1]
    assert (
        "EqualTo(game_id,5)" in scan_plan
        and "players" not in scan_plan
        and "s6" not in scan_plan
    )


def test_rejects_unknown_period(spark, small_data):
    with pytest.raises(ValueError, match="no period 'overtime'"):
        team_box_scores(spark, small_data, period="overtime")


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no feed named plays"):
        read_feed(spark, str(tmp_path), PLAYS)


def test_builds_profiles_from_payloads_without_fetch_time(spark, tmp_path):
    raw_record = {
        name: value for name, value in play(1).items() if name not in PLAYS.request
    }
    write_file(tmp_path / "plays" / WEEK_FOLDER / "a.json", to_json([raw_record]))
    assert values(team_profiles(spark, str(tmp_path)), "offense_success") == [1.0]


def test_rejects_feed_stored_in_multiple_formats(spark, tmp_path):
    write_file(tmp_path / "plays.jsonl", '{"play_id": 1}')
    with pytest.raises(ValueError, match="stored more than once"):
        read_feed(spark, write_feeds(tmp_path, plays=[play(2)]), PLAYS)


def test_rejects_table_with_incomplete_first_write(spark, tmp_path):
    (tmp_path / "plays.parquet" / "v0-0-replace-stopped").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="has not been completed"):
        read_feed(spark, str(tmp_path), PLAYS)


def write_plays(plays, data_dir, storage_format):
    spark = plays.sparkSession
    if storage_format == "payloads":
        for i, row in enumerate(collect_dicts(plays)):
            partition_dir = data_dir.joinpath(
                "plays", *(f"{name}={row.pop(name)}" for name in WEEK)
            )
            write_file(partition_dir / f"{i}.json", to_json([row]))
    elif storage_format == "table":
        feed_table(spark, str(data_dir), PLAYS).replace(plays)
    elif storage_format.endswith("dataset"):
        feed_dataset(spark, str(data_dir), PLAYS, storage_format.split()[0]).write(
            plays
        )
    else:
        plays.write.partitionBy(*WEEK).save(
            str(data_dir / f"plays.{storage_format}"), storage_format.rstrip("l")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "form", ["payloads", "parquet", "jsonl", "parquet dataset", "json dataset", "table"]
)
def test_profiles_use_source_columns_in_every_storage_format(spark, tmp_path, form):
    rows = [play(1), play(2, offense="Gap"), play(3, offense="Late", week=15)]
    plays = feed(spark, "plays", rows).select(*REQUIRED_COLUMNS, *WEEK)
    plays = plays.withColumn("weather", F.when(F.col("offense") != "Gap", "dry"))
    data_dir = write_plays(plays, tmp_path / "narrow", form)
    season_df = feeds.season_plays(spark, data_dir)
    assert "wallclock" not in season_df.columns and season_df.columns[-1] == "weather"
    assert values(profile_teams(season_df), "team") == ["A"]

    missing_ppa_dir = write_plays(plays.drop("ppa"), tmp_path / "lacking", form)
    for schema in (None, PLAYS.schema):
        with pytest.raises(ValueError, match="lacks the needed columns: ppa"):
            team_profiles(spark, missing_ppa_dir, schema=schema)
    with pytest.raises(ValueError, match="lacks the needed columns: ppa"):
        profile_teams(feeds.season_plays(spark, missing_ppa_dir))


def test_profiles_accept_season_subset_and_schema_options(spark, tmp_path):
    rows = [
        play(1),
        play(2, offense="Gap", wallclock=None),
        play(3, offense="Old", year=2018),
    ]
    data_dir = write_feeds(
        tmp_path, plays=[*rows, play(4, offense="Bowl", season_type="postseason")]
    )
    season_filters = {
        "year": 2019,
        "week_start": 1,
        "week_end": 15,
        "season_type": "regular",
    }
    assert values(
        team_profiles(spark, data_dir, **season_filters, subset=["home"]), "team"
    ) == ["A", "Gap"]
    assert team_profiles(spark, data_dir, week_end=1).isEmpty()
    projected_df = feeds.season_plays(
        spark, data_dir, 2018, None, None, None, "offense string, year int"
    )
    assert projected_df.collect() == [("Old", 2018)]


def test_column_missing_from_feed_does_not_drop_plays_in_other_jobs(spark, tmp_path):
    write_plays(feed(spark, "plays", [play(1)]).drop("wallclock"), tmp_path, "parquet")
    data_dir = write_feeds(
        tmp_path, play_stats=[{"play_id": 1, "player_id": 7, "stat_type_id": 1}]
    )
    assert values(player_efficiency(spark, data_dir), "player_id") == [7]
    assert values(play_filter_audit(spark, data_dir), "outcome") == ["kept"]
