"""Tests for partition refreshes, upserts and resumable backfills."""

from pathlib import Path

import pytest

from hashmark.plans import ingest, maintenance
from hashmark.sources.backfill import Backfill
from hashmark.sources.feeds import feed_dataset, read_feed
from hashmark.sources.schemas import BETTING_LINES, PLAYS
from tests.builders import at, feed, play, response, write_feeds
from tests.compare import assert_same_rows, collect_by_key


def read_stored_play_ids(spark, data_dir, file_format):
    """Return sorted (play_id, week) rows from the table's current directory using plain spark.read."""
    [current_dir] = feed_dataset(spark, data_dir, PLAYS, file_format).current()
    return sorted(
        spark.read.load(current_dir, file_format).select("play_id", "week").collect()
    )


def test_refresh_rewrites_only_late_partitions_and_is_idempotent(spark, tmp_path):
    late_timestamp = at(24 * 200)
    plays = [play(1), play(2, week=2), play(2, week=2, fetched_at=late_timestamp)]
    plays.append(play(3, week=3, fetched_at=late_timestamp))
    data_dir = write_feeds(tmp_path / "in", plays=plays)
    output_dir = str(tmp_path / "out")

    def refresh():
        report_df = maintenance.refresh_late_weeks(spark, data_dir, output_dir).drop(
            "year", "season_type"
        )
        return sorted(report_df.collect())

    def get_week_one_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(output_dir).rglob("week=1/*.parquet")
        }

    assert refresh() == [(1, 1, 1, False), (2, 1, 2, True), (3, 0, 1, True)]
    initial_mtimes = get_week_one_mtimes()
    assert refresh() == [(1, 1, 1, False), (2, 2, 2, True), (3, 1, 1, True)]
    assert len(initial_mtimes) == 1 and get_week_one_mtimes() == initial_mtimes
    assert_same_rows(read_feed(spark, output_dir, PLAYS), feed(spark, "plays", plays))
    assert read_stored_play_ids(spark, output_dir, "parquet") == [
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
    ]


def test_rerun_adds_no_duplicates_for_plain_spark_reader(spark, tmp_path, caplog):
    data_dir = write_feeds(tmp_path / "in", plays=[play(1), play(1), play(2, week=2)])
    with caplog.at_level("INFO", "hashmark"):
        for _ in range(2):
            maintenance.write_partitioned_plays(spark, data_dir, str(tmp_path))
    for file_format in ("json", "parquet"):
        assert read_stored_play_ids(
            spark, f"{tmp_path}/{file_format}", file_format
        ) == [(1, 1), (1, 1), (2, 2)]
    assert spark.read.parquet(caplog.messages[-1].removeprefix("wrote ")).count() == 3


def test_upsert_applies_only_newer_versions_and_is_idempotent(spark, tmp_path):
    responses = [
        response(1, [{"play_id": 1, "ppa": 1}], fetched_at=at(0)),
        response(2, [{"play_id": 2, "ppa": 2}], fetched_at=at(1)),
        response(4, [{"play_id": 3, "ppa": 3}, {"play_id": 3, "ppa": 4}], week=7),
        response(3, [{"play_id": 4, "ppa": 5}, {}, {"play_id": 3, "ppa": 6}]),
    ]
    data_dir = write_feeds(
        tmp_path / "in", plays=[play(1), play(2), play(3)], responses=responses
    )
    output_dir = str(tmp_path / "out")

    merged_df = maintenance.upsert_plays(spark, data_dir, output_dir)
    assert sorted(
        merged_df.select("play_id", "ppa", "week", "offense", "action").collect()
    ) == [
        (1, 0.5, 1, "A", "kept"),
        (2, 0.5, 1, "A", "kept"),
        (3, 4.0, 7, None, "updated"),
        (4, 5.0, 1, None, "inserted"),
    ]
    rerun_df = maintenance.upsert_plays(spark, data_dir, output_dir)
    assert_same_rows(
        rerun_df.filter("action = 'kept'").drop("action"), merged_df.drop("action")
    )
    assert_same_rows(read_feed(spark, output_dir, PLAYS), merged_df.drop("action"))


@pytest.mark.parametrize("finished", [0, 1, 2])
def test_backfill_resumes_after_uncommitted_write(spark, tmp_path, finished):
    years = [2018, 2019, None]
    rows = [
        response(
            response_id, [{"game_id": response_id}] * 2, "betting_lines", year=year
        )
        for response_id, year in enumerate(years)
    ]
    responses_df = feed(spark, "responses", rows)
    interrupted = Backfill(responses_df, BETTING_LINES, str(tmp_path))
    assert interrupted.run(max_seasons=finished) == years[:finished]
    interrupted.write(years[finished])

    restarted = Backfill(responses_df, BETTING_LINES, str(tmp_path))
    assert restarted.run() == years[finished:]
    assert restarted.pending() == []
    stored_rows = collect_by_key(restarted.table.read(), "response_id", "record_index")
    assert {key: row["year"] for key, row in stored_rows.items()} == {
        (response_id, index): year
        for response_id, year in enumerate(years)
        for index in (0, 1)
    }


def test_late_response_triggers_backfill_of_its_season_only(spark, tmp_path):
    def run_backfill(*id_year_pairs):
        rows = [
            response(n, [{"game_id": n}], "betting_lines", year=year)
            for n, year in id_year_pairs
        ]
        data_dir = write_feeds(tmp_path / "in", responses=rows)
        lines_df = ingest.backfill_lines(spark, data_dir, str(tmp_path / "out"))
        return sorted(row.game_id for row in lines_df.collect())

    assert run_backfill((1, 2018), (2, 2019)) == [1, 2]
    assert run_backfill((3, 2018)) == run_backfill() == [1, 2, 3]
    run_dirs = (tmp_path / "out" / "betting_lines.parquet").glob("run-*")
    assert sorted(run_dir.name[-4:] for run_dir in run_dirs) == ["2018", "2018", "2019"]
    assert read_feed(spark, str(tmp_path / "out"), BETTING_LINES).count() == 3
