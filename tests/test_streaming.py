"""Test that streaming results are independent of arrival order, batching and restarts."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from hashmark.operators.ranges import build_range_filter
from hashmark.plans import load_job_sql, streams
from hashmark.sources.feeds import stream_feed
from hashmark.sources.schemas import PLAYS
from hashmark.sources.tables import Table
from hashmark.streaming.aggregates import scoreboard
from tests.builders import at, make_df, line, play, response, write_feeds, write_file
from tests.chaos import generate_fuzzed_feeds
from tests.compare import assert_same_rows, run_sql

INPUT_FEEDS_BY_JOB = {
    "stream_play_stat_ingest": ["responses"],
    "stream_team_efficiency": ["plays"],
    "stream_live_scoreboard": ["plays"],
    "stream_game_momentum": ["plays"],
    "stream_line_moves": ["betting_lines"],
    "stream_credited_plays": ["plays", "play_stats"],
}


@pytest.mark.parametrize("name", INPUT_FEEDS_BY_JOB)
def test_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, monkeypatch, name
):
    feeds = generate_fuzzed_feeds(seed=17)
    job = getattr(streams, name)
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def write_input_batch(offset):
        write_feeds(
            data_dir,
            **{feed: feeds[feed][offset::3] for feed in INPUT_FEEDS_BY_JOB[name]},
        )

    write_input_batch(0)
    assert_same_rows(
        job(spark, data_dir, output_dir), run_sql(load_job_sql(name), data_dir)
    )

    def crash_before_commit(live_table):
        def write_and_fail(batch_df, batch_id):
            live_table.write_batch(batch_df, batch_id)
            raise OSError("power cut")

        replace(live_table, write_batch=write_and_fail).start(
            availableNow=True
        ).awaitTermination()

    write_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            "hashmark.streaming.runner.LiveTable.catch_up", crash_before_commit
        )
        job(spark, data_dir, output_dir)

    write_input_batch(2)
    assert_same_rows(
        job(spark, data_dir, output_dir), run_sql(load_job_sql(name), data_dir)
    )


def test_late_snapshot_retracts_and_updates_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*lines):
        data_dir = write_feeds(tmp_path / "in", betting_lines=lines)
        result = streams.stream_line_moves(spark, data_dir, str(tmp_path / "out"))
        return sorted(result.select("previous_spread", "spread").collect())

    assert ingest_and_get_alerts(line(0, 3.0), line(2, 4.0), line(4, 6.0)) == [
        (3.0, 4.0),
        (4.0, 6.0),
    ]
    assert ingest_and_get_alerts(line(1, 3.5), line(3, 4.5)) == [(4.5, 6.0)]


def test_team_is_removed_when_correction_reassigns_its_only_play(spark, tmp_path):
    def ingest_plays(*plays):
        data_dir = write_feeds(tmp_path / "in", plays=plays)
        result = streams.stream_team_efficiency(spark, data_dir, str(tmp_path / "out"))
        return result.select("team", "play_count", "isoppp").collect()

    assert ingest_plays(play(1, ppa=1e15)) == [("A", 1, 1e15)]
    assert ingest_plays(play(1, offense="C", fetched_at=at(9)), play(1, ppa=1e15)) == [
        ("C", 1, 0.5)
    ]


def test_extreme_values_are_aggregated_and_can_be_retracted(spark, tmp_path):
    def ingest_and_get_isoppp(*plays):
        data_dir = write_feeds(tmp_path / "in", plays=plays)
        result = streams.stream_team_efficiency(spark, data_dir, str(tmp_path / "out"))
        return dict(result.select("team", "isoppp").collect())

    failed = play(4, ppa=float("-inf"), yards_gained=0)
    initial = [
        play(1, ppa=1.0),
        play(2, ppa=1e20),
        play(3, offense="C", ppa=float("inf")),
        failed,
    ]
    assert ingest_and_get_isoppp(*initial) == {"A": 5e19, "C": float("inf")}
    corrected = [
        play(2, fetched_at=at(9)),
        play(3, offense="C", ppa=-1e300, fetched_at=at(9)),
    ]
    assert ingest_and_get_isoppp(*corrected) == {"A": 0.75, "C": pytest.approx(-1e300)}


def test_range_filter_skips_data_between_distant_ids(spark, tmp_path):
    df = spark.range(1_000_000).repartition(4)
    history = Table(spark, str(tmp_path), df.schema, sort_by=["id"])
    history.append(df)
    batch_df = make_df(spark, "id bigint", [(3,), (999_990,), (None,)])
    matched_df = history.read().filter(build_range_filter(batch_df, "id"))
    assert sorted(matched_df.collect()) == [(3,), (999_990,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 50_000


def test_range_filter_covers_all_sparse_ids_with_limited_ranges(spark):
    ids = spark.range(5000).selectExpr("xxhash64(id) AS id")
    assert ids.filter(build_range_filter(ids, "id", max_ranges=8)).count() == 5000
    assert ids.filter(build_range_filter(ids.limit(0), "id")).isEmpty()


def test_failed_responses_are_quarantined_once(spark, tmp_path):
    output_dir = tmp_path / "out"
    for response_id in (1, 2):
        # Simulate an HTML error page.
        data_dir = write_feeds(
            tmp_path / "in", responses=[response(response_id, "<html>", "play_stats")]
        )
        assert streams.stream_play_stat_ingest(
            spark, data_dir, str(output_dir)
        ).isEmpty()
    quarantined_df = Table(
        spark, str(next(output_dir.rglob("failed_responses.parquet")))
    ).read()
    assert sorted(row.response_id for row in quarantined_df.collect()) == [1, 2]


def test_stream_processes_micro_batches_without_changing_session_config(
    spark, tmp_path
):
    data_dir = write_feeds(tmp_path / "in", plays=[play(5, offense_score=7)])
    original_conf = dict(spark.conf.getAll)
    live_table = scoreboard(
        stream_feed(spark, data_dir, PLAYS, files_per_batch=1), str(tmp_path / "out")
    )
    write_feeds(data_dir, plays=[play(4)])
    query = live_table.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert live_table.read().select("play_id", "home_score").collect() == [(5, 7)]
    assert dict(spark.conf.getAll) == original_conf


def test_single_file_feed_can_be_streamed(spark, small_data):
    result = streams.stream_live_scoreboard(spark, small_data)
    assert_same_rows(
        result, run_sql(load_job_sql("stream_live_scoreboard"), small_data)
    )


def test_response_files_are_streamed_regardless_of_modification_time(spark, tmp_path):
    partition_dir = tmp_path / "responses/dataset=play_stats/year=2019/game_id=7"

    def ingest_responses():
        result = streams.stream_play_stat_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(result.select("game_id", "play_id").collect())

    write_file(partition_dir / "a.json", '[{"play_id": 1}]')
    assert ingest_responses() == [(7, 1)]
    write_file(partition_dir / "b.json", '[{"play_id": 2}]')
    os.utime(partition_dir / "b.json", (at().timestamp(), at().timestamp()))
    assert ingest_responses() == [(7, 1), (7, 2)]
