"""Tests for enriching wide rows with annotations in a single shuffle."""

from hashmark.operators.joins import enrich_and_sort
from hashmark.plans import plays
from hashmark.sources.datasets import Dataset
from tests.builders import at, feed, make_df, game, play, write_feeds
from tests.compare import assert_same_rows, count_shuffled_rows


def test_annotations_join_only_to_matching_rows(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 4, "c"), (2, 1, None), (None, 5, "e")]
    input_df = make_df(spark, "block int, id int, `the.text` string", rows)
    per_block_df = make_df(
        spark, "block int, shared int", [(1, 10), (3, 30), (None, 0)]
    )
    annotations = [(1, 1, 7, None), (1, 1, None, 8), (1, 3, 9, 9), (None, 5, 6, None)]
    per_row_df = make_df(spark, "block int, id int, left int, right int", annotations)
    actual = enrich_and_sort(
        input_df, ["block"], "id", per_block_df, per_row_df
    ).collect()
    assert actual == [
        (None, 5, "e", 0, 6, None),
        (1, 1, "a", 10, 7, 8),
        (1, 2, "b", 10, None, None),
        (1, 4, "c", 10, None, None),
        (2, 1, None, None, None, None),
    ]


def test_annotated_plays_are_written_with_raw_values_in_one_shuffle(
    spark, monkeypatch, tmp_path
):
    writers, make_writer = [], Dataset._writer

    def capture_writer(dataset, df):
        writers.append(make_writer(dataset, df))
        return writers[-1]

    monkeypatch.setattr(Dataset, "_writer", capture_writer)
    current_plays = [
        play(play_id, week=play_id % 3, yard_line=0, distance=0)
        for play_id in range(60)
    ]
    empty_feeds = {
        "betting_lines": [],
        "predicted_points": [],
        "win_probability": [],
        "play_stats": [],
    }
    stale_play = play(1, week=9, fetched_at=at(0))
    data_dir = write_feeds(
        tmp_path / "in",
        plays=[*current_plays, stale_play],
        games=[game(1)],
        **empty_feeds,
    )
    actual = plays.annotated_plays(spark, data_dir, str(tmp_path))

    assert set(actual.select("success", "drive_result", "game_result").collect()) == {
        (1, "other", "W")
    }
    expected = feed(spark, "plays", current_plays)
    stored_df = Dataset(spark, f"{tmp_path}/annotated_plays.parquet").read()
    assert_same_rows(stored_df.select(*expected.columns), expected)
    # The shuffle also includes one drive annotation row for each of the three weeks.
    assert count_shuffled_rows(writers[-1]._df, "play_text") == len(current_plays) + 3
