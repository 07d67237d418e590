"""Tests for the Bloom filter that keeps unaffected wide rows out of shuffles."""

import pytest

from hashmark.operators import sieve
from hashmark.operators.versions import keep_latest, keep_latest_wide
from hashmark.plans import maintenance
from tests.builders import at, feed, make_df, play, response, write_feeds
from tests.compare import assert_same_rows, count_shuffled_rows


@pytest.mark.parametrize("address_bits", [1, 20])
def test_saturated_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(sieve, "_ADDRESS_BITS", address_bits)
    ids = [None, *range(-300, 300)]
    filter_keys = [None, *range(-300, 300, 7)]
    dfs = sieve.split_by_bloom_filter(
        make_df(spark, "id bigint", zip(ids)),
        make_df(spark, "id int", zip(filter_keys)),
    )
    unmatched_ids, candidate_ids = ([row.id for row in df.collect()] for df in dfs)
    assert sorted(unmatched_ids + candidate_ids, key=str) == sorted(ids, key=str)
    assert set(filter_keys) <= set(candidate_ids)


def test_deduplication_shuffles_only_plays_with_duplicate_keys(spark):
    duplicates = [
        play(1),
        play(2, ppa=None, fetched_at=at(9)),
        play(None, fetched_at=at(9)),
    ]
    plays_df = feed(spark, "plays", [*map(play, [None, *range(500)]), *duplicates])
    latest_df = keep_latest_wide(plays_df, ["play_id"])
    assert 3 <= count_shuffled_rows(latest_df, "play_text") <= 6
    assert_same_rows(latest_df, keep_latest(plays_df, ["play_id"]))


def test_upsert_does_not_shuffle_unchanged_plays(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    changes = [response(1, [{"play_id": 7}, {"play_id": 500}])]
    data_dir = write_feeds(
        tmp_path / "in", plays=map(play, range(500)), responses=changes
    )
    merged_df = maintenance.upsert_plays(spark, data_dir, str(tmp_path / "out"))
    assert count_shuffled_rows(merged_df, "play_text") == 3
    action_counts = dict(merged_df.groupBy("action").count().collect())
    assert action_counts == {"kept": 499, "updated": 1, "inserted": 1}
