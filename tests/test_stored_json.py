"""Test JSON output compression and the checksums used to validate stored data."""

import gzip
import json

from hashmark.analytics.audits import compute_weekly_checksums
from hashmark.plans import maintenance
from tests.builders import feed, play, write_feeds


def test_json_output_is_gzip_compressed_json_lines(spark, tmp_path):
    data_dir = write_feeds(tmp_path / "in", plays=map(play, range(500)))
    maintenance.write_partitioned_plays(spark, data_dir, str(tmp_path))
    [part_file] = (tmp_path / "json").rglob("part-*")
    text = gzip.decompress(part_file.read_bytes())
    assert sorted(json.loads(line)["play_id"] for line in text.splitlines()) == list(
        range(500)
    )
    assert part_file.stat().st_size < len(text) / 10


def test_distinct_play_count_is_exact_across_bigint_range(spark):
    ids = [*range(-130, 130), 2**40, 2**40 + 63, 2**63 - 1, -(2**63)]
    plays = feed(spark, "plays", [*map(play, [*ids, *ids, None]), play(None, week=2)])
    result = compute_weekly_checksums(plays).select(
        "week", "row_count", "distinct_plays"
    )
    assert sorted(result.collect()) == [(1, 2 * len(ids) + 1, len(ids)), (2, 1, 0)]
