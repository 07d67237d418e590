"""Tests for series, ranking and lookup operators on skewed keys, against brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from hashmark.operators.joins import lookup
from hashmark.operators.ranking import top_places, with_percentile_rank, with_place
from hashmark.operators.series import SeriesSpec, with_next, with_previous, with_totals
from tests.builders import NAN, make_df
from tests.compare import collect_dicts, final_plan

KEYS = ["hot", "hot", "hot", "cold", None]


@pytest.fixture(scope="module")
def steps():
    """Return rows with many null values and positions that share blocks, skip blocks or are negative."""
    rng = random.Random(5)
    positions = rng.sample(range(-100_000, 900_000), 400)
    return [
        (rng.choice(KEYS), position, rng.choice([None, None, position % 7]))
        for position in positions
    ]


@pytest.fixture
def series(spark, steps, monkeypatch):
    """Return `steps` as a DataFrame, along with a SeriesSpec that splits it into small blocks."""
    monkeypatch.setattr("hashmark.operators.series.BLOCK_ROWS", 1)
    df = make_df(spark, "key string, at bigint, value int", steps)
    spec = SeriesSpec.numbered(df, ["key"], "at")
    assert df.select(spec.block).distinct().count() > 20
    return df, spec


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(6)
    values = [None, 0.0, -0.0, 0.5, 0.5, 0.5, 0.5 + 1e-9, -3.0, 1e300, float("-inf")]
    rows = [(rng.choice(KEYS), rng.choice([*values, rng.random()])) for _ in range(400)]
    return [*rows, ("alone", 1.0), ("unknown", None)]


@pytest.mark.parametrize(
    ("operator", "direction"), [(with_previous, -1), (with_next, 1)]
)
def test_finds_nearest_non_null_value_across_blocks(series, steps, operator, direction):
    actual = operator(*series, nearest=F.col("value")).collect()
    assert len(actual) == len(steps)
    for key, position, _, nearest in actual:
        candidates = [
            (abs(other_position - position), value)
            for other_key, other_position, value in steps
            if other_key == key
            and (other_position - position) * direction > 0
            and value is not None
        ]
        assert nearest == min(candidates, default=(None, None))[1]


def test_totals_accumulate_across_blocks(series, steps):
    totals_df = with_totals(*series, "value", earlier="sum", whole="all")
    for row in collect_dicts(totals_df):
        group_rows = [
            (position, value or 0)
            for key, position, value in steps
            if key == row["key"]
        ]
        assert row["sum"] == sum(
            value for position, value in group_rows if position < row["at"]
        )
        assert row["all"] == sum(value for _, value in group_rows)


def test_percentile_rank_averages_ties(spark, scores):
    df = make_df(spark, "key string, score double", [*scores, ("hot", NAN)])
    actual = with_percentile_rank(df, "score", "rank", ["key"]).collect()
    assert len(actual) == len(scores) + 1
    for key, score, percentile in actual:
        sorted_scores = sorted(
            value
            for other_key, value in scores
            if other_key == key and value is not None
        )
        ranks = [
            rank for rank, value in enumerate(sorted_scores, start=1) if value == score
        ]
        assert percentile == (
            pytest.approx(sum(ranks) / len(ranks) / len(sorted_scores))
            if ranks
            else None
        )


def test_ties_share_rank_and_top_n_includes_all_ties(spark, scores):
    df = make_df(spark, "key string, score double", scores)

    def get_expected_rank(key, score):
        group_scores = [
            value
            for other_key, value in scores
            if other_key == key and value is not None
        ]
        return (
            None if score is None else 1 + sum(value > score for value in group_scores)
        )

    ranked_rows = with_place(df, "score", "place", ["key"]).collect()
    top_rows = top_places(df, "score", "place", ["key"], 30).collect()
    assert all(
        row.place == get_expected_rank(row.key, row.score)
        for row in ranked_rows + top_rows
    )
    assert len(top_rows) == sum(
        row.place is not None and row.place <= 30 for row in ranked_rows
    )


@pytest.mark.parametrize(
    ("position", "kind"),
    [
        ("timestamp_seconds(id * 3600)", SeriesSpec.timed),
        ("timestamp_micros(id)", SeriesSpec.timed),
        ("id * 1000000007", SeriesSpec.numbered),
        ("if(id < 10, id * 100000000000000000, id)", SeriesSpec.numbered),
    ],
)
def test_blocks_are_balanced_regardless_of_position_distribution(spark, position, kind):
    df = spark.range(1_000_000).selectExpr(f"{position} AS at")
    block_sizes = [
        row[1] for row in df.groupBy(kind(df, [], "at").block).count().collect()
    ]
    assert 10 <= len(block_sizes) <= 40 and max(block_sizes) < 120_000


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(90_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.max_by("payload", "count"))
    )
