"""Live tables that join each incoming row to the history of its key.

Data may arrive arbitrarily late, so a watermark cannot bound the history, and a correction must
retract earlier contributions. The history is therefore kept in a Parquet table rather than in the
state store. Each micro-batch looks up its matching rows and writes only the delta. The table is
sorted by ID and the lookup filters on the batch's ID ranges, so data outside them is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.betting import LINE_KEYS, compute_spread_moves
from hashmark.analytics.plays import with_filter_flag
from hashmark.functions.numbers import finite_or_null
from hashmark.operators.joins import append, lookup
from hashmark.operators.ranges import build_range_filter
from hashmark.operators.versions import keep_latest, filter_newer_changes
from hashmark.sources.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, struct
from hashmark.sources.tables import Table
from hashmark.storage import staged
from hashmark.streaming.runner import LiveTable

_PLAY_KEY = ["play_id"]
_TEAM_KEY = ["year", "team"]
_SUM_COLUMNS = ("play_count", "successes", "runs", "successful_ppa")
# Decimal sums are exact, so retracting a play leaves no rounding error. A decimal cannot cover the
# range of a double, so values are summed separately per scale factor (unit): 1, 1e10, 1e20, etc.
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"
_UNIT_DIGITS = 10

_PLAY_VERSION_COLUMNS = [
    "play_id",
    "fetched_at",
    "game_id",
    "offense",
    "play_type",
    "ppa",
]
_CREDIT_COLUMNS = ["play_id", "player_id", "stat_type_id", "stat"]

_SNAPSHOT_KEY = [*LINE_KEYS, "fetched_at"]
_ALERT_SCHEMA = struct(
    game_id=BIGINT,
    provider=STRING,
    fetched_at=TIMESTAMP,
    previous_fetched_at=TIMESTAMP,
    spread=DOUBLE,
    previous_spread=DOUBLE,
    spread_move=DOUBLE,
    withdrawn=BOOLEAN,
)


def team_efficiency(plays: DataFrame, output_dir: str) -> LiveTable:
    """Maintain each offense's season efficiency from the latest version of each prepared play."""
    spark = plays.sparkSession
    contributions = with_filter_flag(plays).select(
        "play_id",
        "fetched_at",
        "kept",
        "year",
        F.col("offense").alias("team"),
        F.lit(1).alias("play_count"),
        F.col("success").alias("successes"),
        F.col("run_attempt").alias("runs"),
        *_to_scaled_decimal(F.when(F.col("success") == 1, F.col("ppa")).otherwise(0.0)),
    )
    history = Table(
        spark,
        f"{output_dir}/counted.parquet",
        contributions.schema,
        _PLAY_KEY,
        _PLAY_KEY,
    )
    schema = _aggregate_by_team(contributions).schema
    teams = Table(
        spark, f"{output_dir}/team_efficiency.parquet", schema, keys=_TEAM_KEY
    )

    def write_batch(batch: DataFrame, number: int) -> None:
        with _batch_with_matching_history(
            keep_latest(batch, _PLAY_KEY), history, number, _PLAY_KEY
        ) as (incoming, existing):
            upserts = filter_newer_changes(incoming, existing, _PLAY_KEY).drop("action")
            superseded = existing.join(upserts, _PLAY_KEY, "left_semi")
            retractions = superseded.withColumns(
                {name: -F.col(name) for name in _SUM_COLUMNS}
            )
            deltas = _aggregate_by_team(append([upserts, retractions]).filter("kept"))
            previous_totals = teams.read(before=number).join(
                deltas, _TEAM_KEY, "left_semi"
            )
            partial_sums = append([previous_totals, deltas]).select(
                *_TEAM_KEY, F.inline("sums")
            )
            teams.merge(_aggregate_by_team(partial_sums), number)
            history.merge(upserts, number)

    def read() -> DataFrame:
        active_teams = teams.read().filter(F.col("play_count") > 0)
        return active_teams.select(
            *_TEAM_KEY, "play_count", "success_rate", "run_rate", "isoppp"
        )

    return LiveTable(contributions, write_batch, read, output_dir)


def line_moves(lines: DataFrame, output_dir: str, min_move: float = 1.0) -> LiveTable:
    """Emit an alert when the spread moves by at least ``min_move`` between consecutive snapshots.

    Snapshots are ordered by ``fetched_at``, so late data may add, update or retract alerts.
    """
    spark = lines.sparkSession
    spreads = lines.dropna(subset="spread").select(*_SNAPSHOT_KEY, "spread")
    snapshots = Table(
        spark, f"{output_dir}/snapshots.parquet", spreads.schema, sort_by=["game_id"]
    )
    alerts = Table(
        spark, f"{output_dir}/alerts.parquet", _ALERT_SCHEMA, keys=_SNAPSHOT_KEY
    )

    def compute_alerts(snapshots_df: DataFrame) -> DataFrame:
        large_moves = compute_spread_moves(snapshots_df).filter(
            F.abs("spread_move") >= min_move
        )
        return large_moves.withColumn("withdrawn", F.lit(False))

    def write_batch(batch: DataFrame, number: int) -> None:
        with _batch_with_matching_history(
            batch.distinct(), snapshots, number, LINE_KEYS
        ) as (incoming, existing):
            new_rows = incoming.join(existing, _SNAPSHOT_KEY, "left_anti")
            previous_alerts = compute_alerts(existing)
            current_alerts = compute_alerts(append([existing, new_rows]))
            retractions = previous_alerts.join(
                current_alerts, _SNAPSHOT_KEY, "left_anti"
            ).withColumn("withdrawn", F.lit(True))
            upserts = current_alerts.join(
                previous_alerts, [*_SNAPSHOT_KEY, "previous_fetched_at"], "left_anti"
            )
            alerts.merge(append([upserts, retractions]), number)
            snapshots.append(new_rows, number)

    def read() -> DataFrame:
        return alerts.read().filter("NOT withdrawn").drop("withdrawn")

    return LiveTable(spreads, write_batch, read, output_dir)


def credited_plays(
    plays: DataFrame, play_stats: DataFrame, output_dir: str
) -> LiveTable:
    """Join each version of a play to its distinct stat credits, regardless of arrival order."""
    spark = plays.sparkSession
    credits = play_stats.dropna(subset=["player_id", "stat_type_id"])
    events = append(
        [plays.select(*_PLAY_VERSION_COLUMNS), credits.select(*_CREDIT_COLUMNS)]
    )
    history = Table(
        spark, f"{output_dir}/seen.parquet", events.schema, sort_by=_PLAY_KEY
    )
    target = Table(spark, f"{output_dir}/credited_plays.parquet", events.schema)

    def join_credits(versions: DataFrame, credits: DataFrame) -> DataFrame:
        is_credit = F.col("player_id").isNotNull()
        versions = versions.filter(~is_credit).select(*_PLAY_VERSION_COLUMNS)
        return versions.join(
            credits.filter(is_credit).select(*_CREDIT_COLUMNS), _PLAY_KEY
        )

    def write_batch(batch: DataFrame, number: int) -> None:
        with _batch_with_matching_history(
            batch.distinct(), history, number, _PLAY_KEY
        ) as (incoming, existing):
            new_rows = lookup(incoming, existing, incoming.columns, "left_anti")
            new_matches = append(
                [
                    join_credits(new_rows, append([existing, new_rows])),
                    join_credits(existing, new_rows),
                ]
            )
            target.append(new_matches, number)
            history.append(new_rows, number)

    return LiveTable(events, write_batch, target.read, output_dir)


def _to_scaled_decimal(ppa: Column) -> list[Column]:
    """Split a value into a decimal ``successful_ppa`` and a scale factor ``unit``.

    An infinite value is stored as 1, with the signed infinity as its scale factor.
    """
    is_infinite = F.abs(ppa) == float("inf")
    magnitude = F.log10(F.greatest(finite_or_null(F.abs(ppa)), F.lit(1.0)))
    exponent = F.floor(magnitude / _UNIT_DIGITS) * _UNIT_DIGITS
    scale_factor = F.when(is_infinite, ppa).otherwise(F.pow(10, exponent))
    scaled_ppa = (
        F.when(is_infinite, 1.0).otherwise(ppa / scale_factor).cast(_EXACT_DECIMAL_TYPE)
    )
    return [scaled_ppa.alias("successful_ppa"), scale_factor.alias("unit")]


def _aggregate_by_team(contributions: DataFrame) -> DataFrame:
    """Aggregate plays or partial sums into each team's ``sums`` and derived rates."""
    plays = F.sum("play_count")
    successes = F.sum("successes")
    scaled_ppa = F.col("successful_ppa")
    ppa = F.sum(
        F.when(scaled_ppa != 0, scaled_ppa.cast("double") * F.col("unit")).otherwise(
            0.0
        )
    )
    return (
        contributions.groupBy(*_TEAM_KEY, "unit")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .groupBy(*_TEAM_KEY)
        .agg(
            plays.alias("play_count"),
            F.try_divide(successes, plays).alias("success_rate"),
            F.try_divide(F.sum("runs"), plays).alias("run_rate"),
            F.try_divide(ppa, successes).alias("isoppp"),
            F.collect_list(F.struct("unit", *_SUM_COLUMNS)).alias("sums"),
        )
    )


@contextmanager
def _batch_with_matching_history(
    batch: DataFrame, history: Table, number: int, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the staged batch and history rows with matching keys. The first key must be an ID."""
    with staged(batch) as incoming:
        pruned_history = history.read(before=number).filter(
            build_range_filter(incoming, keys[0])
        )
        batch_keys = incoming.select(*keys).distinct()
        with staged(lookup(pruned_history, batch_keys, keys, "left_semi")) as existing:
            yield incoming, existing
