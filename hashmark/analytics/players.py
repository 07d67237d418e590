"""Player statistics from game logs and play-level stats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.plays import get_latest_prepared_plays
from hashmark.functions.football import is_successful
from hashmark.functions.numbers import mean_where
from hashmark.operators.joins import append, lookup
from hashmark.operators.nested import stack
from hashmark.operators.ranking import top_places, with_percentile_rank
from hashmark.operators.sketches import approx_distinct_counts
from hashmark.sources.schemas import SEASON_WEEK
from hashmark.storage import materialize

# Maps stat_type_id to the player's role.
ROLES = {1: "rusher", 2: "passer", 3: "receiver", 4: "passer", 5: "passer", 7: "passer"}
# Maps stat_type_id to the game-log statistic that its yards should sum to.
YARD_STATS = {1: "rush_yds", 2: "pass_yds", 3: "rec_yds"}

_COUNT_PATTERN = "-?[0-9]{1,9}"


def parse_log_stats(game_logs: DataFrame) -> DataFrame:
    """Explode game logs with a non-null ``player_id`` into ``stat`` and integer ``value`` rows.

    A value such as 18/27 is split into ``pass_comp`` and ``pass_att``. Averages, which are not
    additive, and malformed values are dropped rather than treated as 0.
    """
    name, value = F.col("name"), F.trim("value")
    is_comp_att = name == "pass_comp_att"
    is_valid = F.when(
        is_comp_att, value.rlike(rf"\A{_COUNT_PATTERN}/{_COUNT_PATTERN}\z")
    ).otherwise(value.rlike(rf"\A{_COUNT_PATTERN}\z"))
    stat = F.when(
        is_comp_att, F.lit(["pass_comp", "pass_att"])[F.col("part")]
    ).otherwise(name)
    keys = ["year", "game_id", "player_id"]
    return (
        game_logs.filter(F.col("player_id").isNotNull())
        .select(*keys, F.inline("stats"))
        .filter((name != "rush_avg") & is_valid)
        .select(
            *keys, "name", F.posexplode(F.split(value, "/")).alias("part", "digits")
        )
        .select(
            *keys, stat.alias("stat"), F.col("digits").cast("bigint").alias("value")
        )
    )


def aggregate_season_totals(game_logs: DataFrame) -> DataFrame:
    """Aggregate each player's statistics by season, deduplicating to the maximum value per game."""
    return (
        parse_log_stats(game_logs)
        .groupBy("year", "player_id", "stat", "game_id")
        .agg(F.max("value").alias("value"))
        .groupBy("year", "player_id", "stat")
        .agg(
            F.sum("value").alias("total"),
            F.count("*").alias("game_count"),
            F.max("value").alias("best_game"),
            F.avg("value").alias("per_game"),
        )
    )


def get_stat_leaders(game_logs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top players per season and statistic, with their most frequent name and team."""
    totals = aggregate_season_totals(game_logs).filter(F.col("total") > 0)
    leaders = materialize(
        top_places(totals, "total", "place", ["year", "stat"], top_n).select(
            "year", "stat", "player_id", "total", "place"
        )
    )

    def get_most_frequent_label(kind: str) -> Column:
        most_frequent = F.min(
            F.when(F.col("kind") == kind, F.struct(-F.col("games"), "label"))
        )
        return most_frequent["label"].alias(kind)

    player_keys = ["year", "player_id"]
    unpivot_expr = stack(
        player={"label": F.col("player")}, team={"label": F.col("team")}
    )
    labels = (
        game_logs.join(leaders, player_keys, "left_semi")
        .select(*player_keys, "game_id", unpivot_expr)
        .dropna(subset="label")
        .groupBy(*player_keys, "kind", "label")
        .agg(F.count_distinct("game_id").alias("games"))
        .groupBy(*player_keys)
        .agg(get_most_frequent_label("player"), get_most_frequent_label("team"))
    )
    return leaders.join(labels, player_keys, "left").select(
        "year", "stat", "player_id", "player", "team", "total", "place"
    )


def compute_efficiency_by_role(play_stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Aggregate success and PPA from the latest prepared plays by season, player and role."""
    player_roles = play_stats.select(
        "play_id", "player_id", _decode_stat_type(ROLES).alias("role")
    ).dropna()
    play_metrics = get_latest_prepared_plays(plays, "year", "success", "ppa")
    season_metrics = (
        lookup(player_roles.distinct(), play_metrics, ["play_id"], "inner")
        .groupBy("year", "player_id", "role")
        .agg(
            F.count("*").alias("play_count"),
            F.avg("success").alias("success_rate"),
            F.sum("ppa").alias("total_ppa"),
            F.avg("ppa").alias("mean_ppa"),
            mean_where(is_successful(), "ppa").alias("isoppp"),
        )
    )
    return with_percentile_rank(
        materialize(season_metrics), "mean_ppa", "ppa_rank", ["year", "role"]
    )


def pivot_players_by_role(play_stats: DataFrame) -> DataFrame:
    """Pivot to one row per play with ``rusher_id``, ``passer_id`` and ``receiver_id``.

    If several players share a role, the smallest ID is kept.
    """
    pivot_exprs = (
        F.min(F.when(_decode_stat_type(ROLES) == role, F.col("player_id"))).alias(
            f"{role}_id"
        )
        for role in dict.fromkeys(ROLES.values())
    )
    return play_stats.groupBy("play_id").agg(*pivot_exprs)


def find_yard_discrepancies(game_logs: DataFrame, play_stats: DataFrame) -> DataFrame:
    """Find player yardage mismatches between game logs and play stats, for games in both feeds."""
    keys = ["game_id", "player_id", "stat"]
    log_yardage = (
        parse_log_stats(game_logs)
        .filter(F.col("stat").isin(*YARD_STATS.values()))
        .select(*keys, F.col("value").alias("log_yards"))
    )
    play_yardage = (
        play_stats.filter(
            F.col("player_id").isNotNull() & F.col("stat_type_id").isin(*YARD_STATS)
        )
        .groupBy("game_id", "player_id", "stat_type_id", "play_id")
        .agg(F.max("stat").alias("credited_yards"))
        .withColumn("stat", _decode_stat_type(YARD_STATS))
    )
    log_game_ids, play_game_ids = (
        df.select("game_id").distinct() for df in (game_logs, play_stats)
    )
    common_game_ids = log_game_ids.join(play_game_ids, "game_id")
    log_yards = F.col("log_yards")
    credited_yards = F.col("credited_yards")
    mismatch_type = (
        F.when(credited_yards.isNull(), "log_only")
        .when(log_yards.isNull(), "credits_only")
        .otherwise("different")
    )
    mismatches = (
        append([log_yardage, play_yardage])
        .groupBy(*keys)
        .agg(
            F.max(log_yards).alias("log_yards"),
            F.sum(credited_yards).alias("credited_yards"),
        )
        .filter(~log_yards.eqNullSafe(credited_yards))
    )
    return lookup(mismatches, common_game_ids, ["game_id"], "inner").withColumn(
        "finding", mismatch_type
    )


def coverage(play_stats: DataFrame) -> DataFrame:
    """Count rows and estimate distinct players and plays per week, per year and overall.

    In rolled-up rows, an unused year or week is -1 and an unused season type is 'all'.
    """
    grouping_sets = {"week": SEASON_WEEK, "year": ["year"], "all": []}
    distinct_columns = {"player_count": "player_id", "play_count": "play_id"}
    return (
        approx_distinct_counts(play_stats, grouping_sets, distinct_columns)
        .withColumnRenamed("rows", "credit_count")
        .fillna({"year": -1, "season_type": "all", "week": -1})
    )


def _decode_stat_type(mapping: Mapping[int, str]) -> Column:
    """Map ``stat_type_id`` to its label, or to null if it is not in ``mapping``."""
    map_expr = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return map_expr[F.col("stat_type_id")]
