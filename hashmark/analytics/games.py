"""Results, standings and streaks from the game listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.football import season_phase
from hashmark.functions.numbers import wide
from hashmark.operators.joins import lookup
from hashmark.operators.nested import stack
from hashmark.operators.ranges import range_bucket_id
from hashmark.operators.ranking import with_place
from hashmark.operators.series import BLOCK_ROWS, SeriesSpec, with_next, with_totals
from hashmark.operators.versions import keep_latest
from hashmark.storage import materialize

_TEAM_COLUMNS = ("home", "away", "home_conference", "away_conference")
_POINTS_COLUMNS = ("home_points", "away_points")

# Game columns required by ``unpivot_game_sides``.
SIDE_COLUMNS = ("year", "season_type", "week", *_TEAM_COLUMNS, *_POINTS_COLUMNS)


def get_latest_games(games: DataFrame, *columns: str) -> DataFrame:
    """Return ``game_id`` and the given columns from the latest version of each game."""
    game_versions = games.select(F.col("id").alias("game_id"), "fetched_at", *columns)
    return keep_latest(game_versions, ["game_id"]).drop("fetched_at")


def get_team_results(games: DataFrame) -> DataFrame:
    """Return two rows per completed game, one from each team's perspective.

    A game is completed if its latest version has two different teams and a score for both.
    """
    return unpivot_game_sides(get_latest_games(games, *SIDE_COLUMNS)).dropna(
        subset="result"
    )


def unpivot_game_sides(latest_games: DataFrame) -> DataFrame:
    """Unpivot each deduplicated game to one row per team; ``result`` is null for unplayed games."""

    def build_side_columns(side: str, opponent_side: str) -> dict[str, Column]:
        return {
            "team": F.col(side),
            "opponent": F.col(opponent_side),
            "conference": F.col(f"{side}_conference"),
            "opponent_conference": F.col(f"{opponent_side}_conference"),
            "points_for": F.col(f"{side}_points"),
            "points_against": F.col(f"{opponent_side}_points"),
        }

    result = F.when(margin() > 0, "W").when(margin() < 0, "L").when(margin() == 0, "T")
    return (
        latest_games.filter(F.col("home") != F.col("away"))
        .select(
            "*",
            stack(
                home=build_side_columns("home", "away"),
                away=build_side_columns("away", "home"),
            ),
        )
        .select(
            "game_id",
            "team",
            "opponent",
            "year",
            "season_type",
            "week",
            (F.col("kind") == "home").alias("is_home"),
            "conference",
            "opponent_conference",
            "points_for",
            "points_against",
            result.alias("result"),
        )
    )


def margin() -> Column:
    """Return the team's point margin, which is negative for a loss."""
    return wide("points_for") - F.col("points_against")


def win_credit() -> Column:
    """Return 1 for a win, 0.5 for a tie and 0 for a loss."""
    return (F.signum(margin()) + 1) / 2


def count_results(result: str) -> Column:
    """Count the rows in a group with the given result: 'W', 'L' or 'T'."""
    return F.count_if(F.col("result") == result)


def is_conference_game() -> Column:
    """Return whether both teams belong to the same conference."""
    return F.col("conference") == F.col("opponent_conference")


def last_conference() -> Column:
    """Return the latest non-null conference in a group of team results."""
    return F.max_by(
        "conference", F.when(F.col("conference").isNotNull(), _week_sort_key("game_id"))
    )


def get_winners(games: DataFrame) -> DataFrame:
    """Return ``game_id``, ``winner`` and ``home_won`` for every game that has a winner."""
    wins = get_team_results(games).filter(F.col("result") == "W")
    return wins.select(
        "game_id", F.col("team").alias("winner"), F.col("is_home").alias("home_won")
    )


def get_ordered_results(games: DataFrame) -> DataFrame:
    """Return team results with ``game_order``, a 1-based row number per team across all seasons."""
    team_results = get_team_results(games)
    unit_counts = team_results.withColumn("_one", F.lit(1))
    running_counts = with_totals(
        unit_counts,
        _build_schedule_series(games),
        "_one",
        earlier="_earlier",
        whole="_all",
    )
    return running_counts.select(
        *team_results.columns, (F.col("_earlier") + 1).alias("game_order")
    )


def aggregate_season_records(team_results: DataFrame) -> DataFrame:
    """Aggregate ``get_team_results`` output by year and team, using the team's latest conference."""
    return team_results.groupBy("year", "team").agg(
        last_conference().alias("conference"),
        count_results("W").alias("wins"),
        count_results("L").alias("losses"),
        count_results("T").alias("ties"),
        F.sum(margin()).alias("point_margin"),
        F.avg(win_credit()).alias("win_share"),
        F.avg(F.when(is_conference_game(), win_credit())).alias("conference_share"),
    )


def compute_standings(games: DataFrame) -> DataFrame:
    """Compute season records with schedule strength (mean opponent win share) and conference rank."""
    team_results = get_team_results(games)
    records = materialize(aggregate_season_records(team_results))
    opponent_records = records.select(
        "year", F.col("team").alias("opponent"), "win_share"
    )
    schedule_strength = (
        lookup(team_results, opponent_records, ["year", "opponent"])
        .groupBy("year", "team")
        .agg(F.avg("win_share").alias("schedule_strength"))
    )
    ranked_records = with_place(
        records, "conference_share", "conference_place", ["year", "conference"]
    )
    return ranked_records.join(schedule_strength, ["year", "team"]).select(
        *records.drop("conference_share").columns,
        "schedule_strength",
        "conference_share",
        "conference_place",
    )


def find_win_streaks(games: DataFrame, min_wins: int = 2) -> DataFrame:
    """Find streaks of at least ``min_wins`` wins across seasons, and the opponent that ended each.

    Wins belong to the same streak if they share the same next loss or tie.
    """
    schedule = _build_schedule_series(games)
    is_win = F.col("result") == "W"
    streak_end = F.when(~is_win, F.struct("game_id", "opponent"))
    return (
        with_next(get_team_results(games), schedule, stop=streak_end)
        .filter(is_win)
        .groupBy("team", "stop")
        .agg(
            F.min(schedule.order).alias("first"),
            F.max(schedule.order).alias("last"),
            F.count("*").alias("wins"),
        )
        .filter(F.col("wins") >= min_wins)
        .select(
            "team",
            F.col("first.game_id").alias("first_game_id"),
            F.col("last.game_id").alias("last_game_id"),
            F.col("first.year").alias("first_year"),
            F.col("last.year").alias("last_year"),
            "wins",
            F.col("stop.opponent").alias("ended_by"),
        )
    )


def _build_schedule_series(games: DataFrame) -> SeriesSpec:
    """Build the series spec that orders each team's games.

    Weeks are bucketed by game ID because a placeholder team can have any number of games in one.
    """
    game_ids = games.select(F.col("id").alias("game_id"))
    bucket_id = range_bucket_id(game_ids, F.col("game_id"), BLOCK_ROWS)
    return SeriesSpec(
        ["team"], _week_sort_key("game_id"), _week_sort_key(bucket_id.alias("ids"))
    )


def _week_sort_key(tiebreaker: Column | str) -> Column:
    return F.struct("year", season_phase().alias("phase"), "week", tiebreaker)
