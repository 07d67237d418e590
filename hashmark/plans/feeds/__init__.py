"""Jobs that load and filter the stored feeds.

Rows are returned as ingested, including duplicates and old versions, with NaN converted to null.
Filters match exactly and are pushed down to the scan. Only ``None`` disables a filter. Week ranges
are end-exclusive, and a range with no end selects only its first week.

The output has the feed's stored columns, limited to those declared in ``schema`` if one is given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.analytics.expected_points import is_on_grid
from hashmark.operators.filters import (
    flag_to_string,
    where_any_equal,
    where_equal,
    where_in,
    where_weeks,
)
from hashmark.operators.joins import union_with_label
from hashmark.operators.nested import flatten_struct
from hashmark.sources import schemas
from hashmark.sources.feeds import read_as_stored


def season_plays(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    week_start: int | None = 1,
    week_end: int | None = 15,
    season_type: str | None = "regular",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load a season's play-by-play for a range of weeks."""
    plays_df = read_as_stored(spark, data_dir, schemas.PLAYS, schema)
    return where_weeks(
        where_equal(plays_df, year=year, season_type=season_type), week_start, week_end
    )


def season_player_game_logs(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    week_start: int | None = 1,
    week_end: int | None = 15,
    season_type: str | None = "regular",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load a season's nested per-game player statistics for a range of weeks."""
    logs_df = read_as_stored(spark, data_dir, schemas.PLAYER_GAME_LOGS, schema)
    return where_weeks(
        where_equal(logs_df, year=year, season_type=season_type), week_start, week_end
    )


def season_betting_lines(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    week_start: int | None = 1,
    week_end: int | None = 15,
    season_type: str | None = "regular",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load every snapshot of a season's spreads and over/unders for a range of weeks."""
    lines_df = read_as_stored(spark, data_dir, schemas.BETTING_LINES, schema)
    return where_weeks(
        where_equal(lines_df, year=year, season_type=season_type), week_start, week_end
    )


def single_week_lines(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    week: int = 1,
    season_type: str | None = "regular",
) -> DataFrame:
    """Load betting lines for one week."""
    return season_betting_lines(spark, data_dir, year, week, None, season_type)


def season_games(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    week_start: int | None = 1,
    week_end: int | None = 15,
    season_type: str | None = "regular",
    team: str | None = None,
    home: str | None = None,
    away: str | None = None,
    conference: str | None = None,
    game_id: int | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load a season's games; ``team`` and ``conference`` match either the home or away side."""
    games_df = read_as_stored(spark, data_dir, schemas.GAMES, schema)
    games_df = where_weeks(games_df, week_start, week_end)
    games_df = where_equal(
        games_df, year=year, season_type=season_type, home=home, away=away, id=game_id
    )
    games_df = where_any_equal(games_df, ["home", "away"], team)
    return where_any_equal(games_df, ["home_conference", "away_conference"], conference)


def search_games(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    team: str = "Fallehurst A&M",
    conference: str = "Horbocrest Conference",
    away: str = "Unaffiliated",
) -> DataFrame:
    """Union five searches over a season's games, labeling each in the ``search`` column.

    The searches return a team's games, its home games, a conference's games, that conference's
    games with a given away team, and the game with the smallest id.
    """
    searches = {
        "team": {"team": team},
        "home": {"home": team},
        "conference": {"conference": conference},
        "conference_away": {"conference": conference, "away": away},
        "id": {"game_id": _min_value(season_games(spark, data_dir, year), "id")},
    }
    results = {
        name: season_games(spark, data_dir, year, **filters)
        for name, filters in searches.items()
    }
    return union_with_label("search", results)


def team_recruiting_class(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    team: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load a year's team recruiting rankings as published."""
    rankings_df = read_as_stored(spark, data_dir, schemas.TEAM_RECRUITING, schema)
    return where_equal(rankings_df, year=year, team=team)


def player_recruiting_class(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    classification: str | None = "HighSchool",
    position: str | None = None,
    state: str | None = None,
    team: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load individual recruits for a year and classification."""
    return where_equal(
        read_as_stored(spark, data_dir, schemas.PLAYER_RECRUITING, schema),
        year=year,
        classification=classification,
        position=position,
        state=state,
        team=team,
    )


def search_recruits(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    position: str = "WR",
    state: str = "QA",
    team: str = "Fallehurst A&M",
) -> DataFrame:
    """Union four searches over a year's recruits, labeling each in the ``search`` column.

    The searches return high school recruits by position, by position and state, and by committed
    team, plus all junior college recruits.
    """
    searches = {
        "position": {"position": position},
        "position_state": {"position": position, "state": state},
        "team": {"team": team},
        "juco": {"classification": "JUCO"},
    }
    results = {
        name: player_recruiting_class(spark, data_dir, year, **filters)
        for name, filters in searches.items()
    }
    return union_with_label("search", results)


def game_win_probability(
    spark: SparkSession,
    data_dir: str,
    game_ids: int | Iterable[int] | DataFrame | None = None,
    spread_adjusted: bool | str | None = False,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load the pre-play win probabilities for the given games, defaulting to ``season_games``."""
    if game_ids is None:
        game_ids = season_games(spark, data_dir).select("id")
    win_probability_df = read_as_stored(
        spark, data_dir, schemas.WIN_PROBABILITY, schema
    )
    filtered_df = where_equal(
        win_probability_df, spread_adjusted=flag_to_string(spread_adjusted)
    )
    return where_in(filtered_df, "game_id", game_ids)


def season_player_usage(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    exclude_garbage_time: bool | str | None = False,
    team: str | None = None,
    conference: str | None = None,
    position: str | None = None,
    player_id: int | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load a season's player usage with the ``usage`` struct flattened into columns."""
    usage_df = where_equal(
        read_as_stored(spark, data_dir, schemas.PLAYER_USAGE, schema),
        year=year,
        exclude_garbage_time=flag_to_string(exclude_garbage_time),
        team=team,
        conference=conference,
        position=position,
        player_id=player_id,
    )
    return flatten_struct(usage_df, "usage")


def search_play_stats(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    week: int | None = None,
    team: str | None = None,
    player_id: int | None = None,
    stat_type_id: int | None = None,
    season_type: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Search a year's play-level player stats across all games."""
    return where_equal(
        read_as_stored(spark, data_dir, schemas.PLAY_STATS, schema),
        year=year,
        week=week,
        team=team,
        player_id=player_id,
        stat_type_id=stat_type_id,
        season_type=season_type,
    )


def year_play_stats(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    team: str | None = "Unaffiliated",
    stat_type_id: int | None = 1,
    **filters: int | str | None,
) -> DataFrame:
    """Load a year's play stats for one team and stat type, defaulting to rushes by "Unaffiliated".

    Also accepts the other filters of ``search_play_stats``.
    """
    return search_play_stats(
        spark, data_dir, year, team=team, stat_type_id=stat_type_id, **filters
    )


def game_play_stats(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    game_id: int | None = None,
    **filters: int | str | None,
) -> DataFrame:
    """Load play stats for one game, defaulting to the year's smallest game id.

    Also accepts the filters of ``search_play_stats``.
    """
    if game_id is None:
        game_id = _min_value(search_play_stats(spark, data_dir, year), "game_id")
    return where_equal(
        search_play_stats(spark, data_dir, year, **filters), game_id=game_id
    )


def season_play_stats(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2019,
    games: DataFrame | None = None,
    **filters: int | str | None,
) -> DataFrame:
    """Load play stats for the given games, defaulting to the year's ``season_games``.

    Games are not deduplicated, so a game listed twice yields its stats twice. Also accepts the
    filters of ``search_play_stats``.
    """
    if games is None:
        games = season_games(spark, data_dir, year)
    stats_df = search_play_stats(spark, data_dir, year, **filters)
    game_ids_df = games.select(F.col("id").alias("game_id"))
    return stats_df.join(game_ids_df, "game_id").select(*stats_df.columns)


def predicted_points_for_down(
    spark: SparkSession,
    data_dir: str,
    down: int | Iterable[int] = 3,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load predicted points for one or more downs at distances 1 to 99."""
    grid_df = read_as_stored(spark, data_dir, schemas.PREDICTED_POINTS, schema)
    return where_in(grid_df, "down", down).filter(is_on_grid())


def _min_value(df: DataFrame, col_name: str) -> int | None:
    return df.agg(F.min(col_name)).first()[0]
