"""Recruiting analytics: roster talent, its relationship to performance, and recruit outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.games import get_team_results, aggregate_season_records
from hashmark.analytics.profiles import compute_team_measures
from hashmark.analytics.usage import includes_garbage_time, overall_usage
from hashmark.functions.numbers import wide
from hashmark.functions.text import normalize_name
from hashmark.operators.joins import append, lookup
from hashmark.operators.ranking import with_percentile_rank
from hashmark.operators.similar_text import find_fuzzy_matches
from hashmark.storage import materialize

CLASSES_ON_ROSTER = 4
YEARS_TO_FIRST_PLAY = 4

_DECIMALS = 9
_PERFORMANCE_MEASURES = (
    "offense_success",
    "defense_success",
    "offense_isoppp",
    "defense_isoppp",
)


def compute_roster_talent(team_recruiting: DataFrame) -> DataFrame:
    """Average each team's recruiting class points over a trailing four-year window.

    Duplicate classes use their maximum points. Missing classes are skipped, and only years present
    in the data are returned.
    """
    rated_classes = team_recruiting.dropna(subset=["team", "points"])
    roster_years = F.sequence(
        F.col("year"), F.try_add("year", F.lit(CLASSES_ON_ROSTER - 1))
    )
    talent = (
        rated_classes.groupBy("team", "year")
        .agg(F.max("points").alias("points"))
        .withColumn("year", F.explode(roster_years))
        .groupBy("year", "team")
        .agg(F.count("*").alias("class_count"), F.avg("points").alias("talent"))
    )
    return lookup(talent, rated_classes.select("year").distinct(), ["year"], "inner")


def rank_roster_talent(team_recruiting: DataFrame) -> DataFrame:
    """Return ``compute_roster_talent`` with a percentile rank within each year."""
    talent = materialize(compute_roster_talent(team_recruiting))
    return with_percentile_rank(talent, "talent", "talent_rank", ["year"], _DECIMALS)


def estimate_talent_effects(
    team_recruiting: DataFrame, prepared_plays: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute the correlation and linear fit of five performance measures on talent, per season."""
    join_keys = ["year", "team"]
    efficiency = compute_team_measures(
        prepared_plays, _PERFORMANCE_MEASURES, by=["year"], ranked=False
    )
    win_shares = aggregate_season_records(get_team_results(games)).select(
        *join_keys, "win_share"
    )
    measures = append(
        df.unpivot(join_keys, None, "measure", "value")
        for df in (efficiency, win_shares)
    )

    def has_variance(col_name: str) -> Column:
        return F.round(F.min(col_name), _DECIMALS) != F.round(
            F.max(col_name), _DECIMALS
        )

    covariance = F.covar_pop("talent", "value")
    correlation = F.try_divide(
        covariance, F.stddev_pop("talent") * F.stddev_pop("value")
    )
    slope = F.when(
        has_variance("value"), F.try_divide(covariance, F.var_pop("talent"))
    ).otherwise(0.0)
    return (
        measures.dropna(subset="value")
        .join(compute_roster_talent(team_recruiting), join_keys)
        .groupBy("year", "measure")
        .agg(
            F.count("*").alias("team_count"),
            F.when(has_variance("talent") & has_variance("value"), correlation).alias(
                "correlation"
            ),
            F.when(has_variance("talent"), slope).alias("slope"),
            F.when(
                has_variance("talent"), F.avg("value") - slope * F.avg("talent")
            ).alias("intercept"),
        )
    )


def summarize_recruit_outcomes(recruits: DataFrame, usage: DataFrame) -> DataFrame:
    """Summarize recruit counts, peak usage and years to first play by position and rating tier."""
    rating = F.col("rating")
    tier = (
        F.when(rating.isNull() | F.isnan(rating), "unrated")
        .when(rating >= 0.9, "top")
        .when(rating >= 0.8, "middle")
        .otherwise("low")
    )
    position = F.coalesce("position", F.lit("unknown"))
    tiered_recruits = recruits.select(
        "recruit_id",
        "year",
        "player_id",
        position.alias("position"),
        tier.alias("tier"),
    ).distinct()
    # The collected list stays small: each player has one entry per season.
    careers = (
        usage.filter(includes_garbage_time() & overall_usage().isNotNull())
        .dropna(subset="player_id")
        .groupBy("player_id", "year")
        .agg(F.max(overall_usage()).alias("share"))
        .groupBy("player_id")
        .agg(F.collect_list(F.struct("year", "share")).alias("seasons"))
    )
    peak_usage = F.array_max("seasons.share")
    return (
        lookup(tiered_recruits, careers, ["player_id"])
        .withColumn(
            "seasons",
            F.filter("seasons", lambda season: season["year"] >= F.col("year")),
        )
        .groupBy("position", "tier")
        .agg(
            F.count("*").alias("recruits"),
            F.count("player_id").alias("linked"),
            F.count(peak_usage).alias("used"),
            F.avg(peak_usage).alias("mean_peak_usage"),
            F.avg(F.array_min("seasons.year") - wide("year")).alias("mean_wait_years"),
        )
    )


def link_to_players(recruits: DataFrame, usage: DataFrame) -> DataFrame:
    """Fuzzy-match recruits without a player ID to players by team, year range and name.

    Names must be within an edit distance of two. The closest match is selected, with ties broken
    by the smallest player ID. Matching runs on distinct names, so duplicate names on both sides
    do not cause join fan-out.
    """

    def prepare_names(df: DataFrame, id_column: str) -> DataFrame:
        normalized = df.select(
            id_column, "team", "year", normalize_name(F.col("name")).alias("name")
        )
        return materialize(normalized.dropna(subset="team").distinct()).filter(
            F.col("name") != ""
        )

    unlinked = prepare_names(recruits.filter(F.col("player_id").isNull()), "recruit_id")
    players = prepare_names(usage, "player_id")
    match_keys = ["team", "name", "year"]
    matches = (
        find_fuzzy_matches(unlinked, players, ["team"], "name")
        .withColumnRenamed("left", "name")
        .join(unlinked.select(*match_keys).distinct(), ["team", "name"])
        .join(
            players.withColumnsRenamed({"name": "right", "year": "season"}),
            ["team", "right"],
        )
        .filter((wide("season") - F.col("year")).between(0, YEARS_TO_FIRST_PLAY))
        .groupBy(*match_keys, "player_id")
        .agg(F.min("edits").alias("name_distance"))
        .groupBy(*match_keys)
        .agg(
            F.min(F.struct("name_distance", "player_id")).alias("best"),
            F.count("*").alias("candidates"),
        )
    )
    return lookup(unlinked, matches, match_keys, "inner").select(
        "recruit_id", "best.player_id", "best.name_distance", "candidates"
    )
