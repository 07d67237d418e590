"""Data quality and completeness reports for the feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashmark.analytics.games import get_latest_games
from hashmark.analytics.plays import current, is_complete
from hashmark.functions import football, text
from hashmark.functions.football import DEFAULT_RULES, PlayRules
from hashmark.functions.numbers import wide
from hashmark.operators.filters import is_present
from hashmark.operators.joins import append, union_with_label, lookup
from hashmark.operators.series import SeriesSpec, with_next, with_previous
from hashmark.sources.schemas import SEASON_WEEK
from hashmark.storage import materialize

# Columns required to determine a snap's drive and field position.
_FIELD_POSITION_COLUMNS = ("drive_number", "offense", "away", "yard_line")


def count_dropped_rows(plays: DataFrame, rules: PlayRules = DEFAULT_RULES) -> DataFrame:
    """Count each season's rows by the first cleaning rule that drops them.

    For rows dropped for a missing value, ``first_missing`` names the leftmost affected column.
    """
    first_missing = F.coalesce(
        *(F.when(~is_present(plays, n), n) for n in plays.columns)
    )
    outcome = (
        F.when(~football.is_scrimmage(rules).eqNullSafe(True), "play_type")
        .when(F.col("first_missing").isNotNull(), "missing_value")
        .when(~football.is_regulation(), "period")
        .when(~football.is_competitive(rules), "garbage_time")
        .otherwise("kept")
    )
    missing_col = F.when(
        F.col("outcome") == "missing_value", F.col("first_missing")
    ).otherwise("none")
    # Window partitions are small: each year has one row per outcome and column.
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("year"))
    return (
        plays.withColumn("first_missing", first_missing)
        .withColumn("outcome", outcome)
        .groupBy("year", "outcome", missing_col.alias("first_missing"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", share)
    )


def audit_keyword_matches(
    prepared_plays: DataFrame, rules: PlayRules = DEFAULT_RULES
) -> DataFrame:
    """Count keyword matches, case mismatches and substring-only hits per season and play type."""
    is_pass = football.is_pass(rules)
    is_run = football.is_run(rules)
    lower_text = text.ascii_lower(F.col("play_text"))
    matches_any_case = lower_text.contains(rules.pass_keyword) | lower_text.contains(
        rules.run_keyword
    )
    is_whole_word = text.contains_word(F.col("play_text"), rules.run_keyword)
    conditions = {
        "pass_only": is_pass & ~is_run,
        "run_only": is_run & ~is_pass,
        "both_words": is_pass & is_run,
        "neither_word": ~is_pass & ~is_run,
        "case_misses": ~is_pass & ~is_run & matches_any_case,
        "run_inside_word": is_run & ~is_whole_word,
    }
    return prepared_plays.groupBy("year", "play_type").agg(
        *(
            F.count(F.when(condition, 1)).alias(name)
            for name, condition in conditions.items()
        )
    )


def audit_feed_completeness(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Check each game's latest plays for sequence gaps, an end marker and matching total points."""
    latest_plays = current(
        plays,
        "game_id",
        F.greatest("play_number", F.lit(0)).alias("number"),
        football.has_type("End of Game").eqNullSafe(True).alias("is_end"),
        (wide("offense_score") + F.col("defense_score")).alias("points"),
    )
    # Plays with a null or negative number are grouped under 0, which creates no gap.
    scored_at = F.when(F.col("points").isNotNull(), F.col("play_id"))
    per_number_df = latest_plays.groupBy("game_id", "number").agg(
        F.count("*").alias("plays"),
        F.bool_or("is_end").alias("is_end"),
        F.max_by("points", scored_at).alias("points"),
        F.max(scored_at).alias("scored_at"),
    )
    gap = F.greatest(wide("number") - F.coalesce("before", F.lit(0)) - 1, F.lit(0))
    play_numbers = plays.select(F.col("play_number").alias("number"))
    series_spec = SeriesSpec.numbered(play_numbers, ["game_id"], "number")
    per_game_df = (
        with_previous(per_number_df, series_spec, before=F.col("number"))
        .groupBy("game_id")
        .agg(
            F.sum("plays").alias("play_count"),
            F.sum(gap).alias("missing_numbers"),
            F.max(gap).alias("longest_gap"),
            F.bool_or("is_end").alias("has_end"),
            F.max_by("points", "scored_at").alias("feed_points"),
        )
    )
    latest_games = get_latest_games(games, "home_points", "away_points").select(
        "game_id",
        F.lit(True).alias("listed"),
        (wide("home_points") + F.col("away_points")).alias("listed_points"),
    )
    points_match = F.col("feed_points") == F.col("listed_points")
    return (
        per_game_df.join(latest_games, "game_id", "left")
        .withColumn(
            "complete",
            (F.col("missing_numbers") == 0) & F.col("has_end") & points_match,
        )
        .fillna(False, ["listed", "complete"])
    )


def audit_field_direction(plays: DataFrame) -> DataFrame:
    """Check whether each game's field position changes match the reported yards gained.

    Each rush, reception or sack with nonzero yardage is compared with the drive's next snap. It
    counts as ``forward`` if the spot moved by exactly its gain, and ``backward`` if by the negated
    gain. A game with more backward than forward plays measures yard lines from the wrong goal.
    """
    is_valid_snap = football.has_type(*football.SNAP_TYPES) & is_complete(
        plays, _FIELD_POSITION_COLUMNS
    )
    moves_ball = football.has_type("Rush", "Pass Reception", "Sack") & (
        F.col("yards_gained") != 0
    )
    gain = F.when(moves_ball, wide("yards_gained")).alias("gain")
    drive_keys = ["game_id", "drive_number", "offense"]
    snaps = current(
        plays, *drive_keys, football.spot().alias("spot"), gain, where=is_valid_snap
    )
    spot_delta = wide("next_spot") - F.col("spot")
    return (
        with_next(
            snaps,
            SeriesSpec.numbered(plays, drive_keys, "play_id"),
            next_spot=F.col("spot"),
        )
        .groupBy("game_id")
        .agg(
            F.count(spot_delta + F.col("gain")).alias("compared"),
            F.count_if(spot_delta == F.col("gain")).alias("forward"),
            F.count_if(spot_delta == -F.col("gain")).alias("backward"),
        )
        .withColumn("mirrored", F.col("backward") > F.col("forward"))
    )


def find_team_name_variants(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Find team names that differ from the canonical name only by ASCII case or surrounding spaces.

    Names are matched exactly everywhere, so each variant becomes a separate team in profiles and
    ratings. The most frequent spelling is canonical, with ties broken lexicographically.
    """
    team_name_dfs = (
        df.select(F.explode(F.array(*team_cols)).alias("team"))
        for df, team_cols in (
            (plays, ("offense", "defense")),
            (games, ("home", "away")),
        )
    )
    name_counts = materialize(
        append(team_name_dfs)
        .dropna()
        .groupBy("team")
        .agg(F.count("*").alias("mentions"))
        .withColumn("folded", text.ascii_lower(F.trim("team")))
    )
    canonical_names = name_counts.groupBy("folded").agg(
        F.min_by("team", F.struct(-F.col("mentions"), "team")).alias("usual_team"),
        F.max("mentions").alias("usual_mentions"),
    )
    variants = lookup(name_counts, canonical_names, ["folded"]).filter(
        F.col("team") != F.col("usual_team")
    )
    return variants.drop("folded")


def find_missing_downloads(
    games: DataFrame, datasets: Mapping[str, DataFrame], responses: DataFrame
) -> DataFrame:
    """Return each (completed game, dataset) pair that has no data, with its download attempts."""
    join_keys = ["game_id", "dataset"]
    expected_df = (
        get_latest_games(
            games, "year", "season_type", "week", "home_points", "away_points"
        )
        .dropna(subset=["home_points", "away_points"])
        .withColumn("dataset", F.explode(F.lit(list(datasets))))
    )
    ids_by_dataset = {name: df.select("game_id") for name, df in datasets.items()}
    downloaded_df = union_with_label("dataset", ids_by_dataset).distinct()
    attempts_df = responses.groupBy(*join_keys).agg(
        F.count("*").alias("attempts"), F.max("fetched_at").alias("last_attempt_at")
    )
    return (
        expected_df.join(downloaded_df, join_keys, "left_anti")
        .join(attempts_df, join_keys, "left")
        .select(
            *join_keys, "year", "season_type", "week", "attempts", "last_attempt_at"
        )
        .fillna({"attempts": 0})
    )


def compute_weekly_checksums(plays: DataFrame) -> DataFrame:
    """Compute weekly control totals for reconciling a copy of the plays with its source."""
    # Encode ids in 64-bit bitmaps so that neighbouring ids are shuffled as a single row.
    bitmap_bucket = F.shiftright("play_id", 6)
    bit_position = F.col("play_id").bitwiseAND(63).cast("int")
    totals = {
        "yards": F.sum("yards_gained"),
        "text_chars": F.sum(F.length("play_text")),
        "ppa_count": F.count("ppa"),
        "null_clocks": F.count_if(F.col("clock").isNull()),
    }
    partial_totals = plays.groupBy(*SEASON_WEEK, bitmap_bucket).agg(
        F.count("*").alias("row_count"),
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        ).alias("ids"),
        *(total.alias(name) for name, total in totals.items()),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    sum_cols = {"row_count": "row_count", "distinct_plays": F.bit_count("ids")} | {
        n: n for n in totals
    }
    return partial_totals.groupBy(*SEASON_WEEK).agg(
        *(
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in sum_cols.items()
        ),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
