"""Player usage: the share of a team's plays that involve a player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numbers import nan_to_null, value_where, sum_where, wide
from hashmark.operators.joins import lookup
from hashmark.operators.ranking import with_place

_PLAYER_SEASON_KEYS = ("year", "team", "player_id")


def overall_usage() -> Column:
    """Return the overall usage share, or null if it is missing or NaN."""
    return nan_to_null("usage.overall")


def includes_garbage_time() -> Column:
    """Check whether a row belongs to the usage variant that includes garbage time."""
    return F.col("exclude_garbage_time") == "false"


def compare_garbage_time_usage(usage: DataFrame) -> DataFrame:
    """Compare each player's usage and rank within the team, with and without garbage time."""
    variant_col = "exclude_garbage_time"
    shares = (
        usage.filter(F.col(variant_col).isin("true", "false"))
        .select(*_PLAYER_SEASON_KEYS, variant_col, overall_usage().alias("share"))
        .dropna(subset=["team", "share"])
        .groupBy(*_PLAYER_SEASON_KEYS, variant_col)
        .agg(F.max("share").alias("share"))
    )
    is_all_plays = includes_garbage_time()
    all_usage = value_where(is_all_plays, "share")
    competitive_usage = value_where(~is_all_plays, "share")
    return (
        with_place(shares, "share", "place", ["year", "team", variant_col])
        .groupBy(*_PLAYER_SEASON_KEYS)
        .agg(
            all_usage.alias("all_usage"),
            competitive_usage.alias("competitive_usage"),
            (competitive_usage - all_usage).alias("shift"),
            value_where(is_all_plays, "place").alias("all_place"),
            value_where(~is_all_plays, "place").alias("competitive_place"),
        )
    )


def compute_roster_turnover(usage: DataFrame) -> DataFrame:
    """Count returning, transferring and leaving players per team-season.

    Also report the usage shares of returning and transferring players. A season is included only
    if the data covers the following season.
    """
    valid_usage = usage.filter(includes_garbage_time() & F.col("team").isNotNull())
    rosters = valid_usage.groupBy(*_PLAYER_SEASON_KEYS).agg(
        F.coalesce(F.max(overall_usage()), F.lit(0.0)).alias("weight")
    )

    def flag_next_season(flag_col: str, *keys: str) -> DataFrame:
        shifted_keys = valid_usage.select(
            (wide("year") - 1).alias("year"), *keys
        ).distinct()
        return shifted_keys.withColumn(flag_col, F.lit(True))

    flagged_rosters = (
        rosters.transform(
            lookup,
            flag_next_season("returns", "team", "player_id"),
            _PLAYER_SEASON_KEYS,
        )
        .transform(
            lookup, flag_next_season("plays_on", "player_id"), ["year", "player_id"]
        )
        .fillna(False, ["returns", "plays_on"])
    )
    is_returning = F.col("returns")
    plays_next_season = F.col("plays_on")

    def usage_share(condition: Column) -> Column:
        return F.try_divide(sum_where(condition, "weight"), F.sum("weight"))

    turnover = flagged_rosters.groupBy("year", "team").agg(
        F.count_if(is_returning).alias("returning_players"),
        F.count_if(plays_next_season & ~is_returning).alias("transferring_players"),
        F.count_if(~plays_next_season).alias("leaving_players"),
        usage_share(is_returning).alias("returning_share"),
        usage_share(plays_next_season & ~is_returning).alias("transferring_share"),
    )
    return lookup(turnover, flag_next_season("covered"), ["year"], "inner").drop(
        "covered"
    )
