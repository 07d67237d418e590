"""Column expressions for filtering, cleaning and classifying plays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.numbers import wide

# Scrimmage plays whose success depends on yards gained.
GAINING_TYPES = (
    "Rush",
    "Pass Reception",
    "Passing Touchdown",
    "Rushing Touchdown",
    "Pass Interception Return",
)
# Scrimmage plays that count as failures regardless of yards gained.
FAILURE_TYPES = (
    "Sack",
    "Pass Incompletion",
    "Fumble Recovery (Opponent)",
    "Fumble Recovery (Own)",
    "Interception Return Touchdown",
    "Fumble Return Touchdown",
    "Safety",
)
SCRIMMAGE_TYPES = GAINING_TYPES + FAILURE_TYPES

# Additional play type groups used by the drive, fourth-down and scoring analyses.
TOUCHDOWN_TYPES = ("Passing Touchdown", "Rushing Touchdown")
RETURN_TOUCHDOWN_TYPES = ("Interception Return Touchdown", "Fumble Return Touchdown")
FIELD_GOAL_TYPES = ("Field Goal Good", "Field Goal Missed")
ATTEMPT_TYPES = (*SCRIMMAGE_TYPES, "Pass Interception")
SNAP_TYPES = (*ATTEMPT_TYPES, "Punt", *FIELD_GOAL_TYPES)


@dataclass(frozen=True)
class PlayRules:
    """Configurable rules for success rate and pass/run splits."""

    scrimmage_types: tuple[str, ...] = SCRIMMAGE_TYPES
    failure_types: tuple[str, ...] = (*FAILURE_TYPES, "Pass Interception")
    # Maximum score margin that is not garbage time in periods 2, 3 and 4.
    margin_limits: tuple[int, int, int] = (36, 26, 20)
    # Fraction of the yards to go required for success on first, second and later downs.
    needed_shares: tuple[float, float, float] = (0.5, 0.7, 1.0)
    # Case-sensitive substrings of the play text; a play may match both or neither.
    pass_keyword: str = "pass"
    run_keyword: str = "run"


DEFAULT_RULES = PlayRules()


def has_type(*play_types: str) -> Column:
    """Check whether the play type exactly matches one of ``play_types``."""
    return F.col("play_type").isin(*play_types)


def is_scrimmage(rules: PlayRules = DEFAULT_RULES) -> Column:
    """Check whether the play is a run or pass rather than a kick, penalty or stoppage."""
    return has_type(*rules.scrimmage_types)


def is_regulation() -> Column:
    """Check whether the play is in regulation (periods 1 to 4)."""
    return F.col("period").between(1, 4)


def lead() -> Column:
    """Return the offense's score margin before the play, negative when trailing."""
    return wide("offense_score") - F.col("defense_score")


def is_competitive(rules: PlayRules = DEFAULT_RULES) -> Column:
    """Check whether the play is in regulation and not garbage time; period 1 always qualifies."""
    condition = F.col("period") == 1
    for period, max_margin in enumerate(rules.margin_limits, start=2):
        condition |= (F.col("period") == period) & (F.abs(lead()) <= max_margin)
    return condition


def is_pass(rules: PlayRules = DEFAULT_RULES) -> Column:
    """Check whether the play text contains the pass keyword."""
    return F.col("play_text").contains(rules.pass_keyword)


def is_run(rules: PlayRules = DEFAULT_RULES) -> Column:
    """Check whether the play text contains the run keyword."""
    return F.col("play_text").contains(rules.run_keyword)


def is_successful() -> Column:
    """Check whether a prepared play is flagged as successful."""
    return F.col("success") == 1


def needed_share(rules: PlayRules = DEFAULT_RULES) -> Column:
    """Return the fraction of the yards to go required for success; null for downs below 1."""
    first, second, later = rules.needed_shares
    down = F.col("down")
    return F.when(down == 1, first).when(down == 2, second).when(down >= 3, later)


def is_passing_down() -> Column:
    """Check for second down with 8 or more yards to go, or a later down with 5 or more."""
    down = F.col("down")
    return (down >= 2) & (F.col("distance") >= F.when(down == 2, 8).otherwise(5))


def is_standard_down() -> Column:
    """Check for a valid down that is not a passing down; downs below 1 count as neither type."""
    return (F.col("down") >= 1) & ~is_passing_down()


def mirrored_yard_line() -> Column:
    """Return the yard line measured from the opposite goal line."""
    return F.try_subtract(F.lit(100), "yard_line")


def spot() -> Column:
    """Return the yard line from the offense's own goal; the feed measures from the home team's."""
    away_has_ball = F.col("offense") == F.col("away")
    return F.when(away_has_ball, mirrored_yard_line()).otherwise(F.col("yard_line"))


def ten_yard_zone(yard_line: Column) -> Column:
    """Return the index of the ten-yard bucket containing a yard line."""
    return F.floor(yard_line / 10).cast("int")


def distance_band() -> Column:
    """Bucket the yards to go as 'short' (up to 3), 'medium' (up to 7) or 'long'."""
    distance = F.col("distance")
    return (
        F.when(distance <= 3, "short")
        .when(distance <= 7, "medium")
        .when(distance > 7, "long")
    )


def field_zone() -> Column:
    """Return the field zone in which a prepared play starts."""
    yard_line = F.col("yard_line")
    return (
        F.when(yard_line < 50, "own_half")
        .when(yard_line < 80, "far_half")
        .otherwise("red_zone")
    )


def points_scored() -> Column:
    """Return the offense's points on the play: negative if conceded, null if no one scored."""
    return (
        F.when(has_type(*TOUCHDOWN_TYPES), 7)
        .when(has_type("Field Goal Good"), 3)
        .when(has_type(*RETURN_TOUCHDOWN_TYPES), -7)
        .when(has_type("Safety"), -2)
    )


def season_phase() -> Column:
    """Return a sort key for ordering weeks: 0 for the regular season, 1 for later phases."""
    return (F.col("season_type") != "regular").cast("int")
