"""Cleaning, labelling and deduplication of play-by-play data.

The cleaning steps are plain filters and projections, so they run in the same stage as the scan.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions import football, text
from hashmark.functions.football import DEFAULT_RULES, PlayRules
from hashmark.functions.numbers import wide
from hashmark.operators.filters import is_present, require_columns
from hashmark.operators.sketches import with_approximate_rank
from hashmark.operators.versions import keep_latest
from hashmark.storage import materialize

REQUIRED_COLUMNS = (
    "offense",
    "defense",
    "away",
    "offense_score",
    "defense_score",
    "period",
    "yard_line",
    "down",
    "distance",
    "yards_gained",
    "play_type",
    "play_text",
    "ppa",
)


def prepare(
    plays: DataFrame,
    rules: PlayRules = DEFAULT_RULES,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to complete scrimmage plays outside garbage time, then repair and label them.

    A missing value in any column drops a play, even if the column is otherwise unused. With a
    ``subset``, only those columns and ``REQUIRED_COLUMNS`` are checked, which also lets Spark
    prune the others. Adds ``yards_dist``, ``success`` and ``run_attempt``.
    """
    require_columns(plays, REQUIRED_COLUMNS)
    return label(
        repair_plays(plays.filter(passes_filters(plays, rules, subset))), rules
    )


def is_complete(plays: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """Return whether a row has no missing values, checking only ``subset`` if given."""
    columns = plays.columns if subset is None else subset
    return reduce(
        operator.and_, (is_present(plays, name) for name in columns), F.lit(True)
    )


def passes_filters(
    plays: DataFrame,
    rules: PlayRules = DEFAULT_RULES,
    subset: Sequence[str] | None = None,
) -> Column:
    """Return the filter condition applied by ``prepare``."""
    has_required_values = is_complete(
        plays, None if subset is None else [*REQUIRED_COLUMNS, *subset]
    )
    return (
        football.is_scrimmage(rules)
        & has_required_values
        & football.is_competitive(rules)
    )


def repair_plays(plays: DataFrame) -> DataFrame:
    """Apply the four field position and distance repairs in order, each to the previous output."""
    return repair_yard_line_overrun(
        repair_distance(adjust_goal_line_snaps(normalize_yard_line(plays)))
    )


def normalize_yard_line(plays: DataFrame) -> DataFrame:
    """Normalize ``yard_line`` to the distance from the offense's own goal line."""
    return plays.withColumn("yard_line", football.spot())


def adjust_goal_line_snaps(plays: DataFrame) -> DataFrame:
    """Replace yard lines 0 and 100 with 1 and 99, leaving out-of-range values unchanged."""
    return plays.replace({0: 1, 100: 99}, subset="yard_line")


def repair_distance(plays: DataFrame) -> DataFrame:
    """Replace a distance of 0, which means inches to go, with one yard."""
    return plays.replace({0: 1}, subset="distance")


def repair_yard_line_overrun(plays: DataFrame) -> DataFrame:
    """Mirror a yard line that puts the line to gain beyond the goal line."""
    is_overrun = wide("yard_line") + F.col("distance") > 100
    corrected_yard_line = F.when(is_overrun, football.mirrored_yard_line()).otherwise(
        F.col("yard_line")
    )
    return plays.withColumn("yard_line", corrected_yard_line)


def label(plays: DataFrame, rules: PlayRules = DEFAULT_RULES) -> DataFrame:
    """Add ``yards_dist``, ``success`` and ``run_attempt`` to repaired plays."""
    labelled_plays = apply_failure_overrides(
        with_success(with_gain_ratio(plays), rules), rules
    )
    return with_run_attempt(labelled_plays, rules)


def with_gain_ratio(plays: DataFrame) -> DataFrame:
    """Add ``yards_dist``, the ratio of yards gained to yards to go."""
    return plays.withColumn("yards_dist", F.try_divide("yards_gained", "distance"))


def with_success(plays: DataFrame, rules: PlayRules = DEFAULT_RULES) -> DataFrame:
    """Add ``success``: 1 if ``yards_dist`` meets the threshold for the down, else 0."""
    meets_threshold = F.col("yards_dist") >= football.needed_share(rules)
    return plays.withColumn("success", F.when(meets_threshold, 1).otherwise(0))


def apply_failure_overrides(
    plays: DataFrame, rules: PlayRules = DEFAULT_RULES
) -> DataFrame:
    """Set ``success`` to 0 for play types in ``rules.failure_types``, regardless of yards gained."""
    is_failure_type = football.has_type(*rules.failure_types)
    return plays.withColumn(
        "success", F.when(is_failure_type, 0).otherwise(F.col("success"))
    )


def with_run_attempt(plays: DataFrame, rules: PlayRules = DEFAULT_RULES) -> DataFrame:
    """Add ``run_attempt``: 1 if the play text contains the run keyword, else 0."""
    return plays.withColumn(
        "run_attempt", F.when(football.is_run(rules), 1).otherwise(0)
    )


def current(
    plays: DataFrame, *columns: str | Column, where: Column | None = None
) -> DataFrame:
    """Return ``play_id`` and the given columns from the latest version of each play.

    A play whose latest version fails ``where`` is dropped, with no fallback to an older version.
    Expressions are evaluated before the shuffle, so only the ID and timestamp are shuffled for
    versions that fail the condition.
    """
    values = F.struct(*columns) if where is None else F.when(where, F.struct(*columns))
    return (
        plays.select("play_id", "fetched_at", values.alias("values"))
        .groupBy("play_id")
        .agg(F.max_by("values", "fetched_at").alias("values"))
        .filter(F.col("values").isNotNull())
        .select("play_id", "values.*")
    )


def get_latest_with_version_counts(plays: DataFrame) -> DataFrame:
    """Return the full latest record for each play, with ``versions`` and ``deliveries`` counts."""
    # A distinct count takes two shuffles, so compute it separately from the wide rows.
    version_counts = plays.groupBy("play_id").agg(
        F.count_distinct("fetched_at").alias("versions"),
        F.count("*").alias("deliveries"),
    )
    return keep_latest(plays, ["play_id"]).join(version_counts, "play_id")


def with_filter_flag(plays: DataFrame, rules: PlayRules = DEFAULT_RULES) -> DataFrame:
    """Repair and label all rows, adding ``kept`` to flag those that pass the ``prepare`` filters."""
    require_columns(plays, REQUIRED_COLUMNS)
    filter_flag = F.coalesce(passes_filters(plays, rules), F.lit(False))
    return label(repair_plays(plays.withColumn("kept", filter_flag)), rules)


def get_latest_prepared_plays(plays: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``play_id`` and the given columns from each play's repaired, labelled latest version.

    Plays whose latest version fails the ``prepare`` filters are dropped.
    """
    return current(with_filter_flag(plays), *columns, where=F.col("kept"))


def compute_ppa_percentiles(plays: DataFrame) -> DataFrame:
    """Compute approximate PPA percentile ranks by season for latest play versions that have a PPA."""
    plays_with_ppa = current(plays, "year", "ppa", where=is_present(plays, "ppa"))
    return with_approximate_rank(
        materialize(plays_with_ppa), "ppa", "ppa_rank", ["year"]
    )


def extract_participants(plays: DataFrame) -> DataFrame:
    """Parse the action, players and yardage from the text of each play's latest version.

    Plays without a recognized action phrase are dropped.
    """
    play_text = F.col("play_text")
    phrase = F.col("_phrase")
    action = text.phrase_to_action(phrase)
    has_other_player = action.isin(*text.ACTIONS_WITH_OTHER_PLAYER)
    parsed_plays = plays.withColumns(
        {
            "_phrase": text.extract_action_phrase(play_text),
            "text_yards": text.extract_yards(play_text),
        }
    )
    return current(
        parsed_plays,
        action.alias("action"),
        text.text_before(play_text, phrase).alias("actor"),
        F.when(has_other_player, text.name_after(play_text, phrase)).alias(
            "other_player"
        ),
        "text_yards",
        (F.col("text_yards") == F.col("yards_gained")).alias("yards_agree"),
        where=phrase.isNotNull(),
    )
