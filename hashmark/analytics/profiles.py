"""Team profiles: success rate, explosiveness and run tendency, with percentile ranks.

Success rate is the share of successful plays. Explosiveness (isoppp) is the mean ``ppa`` of
successful plays. Ranks ascend for both offense and defense, so a defensive rank of 1 is the worst.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.plays import prepare
from hashmark.functions import football
from hashmark.functions.football import DEFAULT_RULES, PlayRules
from hashmark.functions.numbers import mean_where
from hashmark.operators.filters import require_columns
from hashmark.operators.nested import stack
from hashmark.operators.ranking import with_percentile_ranks
from hashmark.storage import materialize


class Measure(NamedTuple):
    """A measure definition: its side (offense or defense), statistic and optional rank column."""

    side: str
    statistic: str
    rank: str | None


# Profile columns in output order; each rank column follows its measure.
MEASURES = {
    "offense_success": Measure("offense", "success", "o_success_rank"),
    "passing_o_success": Measure("offense", "pass_success", "pass_o_success_rank"),
    "rushing_o_success": Measure("offense", "rush_success", "rush_o_success_rank"),
    "offense_isoppp": Measure("offense", "isoppp", "o_isoppp_rank"),
    "pass_o_isoppp": Measure("offense", "pass_isoppp", "pass_o_isoppp_rank"),
    "rush_o_isoppp": Measure("offense", "rush_isoppp", "rush_o_isoppp_rank"),
    "std_downs_run_rate": Measure("offense", "standard_run_rate", None),
    "pass_downs_run_rate": Measure("offense", "passing_run_rate", None),
    "defense_success": Measure("defense", "success", "d_success_rank"),
    "passing_d_success": Measure("defense", "pass_success", "pass_d_success_rank"),
    "rushing_d_success": Measure("defense", "rush_success", "rush_d_success_rank"),
    "defense_isoppp": Measure("defense", "isoppp", "d_isoppp_rank"),
    "pass_d_isoppp": Measure("defense", "pass_isoppp", "pass_d_isoppp_rank"),
    "rush_d_isoppp": Measure("defense", "rush_isoppp", "rush_d_isoppp_rank"),
}
OFFENSE_MEASURES = tuple(
    name for name, measure in MEASURES.items() if measure.side == "offense"
)
DEFENSE_MEASURES = tuple(
    name for name, measure in MEASURES.items() if measure.side == "defense"
)


def profile_teams(
    plays: DataFrame,
    by: Sequence[str] = (),
    rules: PlayRules = DEFAULT_RULES,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Compute all 26 profile columns for each offense from raw plays, sorted by team.

    Args:
        by: grouping columns such as ``year``; each group is profiled and ranked separately.
        subset: columns to check for missing values, as in ``prepare``.
    """
    require_columns(plays, by)
    return sort_by_team(
        compute_team_measures(prepare(plays, rules, subset), by=by, rules=rules), by
    )


def compute_team_measures(
    prepared_plays: DataFrame,
    measure_names: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (),
    ranked: bool = True,
    rules: PlayRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the named measures for each team in a single pass over prepared plays.

    Only teams that appear on the first measure's side are returned. Teams that appear only on the
    other side still count toward that side's ranks. A measure with no qualifying plays is null.
    """
    measures = {name: MEASURES[name] for name in measure_names}
    side_columns = {
        measure.side: {"team": F.col(measure.side)} for measure in measures.values()
    }
    stat_exprs = _build_stat_expressions(rules)
    side = F.col("_side")
    team_measures = (
        prepared_plays.withColumns(
            {m.statistic: stat_exprs[m.statistic] for m in measures.values()}
        )
        .select("*", stack(**side_columns).alias("_side", "_team"))
        .groupBy(*by, F.col("_team").alias("team"))
        .agg(
            F.bool_or(side == next(iter(side_columns))).alias("_listed"),
            *(
                mean_where(side == m.side, m.statistic).alias(name)
                for name, m in measures.items()
            ),
        )
    )
    rank_columns = {
        name: measure.rank
        for name, measure in measures.items()
        if ranked and measure.rank
    }
    if rank_columns:
        team_measures = with_percentile_ranks(
            materialize(team_measures), rank_columns, "team", by
        )
    columns = (
        column
        for name in measure_names
        for column in (name, rank_columns.get(name))
        if column
    )
    return team_measures.filter("_listed").select(*by, "team", *columns)


def join_measures(
    base_df: DataFrame, *other_dfs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join separately computed measures to ``base_df`` on the ``by`` columns and team."""
    for other_df in other_dfs:
        base_df = base_df.join(other_df, [*by, "team"], "left")
    return base_df


def sort_by_team(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort by the ``by`` columns and then by team name."""
    return profiles.orderBy(*by, "team")


def with_display_names(profiles: DataFrame) -> DataFrame:
    """Rename the measures and ranks for display, with spaces in place of underscores."""
    columns = [
        *MEASURES,
        *(measure.rank for measure in MEASURES.values() if measure.rank),
    ]
    return profiles.withColumnsRenamed(
        {name: name.replace("_", " ") for name in columns}
    )


def _build_stat_expressions(rules: PlayRules) -> dict[str, Column]:
    """Build the per-play expression for each statistic; null for plays that do not qualify."""
    is_pass = football.is_pass(rules)
    is_run = football.is_run(rules)
    success = F.col("success")
    run_attempt = F.col("run_attempt")
    explosiveness = F.when(football.is_successful(), F.col("ppa"))
    return {
        "success": success,
        "pass_success": F.when(is_pass, success),
        "rush_success": F.when(is_run, success),
        "isoppp": explosiveness,
        "pass_isoppp": F.when(is_pass, explosiveness),
        "rush_isoppp": F.when(is_run, explosiveness),
        "standard_run_rate": F.when(football.is_standard_down(), run_attempt),
        "passing_run_rate": F.when(football.is_passing_down(), run_attempt),
    }
