"""Opponent-adjusted team ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.analytics.games import count_results, margin, get_team_results
from hashmark.functions.numbers import value_where, sum_where
from hashmark.operators import linear
from hashmark.operators.components import connected_components
from hashmark.operators.joins import append, lookup
from hashmark.operators.nested import stack
from hashmark.storage import materialize

_TEAM_KEYS = ["year", "team"]
_POINTS_TOLERANCE = 1e-8


def compute_margin_ratings(
    games: DataFrame, mean_rating: float = 100.0, prior_games: float = 2.0
) -> DataFrame:
    """Rate each season's teams in points: the mean margin plus the opponents' mean rating.

    Each team is regularized with ``prior_games`` ties against an average team, which makes the
    solution unique even when the schedule graph is disconnected.
    """
    head_to_head = _aggregate_head_to_head(games)
    teams = head_to_head.groupBy(*_TEAM_KEYS).agg(
        F.sum("games").alias("game_count"), F.sum("margin").alias("total_margin")
    )
    nodes = teams.select(
        "year",
        F.col("team").alias("node"),
        (F.col("game_count") + prior_games).alias("diagonal"),
        F.col("total_margin").cast("double").alias("constant"),
    )
    edges = _build_edges(head_to_head, "team", "opponent", F.col("games"))
    solution = linear.solve_symmetric(nodes, edges, ["year"], _POINTS_TOLERANCE)
    return teams.join(solution.withColumnRenamed("node", "team"), _TEAM_KEYS).select(
        *_TEAM_KEYS,
        "game_count",
        (F.col("total_margin") / F.col("game_count")).alias("mean_margin"),
        (F.col("value") + mean_rating).alias("rating"),
    )


def compute_pagerank_ratings(games: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank per season over loser-to-winner edges, normalized to a mean of 1.

    Undefeated teams are dangling nodes, so their score is redistributed evenly to all teams through
    a dummy node with a null ID. This only scales all scores by a constant, which the final
    normalization removes. The total score is conserved from the start, which speeds up convergence.
    """
    head_to_head = _aggregate_head_to_head(games)
    teams = head_to_head.groupBy(*_TEAM_KEYS).agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    )
    opponent_losses = teams.select(
        "year", F.col("team").alias("opponent"), F.col("losses").alias("defeats")
    )
    wins = lookup(
        head_to_head.filter(F.col("wins") > 0), opponent_losses, ["year", "opponent"]
    )
    edge_weight = damping * F.col("wins") / F.col("defeats")
    team_counts = (
        teams.groupBy("year").count().withColumn("pool", F.lit(None).cast("string"))
    )
    teams_with_dummy = lookup(teams, team_counts, ["year"])
    edges = [
        _build_edges(wins, "team", "opponent", edge_weight),
        _build_edges(
            teams_with_dummy.filter(F.col("losses") == 0),
            "pool",
            "team",
            F.lit(damping),
        ),
        _build_edges(teams_with_dummy, "team", "pool", damping / F.col("count")),
    ]
    nodes = append(
        [teams.select("year", F.col("team").alias("node")), team_counts.select("year")]
    )
    initial_score = F.col("node").isNotNull().cast("double")
    nodes = nodes.withColumns(
        {"value": initial_score, "constant": (1 - damping) * initial_score}
    )
    solution = linear.solve_contraction(nodes, append(edges), ["year"]).dropna(
        subset="node"
    )
    season_means = solution.groupBy("year").agg(F.avg("value").alias("mean"))
    scores = lookup(solution, season_means, ["year"]).select(
        "year",
        F.col("node").alias("team"),
        (F.col("value") / F.col("mean")).alias("score"),
    )
    return teams.join(scores, _TEAM_KEYS)


def compute_adjusted_success(
    prepared_plays: DataFrame, l2_penalty: float = 100.0
) -> DataFrame:
    """Compute each team's opponent-adjusted offensive and defensive success rates.

    Fits a ridge regression of success per season, with one effect per offense and one per defense.
    Plays are pre-aggregated to one row per offense-defense pair, which does not change the fit.
    """
    matchups = materialize(
        prepared_plays.groupBy("year", "offense", "defense").agg(
            F.count("*").alias("plays"), F.sum("success").alias("successes")
        )
    )
    season_means = matchups.groupBy("year").agg(
        (F.sum("successes") / F.sum("plays")).alias("mean")
    )

    def build_side_columns(side: str, opponent_side: str) -> dict[str, Column]:
        node, source = (
            F.concat(F.lit(f"{name}:"), name) for name in (side, opponent_side)
        )
        return {"team": F.col(side), "node": node, "source": source}

    sides = stack(
        offense=build_side_columns("offense", "defense"),
        defense=build_side_columns("defense", "offense"),
    )
    matchup_sides = matchups.select("year", "plays", "successes", sides)
    side_totals = materialize(
        matchup_sides.groupBy(*_TEAM_KEYS, "kind", "node")
        .agg(
            F.sum("plays").alias("all_plays"), F.sum("successes").alias("all_successes")
        )
        .transform(lookup, season_means, ["year"])
    )
    residual = F.col("all_successes") - F.col("mean") * F.col("all_plays")
    nodes = side_totals.withColumns(
        {"diagonal": F.col("all_plays") + l2_penalty, "constant": residual}
    )
    edges = _build_edges(matchup_sides, "node", "source", -F.col("plays"))
    solution = linear.solve_symmetric(nodes, edges, ["year"])

    is_offense = F.col("kind") == "offense"
    is_defense = F.col("kind") == "defense"
    adjusted_rate = F.col("mean") + F.col("value")
    return (
        side_totals.join(solution, ["year", "node"])
        .groupBy(*_TEAM_KEYS)
        .agg(
            sum_where(is_offense, "all_plays").alias("off_plays"),
            sum_where(is_defense, "all_plays").alias("def_plays"),
            value_where(is_offense, adjusted_rate).alias("adjusted_offense"),
            value_where(is_defense, adjusted_rate).alias("adjusted_defense"),
        )
    )


def find_schedule_components(
    games: DataFrame, placeholder_team: str | None = "Unaffiliated"
) -> DataFrame:
    """Find the connected components of each year's regular-season schedule graph.

    ``placeholder_team`` represents many different opponents, so it is excluded from both the graph
    and the output.
    """
    team, opponent = F.col("team"), F.col("opponent")
    neighbour = F.when(opponent.eqNullSafe(placeholder_team), team).otherwise(opponent)
    edges = (
        get_team_results(games)
        .filter(
            (F.col("season_type") == "regular") & ~team.eqNullSafe(placeholder_team)
        )
        .select("year", team.alias("node"), neighbour.alias("neighbour"))
    )
    return connected_components(edges, ["year"]).withColumnRenamed("node", "team")


def _aggregate_head_to_head(games: DataFrame) -> DataFrame:
    return materialize(
        get_team_results(games)
        .groupBy(*_TEAM_KEYS, "opponent")
        .agg(
            F.count("*").alias("games"),
            F.sum(margin()).alias("margin"),
            count_results("W").alias("wins"),
            count_results("L").alias("losses"),
        )
    )


def _build_edges(
    df: DataFrame, node_column: str, source_column: str, weight: Column
) -> DataFrame:
    return df.select("year", node_column, source_column, weight).toDF(
        "year", "node", "source", "weight"
    )
