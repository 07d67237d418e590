"""Playing style similarity and clustering. Team-seasons with missing measures are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hashmark.analytics.profiles import MEASURES, compute_team_measures
from hashmark.operators.clustering import cluster
from hashmark.operators.neighbours import nearest_neighbours

RANK_COLUMNS = tuple(measure.rank for measure in MEASURES.values() if measure.rank)
STYLE_MEASURES = (
    "offense_success",
    "offense_isoppp",
    "std_downs_run_rate",
    "pass_downs_run_rate",
    "defense_success",
    "defense_isoppp",
)

_TEAM_SEASON_KEYS = ("year", "team")


def find_similar_seasons(prepared_plays: DataFrame, k: int = 5) -> DataFrame:
    """Find each team-season's k nearest neighbours among other teams by twelve profile ranks."""
    features = compute_team_measures(prepared_plays, by=["year"]).dropna(
        subset=RANK_COLUMNS
    )
    return nearest_neighbours(
        features, _TEAM_SEASON_KEYS, RANK_COLUMNS, k, unlike="team"
    )


def cluster_playing_styles(prepared_plays: DataFrame, k: int = 5) -> DataFrame:
    """Cluster team-seasons by efficiency, explosiveness and run tendency."""
    features = compute_team_measures(
        prepared_plays, STYLE_MEASURES, by=["year"], ranked=False
    )
    return cluster(features, _TEAM_SEASON_KEYS, STYLE_MEASURES, k).withColumnRenamed(
        "cluster", "style"
    )
