"""Advanced box scores as flat tables, with the intermediate stages exposed for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashmark.analytics import box_scores
from hashmark.analytics.box_scores import (
    PLAYER_KEYS,
    PLAYER_SECTIONS,
    TEAM_KEYS,
    TEAM_SECTION_SUFFIXES,
)
from hashmark.operators import nested
from hashmark.operators.filters import where_equal
from hashmark.sources.feeds import read_feed
from hashmark.sources.schemas import BOX_SCORES

_SUFFIXED_SECTIONS = {
    name: suffix for name, suffix in TEAM_SECTION_SUFFIXES.items() if suffix
}
_UNSUFFIXED_SECTIONS = {
    name: suffix for name, suffix in TEAM_SECTION_SUFFIXES.items() if not suffix
}


def nested_box_scores(
    spark: SparkSession, data_dir: str, game_id: int | None = None
) -> DataFrame:
    """Load nested box scores for one game or all games."""
    return where_equal(read_feed(spark, data_dir, BOX_SCORES), game_id=game_id)


def team_box_scores(
    spark: SparkSession,
    data_dir: str,
    game_id: int | None = None,
    period: str = "total",
) -> DataFrame:
    """Flatten box scores for one game or all games into one wide row per game and team."""
    return box_scores.flatten_team_sections(
        nested_box_scores(spark, data_dir, game_id), period
    )


def first_half_box_scores(
    spark: SparkSession, data_dir: str, game_id: int | None = None
) -> DataFrame:
    """Flatten team box scores using first-half stats instead of full-game stats."""
    return team_box_scores(spark, data_dir, game_id, period="first_half")


def player_box_scores(
    spark: SparkSession, data_dir: str, game_id: int | None = None
) -> DataFrame:
    """Flatten box scores for one game or all games into wide player rows."""
    return box_scores.flatten_player_sections(
        nested_box_scores(spark, data_dir, game_id)
    )


def section_rows(
    spark: SparkSession, data_dir: str, section: str = "players.ppa"
) -> DataFrame:
    """Explode one section of every box score into one flat row per entry."""
    entries_df = nested.explode_section(
        nested_box_scores(spark, data_dir), ["game_id"], section, "entry"
    )
    return nested.flatten_struct(entries_df, "entry")


def teams_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team at each position of each section, to help detect inconsistent ordering."""
    aligned_df = _load_aligned_teams(spark, data_dir)
    team_cols = (
        aligned_df[name]["team"].alias(f"team_{name}") for name in TEAM_SECTION_SUFFIXES
    )
    return aligned_df.select(*TEAM_KEYS, *team_cols)


def player_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the aligned player sections, suffixed with their section name."""
    aligned_df = box_scores.align_player_sections(nested_box_scores(spark, data_dir))
    fields = (
        f
        for name in PLAYER_SECTIONS
        for f in nested.get_struct_fields(aligned_df, name, f"_{name}")
    )
    return nested.select_fields(aligned_df, PLAYER_KEYS, fields)


def period_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explosiveness and ppa sections for every period, with suffixed column names."""
    aligned_df = _load_aligned_teams(spark, data_dir)
    fields = box_scores.get_team_fields(aligned_df, _SUFFIXED_SECTIONS)
    return nested.select_fields(aligned_df, TEAM_KEYS, nested.flatten_fields(fields))


def period_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explosiveness and ppa sections without their redundant team name columns."""
    aligned_df = _load_aligned_teams(spark, data_dir)
    fields = box_scores.drop_suffixed_team_fields(
        box_scores.get_team_fields(aligned_df, _SUFFIXED_SECTIONS)
    )
    return nested.select_fields(aligned_df, TEAM_KEYS, nested.flatten_fields(fields))


def whole_game_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the full-game stats from the explosiveness and ppa sections."""
    aligned_df = _load_aligned_teams(spark, data_dir)
    fields = box_scores.drop_suffixed_team_fields(
        box_scores.get_team_fields(aligned_df, _SUFFIXED_SECTIONS)
    )
    return nested.select_fields(
        aligned_df, TEAM_KEYS, box_scores.select_period_values(fields)
    )


def plain_team_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsuffixed team sections, keeping the first column when names are duplicated."""
    aligned_df = _load_aligned_teams(spark, data_dir)
    fields = nested.deduplicate_fields(
        box_scores.get_team_fields(aligned_df, _UNSUFFIXED_SECTIONS)
    )
    return nested.select_fields(aligned_df, TEAM_KEYS, fields)


def _load_aligned_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.align_team_sections(nested_box_scores(spark, data_dir))
