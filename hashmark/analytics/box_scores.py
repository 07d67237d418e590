"""Flatten nested advanced box scores into wide team and player rows, for any number of games."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hashmark.operators import nested
from hashmark.operators.nested import Field

# Column suffix for each team section, in output column order.
TEAM_SECTION_SUFFIXES = {
    "explosive": "_explosive",
    "s1": "",
    "s2": "",
    "ppa": "_ppa",
    "s4": "",
    "s5": "",
}
# Team columns that hold one value per game period.
PER_PERIOD_FIELDS = ("overall_explosive", "overall_ppa", "passing_ppa", "rushing_ppa")
# Player sections, in output column order.
PLAYER_SECTIONS = ("ppa", "s7")

TEAM_KEYS = ("game_id", "position")
PLAYER_KEYS = ("game_id", "player")


def flatten_team_sections(
    box_scores: DataFrame,
    period: str = "total",
    sections: Mapping[str, str] = TEAM_SECTION_SUFFIXES,
    keys: Sequence[str] = ("game_id",),
) -> DataFrame:
    """Flatten team sections into one row per game and array position, without a shuffle.

    Sections are aligned by position, not by team name. For duplicate column names, the first
    section takes precedence. Raises ``ValueError`` if ``period`` is not in the schema.
    """
    aligned_df = align_team_sections(box_scores, sections, keys)
    fields = drop_suffixed_team_fields(get_team_fields(aligned_df, sections), sections)
    selected_fields = select_period_values(nested.deduplicate_fields(fields), period)
    return nested.select_fields(aligned_df, [*keys, "position"], selected_fields)


def align_team_sections(
    box_scores: DataFrame,
    sections: Iterable[str] = TEAM_SECTION_SUFFIXES,
    keys: Sequence[str] = ("game_id",),
) -> DataFrame:
    """Zip team sections into one row per game and array position, with one struct per section."""
    return nested.zip_sections(box_scores, keys, "teams", list(sections))


def get_team_fields(
    aligned_df: DataFrame, sections: Mapping[str, str] = TEAM_SECTION_SUFFIXES
) -> list[Field]:
    """Return the fields of all sections in order, with each section's suffix applied."""
    return [
        f
        for name, suffix in sections.items()
        for f in nested.get_struct_fields(aligned_df, name, suffix)
    ]


def drop_suffixed_team_fields(
    fields: Iterable[Field], sections: Mapping[str, str] = TEAM_SECTION_SUFFIXES
) -> list[Field]:
    """Drop suffixed duplicates of the team name field, which deduplication by name would miss."""
    duplicate_names = {f"team{suffix}" for suffix in sections.values() if suffix}
    return [field for field in fields if field.name not in duplicate_names]


def select_period_values(fields: Iterable[Field], period: str = "total") -> list[Field]:
    """Replace each field in ``PER_PERIOD_FIELDS`` with its value for the given period."""

    def extract_period(field: Field) -> Field:
        periods = (
            field.data_type.names if isinstance(field.data_type, StructType) else []
        )
        if period not in periods:
            raise ValueError(f"{field.name} has no period '{period}', only {periods}")
        return Field(field.name, field.value[period], field.data_type[period].dataType)

    return [
        extract_period(field) if field.name in PER_PERIOD_FIELDS else field
        for field in fields
    ]


def flatten_player_sections(
    box_scores: DataFrame, sections: Sequence[str] = PLAYER_SECTIONS
) -> DataFrame:
    """Join each game's player sections by player name and flatten them, keeping unmatched entries.

    For duplicate column names, the first section takes precedence, even if the player is missing
    from that section.
    """
    aligned_df = align_player_sections(box_scores, sections)
    fields = (
        f
        for name in sections
        for f in nested.get_struct_fields(aligned_df, name)
        if f.name != "player"
    )
    return nested.select_fields(
        aligned_df, PLAYER_KEYS, nested.deduplicate_fields(fields)
    )


def align_player_sections(
    box_scores: DataFrame, sections: Sequence[str] = PLAYER_SECTIONS
) -> DataFrame:
    """Join each game's player sections by player name, with one struct per section."""
    return nested.join_sections(box_scores, ["game_id"], "players", sections, "player")
