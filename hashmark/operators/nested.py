"""Flatten structs and arrays of structs into columns and rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hashmark.functions.arrays import let
from hashmark.operators.filters import column, without_nan


class Field(NamedTuple):
    """A nested field to be selected as a top-level column."""

    name: str
    value: Column
    data_type: DataType


def explode_section(
    documents: DataFrame, keys: Sequence[str], section: str, name: str
) -> DataFrame:
    """Explode an array into one row per entry, with the keys and the entry as column ``name``."""
    return documents.select(*keys, F.explode(section).alias(name))


def zip_sections(
    documents: DataFrame, keys: Sequence[str], parent: str, sections: Sequence[str]
) -> DataFrame:
    """Zip arrays into one row per ``position``, with one struct column per section.

    Shorter and null sections are padded with nulls. No shuffle is required.
    """
    arrays = [
        F.coalesce(F.col(parent)[name], F.array()).alias(name) for name in sections
    ]
    zipped = F.posexplode(F.arrays_zip(*arrays)).alias("position", "_entries")
    return documents.select(*keys, zipped).select(*keys, "position", "_entries.*")


def join_sections(
    documents: DataFrame,
    keys: Sequence[str],
    parent: str,
    sections: Sequence[str],
    on: str,
) -> DataFrame:
    """Full outer join arrays on a field, returning the keys, that field and a struct per section.

    Entries with no match or a null join key get their own row. Each document's arrays are joined
    within its row, so no shuffle is required.
    """

    def outer_join(joined: Column, name: str) -> Column:
        entries = F.coalesce(F.col(parent)[name], F.array())

        def left_join_row(row: Column) -> Column:
            matches = F.filter(entries, lambda entry: entry[on] == row[on])
            matched_rows = F.transform(
                matches, lambda entry: row.withField(name, entry)
            )
            return let(
                matched_rows,
                lambda rows: F.when(F.size(rows) > 0, rows).otherwise(F.array(row)),
            )

        def merge_entries(rows: Column) -> Column:
            unmatched = F.filter(
                entries, lambda e: ~F.array_contains(rows[on], e[on]).eqNullSafe(True)
            )
            unmatched_rows = F.transform(
                unmatched, lambda e: null_row.withField(on, e[on]).withField(name, e)
            )
            return F.concat(F.flatten(F.transform(rows, left_join_row)), unmatched_rows)

        return let(joined, merge_entries)

    entry_types = {
        name: documents.schema[parent].dataType[name].dataType for name in sections
    }
    entry_types = {
        name: array_type.elementType for name, array_type in entry_types.items()
    }
    field_types = {on: entry_types[sections[0]][on].dataType, **entry_types}
    null_row = F.struct(
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in field_types.items())
    )
    return documents.select(
        *keys, F.inline(reduce(outer_join, sections, F.array_repeat(null_row, 0)))
    )


def get_struct_fields(df: DataFrame, name: str, suffix: str = "") -> list[Field]:
    """Return the fields of a struct column, with ``suffix`` appended to their names."""
    return [
        Field(field.name + suffix, column(name)[field.name], field.dataType)
        for field in df.schema[name].dataType
    ]


def deduplicate_fields(fields: Iterable[Field]) -> list[Field]:
    """Deduplicate fields by name, keeping the first. Later duplicates do not fill its nulls."""
    fields_by_name: dict[str, Field] = {}
    for field in fields:
        fields_by_name.setdefault(field.name, field)
    return list(fields_by_name.values())


def select_fields(
    df: DataFrame, keys: Sequence[str], fields: Iterable[Field]
) -> DataFrame:
    """Select the keys followed by the fields as named columns, replacing NaN with null."""
    return without_nan(
        df.select(*map(column, keys), *(f.value.alias(f.name) for f in fields))
    )


def flatten_fields(fields: Iterable[Field]) -> Iterator[Field]:
    """Recursively flatten struct fields, joining parent and child names with '_'."""
    for field in fields:
        if isinstance(field.data_type, StructType):
            yield from flatten_fields(
                Field(
                    f"{field.name}_{child.name}",
                    field.value[child.name],
                    child.dataType,
                )
                for child in field.data_type
            )
        else:
            yield field


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its leaf fields, placed last and not prefixed with its name."""
    other_cols = [col_name for col_name in df.columns if col_name != name]
    return select_fields(df, other_cols, flatten_fields(get_struct_fields(df, name)))


def stack(**columns_by_kind: dict[str, Column]) -> Column:
    """Unpivot to one row per keyword argument, with its name as ``kind`` and then its columns."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(kind).alias("kind"), *(v.alias(n) for n, v in columns.items())
                )
                for kind, columns in columns_by_kind.items()
            )
        )
    )
