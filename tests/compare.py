"""Helpers for comparing DataFrames with each other and with SQL results, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hashmark.sources.schemas import STORED_FEEDS


def run_sql(sql, data_dir):
    """Run a DuckDB query against the feeds in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in (feed.name for feed in STORED_FEEDS):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                # Read with Arrow: Parquet statistics omit NaN, and DuckDB would rely on them.
                connection.register("arrived", pq.read_table(path))
                connection.execute(f"CREATE TABLE {name} AS SELECT * FROM arrived")
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    """Collect a DataFrame into a dict of rows by key, asserting that the key is unique."""
    rows = collect_dicts(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not a key"
    return by_key


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Execute a DataFrame and count the rows written by shuffles that include ``column``."""

    def count_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        subtotal = sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().json():
            return subtotal + node.metrics().apply("shuffleRecordsWritten").value()
        return subtotal

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables have the same column names, types and rows."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual.schema) == _column_types(expected.schema), (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\nis not\n{expected_row}"


def _column_types(fields):
    return [(field.name, _type_name(field.type)) for field in fields]


def _type_name(data_type):
    if pa.types.is_struct(data_type):
        return _column_types(data_type)
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table):
    """Sort rows by non-float values first, so rounding errors cannot misalign two tables."""

    def sort_key(row):
        values = list(_flatten(row))
        exact = [repr(value) for value in values if not isinstance(value, float)]
        return exact, [
            repr(round(value, 6) + 0.0) for value in values if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _flatten(value):
    if isinstance(value, (dict, list)):
        yield f"{type(value).__name__} of {len(value)}"
        for child in value.values() if isinstance(value, dict) else value:
            yield from _flatten(child)
    else:
        yield type(value).__name__
        yield value.astimezone(UTC) if isinstance(value, datetime) else value


def _is_close(actual, expected, tolerance):
    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    return actual == expected or all(
        map(values_match, _flatten(actual), _flatten(expected))
    )
