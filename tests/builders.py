"""Test data builders for rows and feeds. All teams, players and response bodies are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark.sources.schemas import get_feed

NAN = float("nan")
WEEK = {"year": 2019, "season_type": "regular", "week": 1}


def at(hours=0.0):
    """Return the timestamp ``hours`` after midnight UTC on the 2019 season's first Saturday."""
    return datetime(2019, 8, 31, tzinfo=UTC) + timedelta(hours=hours)


def play(play_id, **changes):
    """Build a fully populated play, by default a successful run by home team A against B."""
    return {
        "play_id": play_id,
        "game_id": 1,
        **WEEK,
        "drive_number": 1,
        "play_number": 1,
        "offense": "A",
        "defense": "B",
        "home": "A",
        "away": "B",
        "offense_score": 0,
        "defense_score": 0,
        "period": 1,
        "clock": {"minutes": 10, "seconds": 0},
        "yard_line": 30,
        "down": 1,
        "distance": 10,
        "yards_gained": 5,
        "play_type": "Rush",
        "play_text": "Al run for 5 yds",
        "ppa": 0.5,
        "wallclock": at(),
        "fetched_at": at(1),
        **changes,
    }


def game(game_id, home="A", away="B", home_points=21, away_points=14, **changes):
    """Build a record for a completed game."""
    teams = {
        "home": home,
        "away": away,
        "home_points": home_points,
        "away_points": away_points,
    }
    return {
        "id": game_id,
        **WEEK,
        "start_time": at(),
        **teams,
        "fetched_at": at(5),
        **changes,
    }


def line(hours, spread, **changes):
    """Build a snapshot of one provider's betting line for game 1."""
    quote = {
        "provider": "P",
        "spread": spread,
        "over_under": 50.0,
        "fetched_at": at(hours),
    }
    return {"game_id": 1, **WEEK, **quote, **changes}


def response(response_id, body, dataset="plays", **changes):
    """Build a raw response, serializing ``body`` as JSON unless it is a string or ``None``."""
    body_text = body if body is None or isinstance(body, str) else to_json(body)
    metadata = {
        "response_id": response_id,
        "dataset": dataset,
        **WEEK,
        "fetched_at": at(2),
    }
    return {**metadata, "body": body_text, **changes}


def to_json(value, **options):
    """Serialize a value to JSON with ISO 8601 timestamps."""
    return json.dumps(value, default=datetime.isoformat, **options)


def arrow(schema, rows):
    """Build an Arrow table from dictionaries using a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def feed(spark, name, rows):
    """Create a DataFrame with the named feed's schema, filling missing columns with null."""
    schema = get_feed(name).schema
    return spark.createDataFrame(arrow(schema, rows), schema)


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"id int, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        arrow(schema, (dict(zip(schema.names, r)) for r in rows)), schema
    )


def write_feeds(data_dir, **feeds):
    """Append one Parquet file to each named feed in ``data_dir`` and return the directory path."""
    for name, rows in feeds.items():
        feed_dir = Path(data_dir, f"{name}.parquet")
        feed_dir.mkdir(parents=True, exist_ok=True)
        index = len(list(feed_dir.iterdir()))
        pq.write_table(
            arrow(get_feed(name).schema, rows), feed_dir / f"part-{index:03d}.parquet"
        )
    return str(data_dir)


def write_file(path, text):
    """Write a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
