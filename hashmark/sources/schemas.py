"""Schema definitions for all feeds. Use ``dataclasses.replace`` to adapt one to another payload."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

SEASON_WEEK = ("year", "season_type", "week")


@dataclass(frozen=True)
class Feed:
    """Schema and ingestion settings for one API dataset.

    Attributes:
        name: the table name in the data directory, and the ``dataset`` value in raw responses.
        schema: the table schema.
        partition_by: the partition columns used when the table is written.
        keys: the primary key columns, for feeds that are upserted.
        request: the columns populated from response metadata rather than from each record.
        required: the integer field that a record must have to be valid.
        sections: for single-document feeds, the top-level fields that identify a valid document.
        strict_text: whether non-string values in string columns are parsed as null.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    request: tuple[str, ...] = ()
    required: str | None = None
    sections: tuple[str, ...] = ()
    strict_text: bool = False

    def __repr__(self) -> str:
        return f"<feed {self.name}>"


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(struct(**fields))


PLAYS = Feed(
    "plays",
    struct(
        play_id=BIGINT,
        game_id=BIGINT,
        year=INT,
        season_type=STRING,
        week=INT,
        drive_number=INT,
        play_number=INT,
        offense=STRING,
        defense=STRING,
        home=STRING,
        away=STRING,
        offense_score=INT,
        defense_score=INT,
        period=INT,
        clock=struct(minutes=INT, seconds=INT),
        yard_line=INT,
        down=INT,
        distance=INT,
        yards_gained=INT,
        play_type=STRING,
        play_text=STRING,
        ppa=DOUBLE,
        wallclock=TIMESTAMP,
        fetched_at=TIMESTAMP,
    ),
    partition_by=SEASON_WEEK,
    keys=("play_id",),
    request=(*SEASON_WEEK, "fetched_at"),
    required="play_id",
)

GAMES = Feed(
    "games",
    struct(
        id=BIGINT,
        year=INT,
        season_type=STRING,
        week=INT,
        start_time=TIMESTAMP,
        neutral_site=BOOLEAN,
        home=STRING,
        away=STRING,
        home_conference=STRING,
        away_conference=STRING,
        home_points=INT,
        away_points=INT,
        home_win_prob=DOUBLE,
        excitement_index=DOUBLE,
        fetched_at=TIMESTAMP,
    ),
    partition_by=SEASON_WEEK,
    keys=("id",),
    request=(*SEASON_WEEK, "fetched_at"),
    required="id",
)

BETTING_LINES = Feed(
    "betting_lines",
    struct(
        game_id=BIGINT,
        year=INT,
        season_type=STRING,
        week=INT,
        provider=STRING,
        spread=DOUBLE,
        over_under=DOUBLE,
        fetched_at=TIMESTAMP,
    ),
    partition_by=SEASON_WEEK,
    request=(*SEASON_WEEK, "fetched_at"),
    required="game_id",
)

_BY_PERIOD = struct(total=DOUBLE, first_half=DOUBLE)

BOX_SCORES = Feed(
    "box_scores",
    struct(
        game_id=BIGINT,
        teams=struct(
            explosive=_array_of_structs(team=STRING, overall=_BY_PERIOD),
            s1=_array_of_structs(team=STRING, m1=DOUBLE, shared=DOUBLE),
            s2=_array_of_structs(team=STRING, m2=DOUBLE, shared=DOUBLE),
            ppa=_array_of_structs(
                team=STRING, overall=_BY_PERIOD, passing=_BY_PERIOD, rushing=_BY_PERIOD
            ),
            s4=_array_of_structs(team=STRING, m4=DOUBLE),
            s5=_array_of_structs(team=STRING, m5=DOUBLE),
            s6=_array_of_structs(team=STRING, m6=DOUBLE),
        ),
        players=struct(
            ppa=_array_of_structs(player=STRING, team=STRING, ppa=DOUBLE),
            s7=_array_of_structs(player=STRING, team=STRING, m7=DOUBLE),
        ),
    ),
    request=("game_id",),
    sections=("teams", "players"),
    strict_text=True,
)

PLAYER_GAME_LOGS = Feed(
    "player_game_logs",
    struct(
        game_id=BIGINT,
        year=INT,
        season_type=STRING,
        week=INT,
        team=STRING,
        player_id=BIGINT,
        player=STRING,
        stats=_array_of_structs(name=STRING, value=STRING),
    ),
    partition_by=SEASON_WEEK,
)

PLAY_STATS = Feed(
    "play_stats",
    struct(
        play_id=BIGINT,
        game_id=BIGINT,
        year=INT,
        season_type=STRING,
        week=INT,
        team=STRING,
        player_id=BIGINT,
        stat_type_id=INT,
        stat=INT,
    ),
    partition_by=SEASON_WEEK,
)

# Play stats as the API returns them: by year and game, without the week.
GAME_PLAY_STATS = Feed(
    "play_stats",
    struct(
        year=INT,
        game_id=BIGINT,
        play_id=BIGINT,
        team=STRING,
        player_id=BIGINT,
        stat_type_id=INT,
        stat=INT,
        fetched_at=TIMESTAMP,
    ),
    request=("year", "game_id", "fetched_at"),
    required="play_id",
)

WIN_PROBABILITY = Feed(
    "win_probability",
    struct(
        game_id=BIGINT,
        spread_adjusted=STRING,
        play_number=BIGINT,
        play_id=BIGINT,
        win_prob=DOUBLE,
    ),
    partition_by=("spread_adjusted",),
)

PREDICTED_POINTS = Feed(
    "predicted_points",
    struct(down=INT, distance=INT, yard_line=INT, predicted_points=DOUBLE),
    request=("down", "distance"),
    required="yard_line",
)

TEAM_RECRUITING = Feed(
    "team_recruiting",
    struct(team=STRING, year=INT, rank=INT, points=DOUBLE),
    partition_by=("year",),
)

PLAYER_RECRUITING = Feed(
    "player_recruiting",
    struct(
        recruit_id=BIGINT,
        year=INT,
        classification=STRING,
        name=STRING,
        position=STRING,
        state=STRING,
        team=STRING,
        rating=DOUBLE,
        player_id=BIGINT,
    ),
    partition_by=("year", "classification"),
)

PLAYER_USAGE = Feed(
    "player_usage",
    struct(
        player_id=BIGINT,
        year=INT,
        exclude_garbage_time=STRING,
        name=STRING,
        team=STRING,
        conference=STRING,
        position=STRING,
        usage=struct(
            **{"overall": DOUBLE, "pass": DOUBLE, "rush": DOUBLE},
            downs=struct(standard=DOUBLE, passing=DOUBLE),
        ),
    ),
    partition_by=("year", "exclude_garbage_time"),
)

RESPONSES = Feed(
    "responses",
    struct(
        response_id=BIGINT,
        dataset=STRING,
        year=INT,
        season_type=STRING,
        week=INT,
        game_id=BIGINT,
        down=INT,
        distance=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    partition_by=("dataset",),
)

# Feeds ingested from raw API responses.
RAW_FEEDS = (PLAYS, GAMES, BETTING_LINES, GAME_PLAY_STATS, PREDICTED_POINTS, BOX_SCORES)

# Feeds stored as tables in the data directory.
STORED_FEEDS = (
    PLAYS,
    GAMES,
    BETTING_LINES,
    BOX_SCORES,
    PLAYER_GAME_LOGS,
    PLAY_STATS,
    WIN_PROBABILITY,
    PREDICTED_POINTS,
    TEAM_RECRUITING,
    PLAYER_RECRUITING,
    PLAYER_USAGE,
    RESPONSES,
)


def get_feed(name: str, feeds: Sequence[Feed] = STORED_FEEDS) -> Feed:
    """Look up a feed by name, raising ``ValueError`` if it is not found."""
    for feed in feeds:
        if feed.name == name:
            return feed
    raise ValueError(f"'{name}' is not one of {', '.join(feed.name for feed in feeds)}")
