"""Backfill historical responses by season, so an interruption loses at most one season's work."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.operators.versions import keep_latest
from hashmark.sources.datasets import Dataset
from hashmark.sources.responses import decode, quarantine_dir
from hashmark.sources.schemas import BIGINT, INT, TIMESTAMP, Feed, struct
from hashmark.sources.tables import Table

# The response count and checksum are used to detect changes in a season's responses.
_CHECKPOINT_SCHEMA = struct(year=INT, responses=BIGINT, checksum=BIGINT)


@dataclass(frozen=True)
class Backfill:
    """A resumable backfill of one feed, whose partition columns must include ``year``.

    All progress is stored in the output directory. Each season is written, then checkpointed. A
    season is reloaded, replacing its previous output, if it has no checkpoint or its responses have
    changed since. Responses with a null year are treated as a separate season, ``None``.
    """

    responses: DataFrame
    feed: Feed
    output_dir: str

    def __post_init__(self) -> None:
        if "year" not in self.feed.partition_by:
            raise ValueError(f"{self.feed.name} is not stored by year")

    @property
    def table(self) -> Dataset:
        """The output dataset, including each record's source response ID and index."""
        schema = StructType(
            [*struct(response_id=BIGINT, record_index=INT), *self.feed.schema]
        )
        path = f"{self.output_dir}/{self.feed.name}.parquet"
        return Dataset(
            self.responses.sparkSession, path, schema, self.feed.partition_by
        )

    @property
    def ledger(self) -> Table:
        """The checkpoint table, with one row per completed season load."""
        path = f"{self.output_dir}/{self.feed.name}_progress.parquet"
        schema = StructType([*_CHECKPOINT_SCHEMA, *struct(finished_at=TIMESTAMP)])
        return Table(self.responses.sparkSession, path, schema)

    def pending(self) -> list[int | None]:
        """Return the seasons with a missing or stale checkpoint, oldest first."""
        return [checkpoint.year for checkpoint in self._pending_marks()]

    def write(self, year: int | None) -> None:
        """Decode one season and write its records and quarantine, without checkpointing it."""
        season_df = self.responses.filter(F.col("year").eqNullSafe(year))
        screened = decode(season_df, self.feed).materialized()
        screened.set_aside(
            f"{quarantine_dir(self.output_dir, self.feed)}/season-{year}"
        )
        self.table.write(screened.records(self.feed), part=f"season-{year}")

    def run(self, max_seasons: int | None = None) -> list[int | None]:
        """Load pending seasons, up to ``max_seasons`` if given, and return the years loaded."""
        # Compute checkpoints first, so a response arriving mid-load leaves its season pending.
        checkpoints = self._pending_marks()[:max_seasons]
        single_row_df = self.responses.sparkSession.range(1, numPartitions=1)
        for checkpoint in checkpoints:
            self.write(checkpoint.year)
            columns = (
                F.lit(checkpoint[f.name]).cast(f.dataType).alias(f.name)
                for f in _CHECKPOINT_SCHEMA
            )
            self.ledger.append(
                single_row_df.select(*columns, F.now().alias("finished_at"))
            )
        return [checkpoint.year for checkpoint in checkpoints]

    def _pending_marks(self) -> list[Row]:
        feed_responses = self.responses.filter(F.col("dataset") == self.feed.name)
        current_df = feed_responses.groupBy("year").agg(
            F.count("*").alias("responses"),
            F.bit_xor(F.xxhash64("response_id", "fetched_at")).alias("checksum"),
        )
        committed_df = keep_latest(self.ledger.read(), ["year"], ["finished_at"]).drop(
            "finished_at"
        )
        return sorted(
            current_df.subtract(committed_df).collect(),
            key=lambda row: (row.year is None, row.year),
        )
