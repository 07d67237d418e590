"""Streaming ingestion of raw API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hashmark.sources.responses import ScreenedResponses, decode, quarantine_dir
from hashmark.sources.schemas import Feed
from hashmark.sources.tables import Table
from hashmark.storage import staged
from hashmark.streaming.runner import LiveTable


def records(responses: DataFrame, feed: Feed, output_dir: str) -> LiveTable:
    """Append a feed's valid records to its table and quarantine the rest."""
    decoded = decode(responses, feed)
    path = f"{output_dir}/{feed.name}.parquet"
    table = Table(responses.sparkSession, path, decoded.records(feed).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch) as staged_df:
            screened = ScreenedResponses(staged_df)
            screened.set_aside(quarantine_dir(output_dir, feed), batch_id)
            table.append(screened.records(feed), batch_id)

    return LiveTable(decoded.rows, write_batch, table.read, output_dir)
