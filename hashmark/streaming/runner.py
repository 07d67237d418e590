"""Exactly-once streaming writes to versioned tables.

Spark's checkpoint records the input for each batch ID, and each micro-batch uses that ID as its
table version. Replaying a batch after a crash is therefore idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hashmark.storage import defaults

# Late data must not be dropped, so state is never evicted and needs a disk-backed store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming query that maintains it.

    Attributes:
        stream: the streaming DataFrame.
        write_batch: the ``foreachBatch`` callback that writes a micro-batch under its batch ID.
        read: returns the current contents of the table.
        output_dir: the directory for the tables and checkpoint; reusing it resumes the query.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_dir: str
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.stream.writeStream.foreachBatch(self.write_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
        )
        # A query captures its config at startup, so the defaults can be unset afterwards.
        with defaults(self.stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
