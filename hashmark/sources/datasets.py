"""Datasets stored as plain, partitioned Spark output.

Overwriting in place would delete the previous run's files and leave nothing readable if the job
failed, so each run writes to a new directory under the dataset's path::

    plays.parquet/run-<time>-all/year=2019/season_type=regular/week=1/part-...

The current directory is the latest one with a ``_SUCCESS`` marker. Every write logs its path, and
any Parquet or JSON reader can open it. Cleanup of older runs is left to a retention policy.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark import storage
from hashmark.operators.joins import append

log = logging.getLogger(__name__)

# By default, Spark's JSON writer truncates timestamps to milliseconds and omits all-null columns.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "timeZone": "UTC",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
}
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Uncompressed JSON is many times larger than Parquet. Gzip above level 4 is slow for little gain.
_COMPRESSION = {
    "parquet": {},
    "json": {"compression": "gzip", "zlib.compress.level": "FOUR"},
}

# Partition value for empty strings, which Spark would otherwise write to the null partition.
_EMPTY_STRING_SENTINEL = "__EMPTY__"


@dataclass(frozen=True)
class Dataset:
    """A file-based dataset. Concurrent writers are not supported.

    Attributes:
        schema: the read schema; optional for non-empty Parquet datasets.
        partition_by: the partition columns within each run directory.
        format: "parquet", or "json" for JSON Lines.
        presorted: whether the input is already sorted by ``partition_by`` and needs no shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    presorted: bool = False
    _made_here: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def write(self, df: DataFrame, part: str = "all") -> None:
        """Write a new version of the dataset, or of one named part if it is loaded in parts."""
        if not self.was_started() and not storage.is_missing_or_empty(
            self.spark, self.path
        ):
            raise ValueError(
                f"{self.path} holds other files, which a dataset there would hide"
            )
        run_dir = f"{self.path}/run-{time.time_ns()}-{part}"
        self._writer(df).save(run_dir, mode="errorifexists")
        self._made_here.add(run_dir)
        log.info("wrote %s", run_dir)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df``, leaving all others unchanged.

        Uses dynamic partition overwrite if this instance created the current run directory. Files
        from earlier runs are never deleted: missing rows are appended, unless an existing row must
        be removed, in which case the whole dataset is rewritten to a new directory.
        """
        (run_dir,) = self.current()
        if run_dir in self._made_here:
            self._writer(df).save(
                run_dir, mode="overwrite", partitionOverwriteMode="dynamic"
            )
            return
        existing_df = self.read()
        partition_filter = build_partition_filter(df, self.partition_by)
        df = df.select(*existing_df.columns)
        if not existing_df.filter(partition_filter).exceptAll(df).isEmpty():
            self.write(existing_df.filter(~partition_filter).union(df))
            return
        self._writer(df.exceptAll(existing_df.filter(partition_filter))).save(
            run_dir, mode="append"
        )

    def current(self) -> list[str]:
        """Return the latest completed run directory for each part."""
        completed_dirs = (
            d for d in self._runs() if storage.exists(self.spark, f"{d}/_SUCCESS")
        )
        return list(
            {d.rpartition("/")[2].split("-", 2)[2]: d for d in completed_dirs}.values()
        )

    def superseded(self) -> list[str]:
        """Return the run directories that were replaced or never completed."""
        return sorted(set(self._runs()) - set(self.current()))

    def was_started(self) -> bool:
        """Return whether any write was started, even if it did not complete."""
        return bool(self._runs())

    def read(self) -> DataFrame:
        """Read the current data; before the first write, the result is empty if a schema is set."""
        options = FORMAT_OPTIONS[self.format]
        part_dfs = [
            self.spark.read.load(
                storage.escape_glob(run_dir), self.format, self.schema, **options
            )
            for run_dir in self.current()
        ]
        df = (
            append(part_dfs)
            if part_dfs
            else empty_dataframe(self.spark, self.path, self.schema)
        )
        if self.partition_by:
            df = df.replace(_EMPTY_STRING_SENTINEL, "", list(self.partition_by))
        return df.to(self.schema.toNullable()) if self.schema else df

    def _runs(self) -> list[str]:
        return [
            f"{self.path}/{n}"
            for n in storage.glob_paths(self.spark, self.path, "run-[0-9]*-*")
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by and not self.presorted:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.partition_by:
            df = df.replace("", _EMPTY_STRING_SENTINEL, list(self.partition_by))
        options = (
            FORMAT_OPTIONS[self.format]
            | _COMPRESSION[self.format]
            | SUCCESS_MARKER_OPTIONS
        )
        return (
            df.write.format(self.format)
            .options(**options)
            .partitionBy(*self.partition_by)
        )


def write_dataset(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), presorted: bool = False
) -> DataFrame:
    """Write ``df`` as the new version of the Parquet dataset at ``path`` and read it back."""
    dataset = Dataset(
        df.sparkSession, path, df.schema, partition_by, presorted=presorted
    )
    dataset.write(df)
    return dataset.read()


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a predicate matching the partitions present in ``df``.

    Partition values are inlined as literals, one entry per partition, to enable partition pruning.
    """
    partitions_df = df.select(*partition_by).distinct()
    keys = (
        F.struct(*map(F.lit, row)).cast(partitions_df.schema.toNullable())
        for row in partitions_df.collect()
    )
    return F.struct(*partition_by).isin(*keys)


def empty_dataframe(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    """Return an empty DataFrame for a path with no data yet, or raise if no schema is given."""
    if schema is None:
        raise FileNotFoundError(f"nothing has been written to {path}")
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(1).select(*null_columns).limit(0)
