"""Helpers for accessing the cluster's shared file system and materializing intermediate results."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return not fs.exists(hadoop_path) or len(fs.listStatus(hadoop_path)) == 0


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(_SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {_SHARED_DIR_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hashmark-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def output_folder(spark: SparkSession, requested: str | None, job: str) -> str:
    """Return a job's output path: ``requested``, or a unique path in the shared directory."""
    if requested is not None:
        return str(requested).rstrip("/")
    folder = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and it gives the planner
    accurate size statistics for choosing broadcast joins. The scratch directory is newly created,
    owned by this application, and deleted when the application exits.
    """
    scratch_dir, materialized_df = _write_scratch(rows)
    fs, hadoop_path = _get_filesystem_and_path(rows.sparkSession, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit, as long-running streams need."""
    scratch_dir, materialized_df = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        fs, hadoop_path = _get_filesystem_and_path(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def rolling_stage() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for loops that materializes a DataFrame, then deletes the previous one."""
    with ExitStack() as stack:

        def stage(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(rows))

        yield stage


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for Spark config keys that the session has not set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _write_scratch(rows: DataFrame) -> tuple[str, DataFrame]:
    """Write rows to a scratch directory and return its path and a DataFrame that reads it.

    The write fails if the path exists, so the returned directory is always created by this call.
    """
    spark = rows.sparkSession
    scratch_dir = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    # The shuffle files are never read after the write, so let Spark reclaim their disk space.
    with defaults(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(scratch_dir, mode="errorifexists")
    return scratch_dir, spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
