"""Versioned Parquet tables that upserts and streams update through incremental commits.

Outputs that are written in full use plain directories instead; see ``datasets``. Here each commit
is an ordinary Spark write to a new directory, whose name encodes the version range it covers::

    plays.parquet/v0-0-replace-<time>/part-...
    plays.parquet/v1-1-merge-<time>/part-...

A commit becomes visible once Spark writes its ``_SUCCESS`` marker, so readers never see a partial
write, and a replayed batch supersedes its first attempt. Nothing is deleted: ``Table.superseded``
lists the directories that a retention policy may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark import storage
from hashmark.operators.joins import append
from hashmark.operators.sieve import split_by_bloom_filter
from hashmark.operators.versions import keep_latest
from hashmark.sources.datasets import SUCCESS_MARKER_OPTIONS, empty_dataframe

_REPLACE = "replace"
_APPEND = "append"
_MERGE = "merge"
_COMMIT_DIR_GLOB = "v[0-9]*-[0-9]*-{replace,append,merge}-*"


class _Commit(NamedTuple):
    first: int
    last: int
    kind: str
    folder: str


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Appends and merges cannot be mixed between ``replace`` calls.

    ``append`` and ``merge`` take an optional ``version`` number. Rewriting the latest version
    supersedes the earlier attempt, so a stream can pass its batch ID for exactly-once writes.

    Attributes:
        schema: the read schema; optional if the table already contains data.
        keys: the primary key columns used by ``merge``.
        sort_by: the columns each commit is sorted by, to enable data skipping on them.
        fold_every: the number of appends or merges compacted into one commit; compacted commits
            are compacted again at the same rate. This limits the directory count and write
            amplification of long-running streams.
        wide: whether rows are much wider than their keys. If so, reads scan the base commit
            twice to avoid shuffling rows that no merge has changed.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    keys: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    fold_every: int = 16
    wide: bool = False

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return any(self._newest_first())

    def was_started(self) -> bool:
        """Return whether the table has any commit directory, complete or not."""
        return bool(self._writes())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _REPLACE, 0, self._next_version(_REPLACE))

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows to the table."""
        self._add(df, _APPEND, version)

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert by key, writing only the given rows. Keys must be unique within ``df``."""
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to merge by")
        self._add(df, _MERGE, version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._combine(sorted(self._newest_first(before)))

    def read_apart(self) -> tuple[DataFrame, DataFrame]:
        """Read the table as two DataFrames: rows not written by a merge, and upserted rows."""
        commits = sorted(self._newest_first())
        operations = {commit.kind for commit in commits}
        if operations == {_REPLACE, _MERGE}:
            return self._untouched_and_changed(commits)
        df = self._combine(commits)
        return (df.limit(0), df) if _MERGE in operations else (df, df.limit(0))

    def superseded(self) -> list[str]:
        """List the commit directories that neither the current nor the previous version needs."""
        latest = next(self._newest_first(), None)
        if latest is None:
            return []
        retained = {*self._newest_first(), *self._newest_first(latest.last)}
        return [
            c.folder
            for c in self._writes()
            if c.last <= latest.last and c not in retained
        ]

    def _writes(self) -> list[_Commit]:
        """List all commit attempts, by highest version, then widest range, then latest attempt."""
        commits = []
        for name in storage.glob_paths(self.spark, self.path, _COMMIT_DIR_GLOB):
            first, last, operation, _ = name.removeprefix("v").split("-", 3)
            commits.append(
                _Commit(int(first), int(last), operation, f"{self.path}/{name}")
            )
        return sorted(commits, key=lambda c: (c.last, -c.first, c.folder), reverse=True)

    def _newest_first(self, before: int | None = None) -> Iterator[_Commit]:
        """Yield the completed commits that cover each version exactly once, newest first."""
        for commit in self._writes():
            in_range = before is None or commit.last < before
            if in_range and storage.exists(self.spark, f"{commit.folder}/_SUCCESS"):
                yield commit
                before = commit.first

    def _next_version(
        self, operation: str, requested_version: int | None = None
    ) -> int:
        latest = next(self._newest_first(), None)
        if latest is None:
            if not self.was_started() and not storage.is_missing_or_empty(
                self.spark, self.path
            ):
                raise ValueError(
                    f"{self.path} holds other files, which a table there would hide"
                )
            return requested_version or 0
        if operation != _REPLACE and latest.kind not in (_REPLACE, operation):
            raise ValueError(
                f"{self.path} takes '{latest.kind}' writes, not '{operation}'"
            )
        if requested_version is not None and requested_version < latest.last:
            raise ValueError(f"{self.path} is already at version {latest.last}")
        return latest.last + 1 if requested_version is None else requested_version

    def _add(
        self, df: DataFrame, operation: str, requested_version: int | None
    ) -> None:
        version = self._next_version(operation, requested_version)
        self._write(df, operation, version, version)
        span = 1
        while (version + 1) % (span * self.fold_every) == 0:
            span *= self.fold_every
        if span > 1:
            recent = (
                c
                for c in self._newest_first()
                if c.kind == operation and c.last > version - span
            )
            to_compact = sorted(recent)
            if len(to_compact) > 1:
                self._write(
                    self._combine(to_compact), operation, to_compact[0].first, version
                )

    def _write(self, df: DataFrame, operation: str, first: int, last: int) -> None:
        df = df.orderBy(*self.sort_by) if self.sort_by else df
        commit_dir = f"{self.path}/v{first}-{last}-{operation}-{time.time_ns()}"
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(commit_dir)

    def _combine(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, self.path, self.schema)
        if len(commits) > 1 and commits[-1].kind == _MERGE:
            unchanged, changed = self._untouched_and_changed(commits)
            return unchanged.unionByName(changed)
        return self._scan(commits)

    def _untouched_and_changed(
        self, commits: Sequence[_Commit]
    ) -> tuple[DataFrame, DataFrame]:
        """Return unchanged and upserted rows; the large base is only filtered, never aggregated."""
        if not self.keys:
            raise ValueError(f"reading {self.path} needs its keys")
        base_commit, *deltas = commits
        upserts = append(
            self._scan([c]).withColumn("_version", F.lit(c.last)) for c in deltas
        )
        base = self._scan([base_commit])
        keys = upserts.select(*self.keys)
        unmatched, candidates = (
            split_by_bloom_filter(base, keys) if self.wide else (base.limit(0), base)
        )
        unchanged = unmatched.unionByName(
            candidates.join(keys, list(self.keys), "left_anti")
        )
        changed = (
            keep_latest(upserts, self.keys, ["_version"])
            if len(deltas) > 1
            else upserts
        )
        return unchanged, changed.drop("_version")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        paths = [storage.escape_glob(commit.folder) for commit in commits]
        return self.spark.read.load(paths, "parquet", self.schema)
