"""Test datasets, versioned tables and the shared storage directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hashmark import storage
from hashmark.sources.datasets import Dataset
from hashmark.sources.schemas import INT, STRING, struct
from hashmark.sources.tables import Table
from tests.builders import make_df

SCHEMA = struct(key=STRING, value=INT)


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, "key string, value int", values.items())


@pytest.fixture
def table(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path / "odd [name]"), SCHEMA, **options
    )


def content(table, before=None):
    return sorted(map(tuple, table.read(before).collect()), key=repr)


def read_sorted_rows(dataset):
    return sorted(map(tuple, dataset.read().collect()), key=repr)


def test_missing_table_reads_as_empty_only_if_schema_is_known(spark, table):
    assert not table().exists() and table().read().dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, table().path).read()


def test_replace_retains_old_files_and_reports_superseded_versions(table, rows):
    target = table()
    target.replace(rows(a=1))
    snapshot_df = target.read()
    target.replace(rows(b=2))
    assert (content(target), snapshot_df.collect()) == ([("b", 2)], [("a", 1)])
    assert target.superseded() == []
    target.replace(rows(c=3))
    assert [Path(directory).name[:12] for directory in target.superseded()] == [
        "v0-0-replace"
    ]


def test_rewriting_a_version_keeps_only_the_latest_write(table, rows):
    target = table()
    for version, batch_df in [(0, rows(a=1)), (1, rows(a=9)), (1, rows(a=2))]:
        target.append(batch_df, version)
    assert (content(target), content(target, before=1)) == (
        [("a", 1), ("a", 2)],
        [("a", 1)],
    )


def test_failed_write_leaves_previous_version_readable(table, rows):
    target = table(keys=["key"])
    target.replace(rows(a=1))
    with pytest.raises(Exception, match="disk on fire"):
        target.merge(
            rows(a=2).repartition(2).filter(F.raise_error("disk on fire").isNull())
        )
    assert content(target) == [("a", 1)]
    target.merge(rows(a=3))
    assert content(target) == [("a", 3)]


def test_files_without_success_marker_are_ignored(table, rows):
    target = table()
    target.replace(rows(a=1))
    writer = rows(a=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{target.path}/v0-1-replace-stopped")
    assert content(target) == [("a", 1)]


@pytest.mark.parametrize("kind", ["append", "merge"])
def test_tiered_compaction_merges_small_writes_without_rewriting_base(
    table, rows, kind
):
    target = table(keys=["key"], fold_every=2)
    target.replace(rows(a=0, z=0))
    history = [[("a", 0), ("z", 0)]]
    for version, key in enumerate("abacbad", start=1):
        value = None if version == 5 else version
        for _ in range(2 if version == 3 else 1):
            getattr(target, kind)(rows(**{key: value}), version)
        retained_rows = [
            row for row in history[-1] if kind == "append" or row[0] != key
        ]
        history.append(sorted([*retained_rows, (key, value)], key=repr))
        assert content(target) == history[-1]

    assert content(target, before=7) == history[6]
    scanned_versions = {
        Path(path).parent.name[:4] for path in target.read().inputFiles()
    }
    assert scanned_versions == {"v0-0", "v1-7"}
    referenced_dirs = {
        Path(path).parent.name for path in target.read(before=7).inputFiles()
    }
    assert referenced_dirs.isdisjoint(
        Path(directory).name for directory in target.superseded()
    )


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_replace_partitions_retains_files_from_previous_runs(
    spark, tmp_path, rows, format
):
    def open_dataset():
        return Dataset(spark, str(tmp_path / "odd [name]"), SCHEMA, ["key"], format)

    edge_cases = [(None, 1), ("", 1), ("007", 1), ("x/y=[z]* ", 1)]
    first_run = open_dataset()
    first_run.write(
        make_df(spark, "key string, value int", [("a", 1), ("a", 1), *edge_cases])
    )
    first_run.replace_partitions(rows(a=9))
    assert read_sorted_rows(open_dataset()) == sorted([("a", 9), *edge_cases], key=repr)
    files = set(tmp_path.rglob("part-*"))

    open_dataset().replace_partitions(rows(a=9, c=2))
    open_dataset().replace_partitions(rows())
    assert read_sorted_rows(open_dataset()) == sorted(
        [("a", 9), ("c", 2), *edge_cases], key=repr
    )
    assert open_dataset().superseded() == []

    replaced = open_dataset().current()
    open_dataset().replace_partitions(rows(a=2))
    assert read_sorted_rows(open_dataset()) == sorted(
        [("a", 2), ("c", 2), *edge_cases], key=repr
    )
    assert open_dataset().superseded() == replaced and files < set(
        tmp_path.rglob("part-*")
    )


def test_failed_overwrite_preserves_dataset_rows(spark, tmp_path, rows):
    dataset = Dataset(spark, str(tmp_path), SCHEMA)
    assert read_sorted_rows(dataset) == []
    dataset.write(rows(a=1))
    with pytest.raises(Exception, match="disk on fire"):
        dataset.write(
            rows(a=2).repartition(2).filter(F.raise_error("disk on fire").isNull())
        )
    assert read_sorted_rows(dataset) == [("a", 1)]


def test_table_rejects_invalid_writes(table, rows):
    with pytest.raises(ValueError, match="no keys"):
        table().merge(rows(a=1))
    table().append(rows(a=1), version=5)
    with pytest.raises(ValueError, match="already at version 5"):
        table().append(rows(a=2), version=0)
    with pytest.raises(ValueError, match="takes 'append' writes"):
        table(keys=["key"]).merge(rows(a=2))


def test_table_creation_fails_if_path_contains_unversioned_files(table, rows):
    rows(a=1).write.parquet(table().path)
    with pytest.raises(ValueError, match="holds other files"):
        table().replace(rows(b=2))


def test_staged_files_are_deleted_on_context_exit(spark, rows):
    with storage.staged(rows(a=1)) as staged_df:
        files = staged_df.inputFiles()
        assert staged_df.collect() == [("a", 1)]
    assert files and not any(storage.exists(spark, path) for path in files)


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    materialized_df = storage.materialize(rows(a=1))
    assert materialized_df.collect() == [("a", 1)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_dir(SimpleNamespace(conf={}, sparkContext=context))
