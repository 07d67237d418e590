"""Read feeds from a data directory, using either their declared or their stored schemas.

A feed is stored in one of three formats:

* ``<feed>.parquet``: a Parquet file, a directory of Parquet files, or the output of a job;
* ``<feed>.jsonl``: the same, as JSON Lines;
* ``<feed>``: a directory of raw JSON payloads from the API, one per file.

Directories named ``column=value`` provide partition columns and support partition pruning. Spark
ignores zero-byte files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from hashmark import storage
from hashmark.functions import json_text
from hashmark.operators.filters import column, without_nan
from hashmark.sources.datasets import FORMAT_OPTIONS, Dataset
from hashmark.sources.schemas import RESPONSES, STRING, Feed
from hashmark.sources.tables import Table

_PAYLOADS = "payloads"
_SUFFIXES = {_PAYLOADS: "", "parquet": ".parquet", "json": ".jsonl"}

_Reader = DataFrameReader | DataStreamReader


def feed_dataset(
    spark: SparkSession, data_dir: str, feed: Feed, format: str = "parquet"
) -> Dataset:
    """Return the dataset for full loads of a feed, at the path ``read_feed`` expects."""
    partition_columns = [
        name for name in feed.partition_by if name in feed.schema.names
    ]
    return Dataset(
        spark, _path(data_dir, feed, format), feed.schema, partition_columns, format
    )


def feed_table(spark: SparkSession, data_dir: str, feed: Feed) -> Table:
    """Return the table for upserts into a feed, at the path ``read_feed`` expects."""
    return Table(
        spark, _path(data_dir, feed, "parquet"), feed.schema, feed.keys, wide=True
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed, detecting its storage format and converting NaN to null.

    The result has the declared schema; columns missing from the data are null.
    """
    fmt = _detect_storage_format(spark, data_dir, feed)
    if fmt == _PAYLOADS:
        return _read_raw(spark.read, _path(data_dir, feed, fmt), feed)
    managed_storage = _find_managed_storage(spark, data_dir, feed, fmt)
    if managed_storage is not None:
        return without_nan(managed_storage.read())
    return _read_plain(
        spark.read, storage.escape_glob(_path(data_dir, feed, fmt)), feed, fmt
    )


def read_as_stored(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a feed like ``read_feed``, but with the columns actually present in the data.

    Absent columns are omitted so they are not mistaken for null values. Undeclared columns follow
    the declared ones, and are read as strings from JSON. If given, ``schema`` overrides the declared
    schema and no extra columns are read. Discovering JSON columns requires an extra pass.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    feed = replace(feed, schema=schema or feed.schema)
    # Spark resolves names case-insensitively. An empty feed falls back to the declared schema.
    fields_by_name = {
        f.name.lower(): f for f in _stored_fields(spark, data_dir, feed) or feed.schema
    }
    fields = [
        field for field in feed.schema if fields_by_name.pop(field.name.lower(), None)
    ]
    if schema is None:
        fields += fields_by_name.values()
    return read_feed(spark, data_dir, replace(feed, schema=StructType(fields)))


def stream_feed(
    spark: SparkSession, data_dir: str, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Read a feed as a stream. Each file is read once, so new rows must arrive in new files."""
    # Spark's default maxFileAge would skip newly arrived files last modified over a week ago.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    fmt = _detect_storage_format(spark, data_dir, feed)
    path = _path(data_dir, feed, fmt)
    if fmt == _PAYLOADS:
        return _read_raw(reader, path, feed)
    if _find_managed_storage(spark, data_dir, feed, fmt) is not None:
        raise ValueError(
            f"{path} is replaced or changed by jobs, so it cannot be streamed"
        )
    pattern = storage.escape_glob(path)
    if not storage.is_folder(spark, path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return _read_plain(reader, pattern, feed, fmt)


def _path(data_dir: str, feed: Feed, fmt: str) -> str:
    return f"{data_dir}/{feed.name}{_SUFFIXES[fmt]}"


def _detect_storage_format(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    formats_by_path = {_path(data_dir, feed, fmt): fmt for fmt in _SUFFIXES}
    existing_paths = [path for path in formats_by_path if storage.exists(spark, path)]
    if not existing_paths:
        raise FileNotFoundError(f"{data_dir} holds no feed named {feed.name}")
    if len(existing_paths) > 1:
        raise ValueError(
            f"{feed.name} is stored more than once: {', '.join(existing_paths)}"
        )
    return formats_by_path[existing_paths[0]]


def _find_managed_storage(
    spark: SparkSession, data_dir: str, feed: Feed, fmt: str
) -> Dataset | Table | None:
    """Return the job-managed dataset or table backing a feed, or ``None`` for plain files."""
    if not storage.is_folder(spark, _path(data_dir, feed, fmt)):
        return None
    dataset = feed_dataset(spark, data_dir, feed, fmt)
    table = feed_table(spark, data_dir, feed)
    if dataset.current():
        return dataset
    if table.exists():
        return table
    if dataset.was_started() or table.was_started():
        raise FileNotFoundError(
            f"the first write to {dataset.path} has not been completed"
        )
    return None


def _stored_fields(spark: SparkSession, data_dir: str, feed: Feed) -> list[StructField]:
    """Return the data and partition fields across a feed's files; empty if it has no files."""
    fmt = _detect_storage_format(spark, data_dir, feed)
    managed_storage = (
        None if fmt == _PAYLOADS else _find_managed_storage(spark, data_dir, feed, fmt)
    )
    if isinstance(managed_storage, Table):
        return list(replace(managed_storage, schema=None).read().schema)

    fields = []
    for path in (
        managed_storage.current() if managed_storage else [_path(data_dir, feed, fmt)]
    ):
        raw_df = spark.read.text(storage.escape_glob(path), wholetext=fmt == _PAYLOADS)
        if fmt != "parquet":
            fields += _infer_json_fields(raw_df, feed, fmt)
        elif raw_df.inputFiles():
            fields += spark.read.parquet(
                storage.escape_glob(path), mergeSchema=True
            ).schema
    return fields


def _infer_json_fields(raw_df: DataFrame, feed: Feed, fmt: str) -> list[StructField]:
    metadata_columns, text = raw_df.drop("value").columns, json_text.add_string_markers(
        F.col("value")
    )
    records = F.array(F.trim(text))
    if fmt == _PAYLOADS:
        records = _parse_payload_records(
            text, [name for name in feed.schema.names if name not in metadata_columns]
        )
        metadata_columns += [name for name in feed.schema.names if name == "fetched_at"]
    json_keys = F.array_distinct(
        F.flatten(F.transform(records, json_text.member_names))
    )
    field_names = sorted(
        row[0] for row in raw_df.select(F.explode(json_keys)).distinct().collect()
    )
    return [
        StructField(name, STRING)
        for name in field_names and [*field_names, *metadata_columns]
    ]


def _read_plain(reader: _Reader, path: str, feed: Feed, fmt: str) -> DataFrame:
    df = reader.load(path, fmt, feed.schema, **FORMAT_OPTIONS[fmt])
    return without_nan(df.select(*map(column, feed.schema.names)))


def _read_raw(reader: _Reader, path: str, feed: Feed) -> DataFrame:
    is_responses_feed = feed.name == RESPONSES.name
    raw_df = (
        reader.text(
            storage.escape_glob(path),
            wholetext=True,
            recursiveFileLookup=is_responses_feed,
        )
        .withColumn("_path", F.col("_metadata.file_path"))
        .withColumn("_modified", F.col("_metadata.file_modification_time"))
        .withColumnRenamed("value", "_text")
    )
    return (
        _files_to_responses(raw_df, feed)
        if is_responses_feed
        else _decode_records(raw_df, feed)
    )


def _parse_payload_records(text: Column, field_names: list[str]) -> Column:
    """Extract the objects that have any of ``field_names``; null if the payload is invalid."""
    array_records = F.filter(
        json_text.parse_strict_array(text),
        lambda item: json_text.has_any_member(item, field_names),
    )
    return F.coalesce(array_records, json_text.parse_strict_document(text, field_names))


def _decode_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Decode JSON files, each containing an array of records or a single record.

    Values are parsed as in ``json_text.read_as``, and partition values take precedence over fields
    of the same name. ``fetched_at`` defaults to the file's modification time. Elements with none of
    the feed's fields are skipped. An invalid payload, such as an error message, fails the job with
    the file's path; to quarantine such files instead, load them as responses.
    """
    partition_fields = [field for field in feed.schema if field.name in raw_df.columns]
    record_fields = [field for field in feed.schema if field not in partition_fields]
    field_names = [field.name for field in record_fields]

    text = json_text.add_string_markers(F.col("_text"))
    payload_error = F.raise_error(
        F.concat(F.lit(f"not a payload of {feed.name}: "), "_path")
    )
    records = F.coalesce(_parse_payload_records(text, field_names), payload_error)
    df = (
        raw_df.withColumn("_record", F.explode(records))
        .withColumn("_members", json_text.parse_members(F.col("_record"), field_names))
        .select(
            "_modified",
            *(F.col(field.name).cast(field.dataType) for field in partition_fields),
            *json_text.read_members(F.col("_members"), record_fields, feed.strict_text),
        )
    )
    if "fetched_at" in field_names:
        df = df.withColumn("fetched_at", F.coalesce("fetched_at", "_modified"))
    return df.select(*map(column, feed.schema.names))


def _files_to_responses(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """One raw response per file of a tree like ``dataset=plays/year=2019/.../week=1/a.json``.

    The folder names give the request, so every dataset may have folders of its own kind. The
    response's id is a hash of the file's path, and it was fetched when the file was last modified.
    """
    column_exprs = {
        "response_id": F.xxhash64("_path"),
        "fetched_at": F.col("_modified"),
        "body": F.col("_text"),
    }
    decoded_path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.substring_index(decoded_path, f"/{feed.name}/", -1)
    for field in feed.schema:
        partition_value = F.regexp_substr(
            relative_path, F.lit(f"(?<=(?:^|/){field.name}=)[^/]+(?=/)")
        )
        column_exprs.setdefault(field.name, partition_value.try_cast(field.dataType))
    return raw_df.select(
        *(column_exprs[name].alias(name) for name in feed.schema.names)
    )
