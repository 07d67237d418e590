"""Helpers for locating the input tables and tokenizer used by the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hashmark import storage

TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(storage.escape_glob(f"{data_dir}/{table_name}.parquet"))


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
