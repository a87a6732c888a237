"""Named parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Current snapshot of a named table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered event messages: topic, partition, offset, key, UTF-8 JSON value, publish time."""
    return read_table(spark, tables_dir, "feed_messages")
