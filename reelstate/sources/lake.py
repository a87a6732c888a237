"""Plain-parquet storage for the jobs: snapshots, version partitions and consumer cursors.

* A **snapshot** is written to a new folder per version, ``<root>/<name>/v=<version>``,
  so a run never overwrites what it reads.
* A **partitioned** table (accepted changes, relational tables) holds one
  ``batch_version=<n>`` partition per run; rewriting a version replaces only that
  partition, so a retried run stores its rows once.
* A **cursor** is an append-only log per consumer; the newest entry is the last
  version the consumer completed.  Appending the entry is the commit of a run.

State tables (silver, graph, vectors) combine the first two, see ``sources.versions``.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ``bound``: exclusive upper bound of what the run read, in epoch microseconds.
# ``landed``: per topic, the last ingested micro-batch that the run read.
CURSOR_DDL = "consumer string, version bigint, bound bigint, landed map<string,bigint>, committed_at timestamp"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet; other faults must not pass for that."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


@dataclass(frozen=True)
class Cursor:
    version: int
    bound: int | None = None
    landed: dict[str, int] | None = None


class Lake:
    """Tables of the pipeline under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: set[str] = set()  # folders that this object wrote

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _storage(self, path: str) -> tuple:
        """The file system that holds ``path``, and ``path`` as it knows it."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _is_there(self, path: str) -> bool:
        storage, folder = self._storage(path)
        return storage.exists(folder)

    # snapshots -----------------------------------------------------------
    def write_snapshot(self, df: DataFrame, name: str, version: int) -> None:
        path = self.path(name, f"v={version}")
        df.write.mode("overwrite").parquet(path)
        self._own.add(path)

    def read_snapshot(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, f"v={version}"))

    # partitioned tables --------------------------------------------------
    def write_partition(self, df: DataFrame, name: str, version: int) -> None:
        """Store ``df`` as partition ``batch_version=version``, replacing only that partition.

        The rows go straight to the partition's own folder, so no other version is
        touched and no staging of the whole table is needed.
        """
        out = df.drop("batch_version") if "batch_version" in df.columns else df
        path = self.path(name, f"batch_version={version}")
        out.write.mode("overwrite").parquet(path)
        self._own.add(path)

    def discard(self, paths: Sequence[str]) -> list[str]:
        """Delete those of ``paths`` that this object wrote; returns the others, for the storage's own clean-up rules."""
        for path in self._own.intersection(paths):
            storage, folder = self._storage(path)
            storage.delete(folder, True)
        left = [path for path in paths if path not in self._own]
        self._own.difference_update(paths)
        return left

    def read_partitioned(self, name: str, schema=None) -> DataFrame:
        """All versions of a partitioned table; ``batch_version`` is always ``bigint``."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.withColumn("batch_version", F.col("batch_version").cast("bigint"))

    def read_partition(self, name: str, version: int, schema=None) -> DataFrame:
        """One version of a partitioned table; the filter prunes the other partitions."""
        return self.read_partitioned(name, schema).where(F.col("batch_version") == version)

    def exists(self, name: str) -> bool:
        """Whether the table folder was created (it may hold no rows yet)."""
        return self._is_there(self.path(name))

    def ensure_partitioned(self, name: str, schema) -> None:
        """Create an empty partitioned table if it does not exist yet (read it back with ``schema``)."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], schema)
            empty.write.mode("overwrite").partitionBy("batch_version").parquet(self.path(name))

    # cursors -------------------------------------------------------------
    def cursor(self, consumer: str) -> Cursor | None:
        """The consumer's last completed version, or None before its first run."""
        path = self.path("_cursors", consumer)
        if not self._is_there(path):
            return None
        log = self.spark.read.schema(CURSOR_DDL).json(path)
        last = log.orderBy(F.col("version").desc()).select("version", "bound", "landed").take(1)
        if not last:
            return None
        return Cursor(**last[0].asDict())

    def cursors(self) -> dict[str, int]:
        """The last completed version of every consumer that has a cursor."""
        if not self._is_there(self.path("_cursors")):
            return {}
        log = self.spark.read.schema(CURSOR_DDL).option("recursiveFileLookup", "true").json(self.path("_cursors"))
        return {row.consumer: row.version for row in log.groupBy("consumer").agg(F.max("version").alias("version")).collect()}

    def advance(self, consumer: str, cursor: Cursor) -> None:
        """Record that ``consumer`` completed a version; call only after its outputs are written."""
        row = [(consumer, cursor.version, cursor.bound, cursor.landed, dt.datetime.now(dt.timezone.utc))]
        entry = self.spark.createDataFrame(row, CURSOR_DDL)
        entry.coalesce(1).write.mode("append").json(self.path("_cursors", consumer))
