"""Streaming ingest: land every message once in bronze or in dead letters.

One streaming query per topic, each with its own checkpoint, all running side by side.
Every micro-batch is parsed, validated and split in a single ``foreachBatch`` call; both
outputs are written by overwriting the partition ``batch_version=<batch id>``, so a batch
that is replayed after a failure replaces what it wrote before instead of appending it
twice.  A message that an earlier batch stored is not stored again.  Bad input is routed, never raised.  Nothing is kept in streaming state and
no watermark is applied: events may be arbitrarily late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstate.operators.envelope import checked_messages, stamp_process_time
from reelstate.sources.lake import is_missing_path, read_if_written
from reelstate.specs import MESSAGE_KEY, PRESETS

FEED_DDL = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value binary, publish_time timestamp"
TOPICS = tuple(s.topic for s in PRESETS.values())
LANDED_COLUMNS = (
    "process_timestamp",
    *MESSAGE_KEY,
    "publish_time",
    "data_type",
    "data_label",
    "event_time",
    "id_of_data_type",
    "raw_df",
    "valid_schema",
)


class FreshCheckpointOverData(RuntimeError):
    """A new, empty checkpoint would re-land messages already in bronze."""


class StopRequested(RuntimeError):
    """Raised after a micro-batch was written, to stop a stream before it commits."""


def stage_topics(feed: DataFrame, root: str, files: int | None = None, rows_per_file: int = 1_000_000) -> None:
    """Mirror a table of messages into one folder per topic, split into many bounded files.

    The file stream source then reads each topic like a subscription.  Rows are
    split by ranges of publish time over ``files`` tasks (default: the session's
    shuffle partitions), evenly also when one topic or day has most of them; no file
    holds more than ``rows_per_file`` rows.  The explicit task count keeps adaptive
    execution from merging the split.
    """
    spark = feed.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        feed.repartitionByRange(n, "publish_time", *MESSAGE_KEY)
        .sortWithinPartitions("topic", "publish_time")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("topic")
        .parquet(root)
    )


def topic_stream(spark: SparkSession, topics_root: str, topic: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of one topic folder, with the topic name restored as a column."""
    reader = spark.readStream.schema(FEED_DDL.replace("topic string, ", ""))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(f"{topics_root}/topic={topic}")
    return stream.select(F.lit(topic).alias("topic"), *[c for c in stream.columns if c != "topic"])


def landed_rows(batch: DataFrame, clock: Column | None = None) -> DataFrame:
    """A micro-batch parsed and validated, one row per message of the batch."""
    rows = stamp_process_time(checked_messages(batch), clock)
    return rows.select(*LANDED_COLUMNS).dropDuplicates(list(MESSAGE_KEY))


def _has_rows(spark: SparkSession, path: str) -> bool:
    table = read_if_written(spark, path)
    return table is not None and not table.isEmpty()


def _checkpoint_used(spark: SparkSession, path: str) -> bool:
    """Whether a streaming checkpoint has planned any batch (works on any Hadoop file system)."""
    try:
        return not spark.read.format("binaryFile").load(f"{path}/offsets").isEmpty()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return False


@dataclass
class IngestPaths:
    """Where one ingest deployment keeps its tables and checkpoints."""

    root: str

    def bronze(self, topic: str) -> str:
        return f"{self.root}/bronze/{topic}"

    def dead_letters(self, topic: str) -> str:
        return f"{self.root}/dead_letters/{topic}"

    def checkpoint(self, topic: str) -> str:
        return f"{self.root}/checkpoints/{topic}"


def not_yet_stored(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """``rows`` without the messages that micro-batches before ``batch_id`` stored under ``path``.

    Brokers may deliver a message again at any time.  Of the stored rows only the offsets between
    the lowest and the highest of the batch are read, for each partition of the topic.
    """
    stored = read_if_written(rows.sparkSession, path) if batch_id else None
    if stored is None:
        return rows
    ranges = rows.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high")).collect()
    near = [(F.col("kafka_partition") == r.kafka_partition) & F.col("kafka_offset").between(r.low, r.high) for r in ranges]
    earlier = stored.where((F.col("batch_version") < batch_id) & reduce(or_, near, F.lit(False)))
    return rows.join(earlier.select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")


def land_batch(paths: IngestPaths, topic: str, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch: valid rows to bronze, invalid rows to dead letters, both as ``batch_version=batch_id``."""
    rows = landed_rows(batch).persist()
    try:
        valid = rows.where(F.col("valid_schema")).drop("valid_schema")
        invalid = rows.where(~F.col("valid_schema"))
        for df, path in ((valid, paths.bronze(topic)), (invalid, paths.dead_letters(topic))):
            not_yet_stored(df, path, batch_id).write.mode("overwrite").parquet(f"{path}/batch_version={batch_id}")
    finally:
        rows.unpersist()


def committed_batch(spark: SparkSession, paths: IngestPaths, topic: str) -> int:
    """The last micro-batch that the topic's ingest committed, or -1; only these are safe to read."""
    try:
        commits = spark.read.format("binaryFile").load(f"{paths.checkpoint(topic)}/commits")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return -1
    last = commits.agg(F.max(F.regexp_extract("path", r"/(\d+)$", 1).try_cast("bigint"))).first()[0]
    return -1 if last is None else last


def read_bronze(spark: SparkSession, paths: IngestPaths, topic: str, after: int, until: int) -> DataFrame:
    """Valid events that a topic's micro-batches from ``after`` (exclusive) to ``until`` stored; others are not read."""
    stored = spark.read.parquet(paths.bronze(topic))
    return stored.where((F.col("batch_version") > after) & (F.col("batch_version") <= until)).drop("batch_version")


def start_ingest(
    streams: Mapping[str, DataFrame],
    paths: IngestPaths,
    every: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> list[StreamingQuery]:
    """Start one ingest query for each topic's stream in the feed layout, and return them running.

    With ``every``, such as "1 minute", the queries run until they are stopped; without it they end
    when the input that is there now is drained.  ``after_batch`` is called with the number of each
    micro-batch between writing and committing it.
    """
    for topic, stream in streams.items():
        if not _checkpoint_used(stream.sparkSession, paths.checkpoint(topic)) and _has_rows(stream.sparkSession, paths.bronze(topic)):
            raise FreshCheckpointOverData(f"bronze for {topic} has rows but its checkpoint is empty")

    def start(topic: str, stream: DataFrame) -> StreamingQuery:
        def handle(batch: DataFrame, batch_id: int) -> None:
            land_batch(paths, topic, batch, batch_id)
            if after_batch is not None:
                after_batch(batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return stream.writeStream.foreachBatch(handle).option("checkpointLocation", paths.checkpoint(topic)).trigger(**trigger).start()

    return [start(topic, stream) for topic, stream in streams.items()]


def run_ingest(
    spark: SparkSession,
    topics_root: str,
    paths: IngestPaths,
    topics: Sequence[str] = TOPICS,
    files_per_batch: int | None = None,
    stop_after_batch: int | None = None,
) -> None:
    """Ingest the topic folders under ``topics_root`` until their input is drained.

    ``stop_after_batch`` makes each query fail right after writing that batch and
    before committing it, as an interrupted run would; the next call resumes from
    the checkpoints and replays the uncommitted batch into the same partition.
    """

    def stop(batch_id: int) -> None:
        if stop_after_batch is not None and batch_id >= stop_after_batch:
            raise StopRequested(f"stopped after batch {batch_id}")

    queries = start_ingest({t: topic_stream(spark, topics_root, t, files_per_batch) for t in topics}, paths, after_batch=stop)
    try:
        for query in queries:
            try:
                query.awaitTermination()
            except Exception as err:
                if stop_after_batch is None or "stopped after batch" not in str(err):
                    raise
    finally:
        for query in queries:
            query.stop()


def read_landed(spark: SparkSession, paths: IngestPaths, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Bronze and dead letters of all topics as one table."""
    parts = []
    for topic in topics:
        if _has_rows(spark, paths.bronze(topic)):
            parts.append(spark.read.parquet(paths.bronze(topic)).withColumn("valid_schema", F.lit(True)))
        if _has_rows(spark, paths.dead_letters(topic)):
            parts.append(spark.read.parquet(paths.dead_letters(topic)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("batch_version", F.col("batch_version").cast("bigint"))


def ingest_stream(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    stop_points: Sequence[int] = (),
    files_per_batch: int | None = None,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Stage ``feed`` as topic folders under ``root``, ingest it (stopping at each stop point), and read the result."""
    topics_root = f"{root}/topics"
    stage_topics(feed, topics_root)
    if on_stage is not None:
        on_stage(topics_root)
    paths = IngestPaths(root)
    for stop in stop_points:
        run_ingest(spark, topics_root, paths, files_per_batch=files_per_batch, stop_after_batch=stop)
    run_ingest(spark, topics_root, paths, files_per_batch=files_per_batch)
    return read_landed(spark, paths)


def preview(stream: DataFrame, rows: int = 20):
    """Print a stream's micro-batches to the console as they arrive (append mode); returns the query."""
    return stream.writeStream.format("console").outputMode("append").option("numRows", rows).option("truncate", "false").start()
