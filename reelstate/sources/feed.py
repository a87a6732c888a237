"""Event feeds from a message broker.

The ingest jobs consume DataFrames with the feed layout: ``topic``,
``kafka_partition``, ``kafka_offset``, ``msg_key``, ``value`` and ``publish_time``.
``streaming.ingest.topic_stream`` provides that layout from topic folders; the
functions here provide it from Kafka and publish to it.  They need Spark's Kafka
connector (``spark-sql-kafka``) on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_topic_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """One topic as a stream in the feed layout, reading committed messages only."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("kafka.isolation.level", "read_committed")
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        "value",
        F.col("timestamp").alias("publish_time"),
    )


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish ``topic``, ``msg_key`` and ``value`` rows, each to its own topic, keyed by entity."""
    (
        messages.select("topic", F.col("msg_key").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )
