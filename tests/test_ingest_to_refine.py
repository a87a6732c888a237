"""From topic folders to the refined state: late and repeated messages.  All messages are made up for the test."""

import datetime as dt
import json

import pytest

from reelstate.plans.jobs import Pipeline
from reelstate.streaming.ingest import FEED_DDL, IngestPaths, run_ingest

TOPIC = "catalog.movie"


def message(offset, movie, event_time, publish_day, kafka_partition=0):
    value = json.dumps({"data_type": "movie", "data_label": "new", "timestamp": event_time, "movie_id": movie})
    return (TOPIC, kafka_partition, offset, str(movie), value.encode(), dt.datetime(2026, 1, publish_day, tzinfo=dt.timezone.utc))


@pytest.fixture
def deliver(spark, tmp_path):
    """Deliver messages to the topic folder and ingest them as one micro-batch."""
    paths = IngestPaths(str(tmp_path / "ingest"))

    def run(*messages):
        spark.createDataFrame(messages, FEED_DDL).coalesce(1).write.mode("append").partitionBy("topic").parquet(str(tmp_path / "topics"))
        run_ingest(spark, str(tmp_path / "topics"), paths, topics=[TOPIC])
        return paths

    return run


def test_late_landed_messages_are_refined(spark, tmp_path, deliver):
    paths = deliver(message(0, 1, "2026-01-05T00:00:00Z", 20))
    pipe = Pipeline(spark, str(tmp_path / "lake"), landed=paths)
    assert pipe.refine() == 1
    assert pipe.refine() is None
    # Published long before the first run, landed after it.
    deliver(message(1, 2, "2026-01-01T00:00:00Z", 2), message(2, 1, "2026-01-06T00:00:00Z", 3))
    resumed = Pipeline(spark, str(tmp_path / "lake"), landed=paths)
    assert resumed.refine() == 2
    state = {r.id_of_data_type: (r.event_time.day, r.batch_version) for r in resumed.state().collect()}
    assert state == {1: (6, 2), 2: (1, 2)}
    assert resumed.cursor("refine").landed == {TOPIC: 1, **{t: -1 for t in resumed.topics if t != TOPIC}}


def test_second_run_reads_only_new_batches(spark, tmp_path, deliver):
    deliver(message(0, 1, "2026-01-05T00:00:00Z", 20))
    paths = deliver(message(1, 2, "2026-01-05T00:00:00Z", 20))
    from reelstate.streaming.ingest import read_bronze

    fresh = read_bronze(spark, paths, TOPIC, after=0, until=1)
    assert [r.id_of_data_type for r in fresh.collect()] == [2]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "batch_version" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_repeated_delivery_is_stored_once(spark, deliver):
    bad = (TOPIC, 0, 7, None, b"not json", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    first = message(0, 1, "2026-01-05T00:00:00Z", 20)
    deliver(first, first, bad)
    paths = deliver(first, bad, message(1, 1, "2026-01-05T00:00:00Z", 20), message(0, 3, "2026-01-05T00:00:00Z", 20, kafka_partition=1))
    bronze = spark.read.parquet(paths.bronze(TOPIC))
    assert sorted((r.kafka_partition, r.kafka_offset, r.batch_version) for r in bronze.collect()) == [(0, 0, 0), (0, 1, 1), (1, 0, 1)]
    assert [r.kafka_offset for r in spark.read.parquet(paths.dead_letters(TOPIC)).collect()] == [7]


def test_events_come_from_one_place(spark, tmp_path):
    with pytest.raises(ValueError):
        Pipeline(spark, str(tmp_path))
