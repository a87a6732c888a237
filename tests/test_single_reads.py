"""Stored jobs read, parse and shuffle each batch once.  All events here are made up for the test."""

import re

import pytest

from reelstate.operators.envelope import valid_events
from reelstate.operators.graph import edge_rows
from reelstate.operators.latest import latest_per_key
from reelstate.operators.state import STATE_COLUMNS, apply_batch, replace_events
from reelstate.plans import upkeep
from reelstate.plans.jobs import Pipeline
from reelstate.plans.runs import SECOND_RUN_START
from reelstate.sources.tables import feed_messages
from reelstate.streaming.ingest import FEED_DDL, landed_rows, not_yet_stored
from tests.test_change_cases import DDL, crew_event
from tests.test_ingest_to_refine import message


def stored_copy(spark, df, path):
    df.write.parquet(str(path))
    return spark.read.parquet(str(path))


def tables_read(df, column):
    """How often the plan of ``df`` reads a stored table for ``column``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    texts = [leaves.apply(i).simpleString(1000) for i in range(leaves.size())]
    return sum(text.startswith("Relation") and f"{column}#" in text for text in texts)


@pytest.fixture
def state(spark, tmp_path):
    first = latest_per_key(spark.createDataFrame([crew_event(1, 10, ["1:A"]), crew_event(2, 10, ["2:B"], movie=2)], DDL))
    return stored_copy(spark, apply_batch(None, first, 1).winners, tmp_path / "state")


def test_merge_parses_payloads_once(spark, state):
    batch = spark.createDataFrame([crew_event(3, 20, ["1:B"]), crew_event(4, 5, ["3:C"], movie=2), crew_event(5, 5, None, movie=3)], DDL)
    winners = apply_batch(state, latest_per_key(batch), 2).winners
    assert winners._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert winners.columns == list(STATE_COLUMNS)
    assert {(row.id_of_data_type, *row.crews_added, *row.crews_removed) for row in winners.collect()} == {(1, 1, 1), (3,)}


def test_replacement_reads_the_other_events_once(spark, state, tmp_path):
    events = stored_copy(spark, spark.createDataFrame([crew_event(6, 1, ["4:D"])], DDL).selectExpr("*", "'k' AS msg_key"), tmp_path / "events")
    rows = replace_events(state, latest_per_key(events), 2)
    assert tables_read(rows, "msg_key") == 1
    assert {(row.id_of_data_type, row.raw_df is None, *row.crews_added, *row.crews_removed) for row in rows.collect()} == {(1, False, 4, 1), (2, True, 2)}


def test_both_credit_lists_come_from_one_parse(spark, state):
    edges = edge_rows(state)
    assert edges._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert {(row.edge_type, row.title_id, row.person_id, row.role) for row in edges.collect()} == {("WORKS_ON", 1, 1, "A"), ("WORKS_ON", 2, 2, "B")}
    # A list without diffs writes nothing and does not keep the other one from being written.
    assert edge_rows(state.selectExpr("* EXCEPT (casts_added)", "cast(null AS array<bigint>) AS casts_added")).count() == 2
    assert edge_rows(state.selectExpr("* EXCEPT (crews_added)", "cast(null AS array<bigint>) AS crews_added")).count() == 0


def test_stages_read_a_batch_once(spark, small_dir, tmp_path, monkeypatch):
    pipe = Pipeline(spark, str(tmp_path / "lake"), valid_events(feed_messages(spark, small_dir)))
    reads = {}

    def watch(table, column):
        write = table.write
        monkeypatch.setattr(table, "write", lambda rows, version: (reads.update({(table.name, version): tables_read(rows, column)}), write(rows, version)))

    watch(pipe.silver, "value")
    watch(pipe.nodes, "raw_df")
    pipe.refine(SECOND_RUN_START)
    pipe.graph()
    pipe.refine()
    # The first merge reads the feed itself, the second what was kept of it; so do nodes and edges.
    assert reads == {("changes", 1): 1, ("graph_nodes", 1): 0, ("changes", 2): 0}


def test_repair_compares_each_store_once(spark, small_dir, monkeypatch):
    calls = []
    for name in ("edge_faults", "vector_faults"):
        monkeypatch.setattr(upkeep, name, lambda *args, name=name, found=getattr(upkeep, name): calls.append(name) or found(*args))
    assert upkeep.mended_stores(spark, small_dir).count() > 0
    assert sorted(calls) == ["edge_faults", "vector_faults"]


def test_repeated_messages_are_not_shuffled_again(spark, tmp_path):
    feed = spark.createDataFrame([message(offset, offset, "2026-01-05T00:00:00Z", 20) for offset in (0, 1, 1, 2)], FEED_DDL)
    landed_rows(feed.where("kafka_offset < 2")).write.parquet(str(tmp_path / "bronze/batch_version=0"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = landed_rows(feed).persist()
    try:
        fresh = not_yet_stored(rows, str(tmp_path / "bronze"), 1)
        assert [row.kafka_offset for row in fresh.collect()] == [2]
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        rows.unpersist()
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The join takes the batch as it was dealt out when its repeats were dropped.
    assert re.search(r"SortMergeJoin.*\n\W*TableCacheQueryStage", plan)
