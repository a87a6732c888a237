"""Stored tables under compaction, replay, a change of encoder and a whole crawl."""

import datetime as dt
import json
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstate.operators.envelope import valid_events
from reelstate.operators.repair import repair_envelopes
from reelstate.operators.vectors import encoder_embedding
from reelstate.operators import graph
from reelstate.plans import ingest, pipeline, refine, upkeep
from reelstate.plans.jobs import Pipeline
from reelstate.plans.pipeline import CATCH_UP_STARTS, accepted_changes_since, run_in_order, stored_edges
from reelstate.plans.graph import edge_set
from reelstate.sources.lake import Cursor, Lake
from reelstate.sources.tables import feed_messages, read_table
from reelstate.sources.versions import VersionedTable
from reelstate.streaming.converge import current_state, merge_micro_batch
from tests import brute

KEY = ("topic", "kafka_partition", "kafka_offset")
STARTS = [dt.datetime.fromisoformat(start) for start in CATCH_UP_STARTS]


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def table(spark, tmp_path):
    """Three versions of a table keyed by k: two rows share a key, and one key is written anew in each version."""
    stored = VersionedTable(Lake(spark, str(tmp_path)), "t", ("k",))
    for version, rows in enumerate(([(1, "a"), (2, "b"), (2, "c"), (None, "n")], [(2, "d")], [(3, "e"), (2, "f"), (2, "g")]), 1):
        stored.write(spark.createDataFrame(rows, "k long, v string"), version)
    return stored


def test_newest_version_of_each_key_counts(table):
    expected = {1: "abcn", 2: "adn", 3: "aefgn"}
    for version, values in expected.items():
        assert "".join(sorted(row.v for row in table.read(version).collect())) == values
    assert table.compact(2) == []
    for version in (2, 3):
        assert "".join(sorted(row.v for row in table.read(version).collect())) == expected[version]
    with pytest.raises(ValueError):
        table.read(1)
    with pytest.raises(ValueError):
        table.changes(1, 3)


def test_compaction_removes_only_what_it_folded(spark, table, tmp_path):
    def versions():
        return sorted(path.name for path in (tmp_path / "t").glob("batch_version=*"))

    assert len(versions()) == 3
    other = VersionedTable(Lake(spark, str(tmp_path)), "t", ("k",))
    assert [path.rpartition("/")[2] for path in other.compact(1)] == ["batch_version=1"] == versions()[:1]
    table = VersionedTable(table.lake, "t", ("k",))
    table.compact(3)
    assert versions() == ["batch_version=1"] and "".join(sorted(row.v for row in table.read(3).collect())) == "aefgn"
    table.write(spark.createDataFrame([(1, "h")], "k long, v string"), 4)
    assert "".join(sorted(row.v for row in table.read(4).collect())) == "efghn"


def test_history_after_compaction(spark, any_dir):
    runs = brute.refine(any_dir, STARTS)[1]
    folded = runs[0][1] | runs[1][1]
    expected = [("snapshot", *key, m["batch_version"], m["event_time"], m["raw_df"]) for key, m in folded.items()]
    expected += [("change", *key, 3, m["event_time"], m["raw_df"]) for key, m in runs[2][1].items()]
    rows = upkeep.compacted_history(spark, any_dir).withColumn("event_time", F.unix_micros("event_time")).collect()
    micros = [(*row[:4], round(row[4].timestamp() * 1_000_000), row[5]) for row in expected]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, micros))


def test_compaction_changes_no_result(spark, small_dir, tmp_path):
    pipe = Pipeline(spark, str(tmp_path / "lake"), valid_events(feed_messages(spark, small_dir)))
    run_in_order(pipe, CATCH_UP_STARTS[:1], ("normalize", "graph", "vectors"))
    pipe.lake.advance("reader", Cursor(1))
    before = [rows_of(df) for df in (pipe.state(), *pipe.graph_tables(), pipe.vector_table(), accepted_changes_since(pipe.lake, 1))]
    pipe.compact()
    assert pipe.silver.folded == 1 and pipe.edges.folded == 2
    assert [rows_of(df) for df in (pipe.state(), *pipe.graph_tables(), pipe.vector_table(), accepted_changes_since(pipe.lake, 1))] == before
    assert pipe.compact() == []
    with pytest.raises(ValueError):
        accepted_changes_since(pipe.lake, 0)


def test_small_batches_write_little(spark, small_dir, tmp_path):
    events = valid_events(feed_messages(spark, small_dir)).persist()
    pipe = Pipeline(spark, str(tmp_path / "lake"), events)
    pipe.refresh()
    title = pipe.state().where("data_type = 'movie' and size(casts_elements) > 1").orderBy("id_of_data_type").first()
    payload = json.loads(title.raw_df)
    payload["movie_detail"]["overview"] = "A text made up for this test."
    payload["casts_info"] = payload["casts_info"][1:]
    event = events.where((F.col("id_of_data_type") == title.id_of_data_type) & (F.col("data_type") == "movie")).limit(1)
    changed = event.withColumns({"raw_df": F.lit(json.dumps(payload)), "event_time": F.lit("2026-03-01").cast("timestamp"), "publish_time": F.lit("2026-03-01").cast("timestamp")})
    version = pipe.apply(changed)
    for stage in (pipe.normalize, pipe.graph, pipe.vectors):
        assert stage() == [version]
    assert pipe.changes(version).count() == pipe.nodes.changes(version - 1, version).count() == pipe.collection.changes(version - 1, version).count() == 1
    assert 1 <= pipe.edges.changes(version - 1, version).count() <= 2
    assert pipe.vector_table().where("document like 'A text made up%'").count() == 1


def plain_repair(m):
    try:
        obj = json.loads(m["raw_df"] or "")
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return m
    ident = kind = None
    for field, data_type in (("person_id", "person"), ("movie_id", "movie"), ("tv_series_id", "tv_series")):
        value = obj.get(field)
        if isinstance(value, str) and re.fullmatch("[0-9]+", value):
            value = int(value)
        if ident is None and brute.as_int(value) is not None:
            ident, kind = value, data_type
    return {**m, "id_of_data_type": ident, "data_type": m["data_type"] or kind, "data_label": m["data_label"] or "change"}


def test_replayed_dead_letters(spark, any_dir):
    state = brute.refine(any_dir)[0]
    letters = [plain_repair(m) for m in brute.messages(any_dir) if not m["valid"]]
    repaired = [m for m in letters if None not in (m["data_type"], m["data_label"], m["event_time"], m["id_of_data_type"])]
    best = brute.latest(sorted(repaired, key=lambda m: [m[name] for name in KEY]))
    stored = {tuple(m[name] for name in KEY) for key, m in best.items() if key not in state or m["event_time"] > state[key]["event_time"]}
    known = {tuple(m[name] for name in KEY) for m in repaired}
    expected = {}
    for m in letters:
        key = tuple(m[name] for name in KEY)
        expected[key] = (m["data_type"], m["id_of_data_type"], "stored" if key in stored else "stale" if key in known else "unrepaired")
    rows = upkeep.replayed_dead_letters(spark, any_dir).collect()
    assert {tuple(row[name] for name in KEY): (row.data_type, row.id_of_data_type, row.outcome) for row in rows} == expected and len(rows) == len(expected)
    assert stored


def test_repairs_leave_nothing_to_guess(spark):
    # Broken envelopes made up for this test.
    texts = ['{"movie_id": "12"}', '{"movie_id": "12a"}', '{"movie_id": "99999999999999999999"}', '[{"movie_id": 3}]', '{"movie_id": 3} x', '{"person_id": "7", "movie_id": 3}', '{"movie_id": 1.5}', None]
    empty = "cast(null as string) as data_type, cast(null as string) as data_label, cast(null as timestamp) as event_time, cast(null as bigint) as id_of_data_type"
    letters = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, raw_df string").selectExpr("k", "raw_df", empty.replace(" as data_type", " as data_type", 1).split(", ")[0], *empty.split(", ")[1:])
    rows = [(row.id_of_data_type, row.data_type, row.data_label, row.valid_schema) for row in repair_envelopes(letters).orderBy("k").collect()]
    nothing, label = (None, None, None, False), (None, None, "change", False)
    assert rows == [(12, "movie", "change", False), label, label, nothing, nothing, (7, "person", "change", False), label, nothing]


def test_second_replay_changes_nothing(spark, small_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    upkeep.sort_messages(feed_messages(spark, small_dir), lake)
    pipe = Pipeline(spark, lake.root, events=lake.read_partition("bronze", 1).select(*upkeep.EVENT_FIELDS))
    pipe.refine()
    assert upkeep.replay_dead_letters(pipe, 2) == 2
    before = rows_of(pipe.state())
    assert upkeep.replay_dead_letters(pipe, 3) is None
    assert rows_of(pipe.state()) == before
    assert pipe.refine() is None


def test_stored_steps_equal_the_single_plans(spark, any_dir):
    assert rows_of(upkeep.stored_dead_letters(spark, any_dir)) == rows_of(ingest.dead_letter_messages(spark, any_dir))
    assert rows_of(pipeline.unread_events(spark, any_dir)) == rows_of(ingest.read_after_cursor(spark, any_dir))
    assert rows_of(pipeline.upserted_state(spark, any_dir)) == rows_of(refine.upserted_state(spark, any_dir))


def test_unread_events_wait_for_the_upsert(spark, small_dir, tmp_path, monkeypatch):
    pipe = Pipeline(spark, str(tmp_path / "lake"), valid_events(feed_messages(spark, small_dir)))
    waiting = pipe.unread().count()
    monkeypatch.setattr(pipe.silver, "write", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        pipe.refine()
    assert pipe.unread().count() == waiting > 0
    monkeypatch.undo()
    pipe.refine()
    assert pipe.unread().count() == 0


@pytest.mark.parametrize("parts", [[0.5], [0.2, 0.4, 0.9]])
def test_any_split_and_replay_gives_one_state(spark, small_dir, tmp_path, parts):
    feed = feed_messages(spark, small_dir)
    lake = Lake(spark, str(tmp_path))
    batches = feed.randomSplit([b - a for a, b in zip([0, *parts], [*parts, 1])], seed=4)
    for number, batch in enumerate([*batches, batches[0], feed]):
        for _ in range(2):  # the second delivery of a micro-batch is skipped
            merge_micro_batch(lake, batch, number, compact_after=2)
    newest = {key: m["event_time"] for key, m in brute.latest(m for m in brute.messages(small_dir) if m["valid"]).items()}
    rows = current_state(lake).select("data_type", "id_of_data_type", F.unix_micros("event_time").alias("micros")).collect()
    assert {(row.data_type, row.id_of_data_type): row.micros for row in rows} == {key: round(time.timestamp() * 1_000_000) for key, time in newest.items()}
    assert len(rows) == len(newest)


def test_encoder_sees_few_texts_at_a_time_and_loads_once(spark):
    def factory():
        loaded = np.random.default_rng().random()  # another number for each load
        return lambda texts: np.array([[loaded, len(texts)] for _ in texts])

    rows = spark.range(1000).repartition(1).select(encoder_embedding(F.col("id").cast("string"), factory).alias("v")).collect()
    assert len({row.v[0] for row in rows}) == 1 and max(row.v[1] for row in rows) == 64


def test_stored_edges_equal_the_single_plan(spark, any_dir):
    assert rows_of(stored_edges(spark, any_dir)) == rows_of(edge_set(spark, any_dir))
