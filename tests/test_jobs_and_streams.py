"""The stored pipeline and the streaming jobs: equal results, resumability and plan shape."""

import pytest
from pyspark.sql import functions as F

from reelstate.operators.envelope import valid_events
from reelstate.plans import ingest, refine, relational
from reelstate.plans.jobs import Pipeline
from reelstate.plans.pipeline import accepted_changes_since, graph_summary
from reelstate.plans.runs import SECOND_RUN_START, feed_runs
from reelstate.sources.tables import feed_messages
from reelstate.streaming.ingest import FreshCheckpointOverData, IngestPaths, ingest_stream, run_ingest


def _state_key(rows):
    return {
        (r.data_type, r.id_of_data_type): (
            r.batch_version, r.raw_df, r.content_changed, tuple(sorted(r.casts_added)), tuple(sorted(r.crews_removed))
        )
        for r in rows
    }


@pytest.fixture
def pipe(spark, small_dir, tmp_path):
    return Pipeline(spark, str(tmp_path / "lake"), valid_events(feed_messages(spark, small_dir)))


def test_stored_refine_equals_single_plan(spark, small_dir, pipe):
    assert pipe.refine(SECOND_RUN_START) == 1
    assert pipe.refine() == 2
    assert _state_key(pipe.state().collect()) == _state_key(refine.refined_entities(spark, small_dir).collect())


def test_idle_rerun_changes_nothing(pipe):
    pipe.refine(SECOND_RUN_START)
    pipe.refine()
    before = pipe.lake.cursor("refine")
    assert pipe.refine() is None
    assert pipe.refine(SECOND_RUN_START) is None
    assert pipe.lake.cursor("refine") == before


def test_consumers_catch_up_on_missed_versions(spark, small_dir, pipe):
    pipe.refine("2026-01-20T00:00:00Z")
    pipe.normalize()
    pipe.refine("2026-02-05T00:00:00Z")
    pipe.refine()
    assert pipe.normalize() == [2, 3]
    combined = accepted_changes_since(pipe.lake, 1).collect()
    winners = pipe.lake.read_partitioned("changes").where(
        (F.col("batch_version") > 1) & F.col("data_type").isin("movie", "tv_series")
    )
    assert len(combined) == winners.select("data_type", "id_of_data_type").distinct().count()


def test_normalize_appends_each_version(spark, small_dir, pipe):
    pipe.refine(SECOND_RUN_START)
    pipe.normalize()
    pipe.refine()
    pipe.normalize()
    movies = pipe.relational("movie")
    runs = feed_runs(spark, small_dir)
    expected = runs.results[0].winners.where("data_type = 'movie'").count() + runs.results[1].winners.where(
        "data_type = 'movie'"
    ).count()
    assert movies.count() == expected
    assert {r.batch_version for r in movies.select("batch_version").distinct().collect()} == {1, 2}


def test_graph_job_matches_single_plan_edges(spark, small_dir, pipe):
    pipe.refine(SECOND_RUN_START)
    pipe.graph()
    pipe.refine()
    pipe.graph()
    nodes, edges = pipe.graph_tables()
    live = {(r.edge_type, r.title_id, r.person_id, r.role) for r in edges.where(~F.col("is_deleted")).collect()}
    from reelstate.plans.graph import edge_set

    single = {(r.edge_type, r.title_id, r.person_id, r.role) for r in edge_set(spark, small_dir).where(~F.col("is_deleted")).collect()}
    assert live == single
    summary = {(r.element, r.label, r.state): r.n for r in graph_summary(nodes, edges).collect()}
    assert summary[("node", "Movie", "entity")] == relational.movie_rows(spark, small_dir).count()


def test_stream_ingest_equals_batch_and_survives_stops(spark, small_dir, tmp_path):
    feed = feed_messages(spark, small_dir)
    once = ingest_stream(spark, feed, str(tmp_path / "a"))
    stopped = ingest_stream(spark, feed, str(tmp_path / "b"), stop_points=(0, 1), files_per_batch=2)

    def key(r):
        return (r.topic, r.kafka_partition, r.kafka_offset)

    a = {key(r): (r.data_type, r.id_of_data_type, r.valid_schema, r.raw_df) for r in once.collect()}
    b = {key(r): (r.data_type, r.id_of_data_type, r.valid_schema, r.raw_df) for r in stopped.collect()}
    assert a == b
    assert stopped.count() == len(b)
    batch = {key(r): (r.data_type, r.id_of_data_type, r.valid_schema) for r in ingest.validated_envelopes(spark, small_dir).collect()}
    assert {k: v[:3] for k, v in a.items()} == batch


def test_fresh_checkpoint_over_bronze_is_refused(spark, small_dir, tmp_path):
    root = str(tmp_path / "c")
    ingest_stream(spark, feed_messages(spark, small_dir), root)
    paths = IngestPaths(root)
    moved = IngestPaths(root)
    moved.checkpoint = lambda topic: f"{root}/other-checkpoints/{topic}"  # a new, empty checkpoint
    with pytest.raises(FreshCheckpointOverData):
        run_ingest(spark, f"{root}/topics", moved)
    run_ingest(spark, f"{root}/topics", paths)


def test_latest_window_reduces_before_the_shuffle(spark, small_dir):
    plan = refine.latest_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_window_reads_push_the_publish_bounds(spark, small_dir):
    plan = ingest.committed_in_window(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "publish_time" in plan.split("PushedFilters")[1][:300]


def test_envelope_is_parsed_once_per_row(spark, small_dir):
    plan = refine.latest_events(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_refresh_resumes_at_the_failed_stage(spark, small_dir, tmp_path, monkeypatch):
    from reelstate.plans import jobs

    pipe = Pipeline(spark, str(tmp_path / "lake"), valid_events(feed_messages(spark, small_dir)))
    real = jobs.edge_rows

    def broken(batch):
        raise RuntimeError("graph store unavailable")

    monkeypatch.setattr(jobs, "edge_rows", broken)
    with pytest.raises(RuntimeError):
        pipe.refresh(SECOND_RUN_START)
    assert pipe.cursor("refine").version == 1
    assert pipe.cursor("normalize").version == 1
    assert pipe.cursor("graph") is None and pipe.cursor("vectors") is None

    monkeypatch.setattr(jobs, "edge_rows", real)
    pipe.written.clear()
    pipe.refresh(SECOND_RUN_START)
    assert "normalize" not in pipe.written
    assert set(pipe.written) == {"graph_nodes", "graph_edges", "vectors"}
    assert pipe.cursor("graph").version == 1 and pipe.cursor("vectors").version == 1


def test_strict_node_write_refuses_null_keys(spark, tmp_path):
    from reelstate.operators.graph import upsert_nodes_lenient, upsert_nodes_strict
    from reelstate.sources.lake import Lake

    lake = Lake(spark, str(tmp_path / "nodes"))
    ddl = "label string, node_id bigint, name string, popularity double, batch_version bigint"
    stored = spark.createDataFrame([("Movie", 1, "a", 1.0, 1)], ddl)
    incoming = spark.createDataFrame([("Movie", 2, "b", 2.0, 2), ("Movie", None, "c", 3.0, 2)], ddl)
    with pytest.raises(Exception, match="node key is NULL"):
        lake.write_snapshot(upsert_nodes_strict(stored, incoming), "nodes", 2)
    kept = upsert_nodes_lenient(stored, incoming).collect()
    assert sorted(r.node_id for r in kept) == [1, 2]


def test_sql_over_relational_tables(spark, small_dir, pipe):
    pipe.refine(SECOND_RUN_START)
    pipe.normalize()
    counts = pipe.sql("SELECT batch_version, count(*) AS n FROM movie_cast GROUP BY batch_version").collect()
    expected = pipe.relational("movie_cast").count()
    assert sum(r.n for r in counts) == expected and {r.batch_version for r in counts} == {1}
