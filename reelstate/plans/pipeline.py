"""Reports of the stored pipeline run over the feed: each call runs the stages in a fresh folder.

The folder comes from the session (``spark.checkpoint.dir`` or the warehouse), so
on a cluster every table is written to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.config import new_run_folder
from reelstate.operators.envelope import MESSAGE_KEY, distinct_messages, valid_events
from reelstate.operators.graph import graph_nodes, upsert_nodes_lenient, upsert_nodes_strict
from reelstate.plans.jobs import NODE_DDL, RELATIONAL_SPECS, Pipeline, relational_schemas
from reelstate.plans.refine import REFINE_COLUMNS
from reelstate.plans.runs import SECOND_RUN_START, feed_runs
from reelstate.sources.lake import Lake
from reelstate.sources.tables import feed_messages
from reelstate.sources.versions import VersionedTable
from reelstate.specs import ENTITY_KEY, TITLE_TYPES

# Run starts of the three-run catch-up report: versions 2 and 3 begin here.
CATCH_UP_STARTS = ("2026-01-20T00:00:00Z", "2026-02-05T00:00:00Z")


def feed_pipeline(spark: SparkSession, tables_dir: str, name: str) -> Pipeline:
    """A pipeline over the feed's valid events, stored in a new folder."""
    events = valid_events(feed_messages(spark, tables_dir))
    return Pipeline(spark, new_run_folder(spark, name), events)


def run_in_order(pipe: Pipeline, starts: Sequence[str], stages: Sequence[str]) -> None:
    """Run refine for each window, then the named downstream stages after each run."""
    for upper in [*starts, None]:
        pipe.refine(upper)
        for stage in stages:
            getattr(pipe, stage)()


def stored_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver state after two stored refine runs."""
    pipe = feed_pipeline(spark, tables_dir, "refine")
    run_in_order(pipe, (SECOND_RUN_START,), ())
    return pipe.state().select(*REFINE_COLUMNS)


def upserted_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event of every entity after two runs: the first creates the state, the second merges into it."""
    return stored_refine(spark, tables_dir).select(*ENTITY_KEY, "event_time", "batch_version", "raw_df")


def unread_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events after the cursor that the first refine run left, stamped with the next version."""
    pipe = feed_pipeline(spark, tables_dir, "unread")
    pipe.refine(SECOND_RUN_START)
    return distinct_messages(pipe.unread()).select(*MESSAGE_KEY, *ENTITY_KEY, "event_time", "raw_df", "batch_version")


def appended_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended to each relational table per refine version."""
    pipe = feed_pipeline(spark, tables_dir, "normalize")
    run_in_order(pipe, (SECOND_RUN_START,), ("normalize",))
    parts = []
    for name in relational_schemas(spark):
        counts = pipe.relational(name).groupBy("batch_version").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "batch_version", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("row_count") > 0)


def graph_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Counts of entity and stub nodes per label, and of live and deleted edges per type."""
    live = edges.where(~F.col("is_deleted"))
    entity = nodes.where(~F.col("is_stub")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    live_people = live.select(F.col("person_id").alias("node_id")).distinct()
    stubs = nodes.where(F.col("is_stub") & (F.col("label") == "Person")).join(live_people, "node_id", "left_semi")
    stub_n = stubs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    edge_cols = ["edge_type", "title_label", "title_id", "person_id", "role"]
    live_n = live.select(*edge_cols).distinct().groupBy(F.col("edge_type").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    dead = edges.where(F.col("is_deleted")).select("edge_type", "person_id", "title_label", "title_id").distinct()
    dead_n = dead.groupBy(F.col("edge_type").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    rows = (
        entity.select(F.lit("node").alias("element"), "label", F.lit("entity").alias("state"), "n")
        .unionByName(stub_n.select(F.lit("node").alias("element"), "label", F.lit("stub").alias("state"), "n"))
        .unionByName(live_n.select(F.lit("edge").alias("element"), "label", F.lit("live").alias("state"), "n"))
        .unionByName(dead_n.select(F.lit("edge").alias("element"), "label", F.lit("deleted").alias("state"), "n"))
    )
    return rows.where(F.col("n") > 0)


def graph_sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes and edges held by the graph after syncing both refine runs."""
    pipe = feed_pipeline(spark, tables_dir, "graph")
    run_in_order(pipe, (SECOND_RUN_START,), ("graph",))
    nodes, edges = pipe.graph_tables()
    return graph_summary(nodes, edges)


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit edges after syncing both refine runs, live and deleted; people without a record have stub nodes."""
    pipe = feed_pipeline(spark, tables_dir, "edges")
    run_in_order(pipe, (SECOND_RUN_START,), ("graph",))
    _, edges = pipe.graph_tables()
    return edges.select("edge_type", "title_label", "title_id", "person_id", "role", "is_deleted").distinct()


def vector_sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector collection after syncing both refine runs, with the version that embedded each."""
    pipe = feed_pipeline(spark, tables_dir, "vectors")
    run_in_order(pipe, (SECOND_RUN_START,), ("vectors",))
    return pipe.vector_table()


def refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each stage wrote in the second scheduled refresh (the first completed every stage)."""
    pipe = feed_pipeline(spark, tables_dir, "refresh")
    pipe.refresh(SECOND_RUN_START)
    version = pipe.refresh(None)
    written = pipe.written
    stages = ("refine", "normalize", "graph_nodes", "graph_edges", "vectors")
    rows = [(s, int(written.get(s, {}).get(version, 0)) if version else 0) for s in stages]
    return spark.createDataFrame(rows, "stage string, rows_written bigint")


def accepted_changes_since(lake: Lake, cursor_version: int) -> DataFrame:
    """Every title accepted after ``cursor_version``, combined over the versions it won in.

    Change flags are OR-ed, touched people (added or removed, cast and crew
    separately) are united and sorted, and ``last_version`` is the newest version.
    Older partitions are pruned by the version filter.  A cursor from before the
    snapshot is refused, as its changes are no longer kept one by one.
    """
    changes = VersionedTable(lake, "changes", ENTITY_KEY).changes(cursor_version, lake.cursor("refine").version)
    titles = changes.where(F.col("data_type").isin(*TITLE_TYPES))
    touched = titles.select(
        *ENTITY_KEY,
        "batch_version",
        "content_changed",
        F.concat("casts_added", "casts_removed").alias("casts"),
        F.concat("crews_added", "crews_removed").alias("crews"),
    )
    combined = touched.groupBy(*ENTITY_KEY).agg(
        F.max("content_changed").alias("content_changed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("casts")))).alias("casts_touched"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("crews")))).alias("crews_touched"),
        F.max("batch_version").alias("last_version"),
    )
    return combined.select(
        *ENTITY_KEY,
        "content_changed",
        F.filter("casts_touched", lambda p: p.isNotNull()).alias("casts_touched"),
        F.filter("crews_touched", lambda p: p.isNotNull()).alias("crews_touched"),
        "last_version",
    )


def catch_up_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a consumer that has read only the first of three refine runs must apply, by its stored cursor."""
    pipe = feed_pipeline(spark, tables_dir, "catch-up")
    pipe.refine(CATCH_UP_STARTS[0])
    pipe.complete("recommendations", 1)
    run_in_order(pipe, CATCH_UP_STARTS[1:], ())
    return accepted_changes_since(pipe.lake, pipe.cursor("recommendations").version)


def _node_writes(spark: SparkSession, tables_dir: str, strict: bool) -> DataFrame:
    """Node table after writing run 1's state and run 2's winners, keyed by the payload's own id.

    A strict write with a NULL key fails and leaves the stored nodes as they were.
    """
    runs = feed_runs(spark, tables_dir)
    lake = Lake(spark, new_run_folder(spark, "nodes-strict" if strict else "nodes-lenient"))
    stored = spark.createDataFrame([], NODE_DDL).drop("is_stub")
    upsert = upsert_nodes_strict if strict else upsert_nodes_lenient
    for version, result in enumerate(runs.results, start=1):
        incoming = graph_nodes(result.winners, key="payload_id")
        try:
            lake.write_snapshot(upsert(stored, incoming), "nodes", version)
        except Exception as err:
            if strict and "node key is NULL" in str(err):
                continue
            raise
        stored = lake.read_snapshot("nodes", version)
    return stored.select("label", "node_id", "popularity", "batch_version")


def strict_node_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes after two writes under a unique, non-NULL key constraint."""
    return _node_writes(spark, tables_dir, strict=True)


def lenient_node_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes after two writes under a uniqueness constraint, NULL keys skipped."""
    return _node_writes(spark, tables_dir, strict=False)


RELATIONAL_TABLE_NAMES = tuple(
    name for s in RELATIONAL_SPECS for name in (s.table_name, s.cast_table, s.crew_table) if name
)
