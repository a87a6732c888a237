"""Upkeep of the stored catalogue: fold old versions, replay repaired messages, change the text encoder, mend stores that missed updates."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.config import new_run_folder
from reelstate.operators.envelope import MESSAGE_KEY, checked_messages, distinct_messages
from reelstate.operators.graph import EDGE_COLUMNS, EDGE_GROUP, edge_rows, graph_nodes
from reelstate.operators.repair import repair_envelopes
from reelstate.operators.vectors import byte_counts_encoder, encoder_embedding, title_documents
from reelstate.plans.jobs import Pipeline
from reelstate.plans.pipeline import CATCH_UP_STARTS, feed_pipeline, run_in_order
from reelstate.plans.runs import SECOND_RUN_START
from reelstate.sources.lake import Cursor, Lake
from reelstate.sources.tables import feed_messages
from reelstate.sources.versions import VersionedTable
from reelstate.specs import PRESETS

# Publish times of the delivery that the retraction report takes back.
FAULTY_WEEK = ("2026-02-09T00:00:00Z", "2026-02-16T00:00:00Z")
EVENT_FIELDS = (*MESSAGE_KEY, "publish_time", "data_type", "data_label", "event_time", "id_of_data_type", "raw_df")


def stored_events(pipe: Pipeline) -> DataFrame:
    """Every event that silver keeps, told apart by ``part``: the snapshot, and the changes since."""
    columns = ("data_type", "id_of_data_type", "batch_version", "event_time", "raw_df")
    folded = pipe.silver.folded
    changes = pipe.silver.changes(folded, pipe.cursor("refine").version).select(F.lit("change").alias("part"), *columns)
    if not folded:
        return changes
    return pipe.silver.read(folded).select(F.lit("snapshot").alias("part"), *columns).unionByName(changes)


def compacted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What silver keeps of three refine runs once the versions that two consumers have read are folded."""
    pipe = feed_pipeline(spark, tables_dir, "compact")
    run_in_order(pipe, CATCH_UP_STARTS, ())
    pipe.lake.advance("search_index", Cursor(2))
    pipe.lake.advance("recommendations", Cursor(3))
    pipe.compact()
    return stored_events(pipe)


def re_embedded_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector collection after a change from hashed words to byte counts."""
    pipe = feed_pipeline(spark, tables_dir, "encoder")
    run_in_order(pipe, (SECOND_RUN_START,), ("vectors",))
    pipe.switch_encoder(lambda text: encoder_embedding(text, byte_counts_encoder))
    return pipe.vector_table().select("namespace", "id", "document", "values")


def dead_letter_table(lake: Lake) -> VersionedTable:
    """Invalid messages beside bronze, each with its ``outcome`` once a replay has dealt with it."""
    return VersionedTable(lake, "dead_letters", MESSAGE_KEY)


def replay_dead_letters(pipe: Pipeline, version: int) -> int | None:
    """Repair the waiting dead letters, append them to bronze and merge them into silver as a new version.

    ``version`` numbers the replay in both tables.  Each repaired letter's outcome is ``stored`` or, if a
    later event of its entity is known, ``stale``; the others stay ``unrepaired`` and wait for a
    better repair.  Returns the new silver version, or None when nothing could be repaired, in which
    case nothing is written.
    """
    letters = dead_letter_table(pipe.lake)
    waiting = letters.read(version - 1).where("outcome is null or outcome = 'unrepaired'").drop("batch_version")
    repaired = repair_envelopes(waiting).persist()
    try:
        valid = repaired.where("valid_schema")
        if valid.isEmpty():
            return None
        pipe.lake.write_partition(valid.select(*EVENT_FIELDS), "bronze", version)
        merged = pipe.apply(pipe.lake.read_partition("bronze", version).select(*EVENT_FIELDS))
        stored = pipe.changes(merged).select(*MESSAGE_KEY, F.lit("stored").alias("_stored"))
        outcome = F.when(~F.col("valid_schema"), "unrepaired").otherwise(F.coalesce("_stored", F.lit("stale")))
        letters.write(repaired.join(stored, list(MESSAGE_KEY), "left").withColumn("outcome", outcome).drop("_stored"), version)
        return merged
    finally:
        repaired.unpersist()


def sort_messages(feed: DataFrame, lake: Lake) -> None:
    """Store the distinct messages of ``feed``: valid ones in bronze, the others beside it as dead letters."""
    messages = distinct_messages(checked_messages(feed)).select(*EVENT_FIELDS, "valid_schema").persist()
    lake.write_partition(messages.where("valid_schema").select(*EVENT_FIELDS), "bronze", 1)
    dead_letter_table(lake).write(messages.where("not valid_schema").withColumn("outcome", F.lit(None).cast("string")), 1)
    messages.unpersist()


def stored_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose envelope is incomplete, from the table that keeps them for repair."""
    lake = Lake(spark, new_run_folder(spark, "dead-letters"))
    sort_messages(feed_messages(spark, tables_dir), lake)
    return dead_letter_table(lake).read(1).select(*MESSAGE_KEY, "data_type", "data_label", "event_time", "id_of_data_type", "raw_df", "valid_schema")


def replayed_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each dead letter when the repaired ones were replayed after two refine runs."""
    lake = Lake(spark, new_run_folder(spark, "replay"))
    sort_messages(feed_messages(spark, tables_dir), lake)
    letters = dead_letter_table(lake)
    pipe = Pipeline(spark, lake.root, events=lake.read_partition("bronze", 1).select(*EVENT_FIELDS))
    run_in_order(pipe, (SECOND_RUN_START,), ())
    replay_dead_letters(pipe, 2)
    outcome = F.coalesce("outcome", F.lit("unrepaired")).alias("outcome")
    return letters.read(2).select(*MESSAGE_KEY, "data_type", "id_of_data_type", "event_time", outcome)


def retracted_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the entities that a faulty week of messages had decided, once all stages took it back."""
    pipe = feed_pipeline(spark, tables_dir, "retract")
    run_in_order(pipe, (SECOND_RUN_START,), ())
    version = pipe.retract(*FAULTY_WEEK)
    for stage in (pipe.normalize, pipe.graph, pipe.vectors):
        stage()
    changed = pipe.changes(version) if version else pipe.state().limit(0)
    outcome = F.when(F.col("raw_df").isNull(), "removed").otherwise("restored").alias("outcome")
    return changed.select("data_type", "id_of_data_type", outcome, "event_time", "raw_df")


def quarantined_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose payload lost values in the typed tables, after two refine runs, with the fields at fault."""
    pipe = feed_pipeline(spark, tables_dir, "quarantine")
    run_in_order(pipe, (SECOND_RUN_START,), ("quarantine",))
    return pipe.invalid_table().select("data_type", "id_of_data_type", "faults", "raw_df", "batch_version")


def credit_rows(state: DataFrame) -> DataFrame:
    """The live edges that ``state`` calls for: those of every person on every title."""
    everyone = {f"{of_list}_added": F.transform(f"{of_list}_elements", lambda entry: entry["person_id"]) for of_list in ("casts", "crews")}
    return edge_rows(state.withColumns(everyone)).where("not is_deleted")


def vector_faults(pipe: Pipeline, state: DataFrame) -> DataFrame:
    """Titles (namespace, id) of ``state`` without a vector, or with one of another text than their current ``document``."""
    held = pipe.vector_table().select("namespace", "id", F.col("document").alias("embedded"), F.lit(True).alias("held"))
    compared = title_documents(state).join(held, ["namespace", "id"], "left")
    fault = F.when(F.col("held").isNull(), "missing").when(~F.col("document").eqNullSafe(F.col("embedded")), "outdated")
    return compared.withColumn("fault", fault).where("fault is not null").select("namespace", "id", "document", "fault")


def edge_faults(pipe: Pipeline, state: DataFrame) -> DataFrame:
    """Credits of ``state`` without a live edge, and live edges without a credit, by person and role."""
    sides = []
    for name, rows in (("credits", credit_rows(state)), ("edges", pipe.graph_tables()[1].where("not is_deleted"))):
        sides.append(rows.where("person_id is not null").select(*EDGE_GROUP, "role", F.lit(name).alias("side")))
    found = sides[0].unionByName(sides[1]).groupBy(*EDGE_GROUP, "role").agg(F.collect_set("side").alias("sides")).where(F.size("sides") == 1)
    return found.select(*EDGE_GROUP, "role", F.when(F.col("sides")[0] == "credits", "missing").otherwise("surplus").alias("fault"))


def store_faults(pipe: Pipeline, found: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row per vector or edge that differs from the catalogue's current state.

    ``found`` holds the faults of vectors and of edges where they are known already.
    """
    vectors, edges = found or (vector_faults(pipe, pipe.state()), edge_faults(pipe, pipe.state()))
    types = F.create_map(*(F.lit(text) for spec in PRESETS.values() for text in (spec.node_label, spec.data_type)))
    of_vectors = vectors.select(
        F.lit("vector").alias("store"), F.col("namespace").alias("data_type"), F.col("id").cast("bigint").alias("id_of_data_type"), "fault"
    )
    of_edges = edges.select(
        F.lit("graph").alias("store"), types[F.col("title_label")].alias("data_type"), F.col("title_id").alias("id_of_data_type"), "edge_type", "person_id", "role", "fault"
    )
    rows = of_edges.unionByName(of_vectors, allowMissingColumns=True)
    return rows.select("store", "data_type", "id_of_data_type", "edge_type", "person_id", "role", "fault")


def mend_stores(pipe: Pipeline) -> DataFrame:
    """Bring graph and vectors in line with the current state, and return what differed before.

    Only what differs is written, as a version in which silver itself changes nothing.  Nodes come
    before edges; of a person who has left a title one deleted edge remains.
    """
    # Every comparison reads the state; its text is kept on disk, as it may not fit in memory.
    state = pipe.state().persist(StorageLevel.DISK_ONLY)
    try:
        folder = new_run_folder(pipe.spark, "store-faults")
        for name, rows in (("vectors", vector_faults(pipe, state)), ("edges", edge_faults(pipe, state))):
            rows.write.parquet(f"{folder}/{name}")
        of_vectors, of_edges = (pipe.spark.read.parquet(f"{folder}/{name}") for name in ("vectors", "edges"))
        faults = store_faults(pipe, (of_vectors, of_edges))
        if not faults.isEmpty():
            write_mended(pipe, state, of_vectors, of_edges)
        return faults
    finally:
        state.unpersist()


def write_mended(pipe: Pipeline, state: DataFrame, of_vectors: DataFrame, of_edges: DataFrame) -> None:
    """Write what ``state`` calls for in place of the vectors and edges that differ, and the nodes that they need."""
    nodes = pipe.graph_tables()[0]
    version = pipe.apply(state.limit(0))
    key = ["label", "node_id"]
    wanted = graph_nodes(state).withColumn("is_stub", F.lit(False))
    fresh = wanted.join(nodes.select(*key, "name", "popularity", "is_stub", F.lit(True).alias("held")), [*key], "left").where(
        F.col("held").isNull() | ~F.struct(wanted["name"], wanted["popularity"], wanted["is_stub"]).eqNullSafe(F.struct(nodes["name"], nodes["popularity"], nodes["is_stub"]))
    )
    fresh = fresh.select(*key, wanted["name"], wanted["popularity"], wanted["batch_version"], wanted["is_stub"])
    groups = of_edges.select(*EDGE_GROUP).distinct()
    live = credit_rows(state).join(groups, list(EDGE_GROUP), "left_semi").select(*EDGE_COLUMNS).persist()
    gone = groups.join(live.select(*EDGE_GROUP), list(EDGE_GROUP), "left_anti").withColumn("is_deleted", F.lit(True))
    known = nodes.select(*key).unionByName(wanted.select(*key))
    people = live.select(F.lit("Person").alias("label"), F.col("person_id").alias("node_id")).distinct()
    stubs = people.join(known, key, "left_anti").withColumn("is_stub", F.lit(True))
    pipe.nodes.write(fresh.unionByName(stubs, allowMissingColumns=True), version)
    pipe.edges.write(live.unionByName(gone, allowMissingColumns=True), version)
    live.unpersist()
    pipe.collection.write(of_vectors.select("namespace", "id", "document", pipe.encode(F.col("document")).alias("values")), version)
    for stage in ("graph", "vectors"):
        pipe.complete(stage, version)


def mended_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What graph and vectors lacked after they missed the second of three refine runs."""
    pipe = feed_pipeline(spark, tables_dir, "mend")
    for upper in (*CATCH_UP_STARTS, None):
        version = pipe.refine(upper)
        for stage in ("graph", "vectors"):
            if version == 2:
                pipe.complete(stage, version)
            else:
                getattr(pipe, stage)()
    return mend_stores(pipe)
