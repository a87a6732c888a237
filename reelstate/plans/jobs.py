"""The stored, resumable pipeline: refine, then relational tables, graph and vectors.

Each stage is a consumer with its own cursor.  Refine reads the events that arrived
after its cursor, merges their latest version per entity into the silver state and
keeps the accepted changes of every version; the downstream stages consume those
versions in order and catch up on any they missed.  Outputs are written before
the cursor advances, and every write of a version replaces that version only, so
a stage that fails can simply be run again.

Silver, the graph and the vectors store what each version changed and are folded into
snapshots from time to time (``sources.versions``), so a small batch writes little.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstate.operators.envelope import valid_events
from reelstate.operators.faults import payload_faults
from reelstate.operators.graph import EDGE_COLUMNS, EDGE_GROUP, edge_rows, graph_nodes, require_keys, stub_people
from reelstate.operators.latest import latest_per_key
from reelstate.operators.normalize import cast_table, crew_table, entity_table
from reelstate.operators.payload import parse_payload
from reelstate.operators.state import EVENT_COLUMNS, STATE_COLUMNS, apply_batch, empty_state, replace_events
from reelstate.operators.vectors import hashed_embedding, title_documents
from reelstate.sources.lake import Cursor, Lake, read_if_written
from reelstate.sources.versions import VersionedTable
from reelstate.specs import ENTITY_KEY, MOVIE, PERSON, TITLE_TYPES, TV_SERIES, EntitySpec
from reelstate.streaming.ingest import FEED_DDL, TOPICS, IngestPaths, committed_batch, read_bronze

RELATIONAL_SPECS: tuple[EntitySpec, ...] = (MOVIE, PERSON, TV_SERIES)
STAGES = ("refine", "normalize", "graph", "vectors")
NODE_DDL = "label string, node_id bigint, name string, popularity double, batch_version bigint, is_stub boolean"
VECTOR_COLUMNS = ("namespace", "id", "embedded_version", "document", "values")


def to_micros(text: str) -> int:
    """Epoch microseconds of ISO-8601 text with a zone designator."""
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def published_between(start: int, end: int) -> Column:
    """Whether a message was published from ``start`` up to, but not including, ``end``, both in epoch microseconds."""
    published = F.unix_micros("publish_time")
    return (published >= start) & (published < end)


def relational_outputs(typed: DataFrame, spec: EntitySpec) -> dict[str, DataFrame]:
    """The tables one entity type feeds, from rows that already carry its parsed ``payload``."""
    out = {spec.table_name: entity_table(typed, spec)}
    if spec.tracks_credits:
        out[spec.cast_table] = cast_table(typed, spec)
        out[spec.crew_table] = crew_table(typed, spec)
    return out


def relational_schemas(spark: SparkSession) -> dict[str, object]:
    """Schema of each relational table, derived from the projections themselves."""
    empty = empty_state(spark)
    schemas = {}
    for spec in RELATIONAL_SPECS:
        for name, df in relational_outputs(parse_payload(empty, spec), spec).items():
            schemas[name] = df.schema
    return schemas


@dataclass
class Pipeline:
    """All stages over one storage root.

    The events are those that an ingest stored under ``landed``, taken in the order in which they
    landed, or a table of valid ``events``, taken in windows of publish time.  A table suits feeds
    that are complete up to each window's end; an event that is added to it later is not read.

    ``encode`` turns the text of titles into vectors.  After ``compact_after`` versions a refresh folds
    what all consumers have read.
    """

    spark: SparkSession
    root: str
    events: DataFrame | None = None
    landed: IngestPaths | None = None
    topics: Sequence[str] = TOPICS
    encode: Callable[[Column], Column] = hashed_embedding
    compact_after: int = 50
    written: dict[str, dict[int, int]] = field(default_factory=dict)

    def __post_init__(self):
        if (self.events is None) == (self.landed is None):
            raise ValueError("give either a table of events or the paths of an ingest")
        self.lake = Lake(self.spark, self.root)
        self._cursors: dict[str, Cursor | None] = {}
        self.silver = VersionedTable(self.lake, "changes", ENTITY_KEY)
        self.nodes = VersionedTable(self.lake, "graph_nodes", ("label", "node_id"))
        self.edges = VersionedTable(self.lake, "graph_edges", EDGE_GROUP)
        self.collection = VersionedTable(self.lake, "vectors", ("namespace", "id"))
        self.invalid = VersionedTable(self.lake, "invalid", ENTITY_KEY)

    def _record(self, stage: str, version: int, rows: int) -> None:
        self.written.setdefault(stage, {})[version] = rows

    def cursor(self, consumer: str) -> Cursor | None:
        """A consumer's cursor, read from storage once and then kept current by ``_advance``."""
        if consumer not in self._cursors:
            self._cursors[consumer] = self.lake.cursor(consumer)
        return self._cursors[consumer]

    def _advance(self, consumer: str, cursor: Cursor) -> None:
        self.lake.advance(consumer, cursor)
        self._cursors[consumer] = cursor

    def complete(self, consumer: str, version: int) -> None:
        """Note that ``consumer`` needs nothing more of the versions up to ``version``."""
        self._advance(consumer, Cursor(version))

    def _pending(self, consumer: str) -> list[int]:
        """Refined versions the consumer has not completed yet, oldest first."""
        ref = self.cursor("refine")
        if ref is None:
            raise RuntimeError(f"{consumer}: nothing has been refined yet")
        done = self.cursor(consumer)
        last = done.version if done else 0
        if last < self.silver.folded:
            raise RuntimeError(f"{consumer}: the changes after version {last} are folded; start it from the whole state")
        return list(range(last + 1, ref.version + 1))

    def changes(self, version: int) -> DataFrame:
        """Accepted rows of one refine version, in state layout; an entity that is gone has no ``raw_df``."""
        return self.silver.changes(version - 1, version).select(*STATE_COLUMNS)

    def state(self) -> DataFrame | None:
        """The stored silver state, or None before the first run."""
        ref = self.cursor("refine")
        return self._state_at(ref.version) if ref else None

    def _state_at(self, version: int) -> DataFrame:
        return self.silver.read(version).where("raw_df is not null").select(*STATE_COLUMNS)

    # refine ------------------------------------------------------------------------------------
    def _published_events(self, cur: Cursor | None, upper: str | None) -> tuple[DataFrame, Cursor] | None:
        """Events of the table published from the cursor up to ``upper``, and the cursor after them."""
        window = self.events
        if cur is not None:
            window = window.where(F.col("publish_time") >= F.timestamp_micros(F.lit(cur.bound)))
        if upper is not None:
            window = window.where(F.col("publish_time") < F.timestamp_micros(F.lit(to_micros(upper))))
        version = (cur.version if cur else 0) + 1
        if upper is not None:
            return None if window.isEmpty() else (window, Cursor(version, bound=to_micros(upper)))
        newest = window.agg(F.max(F.unix_micros("publish_time"))).first()[0]
        return None if newest is None else (window, Cursor(version, bound=newest + 1))

    def _landed_events(self, cur: Cursor | None) -> tuple[DataFrame, Cursor] | None:
        """Events of the micro-batches committed since the cursor, and the cursor after them."""
        done = (cur.landed if cur else None) or {}
        reached = {topic: committed_batch(self.spark, self.landed, topic) for topic in self.topics}
        fresh = [
            read_bronze(self.spark, self.landed, topic, after=done.get(topic, -1), until=last)
            for topic, last in reached.items()
            if last > done.get(topic, -1)
        ]
        if not fresh:
            return None
        events = reduce(DataFrame.unionByName, fresh)
        if events.isEmpty():
            return None
        return events, Cursor((cur.version if cur else 0) + 1, landed=done | reached)

    def _arrived(self, upper: str | None) -> tuple[DataFrame, Cursor] | None:
        """Events that refine has not read yet, but for retracted ones, and the cursor after them."""
        cur = self.cursor("refine")
        found = self._landed_events(cur) if self.landed is not None else self._published_events(cur, upper)
        return found and (self._not_retracted(found[0]), found[1])

    def _not_retracted(self, events: DataFrame) -> DataFrame:
        periods = read_if_written(self.spark, self.lake.path("retracted")) if self.lake.exists("retracted") else None
        for start, end in periods.distinct().collect() if periods else ():
            events = events.where(~published_between(start, end))
        return events

    def _read_before(self) -> DataFrame:
        """All events that refine has read, but for retracted ones."""
        cur = self.cursor("refine")
        if self.landed is not None:
            events = reduce(DataFrame.unionByName, (read_bronze(self.spark, self.landed, topic, after=-1, until=last) for topic, last in cur.landed.items()))
        else:
            events = self.events.where(F.col("publish_time") < F.timestamp_micros(F.lit(cur.bound)))
        return self._not_retracted(events)

    def unread(self) -> DataFrame:
        """Events after refine's stored cursor, as often as they were delivered, stamped with the version that will take them."""
        found = self._arrived(None)
        if found is None:
            return valid_events(self.spark.createDataFrame([], FEED_DDL)).withColumn("batch_version", F.lit(None).cast("bigint"))
        return found[0].withColumn("batch_version", F.lit(found[1].version).cast("bigint"))

    def refine(self, upper: str | None = None) -> int | None:
        """Refine the events that arrived since the last run.

        ``upper`` ends the window of publish time that is read from a table of events; landed
        events are taken as they landed, whenever they were published.

        Returns the new version, or None when there was nothing new (an idle run
        writes nothing and does not move the cursor).  The full payload is parsed
        only for each entity's latest event.
        """
        if self.landed is not None and upper is not None:
            raise ValueError("landed events are not read by publish time")
        found = self._arrived(upper)
        if found is None:
            return None
        return self.apply(*found)

    def apply(self, events: DataFrame, after: Cursor | None = None) -> int:
        """Merge the latest of ``events`` into the state as the next version, and return it.

        ``after`` is the cursor to leave behind; without one, what refine reads next stays as it was.
        """
        if after is None:
            cur = self.cursor("refine")
            after = replace(cur, version=cur.version + 1) if cur else Cursor(1)
        state, latest = self.state(), latest_per_key(events.select(*EVENT_COLUMNS))
        if state is None:
            return self._accept(apply_batch(None, latest, after.version).winners, after)
        # The merge reads the batch twice; its text is kept on disk, as it may not fit in memory.
        latest.persist(StorageLevel.DISK_ONLY)
        try:
            return self._accept(apply_batch(state, latest, after.version).winners, after)
        finally:
            latest.unpersist()

    def _accept(self, rows: DataFrame, after: Cursor) -> int:
        """Store ``rows`` as what the version of ``after`` changes, and return that version."""
        version = after.version
        accepted_rows = Observation(f"refine-accepted-{version}")
        self.silver.write(rows.observe(accepted_rows, F.count(F.lit(1)).alias("rows")), version)
        self._record("refine", version, accepted_rows.get["rows"])
        self._advance("refine", after)
        return version

    def retract(self, start: str, end: str) -> int | None:
        """Take back all messages published from ``start`` up to, but not including, ``end``; later runs ignore them as well.

        Each entity whose stored event is among them returns to the best event that refine has read
        besides, or is gone.  Consumers get that as a new version.  Returns it, or None where no
        stored event is affected, as when the same period is retracted again.
        """
        bounds = to_micros(start), to_micros(end)
        self.spark.createDataFrame([bounds], "start bigint, end bigint").coalesce(1).write.mode("append").parquet(self.lake.path("retracted"))
        cur = self.cursor("refine")
        if cur is None:
            return None
        decided = self.state().where(published_between(*bounds)).persist()
        try:
            if decided.isEmpty():
                return None
            others = self._read_before().join(decided.select(*ENTITY_KEY), list(ENTITY_KEY), "left_semi")
            after = replace(cur, version=cur.version + 1)
            return self._accept(replace_events(decided, latest_per_key(others), after.version), after)
        finally:
            decided.unpersist()

    # payloads that lose values -----------------------------------------------------------------
    def quarantine(self) -> list[int]:
        """Keep the raw text of each pending version's entities whose payload does not fit the declared schema.

        They stay in silver.  An entity leaves the invalid table when a sound event replaces its event.
        """
        done = []
        for version in self._pending("quarantine"):
            found = payload_faults(self.changes(version).select(*ENTITY_KEY, "raw_df")).persist()
            rows = found.where("size(faults) > 0")
            if version > 1:
                held = self.invalid.read(version - 1).select(*ENTITY_KEY)
                mended = found.where("size(faults) = 0").join(held, list(ENTITY_KEY), "left_semi")
                rows = rows.unionByName(mended.withColumn("raw_df", F.lit(None).cast("string")))
            self.invalid.write(rows, version)
            found.unpersist()
            self._advance("quarantine", Cursor(version))
            done.append(version)
        return done

    def invalid_table(self) -> DataFrame:
        """Current entities whose payload lost values, with their ``faults``."""
        return self.invalid.read(self.cursor("quarantine").version).where("size(faults) > 0")

    def compact(self) -> list[str]:
        """Fold the versions that every consumer has read into snapshots, and remove them.

        Only folders written through this object are removed; the names of older ones are returned.
        """
        cursors = self.lake.cursors()
        tables = {"graph": (self.nodes, self.edges), "vectors": (self.collection,), "quarantine": (self.invalid,)}
        snapshots = {t.snapshot_name for t in (self.silver, self.nodes, self.edges, self.collection, self.invalid)}
        readers = [version for name, version in cursors.items() if name not in snapshots]
        left = self.silver.compact(min(readers)) if readers else []
        for stage, stored in tables.items():
            for table in stored:
                left += table.compact(cursors.get(stage, 0))
        return left

    # relational tables -------------------------------------------------------------------------
    def normalize(self) -> list[int]:
        """Append every pending version's accepted entities to the seven tables.

        The batch is read once and each entity type's payload parsed once for its
        tables, which are written side by side; row counts are metrics of the writes.
        """
        schemas = relational_schemas(self.spark)
        if self.cursor("normalize") is None:
            for name, schema in schemas.items():
                self.lake.ensure_partitioned(name, schema)
        done = []
        for version in self._pending("normalize"):
            batch = self.changes(version).persist()
            typed = [parse_payload(batch.where(F.col("data_type") == spec.data_type), spec).persist() for spec in RELATIONAL_SPECS]
            outputs = [item for rows, spec in zip(typed, RELATIONAL_SPECS, strict=True) for item in relational_outputs(rows, spec).items()]

            def append(output: tuple[str, DataFrame]) -> int:
                name, df = output
                rows = Observation(f"normalize-{name}-{version}")
                self.lake.write_partition(df.drop("batch_version").observe(rows, F.count(F.lit(1)).alias("n")), name, version)
                return rows.get["n"]

            with ThreadPoolExecutor(len(outputs)) as pool:
                total = sum(pool.map(append, outputs))
            for rows in (*typed, batch):
                rows.unpersist()
            self._record("normalize", version, total)
            self._advance("normalize", Cursor(version))
            done.append(version)
        return done

    def relational(self, name: str) -> DataFrame:
        return self.lake.read_partitioned(name, relational_schemas(self.spark)[name])

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the relational tables, each registered as a view under its own name."""
        for name in relational_schemas(self.spark):
            self.relational(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    # graph -------------------------------------------------------------------------------------
    def graph(self) -> list[int]:
        """Upsert each pending version's nodes, then rewrite only the edges of people in its diffs.

        Missing person endpoints of new live edges become stub nodes, written with
        the other nodes before any edge.  So does the node of an entity that is gone.
        """
        done = []
        for version in self._pending("graph"):
            batch = self.changes(version)
            new_edges = edge_rows(batch).persist()
            entity = require_keys(graph_nodes(batch.withColumn("is_stub", F.col("raw_df").isNull()), keep=["is_stub"])).dropDuplicates(["label", "node_id"]).persist()
            known = entity.select("label", "node_id")
            if version > 1:
                known = known.unionByName(self.nodes.read(version - 1).select("label", "node_id"))
            stubs = stub_people(new_edges, known).select(
                F.lit("Person").alias("label"),
                F.col("person_id").alias("node_id"),
                F.lit(None).cast("string").alias("name"),
                F.lit(None).cast("double").alias("popularity"),
                F.lit(version).cast("bigint").alias("batch_version"),
                F.lit(True).alias("is_stub"),
            )
            self.nodes.write(entity.unionByName(stubs), version)
            edges = Observation(f"graph-edges-{version}")
            self.edges.write(new_edges.select(*EDGE_COLUMNS).observe(edges, F.count(F.lit(1)).alias("n")), version)
            self._record("graph_nodes", version, entity.count())
            self._record("graph_edges", version, edges.get["n"])
            for rows in (new_edges, entity):
                rows.unpersist()
            self._advance("graph", Cursor(version))
            done.append(version)
        return done

    def graph_tables(self) -> tuple[DataFrame, DataFrame]:
        """Nodes and edges; titles that are gone have no node, and people without a record a stub."""
        cur = self.cursor("graph")
        return self.nodes.read(cur.version).where(~F.col("is_stub") | (F.col("label") == PERSON.node_label)), self.edges.read(cur.version)

    # vectors -----------------------------------------------------------------------------------
    def vectors(self, full_refresh: bool = False) -> list[int]:
        """Embed titles whose text changed in each pending version and upsert them by (namespace, id); those gone lose their vector."""
        done = []
        for version in self._pending("vectors"):
            changes = self.changes(version)
            batch = changes.where("raw_df is not null")
            if not full_refresh:
                batch = batch.where(F.col("content_changed"))
            rows = Observation(f"vectors-{version}")
            embedded = self._embedded(batch).observe(rows, F.count(F.lit(1)).alias("n"))
            gone = title_documents(changes.where("raw_df is null")).select("namespace", "id")
            self.collection.write(embedded.unionByName(gone, allowMissingColumns=True), version)
            self._record("vectors", version, rows.get["n"])
            self._advance("vectors", Cursor(version))
            done.append(version)
        return done

    def _embedded(self, titles: DataFrame) -> DataFrame:
        docs = title_documents(titles.where(F.col("data_type").isin(*TITLE_TYPES)))
        return docs.select("namespace", "id", "document", self.encode(F.col("document")).alias("values"))

    def switch_encoder(self, encode: Callable[[Column], Column]) -> None:
        """Embed the text of every current title with ``encode``, which later runs use too.

        Readers see the old collection until the new one is complete.
        """
        cur = self.cursor("vectors")
        if cur is None:
            raise RuntimeError("vectors: nothing has been embedded yet")
        self.encode = encode
        fresh = self._embedded(self._state_at(cur.version))
        self.collection.replace(fresh.withColumn("batch_version", F.lit(cur.version).cast("bigint")), cur.version)

    def vector_table(self) -> DataFrame:
        """The collection, with the version that embedded each text."""
        stored = self.collection.read(self.cursor("vectors").version).where("document is not null or values is not null")
        return stored.withColumnRenamed("batch_version", "embedded_version").select(*VECTOR_COLUMNS)

    # the whole chain ---------------------------------------------------------------------------
    def refresh(self, upper: str | None = None) -> int | None:
        """Refine, then each downstream stage in order; the first failure stops the chain.

        A stage that failed is resumed by the next refresh, because its cursor did
        not move; stages that had completed are not repeated.
        """
        version = self.refine(upper)
        self.normalize()
        self.graph()
        self.vectors()
        if self.cursor("refine").version - self.silver.folded >= self.compact_after:
            self.compact()
        return version
