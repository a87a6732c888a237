"""Current state per entity: latest-wins upsert with change detection.

The state (silver) holds one row per ``(data_type, id_of_data_type)``: the stored
event, its fingerprints, the version that stored it and the change it made.  A
batch holds at most one incoming event per entity (see ``latest_per_key``).  An
incoming event replaces the stored one only when the entity is new or its event
time is strictly later; otherwise the stored row, diff and version stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.operators.changes import CHANGE_COLUMNS, TRACKING_COLUMNS, change_columns, track
from reelstate.specs import ENTITY_KEY

EVENT_COLUMNS = (
    "data_type",
    "id_of_data_type",
    "data_label",
    "event_time",
    "publish_time",
    "topic",
    "kafka_partition",
    "kafka_offset",
    "raw_df",
)
STATE_COLUMNS = (*EVENT_COLUMNS, "batch_version", *TRACKING_COLUMNS, *CHANGE_COLUMNS)

ELEMENTS = "array<struct<person_id:bigint,hash:bigint>>"
STATE_DDL = (
    "data_type string, id_of_data_type bigint, data_label string, event_time timestamp, "
    "publish_time timestamp, topic string, kafka_partition int, kafka_offset bigint, raw_df string, "
    "batch_version bigint, content_hash bigint, "
    f"casts_elements {ELEMENTS}, casts_total_hash bigint, crews_elements {ELEMENTS}, crews_total_hash bigint, "
    "content_changed boolean, casts_added array<bigint>, casts_removed array<bigint>, "
    "crews_added array<bigint>, crews_removed array<bigint>"
)

STORED = {
    "event_time": "stored_time",
    "content_hash": "stored_content_hash",
    "casts_elements": "stored_casts_elements",
    "casts_total_hash": "stored_casts_total_hash",
    "crews_elements": "stored_crews_elements",
    "crews_total_hash": "stored_crews_total_hash",
}


def empty_state(spark: SparkSession) -> DataFrame:
    """A state with no entities, for the first run."""
    return spark.createDataFrame([], STATE_DDL)


@dataclass
class BatchResult:
    """What applying one batch did."""

    candidates: DataFrame  # every incoming entity with its stored state and ``wins``
    winners: DataFrame  # accepted rows in state layout, with their change columns
    state: DataFrame  # the state after the batch


def prior_state_join(incoming: DataFrame, state: DataFrame, narrow: bool = True) -> DataFrame:
    """Attach the stored event time and fingerprints to each incoming entity, and ``wins``.

    The state is first narrowed to the batch's keys with a semi join; when the batch
    is small that join broadcasts the batch, so the large state is scanned but not
    shuffled, and the outer join that follows sees only the matching rows.  That reads
    ``incoming`` twice, so payloads are better parsed after the join.  Without ``narrow`` it is
    read once, for a ``state`` that holds the incoming entities only.
    """
    keys = list(ENTITY_KEY)
    stored = state.select(*keys, *[F.col(k).alias(v) for k, v in STORED.items()])
    if narrow:
        stored = stored.join(incoming.select(*keys), keys, "left_semi")
    joined = incoming.join(stored, keys, "left")
    wins = F.col("stored_time").isNull() | (F.col("event_time") > F.col("stored_time"))
    return joined.withColumn("wins", wins)


def no_prior_state(incoming: DataFrame) -> DataFrame:
    """Candidates of a first run: nothing is stored, so every incoming entity wins."""
    nulls = {v: F.lit(None).cast(t) for v, t in zip(STORED.values(), ("timestamp", "bigint", ELEMENTS, "bigint", ELEMENTS, "bigint"))}
    return incoming.withColumns({**nulls, "wins": F.lit(True)})


def accepted_rows(candidates: DataFrame, version: int) -> DataFrame:
    """``candidates`` in state layout, with the change that each makes, as rows of ``version``."""
    return candidates.withColumns(change_columns()).withColumn("batch_version", F.lit(version).cast("bigint")).select(*STATE_COLUMNS)


def replace_events(state: DataFrame, events: DataFrame, version: int) -> DataFrame:
    """Rows of ``version`` that give each entity of ``state`` its event in ``events``, however old.

    Without one, all event fields but the key are NULL: the entity is gone, and its diffs remove everyone.
    """
    keys = list(ENTITY_KEY)
    instead = state.select(*keys).join(events.select(*EVENT_COLUMNS), keys, "left")
    return accepted_rows(track(prior_state_join(instead.select(*EVENT_COLUMNS), state, narrow=False)), version)


def apply_batch(state: DataFrame | None, batch: DataFrame, version: int) -> BatchResult:
    """Merge a batch of latest events into the state as ``version``.

    New entities are inserted, strictly later events replace the stored row, and
    anything else leaves it untouched.  Entities are never deleted.  ``state`` is
    None for the first run, which then plans no join at all.  Only the payloads of
    accepted events are parsed for the winners.
    """
    keys = list(ENTITY_KEY)
    incoming = batch.select(*EVENT_COLUMNS)
    if state is None:
        candidates = no_prior_state(track(incoming))
        winners = accepted_rows(candidates, version)
        return BatchResult(candidates=candidates, winners=winners, state=winners)
    candidates = track(prior_state_join(incoming, state))
    winners = accepted_rows(candidates.where(F.col("wins")), version)
    kept = state.join(winners.select(*keys), keys, "left_anti")
    new_state = kept.select(*STATE_COLUMNS).unionByName(winners)
    return BatchResult(candidates=candidates, winners=winners, state=new_state)
