"""Streaming refine: merge each micro-batch of events into a state table.

The state lives in a table, not in streaming state, and no watermark is applied,
so an event of any age is still compared with the stored one: it replaces it only
when strictly later.  Each micro-batch appends what it changed as one version; the
version number is the batch id plus one and is committed in the consumer's cursor
after the rows are written, so a replayed batch is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.operators.envelope import valid_events
from reelstate.operators.latest import latest_per_key
from reelstate.operators.state import STATE_COLUMNS, apply_batch
from reelstate.sources.lake import Cursor, Lake
from reelstate.sources.versions import VersionedTable
from reelstate.specs import ENTITY_KEY
from reelstate.streaming.ingest import FreshCheckpointOverData, _checkpoint_used

CONSUMER = "stream_refine"


def merge_micro_batch(lake: Lake, batch: DataFrame, batch_id: int, compact_after: int = 100) -> None:
    """Apply one micro-batch of raw messages to the stored state (idempotent per batch id)."""
    version = batch_id + 1
    cur = lake.cursor(CONSUMER)
    if cur is not None and cur.version >= version:
        return
    table = VersionedTable(lake, "changes", ENTITY_KEY)
    state = table.read(cur.version).select(*STATE_COLUMNS) if cur else None
    table.write(apply_batch(state, latest_per_key(valid_events(batch)), version).winners, version)
    lake.advance(CONSUMER, Cursor(version))
    if version - table.folded >= compact_after:
        table.compact(version)


def run_converge(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> Lake:
    """Run the streaming refine until its input is drained; returns the lake holding the state."""
    lake = Lake(spark, root)
    if not _checkpoint_used(spark, checkpoint) and lake.cursor(CONSUMER) is not None:
        raise FreshCheckpointOverData("the state table has versions but the checkpoint is empty")
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_micro_batch(lake, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lake


def current_state(lake: Lake) -> DataFrame:
    cur = lake.cursor(CONSUMER)
    return VersionedTable(lake, "changes", ENTITY_KEY).read(cur.version).select(*STATE_COLUMNS)
