"""Refine runs over the event feed, composed in one plan.

A run takes the valid events published in its window, keeps the latest event per
entity and merges that batch into the state left by the previous run.  The runs
here are planned together, from one read of the feed; the stored, resumable job in
``reelstate.plans.jobs`` merges run by run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstate.config import ensure_checkpoint_dir
from reelstate.functions.dates import instant
from reelstate.operators.changes import change_columns, track
from reelstate.operators.envelope import valid_events
from reelstate.operators.latest import latest_per_key
from reelstate.operators.state import EVENT_COLUMNS, STATE_COLUMNS, STORED, BatchResult
from reelstate.sources.tables import feed_messages
from reelstate.specs import ENTITY_KEY

# Publish time that separates the first refine run from the second.
SECOND_RUN_START = "2026-02-01T00:00:00Z"


def run_number(starts: Sequence[str]) -> Column:
    """The run that a message's publish time falls in: 1 before ``starts[0]``, then one more from each start."""
    number = F.lit(1)
    for start in starts:
        number = number + (F.col("publish_time") >= instant(start)).cast("int")
    return number.cast("bigint")


@dataclass
class RefineRuns:
    """Per-run results of folding the feed into the state."""

    events: DataFrame
    results: list[BatchResult]

    @property
    def last(self) -> BatchResult:
        return self.results[-1]

    @property
    def state(self) -> DataFrame:
        return self.results[-1].state


def fold_runs(
    spark: SparkSession,
    events: DataFrame,
    starts: Sequence[str] = (SECOND_RUN_START,),
    materialize: bool = False,
) -> RefineRuns:
    """What each run's latest events do to the state, versions numbered from 1, from one read of ``events``.

    A run's event is stored when no earlier run had one as late, so the state that a
    run meets is the latest event of the runs before it (the earliest run's among
    equal times).  A window over the few rows of each entity, one per run, gives
    that without joining the runs.

    With ``materialize`` these rows are checkpointed to shared storage, for reports
    that read several runs or the state more than once.
    """
    keys = list(ENTITY_KEY)
    numbered = events.withColumn("batch_version", run_number(starts)).where(F.col("batch_version").isNotNull())
    latest = latest_per_key(numbered, (*keys, "batch_version"))
    earlier = Window.partitionBy(*keys).orderBy("batch_version").rowsBetween(Window.unboundedPreceding, -1)
    storing_order = F.struct("event_time", -F.col("batch_version"))
    folded = (
        track(latest.select(*EVENT_COLUMNS, "batch_version"))
        .withColumns({stored: F.max_by(name, storing_order).over(earlier) for name, stored in STORED.items()})
        .withColumn("wins", F.col("stored_time").isNull() | (F.col("event_time") > F.col("stored_time")))
        .withColumns(change_columns())
    )
    if materialize:
        ensure_checkpoint_dir(spark)
        folded = folded.checkpoint()
    accepted = folded.where("wins").select(*STATE_COLUMNS)
    results = [
        BatchResult(
            candidates=folded.where(F.col("batch_version") == version),
            winners=accepted.where(F.col("batch_version") == version),
            state=latest_per_key(accepted.where(F.col("batch_version") <= version), order=[F.desc("batch_version")]),
        )
        for version in range(1, len(starts) + 2)
    ]
    return RefineRuns(events=events, results=results)


def feed_runs(
    spark: SparkSession,
    tables_dir: str,
    starts: Sequence[str] = (SECOND_RUN_START,),
    materialize: bool = False,
) -> RefineRuns:
    """Refine runs over the feed table of ``tables_dir``."""
    return fold_runs(spark, valid_events(feed_messages(spark, tables_dir)), starts, materialize)
