"""Keep one row per key: the latest by a fixed, total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstate.specs import ENTITY_KEY, MESSAGE_KEY

# Order that picks an entity's current event: greatest event time, then earliest
# publish time, then greatest raw text; message coordinates settle exact copies
# republished at the same instant.
def latest_event_order() -> list[Column]:
    return [
        F.col("event_time").desc(),
        F.col("publish_time").asc(),
        F.col("raw_df").desc(),
        *[F.col(c).asc() for c in MESSAGE_KEY],
    ]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ENTITY_KEY,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key, the first by ``order``.

    Planned as a top-1 window: Spark inserts a partial group limit before the
    shuffle, so a key that holds a large share of all rows is cut to one row per
    input partition on the map side and never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or latest_event_order()))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
