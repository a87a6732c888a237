"""Helpers that shape how Catalyst plans an expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fenced_select(df: DataFrame, keep: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """Select ``keep`` plus ``fields`` computed exactly once per row.

    The fields come out of a one-row generator, so a later filter on them is not
    pushed below by inlining their expressions (which would evaluate an expensive
    parse once per reference).
    """
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(F.struct(*fields))))
