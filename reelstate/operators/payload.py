"""Full payload parsing, done only after the latest event per entity is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstate.functions.json import exact_json_sql
from reelstate.specs import COLLECTION, EntitySpec


def parse_payload(df: DataFrame, spec: EntitySpec, raw_col: str = "raw_df", out: str = "payload") -> DataFrame:
    """Add ``out``: the record parsed under the entity's declared schema.

    Fields that do not fit become NULL instead of failing; undeclared fields are dropped.
    """
    return df.withColumn(out, F.expr(exact_json_sql(raw_col, spec.payload_ddl, keep=("belongs_to_collection",))))


def collection_list(text: Column) -> Column:
    """``belongs_to_collection`` as a list: a lone object becomes a one-element array."""
    return F.from_json(text, f"array<{COLLECTION}>")


def collection_count(text: Column) -> Column:
    """1 for one object, the length of an array, NULL for NULL or anything else."""
    return F.when(F.json_object_keys(text).isNotNull(), F.lit(1)).otherwise(F.json_array_length(text))


def list_size(arr: Column) -> Column:
    """Number of entries, NULL for a NULL or missing list."""
    return F.when(arr.isNotNull(), F.size(arr))
