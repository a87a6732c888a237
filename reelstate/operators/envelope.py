"""Event envelopes: parse, validate, stamp and route messages.

A message value is one flat JSON object: the crawled record plus ``data_type``,
``data_label`` and ``timestamp``.  Only these envelope fields and the three id
fields are parsed here; the payload stays as raw text until the latest event per
entity is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstate.functions.json import is_json_object, json_instant, json_string
from reelstate.specs import ID_FIELDS, MESSAGE_KEY

# Envelope fields read from every message.  Text and time fields are read as
# variant so that their JSON type can be checked; ids are 64-bit integers, which
# leaves quoted, fractional and oversized numbers NULL.
ENVELOPE_SCHEMA = (
    "data_type variant, data_label variant, timestamp variant, "
    + ", ".join(f"{f} bigint" for f in ID_FIELDS)
)

ENVELOPE_COLUMNS = ("data_type", "data_label", "event_time", "id_of_data_type")


def parse_envelope(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``raw_df`` (the value as UTF-8 text) and the parsed envelope fields.

    Corrupt, truncated, empty or non-object values give NULL fields, never an error;
    a field of the wrong JSON type is NULL on its own.  ``id_of_data_type`` is the
    first non-NULL integer of person_id, movie_id and tv_series_id, whatever the type.

    The fields are produced by a one-row generator.  A filter on them (such as
    validity) then stays above the parse; through a plain projection Catalyst would
    push it down by substituting the parse expression, reading the JSON again for
    every reference.
    """
    raw = F.col(value_col).cast("string")
    parsed = df.withColumn("raw_df", raw).withColumn(
        "_envelope", F.from_json(F.when(is_json_object(F.col("raw_df")), F.col("raw_df")), ENVELOPE_SCHEMA)
    )
    env = F.col("_envelope")
    fields = F.struct(
        json_string(env["data_type"]).alias("data_type"),
        json_string(env["data_label"]).alias("data_label"),
        json_instant(env["timestamp"]).alias("event_time"),
        F.coalesce(*[env[f] for f in ID_FIELDS]).alias("id_of_data_type"),
    )
    keep = [F.col(c) for c in parsed.columns if c not in ("_envelope", *ENVELOPE_COLUMNS)]
    return parsed.select(*keep, F.inline(F.array(fields)))


def validity(df: DataFrame) -> Column:
    """True when type, label, event time and entity id are all present; never NULL."""
    cond = F.lit(True)
    for c in ENVELOPE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def validate_envelope(df: DataFrame) -> DataFrame:
    """Add ``valid_schema``.  Any type or label text passes; the payload is not checked."""
    return df.withColumn("valid_schema", validity(df))


def stamp_process_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Put ``process_timestamp`` (landing time) first; tests pass a fixed clock."""
    stamp = (clock if clock is not None else F.current_timestamp()).alias("process_timestamp")
    return df.select(stamp, *[F.col(c) for c in df.columns if c != "process_timestamp"])


def split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two disjoint outputs that cover the input: valid rows without the flag, invalid with it."""
    valid = df.where(F.col("valid_schema")).drop("valid_schema")
    invalid = df.where(~F.col("valid_schema"))
    return valid, invalid


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies are identical rows, so any copy represents the message; the
    map-side partial aggregate collapses a heavily redelivered message before the shuffle.
    """
    return df.dropDuplicates(list(MESSAGE_KEY))


def checked_messages(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Feed rows with the parsed, validated envelope (repeats kept)."""
    return validate_envelope(parse_envelope(feed, value_col))


def valid_events(feed: DataFrame) -> DataFrame:
    """Valid events with message coordinates, publish time and raw text (repeats kept).

    Consumers that keep one row per entity do not need repeats removed first: copies
    of a message are identical and can never win twice.
    """
    cols = [
        *MESSAGE_KEY,
        "publish_time",
        "data_type",
        "data_label",
        "event_time",
        "id_of_data_type",
        "raw_df",
    ]
    return checked_messages(feed).where(F.col("valid_schema")).select(*cols)
