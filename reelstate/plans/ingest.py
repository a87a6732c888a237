"""Ingest-side reports over the delivered messages: parsing, validation and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.functions.dates import instant, utc_date
from reelstate.functions.json import is_json_object
from reelstate.operators.envelope import checked_messages
from reelstate.sources.tables import feed_messages
from reelstate.specs import MESSAGE_KEY

# Audit window of the committed-rows read, both bounds inclusive.
AUDIT_FROM = "2026-02-01T00:00:00Z"
AUDIT_TO = "2026-02-07T23:59:59Z"
# Publish time up to which the refine cursor has already read.
REFINE_CURSOR = "2026-02-01T00:00:00Z"

# Reference SQL (DuckDB dialect, tables as views under their own names): the parsed
# envelope of every delivered message, as common table expressions ending in ``env``.
ENVELOPE_CTE_SQL = r"""
WITH raw AS (
  SELECT topic, kafka_partition, kafka_offset, publish_time, try(decode(value)) AS raw_df
  FROM feed_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(raw_df) AND json_type(raw_df::JSON) = 'OBJECT' THEN raw_df::JSON END AS j
  FROM raw
), env AS (
  SELECT topic, kafka_partition, kafka_offset, publish_time, raw_df,
    CASE WHEN json_type(j, '$.data_type') = 'VARCHAR' THEN json_extract_string(j, '$.data_type') END AS data_type,
    CASE WHEN json_type(j, '$.data_label') = 'VARCHAR' THEN json_extract_string(j, '$.data_label') END AS data_label,
    CASE
      WHEN json_type(j, '$.timestamp') = 'VARCHAR'
        AND regexp_matches(json_extract_string(j, '$.timestamp'),
          '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
        THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)
      WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND abs(json_extract(j, '$.timestamp')::DOUBLE) <= 253402300799
        THEN to_timestamp(json_extract(j, '$.timestamp')::DOUBLE)
    END AS event_time,
    coalesce(
      CASE WHEN json_type(j, '$.person_id') IN ('UBIGINT', 'BIGINT')
        AND json_extract_string(j, '$.person_id')::HUGEINT <= 9223372036854775807
        THEN json_extract_string(j, '$.person_id')::BIGINT END,
      CASE WHEN json_type(j, '$.movie_id') IN ('UBIGINT', 'BIGINT')
        AND json_extract_string(j, '$.movie_id')::HUGEINT <= 9223372036854775807
        THEN json_extract_string(j, '$.movie_id')::BIGINT END,
      CASE WHEN json_type(j, '$.tv_series_id') IN ('UBIGINT', 'BIGINT')
        AND json_extract_string(j, '$.tv_series_id')::HUGEINT <= 9223372036854775807
        THEN json_extract_string(j, '$.tv_series_id')::BIGINT END
    ) AS id_of_data_type
  FROM obj
), checked AS (
  SELECT *, (data_type IS NOT NULL AND data_label IS NOT NULL AND event_time IS NOT NULL
             AND id_of_data_type IS NOT NULL) AS valid_schema
  FROM env
)
"""

# Reference SQL: one row per distinct message with its entity id and validity.
VALIDATED_ENVELOPES_SQL = ENVELOPE_CTE_SQL + """
SELECT DISTINCT topic, kafka_partition, kafka_offset, data_type, id_of_data_type, valid_schema FROM checked
"""

# Reference SQL: daily ingest counts per topic.
DAILY_INGEST_COUNTS_SQL = ENVELOPE_CTE_SQL + """
SELECT topic, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS publish_date,
  count(*) AS delivered,
  count(DISTINCT kafka_partition || ':' || kafka_offset) AS distinct_messages,
  count(DISTINCT kafka_partition || ':' || kafka_offset) FILTER (WHERE valid_schema) AS valid,
  count(DISTINCT kafka_partition || ':' || kafka_offset) FILTER (WHERE NOT valid_schema) AS invalid,
  count(*) - count(DISTINCT kafka_partition || ':' || kafka_offset) AS redelivered,
  count(DISTINCT data_type || chr(0) || id_of_data_type) FILTER (WHERE valid_schema) AS distinct_entities
FROM checked GROUP BY 1, 2
"""

# Reference SQL: per daily refine batch, rows in and out of keeping one event per entity.
REFINE_BATCH_COUNTS_SQL = ENVELOPE_CTE_SQL + """
SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS published_date,
  count(DISTINCT topic || chr(0) || kafka_partition || ':' || kafka_offset) FILTER (WHERE valid_schema) AS rows_in,
  count(DISTINCT data_type || chr(0) || id_of_data_type) FILTER (WHERE valid_schema) AS entities,
  count(DISTINCT data_type || chr(0) || id_of_data_type) FILTER (WHERE valid_schema) AS rows_out,
  count(DISTINCT topic || chr(0) || kafka_partition || ':' || kafka_offset) FILTER (WHERE valid_schema)
    - count(DISTINCT data_type || chr(0) || id_of_data_type) FILTER (WHERE valid_schema) AS duplicates_dropped,
  count(DISTINCT topic || chr(0) || kafka_partition || ':' || kafka_offset) FILTER (WHERE NOT valid_schema) AS invalid
FROM checked GROUP BY 1
HAVING count(*) FILTER (WHERE valid_schema) > 0
"""

# Reference SQL: valid messages published in the audit window, bounds included.
COMMITTED_IN_WINDOW_SQL = ENVELOPE_CTE_SQL + """
SELECT DISTINCT topic, kafka_partition, kafka_offset, publish_time, data_type, id_of_data_type, event_time, raw_df
FROM checked
WHERE valid_schema
  AND publish_time BETWEEN TIMESTAMPTZ '2026-02-01 00:00:00+00' AND TIMESTAMPTZ '2026-02-07 23:59:59+00'
"""

# Reference SQL: valid messages at or after the refine cursor, stamped as version 2.
READ_AFTER_CURSOR_SQL = ENVELOPE_CTE_SQL + """
SELECT DISTINCT topic, kafka_partition, kafka_offset, data_type, id_of_data_type, event_time, raw_df,
  CAST(2 AS BIGINT) AS batch_version
FROM checked
WHERE valid_schema AND publish_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
"""


def parsed_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered message with its raw text and parsed type, label and event time."""
    msgs = checked_messages(feed_messages(spark, tables_dir))
    return msgs.select(*MESSAGE_KEY, "data_type", "data_label", "event_time", "raw_df")


def validated_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message: resolved entity id and whether the envelope is complete."""
    msgs = checked_messages(feed_messages(spark, tables_dir))
    return msgs.select(*MESSAGE_KEY, "data_type", "id_of_data_type", "valid_schema").distinct()


def dead_letter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages whose envelope is incomplete, with raw text and parsed fields for repair."""
    msgs = checked_messages(feed_messages(spark, tables_dir))
    cols = [*MESSAGE_KEY, "data_type", "data_label", "event_time", "id_of_data_type", "raw_df", "valid_schema"]
    return msgs.where(~F.col("valid_schema")).select(*cols).distinct()


def _per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message with its copy count, publish date and envelope outcome.

    Copies of a message are identical, so grouping by all of these columns groups
    exactly the copies; the partial aggregate folds them before the shuffle.
    """
    msgs = checked_messages(feed_messages(spark, tables_dir)).withColumn(
        "publish_date", utc_date(F.col("publish_time"))
    )
    return msgs.groupBy(
        "topic", "publish_date", "kafka_partition", "kafka_offset", "data_type", "id_of_data_type", "valid_schema"
    ).agg(F.count(F.lit(1)).alias("copies"))


def daily_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and UTC publish day: delivered, distinct, valid, invalid, redelivered, entities."""
    per = _per_message(spark, tables_dir)
    valid = F.col("valid_schema")
    out = per.groupBy("topic", "publish_date").agg(
        F.sum("copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(~valid, 1)).alias("invalid"),
        F.count_distinct(
            F.when(valid, F.col("data_type")), F.when(valid, F.col("id_of_data_type"))
        ).alias("distinct_entities"),
    )
    return out.select(
        "topic",
        "publish_date",
        F.col("delivered").cast("bigint"),
        "distinct_messages",
        "valid",
        "invalid",
        (F.col("delivered") - F.col("distinct_messages")).cast("bigint").alias("redelivered"),
        "distinct_entities",
    )


def approx_daily_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct entities per topic and UTC publish day; a day without valid messages has none.

    Cheap enough for the stream: one mergeable theta sketch per group, insensitive to repeats.  It
    counts exactly up to 4,096 entities and strays by about 1.6 percent beyond.
    """
    msgs = checked_messages(feed_messages(spark, tables_dir))
    entity = F.when(F.col("valid_schema"), F.xxhash64("data_type", "id_of_data_type"))
    return msgs.groupBy("topic", utc_date(F.col("publish_time")).alias("publish_date")).agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(entity)), F.lit(0)).cast("bigint").alias("approx_entities")
    )


def refine_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily refine batch: distinct valid rows in, entities, rows kept, duplicates dropped, invalid."""
    per = _per_message(spark, tables_dir)
    valid = F.col("valid_schema")
    out = per.groupBy(F.col("publish_date").alias("published_date")).agg(
        F.count(F.when(valid, 1)).alias("rows_in"),
        F.count_distinct(
            F.when(valid, F.col("data_type")), F.when(valid, F.col("id_of_data_type"))
        ).alias("entities"),
        F.count(F.when(~valid, 1)).alias("invalid"),
    )
    return out.where(F.col("rows_in") > 0).select(
        "published_date",
        "rows_in",
        "entities",
        F.col("entities").alias("rows_out"),
        (F.col("rows_in") - F.col("entities")).alias("duplicates_dropped"),
        "invalid",
    )


def valid_distinct_messages(feed: DataFrame) -> DataFrame:
    """Distinct valid messages with the columns bronze keeps."""
    cols = [*MESSAGE_KEY, "publish_time", "data_type", "id_of_data_type", "event_time", "raw_df"]
    return checked_messages(feed).where(F.col("valid_schema")).select(*cols).distinct()


def committed_in_window(
    spark: SparkSession, tables_dir: str, start: str = AUDIT_FROM, end: str = AUDIT_TO
) -> DataFrame:
    """Valid messages published in ``[start, end]``; the bounds reach the parquet scan."""
    feed = feed_messages(spark, tables_dir).where(
        F.col("publish_time").between(instant(start), instant(end))
    )
    return valid_distinct_messages(feed)


def read_after_cursor(spark: SparkSession, tables_dir: str, cursor: str | None = REFINE_CURSOR) -> DataFrame:
    """Valid messages published at or after the refine cursor, stamped with the next version.

    Without a cursor everything is read as version 1.
    """
    feed = feed_messages(spark, tables_dir)
    version = 1
    if cursor is not None:
        feed = feed.where(F.col("publish_time") >= instant(cursor))
        version = 2
    rows = valid_distinct_messages(feed)
    return rows.select(
        *MESSAGE_KEY, "data_type", "id_of_data_type", "event_time", "raw_df",
        F.lit(version).cast("bigint").alias("batch_version"),
    )


def dead_letter_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why messages fail validation, per topic and UTC publish day, counting distinct messages.

    A message counts under every missing envelope part: ``not_an_object`` when the
    value is not one JSON object, else each of ``no_type``, ``no_label``,
    ``no_event_time`` and ``no_entity_id`` that applies.
    """
    msgs = checked_messages(feed_messages(spark, tables_dir)).where(~F.col("valid_schema"))
    per = msgs.select(
        *MESSAGE_KEY,
        utc_date(F.col("publish_time")).alias("publish_date"),
        F.when(~is_json_object(F.col("raw_df")), F.array(F.lit("not_an_object"))).otherwise(
            F.filter(
                F.array(
                    F.when(F.col("data_type").isNull(), F.lit("no_type")),
                    F.when(F.col("data_label").isNull(), F.lit("no_label")),
                    F.when(F.col("event_time").isNull(), F.lit("no_event_time")),
                    F.when(F.col("id_of_data_type").isNull(), F.lit("no_entity_id")),
                ),
                lambda r: r.isNotNull(),
            )
        ).alias("reasons"),
    ).distinct()
    return (
        per.select("topic", "publish_date", F.explode("reasons").alias("reason"))
        .groupBy("topic", "publish_date", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
