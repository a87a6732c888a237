"""Bronze-to-silver reports: latest events, fingerprints, winners and their diffs.

Runs follow ``reelstate.plans.runs``: run 1 is every valid event published before
the second run's start, run 2 the rest.  Each function plans all runs in one query.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.operators.changes import credit_entries, track
from reelstate.operators.envelope import checked_messages, valid_events
from reelstate.operators.latest import latest_per_key
from reelstate.operators.payload import collection_count, list_size, parse_payload
from reelstate.operators.state import ELEMENTS
from reelstate.plans.ingest import ENVELOPE_CTE_SQL
from reelstate.plans.runs import RefineRuns, feed_runs
from reelstate.sources.tables import feed_messages
from reelstate.specs import ENTITY_KEY, MESSAGE_KEY, MOVIE, TITLE_TYPES

REFINE_COLUMNS = (
    "data_type",
    "id_of_data_type",
    "data_label",
    "event_time",
    "raw_df",
    "batch_version",
    "content_changed",
    "casts_added",
    "casts_removed",
    "crews_added",
    "crews_removed",
)
DIFF_LISTS = ("casts_added", "casts_removed", "crews_added", "crews_removed")

# Reference SQL (DuckDB): the current event of every entity over all valid messages.
LATEST_EVENTS_SQL = ENVELOPE_CTE_SQL + """
SELECT data_type, id_of_data_type, event_time, data_label, topic, kafka_partition, kafka_offset, publish_time, raw_df
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY data_type, id_of_data_type
    ORDER BY event_time DESC, publish_time ASC, raw_df DESC, topic, kafka_partition, kafka_offset
  ) AS rn
  FROM checked WHERE valid_schema
) WHERE rn = 1
"""

# Reference SQL (DuckDB): each distinct valid movie message's typed fields and list sizes.
MOVIE_PAYLOADS_SQL = ENVELOPE_CTE_SQL + """
, movies AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, raw_df::JSON AS j
  FROM checked WHERE valid_schema AND data_type = 'movie'
)
SELECT topic, kafka_partition, kafka_offset,
  CASE WHEN json_type(j, '$.movie_id') IN ('UBIGINT', 'BIGINT')
    AND json_extract_string(j, '$.movie_id')::HUGEINT <= 9223372036854775807
    THEN json_extract_string(j, '$.movie_id')::BIGINT END AS movie_id,
  json_extract_string(j, '$.movie_detail.original_title') AS original_title,
  CASE WHEN json_type(j, '$.movie_detail.popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    THEN json_extract(j, '$.movie_detail.popularity')::DOUBLE END AS popularity,
  json_extract_string(j, '$.movie_detail.release_date') AS release_date,
  CASE WHEN json_type(j, '$.movie_detail.vote_count') IN ('UBIGINT', 'BIGINT')
    AND json_extract_string(j, '$.movie_detail.vote_count')::HUGEINT <= 9223372036854775807
    THEN json_extract_string(j, '$.movie_detail.vote_count')::BIGINT END AS vote_count,
  CASE WHEN json_type(j, '$.casts_info') = 'ARRAY' THEN json_array_length(j, '$.casts_info')::INTEGER END AS cast_count,
  CASE WHEN json_type(j, '$.crews_info') = 'ARRAY' THEN json_array_length(j, '$.crews_info')::INTEGER END AS crew_count,
  CASE json_type(j, '$.movie_detail.belongs_to_collection')
    WHEN 'OBJECT' THEN 1
    WHEN 'ARRAY' THEN json_array_length(j, '$.movie_detail.belongs_to_collection')::INTEGER
  END AS collection_count,
  CASE WHEN json_type(j, '$.movie_detail.genres') = 'ARRAY'
    THEN json_array_length(j, '$.movie_detail.genres')::INTEGER END AS genre_count
FROM movies
"""


def _titles(df: DataFrame) -> DataFrame:
    return df.where(F.col("data_type").isin(*TITLE_TYPES))


def current_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current event of every entity over all valid messages."""
    return latest_per_key(valid_events(feed_messages(spark, tables_dir)))


def latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per entity: greatest event time, then earliest publish, then greatest text."""
    return current_events(spark, tables_dir).select(
        *ENTITY_KEY, "event_time", "data_label", *MESSAGE_KEY, "publish_time", "raw_df"
    )


def movie_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid movie message parsed under the declared movie schema."""
    msgs = checked_messages(feed_messages(spark, tables_dir))
    movies = msgs.where(F.col("valid_schema") & (F.col("data_type") == MOVIE.data_type))
    movies = movies.select(*MESSAGE_KEY, "raw_df").distinct()
    p = F.col("payload")
    d = p[MOVIE.detail_field]
    return parse_payload(movies, MOVIE).select(
        *MESSAGE_KEY,
        p[MOVIE.id_field].alias("movie_id"),
        d["original_title"].alias("original_title"),
        d["popularity"].alias("popularity"),
        d["release_date"].alias("release_date"),
        d["vote_count"].alias("vote_count"),
        list_size(p["casts_info"]).alias("cast_count"),
        list_size(p["crews_info"]).alias("crew_count"),
        collection_count(d["belongs_to_collection"]).alias("collection_count"),
        list_size(d["genres"]).alias("genre_count"),
    )


def current_content_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit fingerprint of each current title's (overview, tagline)."""
    titles = track(_titles(current_events(spark, tables_dir)))
    return titles.select(*ENTITY_KEY, "content_hash")


def current_element_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-entry fingerprint of every cast and crew entry of each current title."""
    current = _titles(current_events(spark, tables_dir)).select(*ENTITY_KEY, "raw_df")
    entries = credit_entries(current)
    return entries.select(*ENTITY_KEY, "list", "position", "person_id", "element_hash")


def current_list_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-insensitive multiset fingerprint and size of each current title's credit lists."""
    titles = track(_titles(current_events(spark, tables_dir)))
    return titles.select(
        *ENTITY_KEY,
        "casts_total_hash",
        "crews_total_hash",
        F.size("casts_elements").alias("casts_size"),
        F.size("crews_elements").alias("crews_size"),
    )


def refined_view(runs: RefineRuns) -> DataFrame:
    """The state after the last run in the refine layout."""
    return runs.state.select(*REFINE_COLUMNS)


def refined_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State after both runs, planned as one query (no storage)."""
    return refined_view(feed_runs(spark, tables_dir))


def incoming_against_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run-2 entity's latest time beside its stored time, and whether it wins."""
    c = feed_runs(spark, tables_dir).last.candidates
    return c.select(
        *ENTITY_KEY,
        F.col("event_time").alias("incoming_time"),
        "stored_time",
        "wins",
    )


def upserted_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State after run 2: inserts, strictly-later replacements, everything else untouched."""
    return feed_runs(spark, tables_dir).state.select(
        *ENTITY_KEY, "event_time", "batch_version", "raw_df"
    )


def title_winners(runs: RefineRuns) -> DataFrame:
    """Run-2 winners that are titles."""
    return _titles(runs.last.winners)


def text_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run-2 title winner is new or changed its embedded text."""
    return title_winners(feed_runs(spark, tables_dir)).select(*ENTITY_KEY, "content_changed")


def credit_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids added to and removed from each run-2 title winner's cast and crew."""
    return title_winners(feed_runs(spark, tables_dir)).select(*ENTITY_KEY, *DIFF_LISTS)


def diff_rows(winners: DataFrame) -> DataFrame:
    """One row per (entity, list, action, person) of the diffs, with how often it occurs."""

    def people(name: str) -> Column:
        of_list, action = name.split("_")
        return F.transform(
            name, lambda p: F.struct(F.lit(of_list[:4]).alias("list"), F.lit(action).alias("action"), p.alias("person_id"))
        )

    rows = winners.select(*ENTITY_KEY, F.inline(F.concat(*[people(name) for name in DIFF_LISTS])))
    return (
        rows.where(F.col("person_id").isNotNull())
        .groupBy(*ENTITY_KEY, "list", "action", "person_id")
        .agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
    )


def credit_diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-2 credit diffs unnested to one row per title, list, action and person."""
    return diff_rows(title_winners(feed_runs(spark, tables_dir)))


def added_credit_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run-2 title winner, list and added person with entries: how many distinct entries."""
    winners = title_winners(feed_runs(spark, tables_dir))

    def row(list_name: str, person: Column, entry_hash: Column) -> Column:
        return F.struct(F.lit(list_name).alias("list"), person.alias("person_id"), entry_hash.alias("hash"))

    # Added people come without a hash, every entry that the title holds with its own.
    none = F.lit(None).cast("bigint")
    both = F.concat(
        F.transform("casts_added", lambda p: row("cast", p, none)),
        F.transform("casts_elements", lambda e: row("cast", e["person_id"], e["hash"])),
        F.transform("crews_added", lambda p: row("crew", p, none)),
        F.transform("crews_elements", lambda e: row("crew", e["person_id"], e["hash"])),
    )
    counted = winners.select(*ENTITY_KEY, F.inline(both)).groupBy(*ENTITY_KEY, "list", "person_id").agg(
        F.count_distinct("hash").cast("int").alias("entries"), F.max(F.col("hash").isNull()).alias("is_added")
    )
    return counted.where(F.col("is_added") & (F.col("entries") > 0)).drop("is_added")


def person_changes(candidates: DataFrame) -> DataFrame:
    """Who joined or left each title that a run stored, in cast and crew taken together.

    A person counts once per title, however many entries name them, and only if the title credits
    them on one side of the change.
    """
    sides = (("casts_elements", True, True), ("crews_elements", True, False), ("stored_casts_elements", False, True), ("stored_crews_elements", False, False))

    def people(name: str, now: bool, cast: bool) -> Column:
        entries = F.coalesce(F.col(name), F.array().cast(ELEMENTS))
        return F.transform(entries, lambda e: F.struct(e["person_id"].alias("person_id"), F.lit(now).alias("now"), F.lit(cast).alias("cast")))

    credited = _titles(candidates.where("wins")).select(*ENTITY_KEY, F.inline(F.concat(*[people(*side) for side in sides])))
    changed = (
        credited.where(F.col("person_id").isNotNull())
        .groupBy("person_id", *ENTITY_KEY)
        .agg(F.max("now").alias("now"), F.min("now").alias("always_now"), F.max("cast").alias("in_cast"), F.max(~F.col("cast")).alias("in_crew"))
        .where(F.col("now") == F.col("always_now"))
    )
    change = F.when(F.col("now"), F.lit("joined")).otherwise(F.lit("left"))
    return changed.select("person_id", *ENTITY_KEY, change.alias("change"), "in_cast", "in_crew")


def person_credit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the titles they joined or left in run 2."""
    return person_changes(feed_runs(spark, tables_dir).last.candidates)


def run_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity type: what run 2 inserted, replaced, ignored and changed."""
    runs = feed_runs(spark, tables_dir)
    c = runs.last.candidates.select(*ENTITY_KEY, "stored_time", "wins")
    w = runs.last.winners.select(*ENTITY_KEY, "content_changed", *DIFF_LISTS)
    joined = c.join(w, list(ENTITY_KEY), "left")
    new = F.col("stored_time").isNull()
    out = joined.groupBy("data_type").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(new, 1)).alias("inserted"),
        F.count(F.when(F.col("wins") & ~new, 1)).alias("replaced"),
        F.count(F.when(F.col("content_changed"), 1)).alias("text_changed"),
        *[F.sum(F.greatest(F.coalesce(F.size(c_), F.lit(0)), F.lit(0))).cast("bigint").alias(c_) for c_ in DIFF_LISTS],
    )
    return out.select(
        "data_type",
        "candidates",
        "inserted",
        "replaced",
        (F.col("candidates") - F.col("inserted") - F.col("replaced")).alias("ignored"),
        "text_changed",
        *DIFF_LISTS,
    )


def equality_filter(df: DataFrame, filters: Mapping[str, Any] | None) -> DataFrame:
    """Rows where every ``column = value`` holds; no filters keeps all, a NULL value matches none."""
    if not filters:
        return df
    cond = F.lit(True)
    for col, value in filters.items():
        cond = cond & (F.col(col) == F.lit(value)) if value is not None else F.lit(False)
    return df.where(cond)


def stored_movies_of_second_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined rows with data_type 'movie' stored by version 2."""
    refined = feed_runs(spark, tables_dir).state
    picked = equality_filter(refined, {"data_type": "movie", "batch_version": 2})
    return picked.select(*ENTITY_KEY, "event_time", "batch_version")
