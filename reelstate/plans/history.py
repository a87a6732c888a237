"""How titles changed over time: by event time from all events, and by refine version from the stored changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstate.functions.dates import utc_date
from reelstate.functions.fingerprints import null_aware_hash
from reelstate.functions.json import exact_json_sql
from reelstate.operators.envelope import valid_events
from reelstate.operators.latest import latest_per_key
from reelstate.plans.pipeline import CATCH_UP_STARTS, feed_pipeline, run_in_order
from reelstate.sources.lake import Lake
from reelstate.sources.tables import feed_messages
from reelstate.specs import ENTITY_KEY, TITLE_SPECS, TITLE_TYPES

FIGURES = ("popularity", "vote_average", "vote_count")
VERSION_DETAIL = "struct<overview:string,tagline:string,popularity:double,vote_average:double,vote_count:bigint>"


def title_versions(events: DataFrame) -> DataFrame:
    """One row per title and distinct event time of ``events``, with figures and a hash of the embedded text."""
    titles = events.where(F.col("data_type").isin(*TITLE_TYPES))
    counted = latest_per_key(titles, (*ENTITY_KEY, "event_time"))
    schema = ", ".join(f"{s.detail_field} {VERSION_DETAIL}" for s in TITLE_SPECS)
    parsed = counted.select(*ENTITY_KEY, F.col("event_time").alias("valid_from"), F.expr(exact_json_sql("raw_df", schema)).alias("parsed"))
    detail = F.coalesce(*[F.when(F.col("data_type") == s.data_type, F.col("parsed")[s.detail_field]) for s in TITLE_SPECS])
    versions = parsed.select(*ENTITY_KEY, "valid_from", detail.alias("detail"))
    text = null_aware_hash(F.col("detail.overview"), F.col("detail.tagline"))
    return versions.select(*ENTITY_KEY, "valid_from", *[F.col("detail")[f].alias(f) for f in FIGURES], text.alias("text"))


def with_periods(versions: DataFrame) -> DataFrame:
    """``versions`` with the end of each one's validity and whether its text differs from the one before.

    Versions are compared within a title's day.  What lies before and after a day comes from one row
    per title and day, so a title with very many versions is spread over tasks.
    """
    days = versions.withColumn("day", utc_date(F.col("valid_from")))
    title = Window.partitionBy(*ENTITY_KEY).orderBy("day")
    edges = days.groupBy(*ENTITY_KEY, "day").agg(F.min("valid_from").alias("first"), F.max_by("text", "valid_from").alias("last_text"))
    edges = edges.select(*ENTITY_KEY, "day", F.lead("first").over(title).alias("next_day"), F.lag("last_text").over(title).alias("text_before"))
    within = Window.partitionBy(*ENTITY_KEY, "day").orderBy("valid_from")
    before = F.coalesce(F.lag("text").over(within), F.col("text_before"))
    return days.join(edges, [*ENTITY_KEY, "day"]).select(
        *ENTITY_KEY,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(within), F.col("next_day")).alias("valid_to"),
        *FIGURES,
        (before.isNull() | (before != F.col("text"))).alias("content_changed"),
    )


def title_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title's versions with their periods of validity, from all valid events in order of event time."""
    return with_periods(title_versions(valid_events(feed_messages(spark, tables_dir))))


def version_history(lake: Lake) -> DataFrame:
    """Each refine version that accepted a title, with its change flag and the sizes of its credit diffs."""
    titles = lake.read_partitioned("changes").where(F.col("data_type").isin(*TITLE_TYPES))
    sizes = [F.size(name).alias(name) for name in ("casts_added", "casts_removed", "crews_added", "crews_removed")]
    return titles.select(*ENTITY_KEY, "batch_version", "event_time", "content_changed", *sizes)


def title_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version history of every title after three stored refine runs."""
    pipe = feed_pipeline(spark, tables_dir, "version-history")
    run_in_order(pipe, CATCH_UP_STARTS, ())
    return version_history(pipe.lake)
