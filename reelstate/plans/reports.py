"""Statistical reports over the current catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.operators.normalize import crew_table, entity_table
from reelstate.plans.landing import id_exports
from reelstate.plans.runs import feed_runs
from reelstate.specs import MOVIE, TV_SERIES


def genre_year_report(movies: DataFrame) -> DataFrame:
    """Movies per (genre, release year): counts, mean rating and popularity, total votes.

    A movie counts once under each distinct genre name; without genres it counts under NULL.
    """
    names = F.array_distinct(F.transform(F.coalesce("genres", F.array()), lambda g: g["name"]))
    per_genre = movies.select(
        F.explode(F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string")))).alias("genre"),
        F.year("release_date").alias("release_year"),
        "vote_average",
        "popularity",
        "vote_count",
    )
    return per_genre.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("vote_average").alias("mean_vote"),
        F.avg("popularity").alias("mean_popularity"),
        F.sum("vote_count").cast("bigint").alias("total_votes"),
    )


def catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current movies by genre and release year."""
    return genre_year_report(entity_table(feed_runs(spark, tables_dir).state, MOVIE))


def country_counts(movies: DataFrame, series: DataFrame) -> DataFrame:
    """Titles per production country code, split by kind, with mean rating over both kinds."""
    def per_country(df: DataFrame, kind: str) -> DataFrame:
        codes = F.array_distinct(
            F.filter(F.transform(F.coalesce("production_countries", F.array()), lambda c: c["iso_3166_1"]),
                     lambda c: c.isNotNull())
        )
        return df.select(F.explode(codes).alias("country"), F.lit(kind).alias("kind"), "vote_average")

    rows = per_country(movies, "movie").unionByName(per_country(series, "tv_series"))
    return rows.groupBy("country").agg(
        F.count(F.when(F.col("kind") == "movie", 1)).alias("movies"),
        F.count(F.when(F.col("kind") == "tv_series", 1)).alias("series"),
        F.avg("vote_average").alias("mean_vote"),
    )


def country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current movies and series per production country, with mean rating."""
    state = feed_runs(spark, tables_dir, materialize=True).state
    return country_counts(entity_table(state, MOVIE), entity_table(state, TV_SERIES))


def crew_workload(crews: DataFrame) -> DataFrame:
    """Per (department, job): entries, distinct people and distinct titles."""
    return crews.groupBy("department", "job").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("person_id").alias("people"),
        F.count_distinct("data_type", "id_of_data_type").alias("titles"),
    )


def department_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crew workload per department and job across current movies and series."""
    state = feed_runs(spark, tables_dir, materialize=True).state
    crews = crew_table(state, MOVIE).select(F.lit("movie").alias("data_type"), "id_of_data_type", "person_id", "department", "job")
    crews = crews.unionByName(
        crew_table(state, TV_SERIES).select(F.lit("tv_series").alias("data_type"), "id_of_data_type", "person_id", "department", "job")
    )
    return crew_workload(crews)


def export_coverage(state: DataFrame, older: DataFrame, newer: DataFrame) -> DataFrame:
    """Held entities and ids of the newer export: held, missing, withdrawn since the older one, or unlisted."""
    keys = ["data_type", "id"]

    def ids(export: DataFrame, name: str) -> DataFrame:
        return export.select(F.col("kind").alias("data_type"), "id", F.lit(name).alias("export"))

    listed = ids(older, "older").unionByName(ids(newer, "newer")).groupBy(*keys).agg(F.max(F.col("export") == "newer").alias("in_newer"))
    held = state.select("data_type", F.col("id_of_data_type").alias("id"), "event_time", F.lit(True).alias("held"))
    status = (
        F.when(F.col("held") & F.col("in_newer"), "held")
        .when(F.col("in_newer"), "missing")
        .when(F.col("held") & ~F.col("in_newer"), "withdrawn")
        .when(F.col("held"), "unlisted")
    )
    return held.join(listed, keys, "full").select(*keys, status.alias("status"), "event_time").where(F.col("status").isNotNull())


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state against the two daily id exports."""
    older, newer = id_exports(spark, tables_dir)
    return export_coverage(feed_runs(spark, tables_dir).state, older, newer)
