"""Relational views of the refined catalogue: entity and bridge tables, current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.operators.export import export_rows
from reelstate.operators.normalize import cast_table, crew_table, entity_table, relational_tables
from reelstate.plans.runs import RefineRuns, feed_runs
from reelstate.specs import MOVIE, PERSON, TITLE_SPECS, TV_SERIES


def movie_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current movie as one typed relational row with change flag and JSON diffs."""
    return entity_table(feed_runs(spark, tables_dir).state, MOVIE)


def movie_cast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current movie's cast, one row per entry with its position."""
    return cast_table(feed_runs(spark, tables_dir).state, MOVIE)


def movie_crew_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current movie's crew, one row per entry with its position."""
    return crew_table(feed_runs(spark, tables_dir).state, MOVIE)


def person_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current person as one relational row with typed dates."""
    return entity_table(feed_runs(spark, tables_dir).state, PERSON)


def series_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current TV series as one typed relational row with change flag and JSON diffs."""
    return entity_table(feed_runs(spark, tables_dir).state, TV_SERIES)


def series_cast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current TV series' cast, one row per entry with its position."""
    return cast_table(feed_runs(spark, tables_dir).state, TV_SERIES)


def series_crew_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current TV series' crew, one row per entry with its position."""
    return crew_table(feed_runs(spark, tables_dir).state, TV_SERIES)


def appended_tables(runs: RefineRuns) -> dict[str, DataFrame]:
    """What appending each run's accepted rows produces: every version of every table."""
    out: dict[str, DataFrame] = {}
    for result in runs.results:
        for name, df in relational_tables(result.winners).items():
            out[name] = out[name].unionByName(df) if name in out else df
    return out


def current_versions(tables: dict[str, DataFrame]) -> DataFrame:
    """Per title appended at least once and not gone: its newest version and the bridge rows of that version only.

    Bridge rows of older versions never count, so a newest version without credits
    gives zero rows even if older versions had some.
    """
    parts = []
    for spec in TITLE_SPECS:
        newest = tables[spec.table_name].groupBy("id_of_data_type").agg(
            F.max("batch_version").alias("current_version"), F.max_by(F.col("content_changed").isNotNull(), "batch_version").alias("held")
        )
        titles = newest.where("held").drop("held")
        counts = {}
        for kind, name in (("cast_rows", spec.cast_table), ("crew_rows", spec.crew_table)):
            current = tables[name].join(
                titles.withColumnRenamed("current_version", "batch_version"),
                ["id_of_data_type", "batch_version"],
                "left_semi",
            )
            counts[kind] = current.groupBy("id_of_data_type").agg(F.count(F.lit(1)).alias(kind))
        joined = titles.join(counts["cast_rows"], "id_of_data_type", "left").join(
            counts["crew_rows"], "id_of_data_type", "left"
        )
        parts.append(
            joined.select(
                F.lit(spec.data_type).alias("data_type"),
                "id_of_data_type",
                "current_version",
                F.lit(1).cast("bigint").alias("title_rows"),
                F.coalesce("cast_rows", F.lit(0)).cast("bigint").alias("cast_rows"),
                F.coalesce("crew_rows", F.lit(0)).cast("bigint").alias("crew_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


def title_current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version and current bridge row counts per title over the appended tables."""
    return current_versions(appended_tables(feed_runs(spark, tables_dir, materialize=True)))


def jdbc_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven tables of both refine runs as an export would send them, nested columns as JSON.

    Writing needs a warehouse reachable over JDBC (``reelstate.operators.export.write_jdbc``);
    this report shows the flattened rows without connecting anywhere.
    """
    return export_rows(appended_tables(feed_runs(spark, tables_dir, materialize=True)))
