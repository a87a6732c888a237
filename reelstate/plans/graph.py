"""The credit graph over the refined catalogue: nodes, edges, traversal and people reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstate.config import ensure_checkpoint_dir
from reelstate.operators.changes import credit_entries
from reelstate.operators.graph import (
    EDGE_COLUMNS,
    collaborator_pairs,
    credit_edges,
    edge_rows,
    graph_nodes,
    importance,
    traverse,
    upsert_edges,
)
from reelstate.operators.normalize import entity_table
from reelstate.plans.runs import RefineRuns, feed_runs
from reelstate.specs import PERSON, TITLE_SPECS

# Seed and depth of the reachability report.
SEED_PERSON = 300000011
MAX_HOPS = 4
TOP_PEOPLE = 100

LABELS = {s.data_type: s.node_label for s in TITLE_SPECS}


def current_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current movies, series and people as labelled nodes with name and popularity."""
    return graph_nodes(feed_runs(spark, tables_dir).state)


def _edges_of_last_run(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    winners = feed_runs(spark, tables_dir).last.winners
    return credit_edges(winners, list_name)


def cast_edges_of_last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACTED_IN rows run 2 writes: live per remaining entry, a tombstone per departed person."""
    e = _edges_of_last_run(spark, tables_dir, "cast")
    return e.select(
        "person_id", "title_label", "title_id", "cast_id", "character", "credit_id",
        "known_for_department", "is_deleted", "batch_version",
    )


def crew_edges_of_last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WORKS_ON rows run 2 writes: live per remaining job, a tombstone per departed person."""
    e = _edges_of_last_run(spark, tables_dir, "crew")
    return e.select(
        "person_id", "title_label", "title_id", "department", "job",
        "known_for_department", "is_deleted", "batch_version",
    )


def maintained_edges(runs: RefineRuns) -> DataFrame:
    """The edge set after applying every run's edge rows in order."""
    spark = runs.events.sparkSession
    edges = spark.createDataFrame([], edge_rows(runs.results[0].winners).select(*EDGE_COLUMNS).schema)
    for result in runs.results:
        edges = upsert_edges(edges, edge_rows(result.winners))
    return edges


def edge_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit edges maintained incrementally over both runs, live and tombstoned."""
    edges = maintained_edges(feed_runs(spark, tables_dir, materialize=True))
    return edges.select("edge_type", "title_label", "title_id", "person_id", "role", "is_deleted").distinct()


def current_credits(state: DataFrame) -> DataFrame:
    """Distinct (person, title, list, job) credits of current titles with a person id."""
    titles = state.where(F.col("data_type").isin(*LABELS)).select("data_type", "id_of_data_type", "raw_df")
    entries = credit_entries(titles).where(F.col("person_id").isNotNull())
    label = F.when(F.col("data_type") == "movie", F.lit(LABELS["movie"])).otherwise(F.lit(LABELS["tv_series"]))
    return entries.select(
        "person_id",
        label.alias("title_label"),
        F.col("id_of_data_type").alias("title_id"),
        "list",
        "job",
    )


def filmography(credits: DataFrame) -> DataFrame:
    """Per person and title: acted, worked, and the number of distinct crew jobs."""
    return credits.groupBy("person_id", "title_label", "title_id").agg(
        F.max(F.col("list") == "cast").alias("acted"),
        F.max(F.col("list") == "crew").alias("worked"),
        F.count_distinct(F.when(F.col("list") == "crew", F.col("job"))).cast("int").alias("jobs"),
    )


def person_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's current titles: one hop in the credit graph."""
    return filmography(current_credits(feed_runs(spark, tables_dir).state))


def most_credited(credits: DataFrame, people: DataFrame, k: int = TOP_PEOPLE) -> DataFrame:
    """The ``k`` people on the most distinct titles (ties by person id), with their names.

    The global order runs as a top-k per partition followed by one merge of at most
    ``k`` rows per partition; the final numbering sees only those ``k`` rows.
    """
    counts = credits.select("person_id", "title_label", "title_id").distinct().groupBy("person_id").agg(
        F.count(F.lit(1)).alias("titles")
    )
    top = counts.orderBy(F.col("titles").desc(), F.col("person_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("titles").desc(), F.col("person_id").asc())))
    names = people.select(F.col("id_of_data_type").alias("person_id"), "name")
    return ranked.join(names, "person_id", "left").select(
        F.col("rank").cast("int"), "person_id", "titles", "name"
    )


def top_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 people credited on the most current titles, with their names."""
    state = feed_runs(spark, tables_dir, materialize=True).state
    return most_credited(current_credits(state), entity_table(state, PERSON))


def reachable_from_seed(
    spark: SparkSession, tables_dir: str, seed: int = SEED_PERSON, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Titles and people within ``max_hops`` of a seed person over live credit edges."""
    ensure_checkpoint_dir(spark)
    edges = maintained_edges(feed_runs(spark, tables_dir)).where(~F.col("is_deleted"))
    links = edges.select("person_id", "title_label", "title_id").distinct().checkpoint()
    return traverse(links, "Person", seed, max_hops)


def collaborators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of people on at least two of the same current titles: two hops in the credit graph."""
    ensure_checkpoint_dir(spark)
    credits = current_credits(feed_runs(spark, tables_dir).state)
    pairs = credits.select("person_id", "title_label", "title_id").distinct().checkpoint()
    return collaborator_pairs(pairs)


def graph_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person and title of the live credit graph with its number of links and its PageRank."""
    ensure_checkpoint_dir(spark)
    edges = maintained_edges(feed_runs(spark, tables_dir, materialize=True))
    return importance(edges.where(~F.col("is_deleted")))
