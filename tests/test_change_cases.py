"""Hand-built cases for latest-wins merging, credit diffs and credit edges.

Every event here is made up for the test: one movie whose crew entries are written
``person:job``.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelstate.operators.graph import EDGE_COLUMNS, credit_edges, upsert_edges
from reelstate.operators.latest import latest_per_key
from reelstate.operators.state import apply_batch

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DDL = (
    "topic string, kafka_partition int, kafka_offset bigint, publish_time timestamp, data_type string, "
    "data_label string, event_time timestamp, id_of_data_type bigint, raw_df string"
)


def crew_event(offset, time_s, crew, overview="o", tagline=None, movie=1, pub_s=0):
    payload = {
        "movie_id": movie,
        "movie_detail": {"overview": overview, "tagline": tagline},
        "crews_info": None if crew is None else [
            {"person_id": int(p), "job": j, "department": "d", "known_for_department": "k"}
            for p, j in (c.split(":") for c in crew)
        ],
        "casts_info": [],
    }
    return (
        "catalog.movie", 0, offset, BASE + dt.timedelta(seconds=pub_s), "movie", "change",
        BASE + dt.timedelta(seconds=time_s), movie, json.dumps(payload),
    )


def run_pair(spark, stored, incoming):
    """State after applying ``stored`` as run 1 and ``incoming`` as run 2, and run 2's winners."""
    s1 = apply_batch(None, latest_per_key(spark.createDataFrame(stored, DDL)), 1)
    s2 = apply_batch(s1.state, latest_per_key(spark.createDataFrame(incoming, DDL)), 2)
    return s1, s2


@pytest.mark.parametrize(
    "stored, incoming, added, removed",
    [
        (["1:Director", "2:Writer"], ["2:Writer", "1:Director"], [], []),
        (["1:Director", "2:Writer"], ["1:Director", "3:Editor"], [3], [2]),
        (["1:Director"], ["1:Producer"], [1], [1]),
        (["1:Director", "1:Writer"], ["1:Director"], [], [1]),
        ([], ["1:Director", "1:Writer"], [1, 1], []),
        (["1:Director"], ["1:Director", "1:Director"], [], []),
        (["1:Director"], None, [], [1]),
    ],
)
def test_crew_diffs(spark, stored, incoming, added, removed):
    _, s2 = run_pair(spark, [crew_event(1, 10, stored)], [crew_event(2, 20, incoming)])
    row = s2.winners.collect()[0]
    assert sorted(row.crews_added) == added
    assert sorted(row.crews_removed) == removed


def test_new_title_adds_every_distinct_entry(spark):
    s1 = apply_batch(None, latest_per_key(spark.createDataFrame([crew_event(1, 10, ["1:A", "2:B", "1:A"])], DDL)), 1)
    row = s1.winners.collect()[0]
    assert sorted(row.crews_added) == [1, 2]
    assert row.content_changed is True


@pytest.mark.parametrize("times, expect_version", [([9], 1), ([10], 1), ([11, 13, 12], 2)])
def test_strictly_later_wins(spark, times, expect_version):
    incoming = [crew_event(10 + i, t, ["1:A"], overview=f"v{t}") for i, t in enumerate(times)]
    _, s2 = run_pair(spark, [crew_event(1, 10, ["1:A"])], incoming)
    row = s2.state.collect()[0]
    assert row.batch_version == expect_version
    if expect_version == 2:
        assert json.loads(row.raw_df)["movie_detail"]["overview"] == "v13"


def test_same_payload_later_time_replaces_without_change(spark):
    _, s2 = run_pair(spark, [crew_event(1, 10, ["1:A"])], [crew_event(2, 11, ["1:A"])])
    row = s2.state.collect()[0]
    assert row.batch_version == 2
    assert row.content_changed is False
    assert row.crews_added == [] and row.crews_removed == []


def test_equal_times_within_a_batch_pick_the_greater_text(spark):
    events = [crew_event(1, 11, ["1:A"], overview="a"), crew_event(2, 11, ["1:A"], overview="b")]
    latest = latest_per_key(spark.createDataFrame(events, DDL)).collect()
    assert json.loads(latest[0].raw_df)["movie_detail"]["overview"] == "b"


def test_equal_times_prefer_the_earlier_publish(spark):
    events = [crew_event(1, 11, ["1:A"], overview="z", pub_s=5), crew_event(2, 11, ["1:A"], overview="a", pub_s=1)]
    latest = latest_per_key(spark.createDataFrame(events, DDL)).collect()
    assert json.loads(latest[0].raw_df)["movie_detail"]["overview"] == "a"


@pytest.mark.parametrize(
    "before, after, changed",
    [(("a", None), (None, "a"), True), (("a", ""), ("", "a"), True), (("a", None), ("a", None), False)],
)
def test_text_change_is_null_aware(spark, before, after, changed):
    _, s2 = run_pair(
        spark,
        [crew_event(1, 10, ["1:A"], overview=before[0], tagline=before[1])],
        [crew_event(2, 20, ["1:A"], overview=after[0], tagline=after[1])],
    )
    assert s2.winners.collect()[0].content_changed is changed


def test_edges_keep_remaining_jobs_and_tombstone_departures(spark):
    s1, s2 = run_pair(
        spark,
        [crew_event(1, 10, ["1:Director", "1:Writer", "2:Editor"])],
        [crew_event(2, 20, ["1:Director", "3:Gaffer"])],
    )
    edges = upsert_edges(
        spark.createDataFrame([], credit_edges(s1.winners, "crew").select(*EDGE_COLUMNS).schema),
        credit_edges(s1.winners, "crew"),
    )
    edges = upsert_edges(edges, credit_edges(s2.winners, "crew"))
    got = {(r.person_id, r.role, r.is_deleted) for r in edges.collect()}
    assert got == {(1, "Director", False), (2, None, True), (3, "Gaffer", False)}


def test_retaken_credit_revives_a_tombstone(spark):
    s1, s2 = run_pair(spark, [crew_event(1, 10, [])], [crew_event(2, 20, ["1:Director"])])
    tomb = spark.createDataFrame(
        [("WORKS_ON", "Movie", 1, 1, None, None, None, None, None, None, None, True, 1)],
        credit_edges(s2.winners, "crew").select(*EDGE_COLUMNS).schema,
    )
    edges = upsert_edges(tomb, credit_edges(s2.winners, "crew"))
    assert {(r.person_id, r.is_deleted) for r in edges.collect()} == {(1, False)}


def test_cast_edges_use_person_id_not_cast_id(spark):
    payload = {"movie_id": 5, "movie_detail": {}, "casts_info": [{"cast_id": 4, "person_id": 500, "character": "c"}]}
    row = ("catalog.movie", 0, 1, BASE, "movie", "new", BASE, 5, json.dumps(payload))
    s1 = apply_batch(None, latest_per_key(spark.createDataFrame([row], DDL)), 1)
    edges = credit_edges(s1.winners, "cast").collect()
    assert [(e.person_id, e.cast_id, e.is_deleted) for e in edges] == [(500, 4, False)]
    assert s1.winners.select(F.col("casts_added")).collect()[0][0] == [500]


def test_very_long_credit_lists(spark):
    before = [f"{p}:Extra" for p in range(40_000)]
    after = [f"{p}:Extra" for p in range(1, 40_001)]
    _, s2 = run_pair(spark, [crew_event(1, 10, before)], [crew_event(2, 20, after)])
    row = s2.winners.select("crews_added", "crews_removed").collect()[0]
    assert (row.crews_added, row.crews_removed) == ([40_000], [0])
    edges = {(e.person_id, e.is_deleted) for e in credit_edges(s2.winners, "crew").collect()}
    assert edges == {(40_000, False), (0, True)}
