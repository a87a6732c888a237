"""Properties of fingerprints and of the latest-wins fold, checked on generated events.

Every event here is generated for the test.
"""

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstate.operators.changes import track
from reelstate.plans.runs import fold_runs

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DDL = (
    "topic string, kafka_partition int, kafka_offset bigint, publish_time timestamp, data_type string, "
    "data_label string, event_time timestamp, id_of_data_type bigint, raw_df string"
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

crew_entry = st.tuples(st.integers(1, 6), st.sampled_from(["Director", "Writer", "Editor", None]))
crew_lists = st.lists(crew_entry, max_size=6)


def movie(offset, seconds, crew, pub_seconds=0, overview="o"):
    payload = {
        "movie_id": 1,
        "movie_detail": {"overview": overview},
        "crews_info": [{"person_id": p, "job": j, "department": "d"} for p, j in crew],
    }
    return (
        "catalog.movie", 0, offset, BASE + dt.timedelta(seconds=pub_seconds), "movie", "change",
        BASE + dt.timedelta(seconds=seconds), 1, json.dumps(payload),
    )


@SLOW
@given(crew=crew_lists, seed=st.integers(0, 1000))
def test_list_hash_ignores_order_but_not_multiplicity(spark, crew, seed):
    shuffled = crew[:]
    random.Random(seed).shuffle(shuffled)
    doubled = crew + crew[:1]
    rows = [movie(1, 1, crew), movie(2, 1, shuffled), movie(3, 1, doubled)]
    hashes = [r.crews_total_hash for r in track(spark.createDataFrame(rows, DDL)).orderBy("kafka_offset").collect()]
    assert hashes[0] == hashes[1]
    if crew:
        assert hashes[0] != hashes[2]


@SLOW
@given(crew=crew_lists, seed=st.integers(0, 1000))
def test_reordered_list_gives_no_diff(spark, crew, seed):
    shuffled = crew[:]
    random.Random(seed).shuffle(shuffled)
    events = spark.createDataFrame([movie(1, 1, crew, pub_seconds=0), movie(2, 2, shuffled, pub_seconds=100)], DDL)
    runs = fold_runs(spark, events, starts=((BASE + dt.timedelta(seconds=50)).isoformat().replace("+00:00", "Z"),))
    row = runs.last.winners.collect()[0]
    assert row.crews_added == [] and row.crews_removed == []


@SLOW
@given(
    times=st.lists(st.integers(0, 10_000), min_size=1, max_size=8, unique=True),
    cuts=st.lists(st.integers(0, 9), max_size=3, unique=True),
)
def test_final_state_does_not_depend_on_run_boundaries(spark, times, cuts):
    # Publish order is the list order; run boundaries fall between published events.
    events = [movie(i, t, [(1, "Director")], pub_seconds=10 * i, overview=f"v{t}") for i, t in enumerate(times)]
    starts = tuple(
        (BASE + dt.timedelta(seconds=10 * c + 5)).isoformat().replace("+00:00", "Z") for c in sorted(cuts)
    )
    runs = fold_runs(spark, spark.createDataFrame(events, DDL), starts=starts)
    final = runs.state.collect()
    assert len(final) == 1
    assert json.loads(final[0].raw_df)["movie_detail"]["overview"] == f"v{max(times)}"


envelope_values = st.one_of(
    st.builds(
        lambda t, l, ts, i: json.dumps({k: v for k, v in (("data_type", t), ("data_label", l), ("timestamp", ts), ("movie_id", i)) if v != "absent"}),
        st.sampled_from(["movie", "person", 5, None, "absent"]),
        st.sampled_from(["old", "new", "odd", None, "absent"]),
        st.sampled_from(["2026-01-02T03:04:05Z", "2025-11-30T21:36:41+07:00", 1700000000, "nope", "2026-01-02T03:04:05", None, "absent"]),
        st.sampled_from([7, "7", 3000000000, 1.5, None, "absent"]),
    ),
    st.sampled_from(["", "   ", "[1, 2]", '{"data_type": "movie"', "junk"]),
)


@SLOW
@given(values=st.lists(envelope_values, min_size=1, max_size=12))
def test_valid_and_invalid_routes_cover_every_message(spark, values):
    # Generated message values, valid and broken alike.
    from reelstate.operators.envelope import checked_messages, split_valid_invalid

    rows = [("catalog.movie", 0, i, BASE, v.encode("utf-8")) for i, v in enumerate(values)]
    feed = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, publish_time timestamp, value binary")
    valid, invalid = split_valid_invalid(checked_messages(feed))
    v = {r.kafka_offset for r in valid.collect()}
    bad = {r.kafka_offset for r in invalid.collect()}
    assert not (v & bad) and v | bad == set(range(len(values)))
    for i in v:
        obj = json.loads(values[i])
        assert isinstance(obj.get("data_type"), str) and isinstance(obj.get("data_label"), str)
        assert isinstance(obj.get("movie_id"), int)
