"""Taking back a delivery, and payloads that lose values in typed tables."""

import datetime as dt
import json

import pytest

from reelstate.operators.envelope import valid_events
from reelstate.operators.faults import payload_faults
from reelstate.plans import upkeep
from reelstate.plans.jobs import Pipeline
from reelstate.plans.pipeline import run_in_order
from reelstate.plans.relational import current_versions
from reelstate.plans.runs import SECOND_RUN_START
from reelstate.sources.tables import feed_messages
from tests import brute

START, END = (dt.datetime.fromisoformat(text) for text in upkeep.FAULTY_WEEK)


def stored(rows):
    return {(row.data_type, row.id_of_data_type): row.raw_df for row in rows.collect()}


@pytest.fixture
def without_the_week(monkeypatch):
    """State by a plain fold of all messages but those of the faulty week."""
    every = brute.messages

    def fold(folder):
        monkeypatch.setattr(brute, "messages", lambda path: [m for m in every(path) if not START <= m["publish_time"] < END])
        state = brute.refine(folder)[0]
        monkeypatch.setattr(brute, "messages", every)
        return {key: m["raw_df"] for key, m in state.items()}

    return fold


def test_retraction_reaches_every_store(spark, any_dir, tmp_path, without_the_week):
    pipe = Pipeline(spark, str(tmp_path / "lake"), valid_events(feed_messages(spark, any_dir)))
    run_in_order(pipe, (SECOND_RUN_START,), ("normalize", "graph", "vectors"))
    before, expected = brute.refine(any_dir)[0], without_the_week(any_dir)
    assert pipe.retract(*upkeep.FAULTY_WEEK) == 3
    assert stored(pipe.state()) == expected
    decided = {key for key, m in before.items() if START <= m["publish_time"] < END}
    assert stored(pipe.changes(3)) == {key: expected.get(key) for key in decided}
    assert pipe.retract(*upkeep.FAULTY_WEEK) is None

    for stage in (pipe.normalize, pipe.graph, pipe.vectors):
        assert stage() == [3]
    assert upkeep.store_faults(pipe).count() == 0
    titles = {key for key in expected if key[0] in ("movie", "tv_series")}
    assert {(row.namespace, int(row.id)) for row in pipe.vector_table().collect()} == titles
    tables = {name: pipe.relational(name) for name in ("movie", "movie_cast", "movie_crew", "tv_series", "tv_series_cast", "tv_series_crew")}
    assert {(row.data_type, row.id_of_data_type) for row in current_versions(tables).collect()} == titles
    labels = {"movie": "Movie", "tv_series": "TV_Series", "person": "Person"}
    nodes = pipe.graph_tables()[0].where("not is_stub").collect()
    assert {(row.label, row.node_id) for row in nodes} == {(labels[kind], number) for kind, number in expected if kind in labels}


def test_later_runs_ignore_a_retracted_delivery(spark, small_dir, tmp_path, without_the_week):
    pipe = Pipeline(spark, str(tmp_path / "lake"), valid_events(feed_messages(spark, small_dir)))
    pipe.refine(SECOND_RUN_START)
    assert pipe.retract(*upkeep.FAULTY_WEEK) is None
    assert pipe.refine() == 2
    assert stored(pipe.state()) == without_the_week(small_dir)


# Made-up payloads with the fields at fault.
PAYLOADS = [
    ("movie", 1, {"movie_id": 1, "movie_detail": {"id": "x", "overview": None, "belongs_to_collection": {"id": 3, "name": "c"}, "release_date": ""}}, []),
    ("movie", 2, {"movie_id": 3, "movie_detail": "text", "casts_info": [None, {"person_id": "4"}, {"person_id": 5.5}]}, ["casts_info.person_id", "movie_detail", "movie_id"]),
    ("movie", 3, {"movie_detail": {"genres": [{"id": 1, "name": 7}, 8], "vote_count": 1.0, "popularity": 3, "release_date": "2020-02-30"}},
     ["movie_detail.genres", "movie_detail.genres.name", "movie_detail.release_date", "movie_detail.vote_count"]),
    ("movie", 4, {"movie_detail": {"belongs_to_collection": [{"id": "1"}], "vote_count": 2**63}}, ["movie_detail.belongs_to_collection.id", "movie_detail.vote_count"]),
    ("movie", 5, {"movie_detail": {"belongs_to_collection": 5}, "crews_info": {}}, ["crews_info", "movie_detail.belongs_to_collection"]),
    ("person", 6, {"person_id": 6, "person_detail": {"gender": 2**31, "also_known_as": ["a", 1], "birthday": "1950-07"}}, ["person_detail.also_known_as", "person_detail.gender"]),
    ("tv_series", 7, {"tv_series_id": "7", "tv_series_detail": None}, ["tv_series_id"]),
]


def test_faulty_fields(spark):
    rows = spark.createDataFrame([(kind, number, json.dumps(payload)) for kind, number, payload, _ in PAYLOADS] + [("movie", 8, None), ("other", 9, "{}")],
                                 "data_type string, id_of_data_type long, raw_df string")
    found = {row.id_of_data_type: row.faults for row in payload_faults(rows).collect()}
    assert found == {number: faults for _, number, _, faults in PAYLOADS} | {8: []}


def test_sound_events_end_the_quarantine(spark, tmp_path):
    fields = "topic string, kafka_partition int, kafka_offset long, publish_time timestamp, data_type string, data_label string, event_time timestamp, id_of_data_type long, raw_df string"

    def event(day, number, overview):
        time = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
        return ("t", 0, day, time, "movie", "new", time, number, json.dumps({"movie_id": number, "movie_detail": {"overview": overview}}))

    # Made-up events: numbers stand where text is declared.
    pipe = Pipeline(spark, str(tmp_path / "lake"), spark.createDataFrame([event(1, 1, 5), event(2, 2, 6), event(11, 1, "text"), event(12, 3, 7)], fields))
    held = []
    for upper in ("2026-01-10T00:00:00Z", None):
        pipe.refine(upper)
        pipe.quarantine()
        held.append(sorted((row.id_of_data_type, row.batch_version) for row in pipe.invalid_table().collect()))
    assert held == [[(1, 1), (2, 1)], [(2, 1), (3, 2)]]
    assert pipe.state().count() == 3
