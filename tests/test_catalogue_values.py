"""Every value of the relational tables, nodes, credit entries and the genre report, against the plain-Python model."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from reelstate.plans import graph, refine, relational, reports
from tests import brute

TEXT, WHOLE, NUMBER = "text", "whole", "number"
NAMED = [("id", WHOLE), ("name", TEXT)]
COUNTRIES = [("iso_3166_1", TEXT), ("name", TEXT)]
DETAILS = {
    "movie": ("movie_id", "movie_detail", ["original_title", "overview", "tagline"]),
    "tv_series": ("tv_series_id", "tv_series_detail", ["overview", "tagline", "status"]),
    "person": ("person_id", "person_detail", ["name", "biography", "place_of_birth", "known_for_department"]),
}


def typed(value, kind):
    """``value`` if it has the declared type, else None; lists and objects are checked part by part."""
    if isinstance(kind, list):
        return [tuple(typed(entry.get(name), part) for name, part in kind) if isinstance(entry, dict) else None for entry in value] if isinstance(value, list) else None
    if kind == NUMBER:
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return brute.as_str(value) if kind == TEXT else brute.as_int(value)


def date_of(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}(-\d{2}(-\d{2})?)?", text):
        return None
    try:
        return dt.date.fromisoformat(text + "-01" * (2 - text.count("-")))
    except ValueError:
        return None


def detail(entity):
    found = brute.payload(entity).get(DETAILS[entity["data_type"]][1])
    return found if isinstance(found, dict) else {}


@pytest.fixture(scope="module")
def state(any_dir):
    return brute.refine(any_dir)[0]


def of_type(state, data_type):
    return {ident: entity for (kind, ident), entity in state.items() if kind == data_type}


def rows_by_id(df):
    rows = df.collect()
    found = {row.id_of_data_type: row for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("data_type", ["movie", "tv_series", "person"])
def test_entity_tables(spark, any_dir, state, data_type):
    query = {"movie": relational.movie_rows, "tv_series": relational.series_rows, "person": relational.person_rows}[data_type]
    id_field, _, texts = DETAILS[data_type]
    rows, expected = rows_by_id(query(spark, any_dir)), of_type(state, data_type)
    assert rows.keys() == expected.keys()
    for ident, entity in expected.items():
        row, own = rows[ident], detail(entity)
        assert row[id_field] == brute.as_int(brute.payload(entity).get(id_field)) and row.batch_version == entity["batch_version"]
        assert [row[name] for name in texts] == [brute.as_str(own.get(name)) for name in texts]
        assert row.popularity == typed(own.get("popularity"), NUMBER)
        dates = {"movie": ["release_date"], "tv_series": ["first_air_date"], "person": ["birthday", "deathday"]}[data_type]
        assert [row[name] for name in dates] == [date_of(own.get(name)) for name in dates]
        if data_type == "person":
            assert row.gender == brute.as_int(own.get("gender"))
            assert row.also_known_as == (list(map(brute.as_str, own["also_known_as"])) if isinstance(own.get("also_known_as"), list) else None)
            continue
        assert (row.vote_average, row.vote_count) == (typed(own.get("vote_average"), NUMBER), brute.as_int(own.get("vote_count")))
        for name, kind in (("genres", NAMED), ("production_countries", COUNTRIES)):
            assert (None if row[name] is None else [tuple(entry) for entry in row[name]]) == typed(own.get(name), kind)
        if data_type == "tv_series":
            assert row.number_of_seasons == brute.as_int(own.get("number_of_seasons"))
        else:
            lone = own.get("belongs_to_collection")
            assert (None if row.belongs_to_collection is None else [tuple(entry) for entry in row.belongs_to_collection]) == typed([lone] if isinstance(lone, dict) else lone, NAMED)
        assert row.content_changed == entity["content_changed"]
        for of_list, name in (("casts", "casts_diff"), ("crews", "crews_diff")):
            parts = json.loads(row[name])
            assert {action: sorted(p for p in people if p is not None) for action, people in parts.items()} == {action: entity[f"{of_list}_{action}"] for action in ("added", "removed")}


@pytest.mark.parametrize(
    ("query", "data_type", "of_list"),
    [(relational.movie_cast_rows, "movie", "cast"), (relational.movie_crew_rows, "movie", "crew"), (relational.series_cast_rows, "tv_series", "cast"), (relational.series_crew_rows, "tv_series", "crew")],
)
def test_credit_tables(spark, any_dir, state, query, data_type, of_list):
    fields = brute.CAST if of_list == "cast" else brute.CREW
    id_field = DETAILS[data_type][0]
    expected = {
        (ident, place, brute.as_int(brute.payload(entity).get(id_field)), entity["batch_version"], *entry)
        for ident, entity in of_type(state, data_type).items()
        for place, entry in enumerate(brute.entries(entity, of_list), 1)
    }
    rows = query(spark, any_dir).collect()
    assert len(rows) == len(expected)
    assert {(row.id_of_data_type, row.position, row[id_field], row.batch_version, *(row[name] for name in fields)) for row in rows} == expected


def test_newest_version_of_each_title(spark, any_dir, state):
    expected = {
        (kind, ident): (entity["batch_version"], 1, len(brute.entries(entity, "cast")), len(brute.entries(entity, "crew")))
        for (kind, ident), entity in state.items()
        if kind in brute.TITLES
    }
    rows = relational.title_current_versions(spark, any_dir).collect()
    assert {(row.data_type, row.id_of_data_type): (row.current_version, row.title_rows, row.cast_rows, row.crew_rows) for row in rows} == expected


def test_entry_fingerprints_are_equal_for_equal_entries(spark, any_dir):
    current = brute.latest(m for m in brute.messages(any_dir) if m["valid"])
    entries = {
        (kind, ident, of_list, place): entry
        for (kind, ident), entity in current.items()
        if kind in brute.TITLES
        for of_list in ("cast", "crew")
        for place, entry in enumerate(brute.entries(entity, of_list), 1)
    }
    rows = refine.current_element_hashes(spark, any_dir).collect()
    hashes = {(row.data_type, row.id_of_data_type, row.list, row.position): row.element_hash for row in rows}
    assert hashes.keys() == entries.keys() and len(rows) == len(entries)
    assert all(row.person_id == entries[row.data_type, row.id_of_data_type, row.list, row.position][0] for row in rows)
    kinds = {(key[2], entries[key], code) for key, code in hashes.items()}
    for of_list in ("cast", "crew"):
        own = [(entry, code) for name, entry, code in kinds if name == of_list]
        assert len(own) == len({entry for entry, _ in own}) == len({code for _, code in own})


def test_entries_of_added_people(spark, any_dir):
    winners = brute.refine(any_dir)[1][1][1]
    expected = {}
    for (kind, ident), entity in winners.items():
        for of_list in ("cast", "crew") if kind in brute.TITLES else ():
            held = defaultdict(set)
            for entry in brute.entries(entity, of_list):
                held[entry[0]].add(entry)
            expected |= {(kind, ident, of_list, person): len(held[person]) for person in set(entity[f"{of_list}s_added"]) if held[person]}
    rows = refine.added_credit_entries(spark, any_dir).collect()
    assert {(row.data_type, row.id_of_data_type, row.list, row.person_id): row.entries for row in rows} == expected and len(rows) == len(expected)


def test_nodes(spark, any_dir, state):
    labels = {"movie": "Movie", "tv_series": "TV_Series", "person": "Person"}
    names = {"movie": "original_title", "person": "name"}
    expected = {
        (labels[kind], ident, brute.as_str(detail(entity).get(names.get(kind))), typed(detail(entity).get("popularity"), NUMBER), entity["batch_version"])
        for (kind, ident), entity in state.items()
        if kind in labels
    }
    rows = graph.current_nodes(spark, any_dir).collect()
    assert set(map(tuple, rows)) == expected and len(rows) == len(expected)


def test_movies_stored_by_the_second_run(spark, any_dir, state):
    rows = refine.stored_movies_of_second_run(spark, any_dir).collect()
    expected = {ident for ident, entity in of_type(state, "movie").items() if entity["batch_version"] == 2}
    assert {row.id_of_data_type for row in rows} == expected and len(rows) == len(expected)
    assert all((row.data_type, row.batch_version) == ("movie", 2) for row in rows)


def test_genre_report(spark, any_dir, state):
    groups = defaultdict(list)
    for entity in of_type(state, "movie").values():
        own = detail(entity)
        released = date_of(own.get("release_date"))
        for genre in {entry and entry[1] for entry in typed(own.get("genres"), NAMED) or [(None, None)]}:
            groups[genre, released and released.year].append(own)

    def mean(movies, name):
        values = [value for movie in movies if (value := typed(movie.get(name), NUMBER)) is not None]
        return pytest.approx(sum(values) / len(values)) if values else None

    rows = reports.catalog_report(spark, any_dir).collect()
    assert {(row.genre, row.release_year) for row in rows} == groups.keys() and len(rows) == len(groups)
    for row in rows:
        movies = groups[row.genre, row.release_year]
        votes = [votes for movie in movies if (votes := brute.as_int(movie.get("vote_count"))) is not None]
        assert (row.titles, row.total_votes) == (len(movies), sum(votes) if votes else None)
        assert row.mean_vote == mean(movies, "vote_average") and row.mean_popularity == mean(movies, "popularity")
