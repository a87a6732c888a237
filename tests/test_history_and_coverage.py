"""Timelines, version history, people's credits and export coverage against the plain-Python model."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelstate.operators.graph import importance
from reelstate.operators.payload import parse_payload
from reelstate.operators.vectors import approx_top_k
from reelstate.plans import history, ingest, refine, reports
from reelstate.plans.pipeline import CATCH_UP_STARTS
from reelstate.specs import MOVIE
from reelstate.streaming.ingest import FEED_DDL
from tests import brute


def utc(value):
    return None if value is None else value.astimezone(brute.UTC)


def number(value, kinds=(int, float)):
    return value if isinstance(value, kinds) and not isinstance(value, bool) else None


def test_timeline_equals_model(spark, any_dir):
    versions = defaultdict(dict)
    for m in brute.messages(any_dir):
        if m["valid"] and m["data_type"] in brute.TITLES:
            of_title = versions[m["data_type"], m["id_of_data_type"]]
            best = of_title.get(m["event_time"])
            if best is None or brute.order_key(m) > brute.order_key(best):
                of_title[m["event_time"]] = m
    expected = Counter()
    for key, by_time in versions.items():
        times = sorted(by_time)
        for k, time in enumerate(times):
            detail = brute.payload(by_time[time]).get(brute.TITLES[key[0]])
            detail = detail if isinstance(detail, dict) else {}
            changed = k == 0 or brute.content(by_time[time]) != brute.content(by_time[times[k - 1]])
            following = times[k + 1] if k + 1 < len(times) else None
            figures = number(detail.get("popularity")), number(detail.get("vote_average")), number(detail.get("vote_count"), int)
            expected[(*key, time, following, *figures, changed)] += 1
    got = history.title_timeline(spark, any_dir).collect()
    assert Counter((r.data_type, r.id_of_data_type, utc(r.valid_from), utc(r.valid_to), *r[4:]) for r in got) == expected


def test_version_history_equals_model(spark, odd_dir):
    starts = [dt.datetime.fromisoformat(start) for start in CATCH_UP_STARTS]
    _, runs = brute.refine(odd_dir, starts)
    names = ("casts_added", "casts_removed", "crews_added", "crews_removed")
    expected = {
        (*key, w["batch_version"]): (w["event_time"], w["content_changed"], *[len(w[name]) for name in names])
        for _, winners in runs
        for key, w in winners.items()
        if key[0] in brute.TITLES
    }
    rows = history.title_version_history(spark, odd_dir).collect()
    assert {tuple(r[:3]): (utc(r.event_time), *r[4:]) for r in rows} == expected
    assert len(rows) == len(expected)


def test_person_changes_equal_model(spark, any_dir):
    candidates, winners = brute.refine(any_dir)[1][1]
    expected = set()
    for key in winners:
        if key[0] in brute.TITLES:
            old, new = candidates[key]["stored"], winners[key]
            sides = [{lst: {e[0] for e in brute.entries(m, lst)} - {None} if m else set() for lst in ("cast", "crew")} for m in (old, new)]
            before, now = (side["cast"] | side["crew"] for side in sides)
            expected |= {(p, *key, "left", p in sides[0]["cast"], p in sides[0]["crew"]) for p in before - now}
            expected |= {(p, *key, "joined", p in sides[1]["cast"], p in sides[1]["crew"]) for p in now - before}
    rows = refine.person_credit_changes(spark, any_dir).collect()
    assert set(map(tuple, rows)) == expected
    assert len(rows) == len(expected)


def test_coverage_equals_model(spark, any_dir):
    state, _ = brute.refine(any_dir)
    exports = defaultdict(set)
    for r in brute.load(any_dir, "id_exports"):
        exports[str(r["export_date"])].add((r["kind"], r["id"]))
    older, newer = exports["2025-12-30"], exports["2026-02-02"]
    expected = {key: "missing" for key in newer - state.keys()}
    expected |= {key: "held" if key in newer else "withdrawn" if key in older else "unlisted" for key in state}
    rows = reports.catalog_coverage(spark, any_dir).collect()
    assert {(r.data_type, r.id): r.status for r in rows} == expected
    assert len(rows) == len(expected)
    assert all((r.event_time is None) == (r.status == "missing") for r in rows)


def test_text_fields_take_only_text(spark):
    # Made-up payload in which a number, an object and a list stand where text belongs.
    record = {
        "movie_id": 1,
        "movie_detail": {"original_title": 5, "overview": {"a": 1}, "tagline": "kept", "belongs_to_collection": {"id": 7, "name": "x"}},
        "casts_info": [{"person_id": 2, "character": 7, "credit_id": "c"}, None],
    }
    row = parse_payload(spark.createDataFrame([(json.dumps(record),), (None,), ("[]",)], "raw_df string"), MOVIE).collect()
    detail = row[0].payload.movie_detail
    assert (detail.original_title, detail.overview, detail.tagline) == (None, None, "kept")
    assert json.loads(detail.belongs_to_collection) == {"id": 7, "name": "x"}
    first, second = row[0].payload.casts_info
    assert (first.person_id, first.character, first.credit_id, second) == (2, None, "c", None)
    assert row[0].payload.crews_info is None
    assert row[1].payload is None


def test_small_groups_are_counted_exactly(spark, tmp_path):
    # Made-up messages: 900 people a day for ten days, then a day with broken ones only.
    def message(day, k, value):
        return "catalog.person", 0, day * 1000 + k, None, value.encode(), dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)

    event = '{{"data_type": "person", "data_label": "new", "timestamp": "2026-01-01T00:00:00Z", "person_id": {}}}'
    rows = [message(day, k, event.format(day * 7919 + k)) for day in range(1, 11) for k in range(900)]
    spark.createDataFrame([*rows, message(11, 0, "broken")], FEED_DDL).write.parquet(str(tmp_path / "feed_messages.parquet"))
    got = {r.publish_date.day: r.approx_entities for r in ingest.approx_daily_entities(spark, str(tmp_path)).collect()}
    assert got == {**{day: 900 for day in range(1, 11)}, 11: 0}


def test_approximate_search_fills_every_request(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 64))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "cid long, cvec array<float>")
    queries = rows.where("cid < 4").selectExpr("cid as qid", "cvec as qvec", "case cid when 0 then 10 when 1 then 299 when 2 then 300 else 900 end as k")
    found = defaultdict(list)
    for r in approx_top_k(queries, rows).orderBy("qid", "rank").collect():
        found[r.qid].append(r.cid)
    assert [len(found[k]) for k in range(4)] == [10, 299, 300, 300]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert found[0] == np.argsort(-unit @ unit[0])[:10].tolist()


def test_importance_equals_matrix_iteration(spark):
    links = [(1, "Movie", 1), (1, "Movie", 1), (1, "TV_Series", 1), (2, "Movie", 1), (3, "Movie", 9)]
    pairs = sorted({(("Person", p), (label, t)) for p, label, t in links})
    nodes = sorted({node for pair in pairs for node in pair})
    linked = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        linked[nodes.index(a), nodes.index(b)] = linked[nodes.index(b), nodes.index(a)] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * linked @ (scores / linked.sum(axis=0))
    rows = importance(spark.createDataFrame(links, "person_id long, title_label string, title_id long")).collect()
    got = {(r.label, r.node_id): (r.links, r.score) for r in rows}
    assert got.keys() == set(nodes)
    assert all(got[n] == (linked[k].sum(), pytest.approx(scores[k])) for k, n in enumerate(nodes))
