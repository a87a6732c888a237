"""Graph and vector queries against plain-Python and NumPy versions."""

import itertools
from collections import Counter, defaultdict, deque

import numpy as np
import pyarrow.parquet as pq

from tests import brute
from reelstate.operators.graph import collaborator_pairs
from reelstate.plans import graph
from reelstate.plans.runs import feed_runs

LABEL = {"movie": "Movie", "tv_series": "TV_Series"}


def current_credit_rows(folder):
    """(edge type, title label, title id, person, role) of current payloads with a person id."""
    state, _ = brute.refine(folder)
    out = set()
    for (t, i), m in state.items():
        if t not in brute.TITLES:
            continue
        for e in brute.entries(m, "cast"):
            if e[0] is not None:
                out.add(("ACTED_IN", LABEL[t], i, e[0], e[2]))
        for e in brute.entries(m, "crew"):
            if e[0] is not None:
                out.add(("WORKS_ON", LABEL[t], i, e[0], e[2]))
    return out, state


def test_edge_set_live_part_equals_rebuild(spark, any_dir):
    edges = graph.edge_set(spark, any_dir).collect()
    live = {(e.edge_type, e.title_label, e.title_id, e.person_id, e.role) for e in edges if not e.is_deleted}
    expected, _ = current_credit_rows(any_dir)
    assert live == expected


def test_tombstones_mark_people_who_left(spark, small_dir):
    edges = graph.edge_set(spark, small_dir).collect()
    dead = {(e.edge_type, e.title_label, e.title_id, e.person_id) for e in edges if e.is_deleted}
    _, runs = brute.refine(small_dir)
    run1 = runs[0][1]
    current, _ = current_credit_rows(small_dir)
    now = {c[:4] for c in current}
    before = set()
    for (t, i), m in run1.items():
        if t in brute.TITLES:
            before |= {("ACTED_IN", LABEL[t], i, e[0]) for e in brute.entries(m, "cast") if e[0] is not None}
            before |= {("WORKS_ON", LABEL[t], i, e[0]) for e in brute.entries(m, "crew") if e[0] is not None}
    assert dead == before - now


def test_collaborators_match_all_pairs_count(spark, small_dir):
    credits = graph.current_credits(feed_runs(spark, small_dir, materialize=True).state)
    by_title = defaultdict(set)
    for r in credits.select("person_id", "title_label", "title_id").distinct().collect():
        by_title[(r.title_label, r.title_id)].add(r.person_id)
    shared, movies = Counter(), Counter()
    for (label, _), people in by_title.items():
        for a, b in itertools.combinations(sorted(people), 2):
            shared[(a, b)] += 1
            movies[(a, b)] += label == "Movie"
    exp = {k: (v, movies[k]) for k, v in shared.items() if v >= 2}
    for heavy in (1000, 3):
        got = {(r.person_a, r.person_b): (r.shared_titles, r.shared_movies)
               for r in collaborator_pairs(credits, heavy_size=heavy).collect()}
        assert got == exp


def test_traversal_matches_breadth_first_search(spark, small_dir):
    current, _ = current_credit_rows(small_dir)
    adj = defaultdict(set)
    for _, label, tid, pid, _ in current:
        adj[("Person", pid)].add((label, tid))
        adj[(label, tid)].add(("Person", pid))
    seed = ("Person", next(iter(sorted(p for p in adj if p[0] == "Person")))[1])
    dist = {seed: 0}
    q = deque([seed])
    while q:
        n = q.popleft()
        if dist[n] == 4:
            continue
        for m in adj[n]:
            if m not in dist:
                dist[m] = dist[n] + 1
                q.append(m)
    got = {(r.label, r.node_id): r.hop for r in graph.reachable_from_seed(spark, small_dir, seed=seed[1]).collect()}
    assert got == dist


def _vectors(folder, table, col):
    t = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return t


def _usable(v):
    return v is not None and len(v) == 64 and all(x is not None for x in v) and any(x != 0 for x in v)
