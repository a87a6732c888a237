"""Envelope, latest-event and refine queries against the plain-Python model."""

from collections import Counter

from tests import brute
from reelstate.plans import ingest, refine


def _ts(x):
    return None if x is None else x.replace(tzinfo=brute.UTC) if x.tzinfo is None else x


def test_validated_envelopes_match_model(spark, any_dir):
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.data_type, r.id_of_data_type, r.valid_schema)
           for r in ingest.validated_envelopes(spark, any_dir).collect()}
    exp = {(m["topic"], m["kafka_partition"], m["kafka_offset"]): (m["data_type"], m["id_of_data_type"], m["valid"])
           for m in brute.messages(any_dir)}
    assert got == exp


def test_parsed_envelopes_keep_repeats(spark, any_dir):
    rows = ingest.parsed_envelopes(spark, any_dir)
    assert rows.count() == len(brute.load(any_dir, "feed_messages"))


def test_dead_letters_and_valid_rows_cover_messages(spark, any_dir):
    dead = ingest.dead_letter_messages(spark, any_dir).collect()
    exp = {(m["topic"], m["kafka_partition"], m["kafka_offset"]) for m in brute.messages(any_dir) if not m["valid"]}
    assert {(r.topic, r.kafka_partition, r.kafka_offset) for r in dead} == exp
    assert len(dead) == len(exp)
    assert all(r.valid_schema is False for r in dead)


def test_latest_events_match_model(spark, any_dir):
    got = {(r.data_type, r.id_of_data_type): (_ts(r.event_time), r.kafka_offset, r.raw_df)
           for r in refine.latest_events(spark, any_dir).collect()}
    best = brute.latest([m for m in brute.messages(any_dir) if m["valid"]])
    exp = {k: (m["event_time"], m["kafka_offset"], m["raw_df"]) for k, m in best.items()}
    assert got == exp


def _refined_model(folder):
    state, _ = brute.refine(folder)
    return {k: (m["batch_version"], m["raw_df"], m["content_changed"],
                tuple(sorted(m["casts_added"])), tuple(sorted(m["casts_removed"])),
                tuple(sorted(m["crews_added"])), tuple(sorted(m["crews_removed"])))
            for k, m in state.items()}


def test_refined_state_matches_model(spark, any_dir):
    rows = refine.refined_entities(spark, any_dir).collect()
    got = {(r.data_type, r.id_of_data_type): (r.batch_version, r.raw_df, r.content_changed,
                                              tuple(sorted(r.casts_added)), tuple(sorted(r.casts_removed)),
                                              tuple(sorted(r.crews_added)), tuple(sorted(r.crews_removed)))
           for r in rows}
    assert len(rows) == len(got)
    assert got == _refined_model(any_dir)


def test_prior_state_join_matches_model(spark, any_dir):
    got = {(r.data_type, r.id_of_data_type): (_ts(r.incoming_time), _ts(r.stored_time), r.wins)
           for r in refine.incoming_against_stored(spark, any_dir).collect()}
    _, runs = brute.refine(any_dir)
    cands = runs[1][0]
    exp = {k: (c["incoming"]["event_time"], c["stored"]["event_time"] if c["stored"] else None, c["wins"])
           for k, c in cands.items()}
    assert got == exp


def test_change_summary_matches_model(spark, any_dir):
    got = {r.data_type: r.asDict() for r in refine.run_change_summary(spark, any_dir).collect()}
    _, runs = brute.refine(any_dir)
    cands, winners = runs[1]
    exp = {}
    for (t, _), c in cands.items():
        e = exp.setdefault(t, Counter())
        e["candidates"] += 1
        e["inserted"] += c["stored"] is None
        e["replaced"] += c["wins"] and c["stored"] is not None
    for (t, _), w in winners.items():
        e = exp[t]
        e["text_changed"] += w["content_changed"]
        for col in ("casts_added", "casts_removed", "crews_added", "crews_removed"):
            e[col] += len(w[col])
    assert set(got) == set(exp)
    for t, e in exp.items():
        for col in ("candidates", "inserted", "replaced", "text_changed", "casts_added", "casts_removed"):
            assert got[t][col] == e[col], (t, col)
        assert got[t]["ignored"] == e["candidates"] - e["inserted"] - e["replaced"]


def test_diff_rows_count_occurrences(spark, small_dir):
    rows = refine.credit_diff_rows(spark, small_dir).collect()
    _, runs = brute.refine(small_dir)
    exp = Counter()
    for (t, i), w in runs[1][1].items():
        if t not in brute.TITLES:
            continue
        for col in ("casts_added", "casts_removed", "crews_added", "crews_removed"):
            lst = "cast" if col.startswith("casts") else "crew"
            for p in w[col]:
                exp[(t, i, lst, col.split("_")[1], p)] += 1
    got = {(r.data_type, r.id_of_data_type, r.list, r.action, r.person_id): r.occurrences for r in rows}
    assert got == dict(exp)


def test_text_after_the_object_makes_a_message_invalid(spark):
    from pyspark.sql import functions as F

    from reelstate.functions.json import is_json_object

    # Made-up values.
    values = ['{"a": 1}', ' {"a": [1, {"b": 2}]}\r', '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "[1]", "", "1", None]
    rows = spark.createDataFrame([(k, value) for k, value in enumerate(values)], "k int, value string")
    assert [row[1] for row in rows.select("k", is_json_object(F.col("value"))).orderBy("k").collect()] == [True, True] + [False] * 7
