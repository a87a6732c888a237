"""A plain-Python model of the event pipeline, written from its definition, used as a test oracle.

It reads the parquet tables with pyarrow and recomputes envelopes, latest events,
refine runs and credit diffs row by row, without Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
SECOND_RUN_START = dt.datetime(2026, 2, 1, tzinfo=UTC)
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)")
TITLES = {"movie": "movie_detail", "tv_series": "tv_series_detail"}
CAST = ("person_id", "cast_id", "character", "credit_id", "known_for_department")
CREW = ("person_id", "department", "job", "known_for_department")
INTS = {"person_id", "cast_id"}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def as_int(x):
    return x if isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63 else None


def as_str(x):
    return x if isinstance(x, str) else None


def parse_time(x):
    if isinstance(x, str) and ISO.fullmatch(x):
        return dt.datetime.fromisoformat(x.replace("Z", "+00:00")).astimezone(UTC)
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=x)
    return None


def decode(value):
    if value is None:
        return None
    return value.decode("utf-8", errors="replace")


def envelope(raw):
    try:
        obj = json.loads(raw) if raw is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    ident = None
    for f in ("person_id", "movie_id", "tv_series_id"):
        ident = as_int(obj.get(f))
        if ident is not None:
            break
    return {
        "data_type": as_str(obj.get("data_type")),
        "data_label": as_str(obj.get("data_label")),
        "event_time": parse_time(obj.get("timestamp")),
        "id_of_data_type": ident,
    }


def messages(folder: str) -> list[dict]:
    """Distinct messages with parsed envelopes."""
    seen = {}
    for r in load(folder, "feed_messages"):
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if key in seen:
            continue
        raw = decode(r["value"])
        m = {"topic": key[0], "kafka_partition": key[1], "kafka_offset": key[2],
             "publish_time": r["publish_time"], "raw_df": raw, **envelope(raw)}
        m["valid"] = all(m[c] is not None for c in ("data_type", "data_label", "event_time", "id_of_data_type"))
        seen[key] = m
    return list(seen.values())


def order_key(m):
    return (m["event_time"], -m["publish_time"].timestamp(), m["raw_df"] or "")


def latest(events) -> dict:
    best = {}
    for m in events:
        k = (m["data_type"], m["id_of_data_type"])
        if k not in best or order_key(m) > order_key(best[k]):
            best[k] = m
    return best


def payload(m):
    try:
        obj = json.loads(m["raw_df"])
    except ValueError:
        return {}
    return obj if isinstance(obj, dict) else {}


def entries(m, list_name):
    obj = payload(m)
    arr = obj.get("casts_info" if list_name == "cast" else "crews_info")
    fields = CAST if list_name == "cast" else CREW
    out = []
    for e in arr if isinstance(arr, list) else []:
        e = e if isinstance(e, dict) else {}
        out.append(tuple(as_int(e.get(f)) if f in INTS else as_str(e.get(f)) for f in fields))
    return out


def content(m):
    detail = payload(m).get(TITLES[m["data_type"]])
    detail = detail if isinstance(detail, dict) else {}
    return (as_str(detail.get("overview")), as_str(detail.get("tagline")))


def diff(new, old):
    return sorted(e[0] for e in set(new) - set(old) if e[0] is not None)


def change(new_m, old_m):
    """content_changed and the four diff lists of a winner against the row it replaces."""
    if new_m["data_type"] not in TITLES:
        return {"content_changed": False, "casts_added": [], "casts_removed": [], "crews_added": [], "crews_removed": []}
    out = {"content_changed": old_m is None or content(new_m) != content(old_m)}
    for lst, prefix in (("cast", "casts"), ("crew", "crews")):
        new_e = entries(new_m, lst)
        old_e = entries(old_m, lst) if old_m is not None else []
        out[f"{prefix}_added"] = diff(new_e, old_e)
        out[f"{prefix}_removed"] = diff(old_e, new_e)
    return out


def refine(folder: str, starts=(SECOND_RUN_START,)):
    """Fold the runs; returns (state, per-run candidates, per-run winners)."""
    valid = [m for m in messages(folder) if m["valid"]]
    bounds = [None, *starts, None]
    state, runs = {}, []
    for version, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), start=1):
        batch = [m for m in valid if (lo is None or m["publish_time"] >= lo) and (hi is None or m["publish_time"] < hi)]
        incoming = latest(batch)
        candidates, winners = {}, {}
        for k, m in incoming.items():
            old = state.get(k)
            wins = old is None or m["event_time"] > old["event_time"]
            candidates[k] = {"incoming": m, "stored": old, "wins": wins}
            if wins:
                winners[k] = {**m, "batch_version": version, **change(m, old)}
        state = {**state, **winners}
        runs.append((candidates, winners))
    return state, runs
