"""Vectors and searches are worked on in blocks of bounded size, with the same results."""

import weakref

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstate.operators.vectors import encoder_embedding, hashed_embedding, top_k_similar


def test_caller_s_vectors_are_passed_on_at_once(spark):
    def factory():
        returned = []

        def encode(texts):
            vectors = np.full((len(texts), 1), sum(ref() is not None for ref in returned), dtype=np.float32)
            returned.append(weakref.ref(vectors))
            return vectors

        return encode

    rows = spark.range(5000).repartition(1).select(encoder_embedding(F.col("id").cast("string"), factory).alias("v")).collect()
    assert len(rows) == 5000 and max(row.v[0] for row in rows) <= 3


def test_hashed_vectors_leave_in_slices(spark, monkeypatch):
    encoders = []
    monkeypatch.setattr(F, "pandas_udf", lambda _: lambda encode: encoders.append(encode) or (lambda text: text))
    hashed_embedding(F.col("text"))
    hashes = pd.Series([np.array([k, k + 1]) for k in range(3000)] + [np.zeros(0, np.int64)])
    parts = list(encoders[0](iter([hashes])))
    assert max(map(len, parts)) <= 256 and sum(map(len, parts)) == 3001
    assert all(part.map(np.linalg.norm).to_numpy() == pytest.approx(1) for part in parts)


def test_similar_vectors_in_small_blocks(spark):
    values = np.random.default_rng(5).integers(-2, 3, size=(90, 4)) + 0.5  # many equal scores
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], "cid long, cvec array<float>")
    queries = rows.selectExpr("cid as qid", "cvec as qvec", "3 + cid % 2 as k")
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -9)
    for size in ({}, {"block_values": 40}):
        found = {}
        for r in top_k_similar(queries, rows, exclude_self=True, **size).orderBy("qid", "rank").collect():
            assert r.qid != r.cid and r.score == pytest.approx(scores[r.qid, r.cid])
            found.setdefault(r.qid, []).append(r.score)
        assert all(found[k] == pytest.approx(np.sort(scores[k])[::-1][: 3 + k % 2]) for k in range(90))
