"""Text vectors: documents to embed, the encoder, the vector collection and similarity search.

Embedding runs as one iterator pandas UDF, so each task loads its encoder once
and receives documents in Arrow batches.  The default encoder needs no model
files: it hashes word tokens into a fixed number of signed buckets (feature
hashing, Weinberger et al., ICML 2009) and normalises to unit length.  It is
lexical, not semantic; a pretrained encoder plugs in through ``encoder_factory``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.functions.json import exact_json_sql
from reelstate.operators.changes import content_columns, tracking_schema
from reelstate.specs import TITLE_TYPES

# Dimensions of the stored title vectors.
VECTOR_DIM = 1024
# Word tokens: runs of letters and digits.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
# Separator between overview and tagline in the embedded document.
DOCUMENT_SEPARATOR = " | "
SPARSE_VECTOR = "struct<indices:array<bigint>,values:array<float>>"


def document(overview: Column, tagline: Column) -> Column:
    """Overview and tagline joined by `` | ``; NULL parts skipped, empty ones kept, never NULL."""
    return F.concat_ws(DOCUMENT_SEPARATOR, overview, tagline)


def token_hashes(text: Column) -> Column:
    """64-bit hashes of the lower-cased word tokens of a text, computed in the JVM."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SPLIT), lambda t: t != "")
    return F.transform(tokens, lambda t: F.xxhash64(t))


def hashed_embedding(text: Column, dim: int = VECTOR_DIM, slice_rows: int = 256) -> Column:
    """Unit-length ``array<float>`` of ``dim`` components for each text.

    Tokens are split and hashed in the JVM; the UDF only places the hashes: each
    token adds +1 or -1 (one hash bit) to bucket ``hash mod dim``.  A text without
    tokens, or whose counts cancel out, gets the first basis vector, so every
    vector has unit length.  At most ``slice_rows`` vectors are held at a time.  The UDF
    body is self-contained because Python workers do not import this package.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Vectors are far larger than hashes, so they leave in slices of an Arrow batch.
        for hashes in (batch.iloc[i : i + slice_rows] for batch in batches for i in range(0, len(batch), slice_rows)):
            lengths = hashes.map(len).to_numpy()
            n = len(hashes)
            out = np.zeros((n, dim), dtype=np.float64)
            if lengths.sum():
                flat = np.concatenate([np.asarray(h, dtype=np.int64) for h in hashes])
                rows = np.repeat(np.arange(n), lengths)
                signs = np.where((flat >> 40) & 1, 1.0, -1.0)
                np.add.at(out, (rows, np.mod(flat, dim)), signs)
            norms = np.linalg.norm(out, axis=1)
            empty = norms == 0
            out[empty, 0] = 1.0
            norms[empty] = 1.0
            yield pd.Series(list((out / norms[:, None]).astype(np.float32)))

    return encode(token_hashes(text))


_loaded: dict[str, Callable[[list[str]], np.ndarray]] = {}


def worker_encoder(key: str, factory: Callable[[], Callable[[list[str]], np.ndarray]]) -> Callable[[list[str]], np.ndarray]:
    """The encoder of this Python worker, loaded at its first use; another ``key`` takes its place."""
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = factory()
    return _loaded[key]


def encoder_embedding(text: Column, encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]], batch_size: int = 64) -> Column:
    """Vectors from a caller-supplied encoder, loaded once per worker and fed at most ``batch_size`` texts at a time."""
    key = uuid.uuid4().hex

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            model = worker_encoder(key, encoder_factory)
            values = texts.fillna("").tolist()
            for i in range(0, len(values), batch_size):
                yield pd.Series(list(np.asarray(model(values[i : i + batch_size]), dtype=np.float32)), dtype=object)

    return encode(text)


def byte_counts_encoder(dim: int = 64) -> Callable[[list[str]], np.ndarray]:
    """An encoder without a model: how often each byte value occurs, modulo ``dim``, as a vector of length 1 (0 for empty text)."""

    def encode(texts: list[str]) -> np.ndarray:
        counts = np.array([np.bincount(np.frombuffer(text.encode(), np.uint8) % dim, minlength=dim) for text in texts], dtype=float)
        return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)

    return encode


def vector_records(docs: DataFrame, values: Column | None = None) -> DataFrame:
    """Collection records from ``namespace, id, document``: vector, metadata '{}', no sparse part."""
    vec = values if values is not None else hashed_embedding(F.col("document"))
    return docs.select(
        "id",
        "namespace",
        vec.alias("values"),
        F.lit("{}").alias("metadata"),
        F.lit(None).cast(SPARSE_VECTOR).alias("sparse_values"),
    )


def upsert_vectors(stored: DataFrame, incoming: DataFrame, keys: tuple[str, ...] = ("namespace", "id")) -> DataFrame:
    """Replace stored records that share ``(namespace, id)`` with incoming ones; keep the rest."""
    keys = list(keys)
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def title_documents(rows: DataFrame) -> DataFrame:
    """``namespace, id, document`` for every title row; the document joins overview and tagline."""
    titles = rows.where(F.col("data_type").isin(*TITLE_TYPES))
    parsed = titles.withColumn("_t", F.expr(exact_json_sql("raw_df", tracking_schema())))
    overview, tagline = content_columns(F.col("_t"))
    return parsed.select(
        F.col("data_type").alias("namespace"),
        F.col("id_of_data_type").cast("string").alias("id"),
        document(overview, tagline).alias("document"),
    )


# --- similarity search ----------------------------------------------------------------------------

def usable_vector(v: Column, dim: int) -> Column:
    """True for a vector of exactly ``dim`` non-NULL components and non-zero length."""
    full = (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull())
    return F.coalesce(full & F.exists(v, lambda x: x != 0), F.lit(False))


def top_k_similar(
    queries: DataFrame,
    candidates: DataFrame,
    query_block: int = 8192,
    candidate_block: int = 32768,
    exclude_self: bool = False,
    group: str | None = None,
    block_values: int = 2**23,
) -> DataFrame:
    """Exact cosine top-k per query: ``queries(qid, qvec, k)`` against ``candidates(cid, cvec)``.

    Queries and candidates are hashed into blocks of bounded size, smaller ones for long
    vectors, so that a block has about ``block_values`` components at most.  Every (query
    block, candidate block) pair is scored in its own task, a few queries at a time, which
    keeps only each query's k best.  The final ranking then sees at most
    k rows per candidate block per query, never a whole group of candidates.
    With ``group``, a column on both sides, a query is scored only against the
    candidates of its own group value (a query may carry several group rows).
    Ranks order by score descending, then candidate id ascending.
    """
    gcols = [group] if group else []
    sizes = queries.groupBy(*gcols).agg(F.count(F.lit(1)).alias("n"), F.max("k").alias("k"), F.max(F.size("qvec")).alias("dim"))
    nq, kmax, dim = (value or 0 for value in sizes.agg(F.max("n"), F.max("k"), F.max("dim")).first())
    nc = candidates.groupBy(*gcols).count().agg(F.max("count")).first()[0] or 0
    most = max(1, block_values // max(1, dim))
    rq = max(1, math.ceil(nq / min(query_block, most)))
    rc = max(1, math.ceil(nc / min(candidate_block, most)))
    q = queries.select(
        "qid", "qvec", "k", *gcols,
        F.pmod(F.xxhash64("qid"), F.lit(rq)).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(rc - 1))).alias("cb"),
    )
    c = candidates.select(
        "cid", "cvec", *gcols,
        F.explode(F.sequence(F.lit(0), F.lit(rq - 1))).alias("qb"),
        F.pmod(F.xxhash64("cid"), F.lit(rc)).alias("cb"),
    )

    def score(q: pa.Table, c: pa.Table) -> pa.Table:
        # Exact top-k of one block of queries against one block of candidates.
        # Self-contained: Python workers do not import this package.
        def unit(vectors: pa.ChunkedArray) -> np.ndarray:
            rows = np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in vectors.chunks]).reshape(len(vectors), -1).astype(np.float64)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            return rows

        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(q) and len(c):
            c = c.sort_by("cid")
            cid, cv = c["cid"].to_numpy().astype(np.int64), unit(c["cvec"])
            step = max(1, 2**22 // len(cid))
            for start in range(0, len(q), step):
                part = q.slice(start, step)
                for s, qid, k in zip(unit(part["qvec"]) @ cv.T, part["qid"].to_pylist(), part["k"].to_pylist(), strict=True):
                    if exclude_self:
                        s[np.searchsorted(cid, qid) : np.searchsorted(cid, qid, side="right")] = -np.inf
                    # The k-th best of some candidates is a lower bound for the k-th best of all.
                    some = s[::16] if len(s) > 32 * k else s
                    least = np.partition(some, len(some) - k)[len(some) - k] if len(some) > k else -np.inf
                    take = np.flatnonzero((s >= least) & (s > -np.inf))
                    take = take[np.argsort(-s[take], kind="stable")[:k]]
                    found.append((np.full(len(take), qid), cid[take], s[take]))
        return pa.table(dict(zip(("qid", "cid", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    partial = q.groupBy(*gcols, "qb", "cb").cogroup(c.groupBy(*gcols, "qb", "cb")).applyInArrow(
        score, "qid bigint, cid bigint, score double"
    )
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(kmax)))
    ks = queries.select("qid", "k").distinct()
    return ranked.join(ks, "qid").where(F.col("rank") <= F.col("k")).select(
        "qid", F.col("rank").cast("int"), "cid", "score"
    )


def compact_code(vec: Column) -> Column:
    """A vector in one byte per component, scaled so that its largest one uses the whole range."""
    largest = F.array_max(F.transform(vec, lambda x: F.abs(x.cast("double"))))
    return F.transform(vec, lambda x: F.round(x.cast("double") / largest * 127).cast("tinyint"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two vectors of the same length."""

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def approx_top_k(queries: DataFrame, candidates: DataFrame, spare: int = 10) -> DataFrame:
    """Approximate cosine top-k: a shortlist by compact codes, ranked by the full vectors.

    Each query's shortlist is the ``k + spare`` best by codes of one byte per component, a quarter
    of what the exact search moves and holds.  Only the shortlisted vectors are compared in full, so
    the returned scores are exact and every query gets as many rows as the exact search gives it.
    """
    codes = candidates.select("cid", compact_code(F.col("cvec")).alias("cvec"))
    shortlist = top_k_similar(queries.withColumn("k", F.col("k") + spare), codes).select("qid", "cid")
    scored = shortlist.join(queries, "qid").join(candidates, "cid").select("qid", "k", "cid", cosine(F.col("qvec"), F.col("cvec")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("qid").orderBy(F.desc("score"), "cid"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= F.col("k")).select("qid", "rank", "cid", "score")
