"""Score the quality of documents by a classifier learned from trusted good texts and unlabelled ones.

Bad texts are seldom labelled, and those that are show only some of the ways to be bad.  The classifier
therefore never sees a text as bad.  It learns from good texts, from a mixture of good and bad ones, and
from an estimate of how large the good part of the mixture is: what the mixture costs when called bad,
less what its good part would cost, is the cost of the bad part.  That estimate can't truly be negative,
so the fit turns back when it is.

A text is described by its form: how often each shape of word occurs ("Aa," for a capitalised word before
a comma), and how often a word repeats the one before it.  What it is about and its language don't count.
"""

from __future__ import annotations

import math
import operator
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.llm.rows import map_rows
from reelstate.sources.tables import read_table

SHAPES = 255  # places for word shapes, shared by hash
REPEATS = SHAPES  # the place after them: words equal to the one before
LETTERS = bytes.maketrans(
    string.ascii_uppercase.encode() + string.ascii_lowercase.encode() + string.digits.encode() + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)
RUN = re.compile(rb"([^\s])\1+")


class QualityModel(NamedTuple):
    """Weight of each form feature, and the bias."""

    weights: np.ndarray
    bias: float


def form_features(text: str | None, places: dict[bytes, int]) -> dict[int, float]:
    """Square root of the share of words with each shape, by place; ``places`` remembers those of letter patterns met before."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    shares: Counter[int] = Counter()
    for pattern, n in Counter(raw.translate(LETTERS).split()).items():
        place = places.get(pattern)
        if place is None:
            if len(places) > 100_000:
                places.clear()
            place = places[pattern] = zlib.crc32(RUN.sub(rb"\1", pattern)) % SHAPES
        shares[place] += n
    shares[REPEATS] = sum(map(operator.eq, words, words[1:]))
    return {place: math.sqrt(n / len(words)) for place, n in shares.items() if n}


def feature_rows(texts: DataFrame) -> DataFrame:
    """places and shares of each row of ``texts`` (text), and its other columns."""
    kept = [name for name in texts.columns if name != "text"]

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        places: dict[bytes, int] = {}
        for text, *others in rows:
            features = form_features(text, places)
            yield *others, list(features), list(features.values())

    schema = T.StructType([texts.schema[name] for name in kept]).add("places", T.ArrayType(T.IntegerType())).add("shares", T.ArrayType(T.DoubleType()))
    return map_rows(texts.select("text", *kept), describe, schema)


def fit_weights(good: np.ndarray, mixed: np.ndarray, prior: float, *, steps: int = 400, decay: float = 3e-4) -> QualityModel:
    """The logistic model with the least non-negative risk, for feature rows of ``good`` and ``mixed`` texts.

    ``prior`` is the share of good texts in the mixture.
    """
    good, mixed = (np.hstack([rows, np.ones((len(rows), 1), rows.dtype)]) for rows in (good, mixed))
    weights = np.zeros(good.shape[1], np.float32)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds_good, odds_mixed = good @ weights, mixed @ weights
        bad_risk = np.logaddexp(0, odds_mixed).mean() - prior * np.logaddexp(0, odds_good).mean()
        as_bad = (1 / (1 + np.exp(-odds_mixed))) @ mixed / len(mixed) - prior * ((1 / (1 + np.exp(-odds_good))) @ good) / len(good)
        as_good = -prior * ((1 / (1 + np.exp(odds_good))) @ good) / len(good)
        slope = (as_good + as_bad if bad_risk >= 0 else -as_bad) + decay * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return QualityModel(weights[:-1], float(weights[-1]))


def sampled_features(docs: DataFrame, ids: DataFrame, most_texts: int) -> np.ndarray:
    """Features of the ``docs`` (doc_id, text) with one of ``ids``, at most ``most_texts`` ids chosen by their hash."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    rows = feature_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")).collect()
    matrix = np.zeros((len(rows), SHAPES + 1), np.float32)
    for row, features in zip(matrix, rows, strict=True):
        row[features.places] = features.shares
    return matrix


def fit_quality(docs: DataFrame, good: DataFrame, mixed: DataFrame, prior: float, *, most_texts: int = 10_000) -> QualityModel:
    """A model from the ``docs`` (doc_id, text) listed in ``good`` (doc_id), which are trusted, and in ``mixed`` (doc_id).

    ``prior`` (0 to 1) is the share of good texts among the mixed ones.  Of each list, at most
    ``most_texts`` documents are fitted on.  Null texts count as empty.  Without good or without
    mixed texts nothing can be learned, and every score is ``prior``.
    """
    trusted, mixture = (sampled_features(docs, ids, most_texts) for ids in (good, mixed))
    prior = min(max(prior, 0.001), 0.999)
    if not len(trusted) or not len(mixture):
        return QualityModel(np.zeros(SHAPES + 1), math.log(prior / (1 - prior)))
    return fit_weights(trusted, mixture, prior)


def score_quality(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` (text) and its ``score``, the chance that it is good.

    A null or empty text has no features and gets the score that the bias gives.
    """
    weights = model.weights.tolist()

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        places: dict[bytes, int] = {}
        for text, *kept in rows:
            odds = model.bias + sum(weights[place] * share for place, share in form_features(text, places).items())
            yield *kept, 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    schema = T.StructType([docs.schema[name] for name in keep]).add("score", T.DoubleType())
    return map_rows(docs.select(F.col("text").alias("_text"), *keep), score, schema)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learned_quality(docs: DataFrame, labels: DataFrame, most_texts: int = 10_000) -> QualityModel:
    """A model from documents outside the held-out fifth: those labelled good, and all as the mixture.

    The prior is the share of good ones among the labelled.  Ids with unlike labels count as bad.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rated, good = known.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    return fit_quality(docs, known.where("quality = 1"), docs.where(~held_out("doc_id")), (good + 0.5) / (rated + 1), most_texts=most_texts)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality; below 0.3 it counts as bad."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, learned_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
