"""Tag toxic words with a linear-chain conditional random field, and score documents by the tags.

The field has two states, clean and toxic.  A word speaks for a state by itself and by its first
letters, so that inflected forms of known insults count too, and the state before it speaks as well.
Labels exist for documents only.  The words to learn from are therefore labelled first: in a toxic
document, those whose form or beginning is typical of toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.llm.rows import map_rows
from reelstate.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)
WINDOW = 12


class ToxicityModel(NamedTuple):
    """Weights of a word's features, of the state change (from, to), and of the document score."""

    weights: dict[str, float]
    bias: float
    steps: tuple[tuple[float, float], tuple[float, float]]
    slope: float
    offset: float


def lowered(text: str | None) -> str:
    """``text`` in lower case with every character in its place; a null text is empty."""
    return (text or "").replace("İ", "i").lower()  # the one letter that grows in lower case


def word_features(word: str) -> list[str]:
    """The word, and its beginnings, marked by a trailing dash."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def feature_counts(texts: DataFrame) -> DataFrame:
    """feature, toxic and clean: in how many toxic and clean rows of ``texts`` (text, toxic) it occurs."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in rows:
            seen[int(toxic == 1)].update({feature for word in set(WORD.findall(lowered(text))) for feature in word_features(word)})
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield from ((feature, seen[1][feature], seen[0][feature]) for feature in seen[0].keys() | seen[1].keys())
                seen = {0: Counter(), 1: Counter()}
        yield from ((feature, seen[1][feature], seen[0][feature]) for feature in seen[0].keys() | seen[1].keys())

    schema = T.StructType().add("feature", T.StringType()).add("toxic", T.LongType()).add("clean", T.LongType())
    return map_rows(texts.select("text", "toxic"), count, schema, chunk_rows=4096).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def context_counts(texts: DataFrame, features: set[str]) -> DataFrame:
    """feature, toxic and clean: between how many different pairs of words each of ``features`` stands.

    Copies of one document repeat its words in their places, so they count once here.
    """

    def places(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, toxic in rows:
            words = ["", *WORD.findall(lowered(text)), ""]
            for k in range(1, len(words) - 1):
                for feature in features.intersection(word_features(words[k])):
                    yield feature, f"{words[k - 1]} {words[k + 1]}", int(toxic == 1)

    schema = T.StructType().add("feature", T.StringType()).add("context", T.StringType()).add("toxic", T.IntegerType())
    contexts = map_rows(texts.select("text", "toxic"), places, schema).groupBy("feature", "context").agg(F.max("toxic").alias("toxic"))
    return contexts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def typical_features(counts: DataFrame, prior: float, *, kinds: int = 10_000_000) -> DataFrame:
    """The rows of ``counts`` that are toxic too often for luck, with their ``evidence``.

    The chance that a feature is this often toxic by luck is below exp(-evidence).  The bound lets
    less than one of ``kinds`` features through by luck.
    """
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.log(share / prior) * F.col("toxic") + F.when(share < 1, F.log((1 - share) / (1 - prior)) * F.col("clean")).otherwise(0.0)
    return counts.where(F.col("toxic") > F.col("clean")).withColumn("evidence", surprise).where((share > prior) & (F.col("evidence") > math.log(kinds)))


def labelled_windows(texts: DataFrame, markers: set[str], seed_rate: int) -> DataFrame:
    """Windows of WINDOW words with a tag per word: those around markers, and every ``seed_rate``-th other one.

    The last window of a text has the words that are left.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, toxic in rows:
            words = WORD.findall(lowered(text))
            for k in range(0, len(words), WINDOW):
                window = words[k : k + WINDOW]
                marked = [not markers.isdisjoint(word_features(word)) for word in window]
                if any(marked) or (k // WINDOW) % seed_rate == 0:
                    yield window, [int(toxic == 1 and mark) for mark in marked]

    schema = T.StructType().add("words", T.ArrayType(T.StringType())).add("tags", T.ArrayType(T.IntegerType()))
    return map_rows(texts.select("text", "toxic"), cut, schema)


def fit_field(windows: list[tuple[list[str], list[int]]], features: list[str], rounds: int = 150) -> tuple[dict[str, float], float, np.ndarray]:
    """Weights, bias and state steps that make the windows' tags most likely, by gradient ascent.

    The gradient is the observed less the expected number of uses of each weight.  Forward-backward
    gives the expected number, for all windows side by side.  Places that a shorter window lacks say
    nothing about the others and count nowhere.
    """
    number = {feature: k for k, feature in enumerate(features)}
    unused = len(features)
    used = np.array([[([number[f] for f in word_features(word) if f in number] + [unused] * 3)[:3] for word in words] + [[unused] * 3] * (WINDOW - len(words)) for words, _ in windows])
    tags = np.array([[*tags, *[0] * (WINDOW - len(tags))] for _, tags in windows])
    present = np.arange(WINDOW) < np.array([[len(words)] for words, _ in windows])
    seen = np.array([[((tags[:, :-1] == a) & (tags[:, 1:] == b) & present[:, 1:]).sum() for b in (0, 1)] for a in (0, 1)])
    weights, bias, steps = np.zeros(unused + 1), -3.0, np.zeros((2, 2))
    square = [np.zeros_like(weights), 0.0, np.zeros_like(steps)]
    for _ in range(rounds):
        toxic = np.exp(np.clip(weights[used].sum(axis=2) + bias, -30, 30))
        factors = np.stack([np.ones_like(toxic), toxic], axis=2)
        step = np.exp(steps)
        forward, backward = np.empty_like(factors), np.ones_like(factors)
        forward[:, 0] = factors[:, 0]
        for t in range(1, WINDOW):
            forward[:, t] = np.where(present[:, t, None], forward[:, t - 1] @ step * factors[:, t], 1.0)
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(WINDOW - 2, -1, -1):
            backward[:, t] = np.where(present[:, t + 1, None], (backward[:, t + 1] * factors[:, t + 1]) @ step.T, 1.0)
            backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
        share = forward * backward
        missing = (tags - share[:, :, 1] / share.sum(axis=2)) * present
        pairs = forward[:, :-1, :, None] * step * (factors * backward)[:, 1:, None, :]
        pairs *= present[:, 1:, None, None] / pairs.sum(axis=(2, 3), keepdims=True)
        by_feature = np.bincount(used.ravel(), weights=np.repeat(missing.ravel(), 3), minlength=unused + 1)
        by_feature[unused] = 0
        slopes = [by_feature - 0.1 * weights, missing.sum(), seen - pairs.sum(axis=(0, 1)) - 0.1 * steps]
        square = [old + slope**2 for old, slope in zip(square, slopes, strict=True)]
        weights, bias, steps = (value + 0.5 * slope / np.sqrt(total + 1e-8) for value, slope, total in zip((weights, bias, steps), slopes, square, strict=True))
    return dict(zip(features, weights[:-1].tolist(), strict=True)), float(bias), steps


def word_odds(words: list[str], model: ToxicityModel, cached: dict[str, float]) -> list[float]:
    """Odds that each word is toxic, given all words: the marginals of forward-backward.

    With two states, each pass needs only the ratio of toxic to clean.
    """
    (stay, turn), (back, go_on) = model.steps
    factors = []
    for word in words:
        factor = cached.get(word)
        if factor is None:
            if len(cached) > 500_000:
                cached.clear()
            factor = cached[word] = math.exp(min(30.0, model.bias + sum(model.weights.get(f, 0.0) for f in word_features(word))))
        factors.append(factor)
    odds, ratio = [], 1.0
    for k, factor in enumerate(factors):
        ratio = factor * (turn + ratio * go_on) / (stay + ratio * back) if k else factor
        odds.append(ratio)
    ratio = 1.0
    for k in range(len(factors) - 1, 0, -1):
        following = factors[k] * ratio
        ratio = (back + go_on * following) / (stay + turn * following)
        odds[k - 1] *= ratio
    return odds


def tag_documents(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``docs``, its score (0 to 1) and ``spans`` of toxic words (start, end).

    A document's score rises with the odds of its most toxic word, whose logarithm goes through a
    logistic function.  Odds are not summed: the small ones of many clean words would make long texts
    toxic.  A text without words has the lowest score.  Spans are code points, end exclusive, of words
    more likely toxic than not.
    """

    def tag(rows: Iterator[tuple]) -> Iterator[tuple]:
        cached: dict[str, float] = {}
        for text, *kept in rows:
            words = lowered(text)
            odds = word_odds(WORD.findall(words), model, cached)
            evidence = math.log(max([1e-6, *odds]))
            spans = [{"start": m.start(), "end": m.end()} for m, o in zip(WORD.finditer(words), odds, strict=True) if o > 1] if evidence > 0 else []
            yield *kept, 1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope * evidence + model.offset)))), spans

    span = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    schema = T.StructType([docs.schema[name] for name in keep]).add("score", T.DoubleType()).add("spans", T.ArrayType(span))
    return map_rows(docs.select(F.col("text").alias("_text"), *keep), tag, schema)


def fit_toxicity(texts: DataFrame, *, most_features: int = 5000, most_windows: int = 40_000) -> ToxicityModel:
    """A model from ``texts`` (text, toxic 0 or 1).

    ``most_features`` bounds the features, those most typical of toxic documents.  They are chosen among
    20 times as many, the most typical before copies of documents are told apart.  And
    ``most_windows`` the word windows that the weights are fitted on.  Rows without a label are
    ignored.  Without toxic or without clean rows nothing can be learned, and every score is the
    share of toxic rows.
    """
    texts = texts.where("toxic is not null").select("text", "toxic")
    toxic, clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1) if toxic + clean else 0.01
        return ToxicityModel({}, -10.0, ((1.0, 1.0), (1.0, 1.0)), 0.0, math.log(share / (1 - share)))
    prior = toxic / (toxic + clean)
    typical = typical_features(feature_counts(texts), prior)
    found = {row.feature for row in typical.orderBy(F.desc("evidence"), "feature").limit(20 * most_features).collect()}
    typical = typical_features(context_counts(texts, found), prior)
    features = [row.feature for row in typical.orderBy(F.desc("evidence"), "feature").limit(most_features).collect()]
    # A beginning with more evidence stands for all words that start with it, new ones included.
    place = {feature: k for k, feature in enumerate(features)}
    features = [f for k, f in enumerate(features) if not any(place.get(f"{f[:n]}-", k) < k for n in BEGINNINGS)]
    markers = set(features)
    windows = [(row.words, row.tags) for row in labelled_windows(texts, markers, seed_rate=20).orderBy(F.xxhash64("words")).limit(most_windows).collect()]
    if not windows:
        windows = [(["a"] * WINDOW, [0] * WINDOW)]
    weights, bias, steps = fit_field(windows, features)
    step = np.exp(steps).tolist()
    return ToxicityModel({f: w for f, w in weights.items() if abs(w) > 1e-3}, bias, ((step[0][0], step[0][1]), (step[1][0], step[1][1])), 1.0, 0.0)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learned_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000) -> ToxicityModel:
    """A model from at most ``most_documents`` labelled documents outside the held-out fifth."""
    chosen = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(most_documents)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the place of each toxic word."""
    docs = read_table(spark, tables_dir, "documents")
    scored = tag_documents(docs, learned_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
