"""Score texts with a Katz backoff language model learned from the corpus.

Every word is predicted from the word before it, or, where the two never met, by how often it occurs.
Counts are discounted by Good-Turing estimates; what that sets free goes to the lower order, weighted
so that the probabilities after every word add up to one.

The model is stored in three tables: ``words`` has the count of each word, ``pairs`` that of each pair, and
``contexts`` the backoff weight of each first word.  Pairs lie in buckets that follow from their second
word.  Both learning and scoring first reduce a chunk of texts to its different pairs.  A pair therefore
reaches its bucket once per chunk, however often it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelstate.config import new_run_folder
from reelstate.llm.rows import map_rows
from reelstate.llm.words import hash_words, mix, split_words
from reelstate.sources.tables import read_table

END = np.zeros(1, dtype=np.uint64)  # stands for the end of a text, and before its first word
DISCOUNTED = 5  # counts above this lose half an occurrence each
SHORT_NAMES = 262_144
OF_TEXT, OF_UNSEEN = range(2)
LONG = T.LongType()


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Share that counts 0 to DISCOUNTED keep; ``kinds[r]`` is how many n-grams occur r times.

    Where the estimates are unusable, as in small corpora, half an occurrence is taken instead.
    """
    keep = np.array([0.0, *((r - 0.5) / r for r in range(1, DISCOUNTED + 1))])
    if kinds[1 : DISCOUNTED + 2].all():
        beyond = (DISCOUNTED + 1) * kinds[DISCOUNTED + 1] / kinds[1]
        r = np.arange(1, DISCOUNTED + 1)
        turing = ((r + 1) * kinds[r + 1] / (r * kinds[r]) - beyond) / (1 - beyond) if beyond < 1 else np.zeros(DISCOUNTED)
        if ((turing > 0) & (turing < 1)).all():
            keep[1:] = turing
    return keep


def kept_counts(kinds: np.ndarray) -> np.ndarray:
    """What counts 0 to DISCOUNTED are worth after the discount."""
    return discounts(kinds) * np.arange(DISCOUNTED + 1)


def worth(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """``counts`` after the discount."""
    return np.where(counts > DISCOUNTED, counts - 0.5, kept[np.minimum(counts, DISCOUNTED)])


def word_counts(texts: DataFrame) -> DataFrame:
    """word (its hash) and n over all ``texts`` (text) and their ends, added up within each task first."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: list[np.ndarray] = []
        size = 0

        def emptied() -> Iterator[tuple]:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return zip(words.view(np.int64).tolist(), counts.tolist(), strict=True)

        for (text,) in rows:
            held += [hash_words(split_words(text)), END]
            size += len(held[-2]) + 1
            if size > 4_000_000:
                yield from emptied()
                held, size = [], 0
        if size:
            yield from emptied()

    return map_rows(texts.select("text"), count, T.StructType().add("word", LONG).add("n", LONG), chunk_rows=4096).groupBy("word").agg(F.sum("n").alias("n"))


class BackoffModel(NamedTuple):
    """Where the tables of a model lie, and what holds for all of its words."""

    folder: str
    buckets: int
    tokens: int  # in training
    floor: float  # what the plain estimate adds to all counts together
    unknown: float  # probability of a word that training lacks
    kept: np.ndarray  # worth of the lowest word counts after the discount
    kept_pairs: np.ndarray  # the same for pairs
    common: dict[int, int]  # counts of words whose pairs are spread over all buckets
    frequent: np.ndarray  # hashes of the words with short names, by which the tables know them


def to_planes(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed: their lowest bytes, then the next ones, because bytes that are mostly equal compress well side by side."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes())


def from_planes(planes: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(planes), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def to_steps(numbers: np.ndarray) -> bytes:
    """``numbers`` as ``to_planes`` of the steps between neighbours, which are small where they ascend."""
    return to_planes(np.diff(numbers, prepend=numbers.dtype.type(0)))


def from_steps(planes: bytes, kind: type) -> np.ndarray:
    return np.cumsum(from_planes(planes, kind), dtype=kind)


def short_names(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Small numbers for the ``frequent`` words (sorted hashes), which compress better; others keep their hash but for its top bit."""
    place = np.searchsorted(frequent, words)
    known = frequent[np.minimum(place, len(frequent) - 1)] == words if len(frequent) else np.zeros(len(words), dtype=bool)
    return np.where(known, place.astype(np.uint64), words | np.uint64(1 << 63))


def chunks(rows: Iterator[tuple], frequent: np.ndarray, chunk_tokens: int) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of some of ``rows`` (id, text), and for each of their tokens the word before it, itself, and its text's place."""
    ids: list = []
    held: list[np.ndarray] = []
    size = 0

    def chunk() -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        end, *named = np.split(short_names(np.concatenate([END, *held]), frequent), np.cumsum([1, *map(len, held[:-1])]))
        first = np.concatenate([part for words in named for part in (end, words)])
        second = np.concatenate([part for words in named for part in (words, end)])
        return ids, first, second, np.repeat(np.arange(len(held)), [len(words) + 1 for words in held])

    for doc_id, text in rows:
        ids.append(doc_id)
        held.append(hash_words(split_words(text)))
        size += len(held[-1]) + 1
        if size > chunk_tokens:
            yield chunk()
            ids, held, size = [], [], 0
    if held:
        yield chunk()


def different_pairs(first: np.ndarray, second: np.ndarray, model: BackoffModel) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """The pairs of a chunk's tokens by bucket, with the number of each token's pair and the uses of each pair.

    Each bucket is (bucket, number of pairs, words, places of the pairs' second words there, places of the first).
    """
    words, codes = np.unique(np.concatenate([first, second]), return_inverse=True)
    pairs, pair, uses = np.unique(codes[len(first) :] * len(words) + codes[: len(first)], return_inverse=True, return_counts=True)
    seconds, firsts = np.divmod(pairs, len(words))
    spread = np.isin(words, np.array(list(model.common), dtype=np.int64).view(np.uint64))[seconds]
    bucket = np.where(spread, mix(words[seconds] * np.uint64(0x9E3779B97F4A7C15) + words[firsts]), mix(words)[seconds]) % np.uint64(model.buckets)
    order = np.argsort(bucket, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=model.buckets)).tolist()
    parts = []
    for k, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
        if start < end:
            chosen = order[start:end]
            own, places = np.unique(np.concatenate([seconds[chosen], firsts[chosen]]), return_inverse=True)
            parts.append((k, end - start, to_steps(words[own]), *(to_steps(part.astype(np.uint32)) for part in np.split(places, 2))))
    return parts, number[pair], uses[order]


def unpacked(words: bytes, seconds: bytes, firsts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Second and first words of the pairs in one bucket of a chunk."""
    known = from_steps(words, np.uint64)
    return known[from_steps(seconds, np.uint32)], known[from_steps(firsts, np.uint32)]


def pair_counts(texts: DataFrame, model: BackoffModel, chunk_tokens: int) -> DataFrame:
    """One row per bucket: the pairs of ``texts`` (text) in the order of their second words, and how often they occur.

    ``words`` are all words of the bucket, ``seconds`` and ``firsts`` the places of the pairs' words there.
    ``kinds`` says how many pairs occur how often, up to a bound.
    """
    packed = T.StructType().add("bucket", T.IntegerType())
    for name in ("words", "seconds", "firsts", "counts"):
        packed = packed.add(name, T.BinaryType())

    def deal(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, first, second, _ in chunks(((None, text) for (text,) in rows), model.frequent, chunk_tokens):
            parts, _, uses = different_pairs(first, second, model)
            start = 0
            for bucket, size, *blobs in parts:
                yield bucket, *blobs, to_planes(uses[start : start + size].astype(np.uint32))
                start += size

    kind = T.StructType().add("times", T.IntegerType()).add("pairs", LONG)
    stored = T.StructType([*packed.fields, T.StructField("kinds", T.ArrayType(kind))])

    def merge(rows: pa.Table) -> pa.Table:
        columns = [rows[name].to_pylist() for name in packed.names[1:]]
        second, first = (np.concatenate(part) for part in zip(*map(unpacked, *columns[:3]), strict=True))
        counts = np.concatenate([from_planes(part, np.uint32) for part in columns[3]])
        words, codes = np.unique(np.concatenate([second, first]), return_inverse=True)
        pairs, pair = np.unique(codes[: len(second)] * len(words) + codes[len(second) :], return_inverse=True)
        total = np.bincount(pair, weights=counts).astype(np.int64)
        seconds, firsts = np.divmod(pairs, len(words))
        blobs = (to_steps(words), *(to_steps(part.astype(np.uint32)) for part in (seconds, firsts)), to_planes(total))
        kinds = np.bincount(np.minimum(total, DISCOUNTED + 2)).tolist()
        columns = [rows["bucket"][0].as_py(), *blobs, [{"times": times, "pairs": n} for times, n in enumerate(kinds)]]
        return pa.Table.from_arrays([pa.array([column], field.type) for column, field in zip(columns, to_arrow_schema(stored), strict=True)], schema=to_arrow_schema(stored))

    return map_rows(texts.select("text"), deal, packed, chunk_rows=4).groupBy("bucket").applyInArrow(merge, stored)


def second_counts(words: np.ndarray, seconds: np.ndarray, counts: np.ndarray, common: dict[int, int]) -> np.ndarray:
    """Count of each of ``words`` over all training text, where it is a second word of the bucket or common."""
    own = np.bincount(seconds, weights=counts, minlength=len(words)).astype(np.int64)
    if common:
        known = np.array(sorted(common.items()), dtype=np.int64)
        place = np.minimum(np.searchsorted(known[:, 0], words.view(np.int64)), len(known) - 1)
        own = np.where(known[place, 0] == words.view(np.int64), known[place, 1], own)
    return own


def bucket_contexts(pairs: DataFrame, model: BackoffModel) -> DataFrame:
    """word, the occurrences that discounts free after it in a bucket, and the ``mass`` of its followers there in the lower order."""
    schema = T.StructType().add("word", LONG).add("free", T.DoubleType()).add("mass", T.DoubleType())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, seconds, firsts, counts in zip(*(batch[name].to_pylist() for name in ("words", "seconds", "firsts", "counts")), strict=True):
                words, counts = from_steps(words, np.uint64), from_planes(counts, np.int64)
                seconds, firsts = from_steps(seconds, np.uint32), from_steps(firsts, np.uint32)
                lower = worth(second_counts(words, seconds, counts, model.common), model.kept) / model.tokens
                free = np.bincount(firsts, weights=counts - worth(counts, model.kept_pairs), minlength=len(words))
                mass = np.bincount(firsts, weights=lower[seconds], minlength=len(words))
                met = np.flatnonzero(np.bincount(firsts, minlength=len(words)))
                yield pa.RecordBatch.from_arrays([pa.array(column[met]) for column in (words.view(np.int64), free, mass)], schema=to_arrow_schema(schema))

    return pairs.select("words", "seconds", "firsts", "counts").mapInArrow(add_up, schema)


def fit_backoff(training: DataFrame, *, bucket_tokens: int = 3_000_000, chunk_tokens: int = 2_000_000) -> BackoffModel:
    """A model of all ``training`` texts (text), stored in a new folder on shared storage.

    A task holds the pairs of about ``chunk_tokens`` tokens when it counts them, and the different ones
    among about ``bucket_tokens`` when it adds up the counts.  Null texts are the end alone.
    """
    spark = training.sparkSession
    folder = new_run_folder(spark, "backoff")
    word_counts(training).write.option("compression", "zstd").parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    kinds = np.zeros(DISCOUNTED + 3)
    tokens = 0
    for row in counts.groupBy(F.least("n", F.lit(DISCOUNTED + 2)).alias("r")).agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect():
        kinds[row.r] = row.kinds
        tokens += row.n
    kept = kept_counts(kinds)
    freed = np.append(np.arange(DISCOUNTED + 1) - kept, [0.5, 0.5])
    # At most 16 words for each bucket can be this common.
    spread = counts.where(F.col("n") > bucket_tokens // 16).collect()
    frequent = np.sort(counts.orderBy(F.desc("n"), "word").limit(SHORT_NAMES).select("word").toArrow()["word"].to_numpy().view(np.uint64))
    names = short_names(np.array([row.word for row in spread], dtype=np.int64).view(np.uint64), frequent)
    common = dict(zip(names.view(np.int64).tolist(), (row.n for row in spread), strict=True))
    model = BackoffModel(folder, tokens // bucket_tokens + 1, tokens, 0.1 * (kinds.sum() + 1), float(freed @ kinds) / tokens if tokens else 1.0, kept, kept, common, frequent)

    pair_counts(training, model, chunk_tokens).write.option("compression", "zstd").parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    kinds = pairs.select(F.inline("kinds")).groupBy("times").agg(F.sum("pairs").alias("pairs")).collect()
    kept_pairs = kept_counts(np.bincount([row.times for row in kinds], weights=[row.pairs for row in kinds], minlength=DISCOUNTED + 3))
    model = model._replace(kept_pairs=kept_pairs)
    weight = F.log10(F.sum("free") / (1 - F.sum("mass")))
    bucket_contexts(pairs, model).groupBy("word").agg(weight.alias("weight")).write.option("compression", "zstd").parquet(f"{folder}/contexts")
    return model


def dealt_texts(docs: DataFrame, model: BackoffModel, chunk_tokens: int) -> DataFrame:
    """One row per chunk of ``docs`` (doc_id, text): its ids, the pairs each text uses, and the chunk's pairs by bucket.

    ``uses`` holds the sorted numbers ``text << 32 | pair``.
    """
    part = T.StructType().add("bucket", T.IntegerType())
    for name in ("words", "seconds", "firsts"):
        part = part.add(name, T.BinaryType())
    schema = T.StructType().add("chunk", T.StringType()).add("ids", T.ArrayType(docs.schema["doc_id"].dataType)).add("uses", T.BinaryType()).add("parts", T.ArrayType(part))

    def deal(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids, first, second, text in chunks(rows, model.frequent, chunk_tokens):
            parts, pair, _ = different_pairs(first, second, model)
            yield uuid.uuid4().hex, ids, to_steps(np.sort(text << 32 | pair)), [(bucket, *blobs) for bucket, _, *blobs in parts]

    return map_rows(docs.select("doc_id", "text"), deal, schema, chunk_rows=1)


def looked_up(dealt: DataFrame, model: BackoffModel) -> DataFrame:
    """chunk, bucket, and for its pairs there the counts of the pair, of its second word, and the first words never followed so."""
    asked = dealt.select("chunk", F.inline("parts"))
    schema = T.StructType().add("chunk", T.StringType()).add("bucket", T.IntegerType())
    for name in ("counts", "seconds", "unmet"):
        schema = schema.add(name, T.BinaryType())

    def look_up(asked: pa.Table, stored: pa.Table) -> pa.Table:
        keys, counts, words, word_counts = np.zeros(1, np.uint64), np.zeros(1, np.int64), END, np.zeros(1, np.int64)
        if stored.num_rows:
            words, counts = from_steps(stored["words"][0].as_py(), np.uint64), from_planes(stored["counts"][0].as_py(), np.int64)
            seconds, firsts = (from_steps(stored[name][0].as_py(), np.uint32) for name in ("seconds", "firsts"))
            word_counts = second_counts(words, seconds, counts, {})
            keys = words[seconds] * np.uint64(0x9E3779B97F4A7C15) + mix(words)[firsts]
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]

        def found(wanted: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            return np.where(known[place] == wanted, values[place], 0)

        answers = []
        for chunk, bucket, *blobs in zip(*(asked[name].to_pylist() for name in ("chunk", "bucket", "words", "seconds", "firsts")), strict=True):
            own = from_steps(blobs[0], np.uint64)
            seconds, firsts = (from_steps(blob, np.uint32) for blob in blobs[1:])
            pair = found(own[seconds] * np.uint64(0x9E3779B97F4A7C15) + mix(own)[firsts], keys, counts)
            second = second_counts(own, np.zeros(0, np.int64), np.zeros(0), model.common)
            second = np.where(second > 0, second, found(own, words, word_counts))[seconds]
            answers.append((chunk, bucket, to_planes(pair), to_planes(second), to_planes(own[firsts[pair == 0]])))
        return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*answers, strict=True), to_arrow_schema(schema), strict=True)] if answers else [pa.array([], field.type) for field in to_arrow_schema(schema)], schema=to_arrow_schema(schema))

    stored = dealt.sparkSession.read.parquet(f"{model.folder}/pairs")
    return asked.groupBy("bucket").cogroup(stored.groupBy("bucket")).applyInArrow(look_up, schema)


def text_sums(dealt: DataFrame, answers: DataFrame, model: BackoffModel) -> DataFrame:
    """Figures of each text but for what depends on backoff weights, told apart by ``role``.

    OF_TEXT: its tokens, known ones, and log10 probabilities.  OF_UNSEEN: a first word that the text has
    before words never learned after it, ``tokens`` times.
    """
    schema = T.StructType().add("doc_id", dealt.schema["ids"].dataType.elementType).add("role", T.IntegerType())
    for name, kind in (("word", LONG), ("tokens", LONG), ("known", LONG), ("base", T.DoubleType()), ("score", T.DoubleType())):
        schema = schema.add(name, kind)
    target = to_arrow_schema(schema)

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        ids = chunk["ids"].combine_chunks().flatten()
        uses = from_steps(chunk["uses"][0].as_py(), np.int64)
        text, pair = uses >> 32, uses & 0xFFFFFFFF
        in_order = answers.sort_by("bucket")
        count, own = (np.concatenate([from_planes(part, np.int64) for part in in_order[name].to_pylist()]) for name in ("counts", "seconds"))
        unmet = np.concatenate([from_planes(part, np.uint64) for part in in_order["unmet"].to_pylist()])
        lower = np.where(own > 0, worth(own, model.kept) / max(1, model.tokens), model.unknown)
        # After a text's words come the same words in other places, so dividing by the count of the second word comes to the same as by that of the first.
        by_pair = np.log10(np.where(count > 0, worth(count, model.kept_pairs), lower)) - np.log10(np.maximum(own, 1))
        sums = {
            "tokens": np.bincount(text, minlength=len(ids)),
            "known": np.bincount(text, weights=(own > 0)[pair], minlength=len(ids)).astype(np.int64),
            "base": np.bincount(text, weights=np.log10((own + 0.1) / (model.tokens + model.floor))[pair], minlength=len(ids)),
            "score": np.bincount(text, weights=by_pair[pair], minlength=len(ids)),
        }
        missed = np.flatnonzero(count[pair] == 0)
        first = unmet[(np.cumsum(count == 0) - 1)[pair[missed]]].view(np.int64)
        texts = {"doc_id": ids, "role": np.full(len(ids), OF_TEXT), **sums}
        unseen = {"doc_id": ids.take(pa.array(text[missed])), "role": np.full(len(missed), OF_UNSEEN), "word": first, "tokens": np.ones(len(missed), np.int64)}

        def table(columns: dict, length: int) -> pa.Table:
            return pa.Table.from_arrays([pa.array(columns[field.name]).cast(field.type) if field.name in columns else pa.nulls(length, field.type) for field in target], schema=target)

        return pa.concat_tables([table(texts, len(ids)), table(unseen, len(missed))])

    return dealt.select("chunk", "ids", "uses").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)


def score_texts(docs: DataFrame, model: BackoffModel, *, chunk_tokens: int = 2_000_000) -> DataFrame:
    """Scores of ``docs`` (doc_id, text) under a stored model.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.  Tokens are the words and
    one end per text.  ``base_score`` is the log10 probability by single tokens with a tenth added to
    each count; ``score`` is that of the backoff model.  Both treat all words that training lacks as
    one unknown word.

    A null or empty text is the end alone.  The figures of rows that share a doc_id add up, as those
    of one document in pieces.  Under a model of no texts all words are unknown.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "backoff-scores")
    dealt_texts(docs, model, chunk_tokens).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    dealt = spark.read.parquet(f"{folder}/chunks")
    text_sums(dealt, looked_up(dealt, model), model).write.option("compression", "zstd").parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    unseen = sums.where(F.col("role") == OF_UNSEEN).groupBy("doc_id", "word").agg(F.sum("tokens").alias("tokens"))
    weighted = unseen.join(spark.read.parquet(f"{model.folder}/contexts"), "word").select("doc_id", (F.col("tokens") * F.col("weight")).alias("score"))
    parts = sums.where(F.col("role") == OF_TEXT).select("doc_id", "tokens", "known", "base", "score").unionByName(weighted, allowMissingColumns=True)
    return parts.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"),
        F.sum("score").alias("score"),
    )


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a tenth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, fit_backoff(docs.where(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
