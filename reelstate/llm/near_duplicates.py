"""Groups of near-duplicate documents, found by banded MinHash and odd sketches, confirmed exactly.

Equal sets of shingles are one class from the start.  Among the classes, MinHash bands gather likely
matches in buckets.  Each member of a bucket is first compared with one other member only, its
centre, which joins large groups of copies at a cost in proportion to their size.  Members that are
still in different groups are then compared with each other.  In both steps an odd sketch estimates
the likeness first.  Groups that may be linked by it are gathered, and their full sets compared block
by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.config import ensure_checkpoint_dir
from reelstate.llm.rows import map_rows
from reelstate.llm.words import mix, shingle_hashes
from reelstate.sources.tables import read_table

# 32 bands of 5 samples: two documents that share 0.8 of their shingles miss each other once in 300,000.
BANDS, SAMPLES_PER_BAND = 32, 5
SAMPLES = BANDS * SAMPLES_PER_BAND
SKETCH_BITS = 512
# Pairs are confirmed down to estimates this far below the bound, so sketches lose fewer links than the bands do.
SKETCH_MARGIN = 0.2
FACTORS, SHIFTS = np.random.default_rng(81).integers(1, 2**63, (2, SAMPLES), dtype=np.uint64) | np.uint64(1)
PLACES = np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 1 << 20


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of SAMPLES hash functions over a set of shingle hashes."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 1024):
        part = hashes[start : start + 1024]
        np.minimum(least, (FACTORS[:, None] * part + SHIFTS[:, None]).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, SAMPLES_PER_BAND).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap with a bit set where an odd number of samples fall; equal samples of two texts cancel out in its XOR."""
    places = (mix(samples + PLACES) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Set bits expected in the XOR of the sketches of two texts of this similarity."""
    return round(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def signatures(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """doc_id, n_shingles, and for texts with words a digest of the shingle set, band keys and odd sketch."""

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashes = shingle_hashes(text, words_per_shingle)
            if len(hashes):
                samples = min_hashes(hashes)
                yield doc_id, len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), band_keys(samples).tolist(), odd_sketch(samples).tolist()
            else:
                yield doc_id, 0, None, None, None

    longs = T.ArrayType(T.LongType())
    schema = T.StructType().add("doc_id", T.LongType()).add("n_shingles", T.LongType()).add("digest", T.BinaryType()).add("bands", longs).add("sketch", longs)
    return map_rows(docs.select("doc_id", "text"), sign, schema)


def differing_bits(a: Column, b: Column) -> Column:
    return reduce(Column.__add__, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_BITS // 64)))


def confirmed_links(pairs: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of which the full shingle sets share ``percent`` of their union."""

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, shingle_hashes(text, words_per_shingle).view(np.int64)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    schema = T.StructType().add("doc_id", T.LongType()).add("shingles", T.ArrayType(T.LongType()))
    full = map_rows(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), sets, schema).checkpoint()
    left, right = (full.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in ("a", "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * percent).select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """node and ``least``, the smallest node that it is linked with by any path, for nodes of ``links`` (a, b).

    Each round points all neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller ones.  Paths shorten by a constant factor in a round, so long
    chains need few.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).where("node <> least").distinct().checkpoint()
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.unionByName(edges.select(F.col("least").alias("node"), "least").distinct())
        state = seen
        both = edges.unionByName(edges.select(F.col("least").alias("node"), F.col("node").alias("least")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("least")).alias("lowest"))
        larger = both.join(lowest, "node").where("least > node").select(F.col("least").alias("node"), F.col("lowest").alias("least")).distinct()
        lowest = larger.groupBy("node").agg(F.min("least").alias("lowest"))
        smaller = larger.join(lowest, "node").where("least <> lowest").select(F.col("least").alias("node"), F.col("lowest").alias("least"))
        edges = smaller.unionByName(lowest.select("node", F.col("lowest").alias("least"))).distinct().checkpoint()


def centre_pairs(members: DataFrame, most_bits: int, percent: int) -> DataFrame:
    """Each document with the smallest centre of its buckets, where sketches and sizes allow a link.

    A bucket's centre is its smallest document.  One pair per document is enough to join large
    groups; what it leaves apart is compared afterwards.
    """
    centres = members.groupBy("bucket").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("centre"))
    pairs = members.join(centres, "bucket").where(F.col("doc_id") > F.col("centre.doc_id"))
    return pairs.where(could_link(most_bits, percent)).select(F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b")).groupBy("b").agg(F.min("a").alias("a"))


def could_link(most_bits: int, percent: int) -> Column:
    own, other = F.col("n_shingles"), F.col("centre.n_shingles")
    return (F.least(own, other) * 100 >= F.greatest(own, other) * percent) & (differing_bits(F.col("sketch"), F.col("centre.sketch")) <= most_bits)


def paired_blocks(rows: DataFrame, key: str, weight: Column, most: int) -> DataFrame:
    """``rows`` (doc_id, group and others) dealt so that any two with the same ``key`` meet in one block (key, low, high).

    The rows of a key are split into parts of about ``most`` in ``weight``, and a block holds two
    parts, so no task holds a whole large key.  Keys with one group only are left out.
    """
    totals = rows.groupBy(key).agg(F.sum(weight).alias("total"), F.min("group").alias("least"), F.max("group").alias("greatest"))
    parts = totals.where("least < greatest").select(key, F.ceil(F.col("total") / most).cast("int").alias("parts"))
    mixed = rows.join(parts, key).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    dealt = mixed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = [name for name in rows.columns if name != key]
    return dealt.select(F.col(key).alias("key"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *others)


def sketch_search(most_bits: int, percent: int) -> Callable:
    """Finds the documents of a block that may be linked with its k-th one by their sizes and sketches."""

    def prepare(sizes: Sequence[int], sketches: Sequence[list[int]]) -> Callable[[int], np.ndarray]:
        size, sketch = np.array(sizes), np.array(sketches).view(np.uint64)  # bits of a signed number are counted without its sign

        def near(k: int) -> np.ndarray:
            close = np.flatnonzero(np.minimum(size, size[k]) * 100 >= np.maximum(size, size[k]) * percent)
            return close[np.bitwise_count(sketch[close] ^ sketch[k]).sum(axis=1) <= most_bits]

        return near

    return prepare


def shingle_search(percent: int) -> Callable:
    """Finds the documents of a block that are linked with its k-th one, by an index of their full sets."""

    def prepare(shingles: Sequence[bytes]) -> Callable[[int], np.ndarray]:
        sets = [np.frombuffer(held, np.uint64) for held in shingles]
        size = np.array([len(held) for held in sets])
        everything = np.concatenate(sets)
        order = np.argsort(everything, kind="stable")
        values, owners = everything[order], np.repeat(np.arange(len(sets)), size)[order]

        def near(k: int) -> np.ndarray:
            first = np.searchsorted(values, sets[k], "left")
            held = np.searchsorted(values, sets[k], "right") - first
            places = np.repeat(first - np.cumsum(held) + held, held) + np.arange(held.sum())
            shared = np.bincount(owners[places], minlength=len(sets))
            return np.flatnonzero(shared * 100 >= (size + size[k] - shared) * percent)

        return near

    return prepare


def bridges(blocks: DataFrame, search: Callable) -> DataFrame:
    """Pairs (a, b) found by ``search`` that join the groups of each of ``blocks``, none that joins what is joined.

    There are fewer pairs than groups, however many documents are alike.  Two documents of different
    groups are never both in the largest group, so only the others are looked up.
    """

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, block in groupby(rows, key=lambda row: row[:3]):
            ids, groups, *features = list(zip(*block, strict=True))[3:]
            label = np.unique(groups, return_inverse=True)[1]
            near = search(*features)
            for k in np.flatnonzero(label != np.bincount(label).argmax()):
                found = near(k)
                found = found[label[found] != label[k]]
                met, first = np.unique(label[found], return_index=True)
                yield from ((ids[k], ids[b]) for b in found[first])
                label[np.isin(label, met)] = label[k]

    ordered = blocks.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return map_rows(ordered, join, T.StructType().add("a", T.LongType()).add("b", T.LongType()))


def links_between_groups(likely: DataFrame, groups: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links that join different ``groups`` (node, least) within the same part of ``likely`` (node, least).

    Each document's full set is moved once for each block of its part, not once for each pair.
    """

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashes = shingle_hashes(text, words_per_shingle)
            yield doc_id, len(hashes), hashes.tobytes()

    parts = likely.select(F.col("node").alias("doc_id"), F.col("least").alias("part"))
    grouped = parts.join(groups, parts["doc_id"] == groups["node"], "left").select("doc_id", "part", F.coalesce("least", "doc_id").alias("group"))
    mixed = grouped.groupBy("part").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("part")
    wanted = grouped.join(mixed, "part").checkpoint()
    schema = T.StructType().add("doc_id", T.LongType()).add("size", T.LongType()).add("shingles", T.BinaryType())
    full = map_rows(docs.select("doc_id", "text").join(wanted.select("doc_id"), "doc_id", "left_semi"), sets, schema).dropDuplicates(["doc_id"])
    held = wanted.join(full, "doc_id").select("doc_id", "group", "part", "size", "shingles").checkpoint()
    blocks = paired_blocks(held, "part", F.col("size"), BLOCK_SHINGLES).drop("size")
    return bridges(blocks, shingle_search(percent))


def near_duplicate_groups(docs: DataFrame, *, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id bigint, text).

    Documents are linked when their sets of shingles share at least ``percent`` of their union;
    component_id is the smallest doc_id that links lead to, and ``kept`` marks the document that
    has it.  A text without words, or a null one, is linked with nothing.  Repeated rows have the
    same result each; rows without an id are kept and have no component.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    most_bits = most_differing_bits(percent / 100 - SKETCH_MARGIN)
    signed = signatures(docs, words_per_shingle).checkpoint()
    usable = signed.where("doc_id is not null and digest is not null")
    classes = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("first"))
    members = classes.select("first.doc_id", "first.n_shingles", "first.sketch", F.explode("first.bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1").select("bucket")
    members = members.join(shared, "bucket").checkpoint()

    # One pair for each document joins the large groups; only what stays apart is compared in full.
    links = confirmed_links(centre_pairs(members, most_bits, percent).checkpoint(), docs, words_per_shingle, percent).checkpoint()
    groups = connected_groups(links)
    grouped = members.join(groups, members["doc_id"] == groups["node"], "left").select("bucket", "doc_id", F.coalesce("least", "doc_id").alias("group"), "n_shingles", "sketch")
    likely = bridges(paired_blocks(grouped, "bucket", F.lit(1), BLOCK_ROWS), sketch_search(most_bits, percent))
    likely = connected_groups(links.unionByName(likely))
    between = links_between_groups(likely, groups, docs, words_per_shingle, percent)
    groups = connected_groups(links.unionByName(between))

    first = classes.select("digest", F.col("first.doc_id").alias("node")).join(groups, "node", "left").select("digest", F.coalesce("least", "node").alias("component"))
    found = signed.join(first, "digest", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by runs of four words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words_per_shingle=4)
