"""Rank documents by the words they share with search items, exactly, through trees of common words.

Only the words of the items matter, so a document is reduced to those it holds.  Put in order of
frequency, these lists begin alike, and documents with the same beginning share a branch of a tree.  Every
branch knows the most uses of each word and the smallest length factor below it.  From these follows the
highest score that a document of the branch can have, so most branches are left out for most items.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.config import new_run_folder
from reelstate.llm.rows import map_rows
from reelstate.sources.tables import read_table

# Letters, digits and all bytes of non-ASCII characters stay; A-Z becomes a-z; the rest separates terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b) in string.ascii_lowercase + string.digits else b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))
BRANCH_LEVELS = 12
LEAF_DOCS = 128


def split_terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class TermTree(NamedTuple):
    """Documents in the order of their branches, and the nodes of the tree, parents before children.

    ``entries`` bounds each document's part of ``terms`` and ``uses``.  ``first`` and ``last`` are a node's
    documents, ``children`` its nodes.  ``holders`` lists, for each term from ``held``, the nodes below
    which it occurs, and ``most`` the most uses there.
    """

    docs: list
    factors: np.ndarray
    entries: np.ndarray
    terms: np.ndarray
    uses: np.ndarray
    first: list[int]
    last: list[int]
    children: list[range]
    least_factor: np.ndarray
    held: np.ndarray
    holders: np.ndarray
    most: np.ndarray


def term_tree(docs: list, factors: np.ndarray, sizes: np.ndarray, terms: np.ndarray, uses: np.ndarray, n_terms: int) -> TermTree:
    """The tree of ``docs``, whose ``terms`` (numbered by frequency) follow each other, ``sizes`` of them per document."""
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(docs)), sizes)
    by_frequency = np.lexsort((terms, owner))
    terms, uses = terms[by_frequency], uses[by_frequency]
    beginnings = np.full((len(docs), BRANCH_LEVELS), -1, dtype=np.int64)
    place = np.arange(len(terms)) - starts[owner]
    leading = place < BRANCH_LEVELS
    beginnings[owner[leading], place[leading]] = terms[leading]
    order = np.lexsort(beginnings.T[::-1])
    beginnings, sizes = beginnings[order], sizes[order]
    entries = np.append(0, np.cumsum(sizes))
    taken = np.repeat(starts[order] - entries[:-1], sizes) + np.arange(len(terms))
    terms, uses, factors = terms[taken], uses[taken], factors[order]

    first, last, level, children = [0], [len(docs)], [0], []
    node = 0
    while node < len(first):
        begin, end, depth = first[node], last[node], level[node]
        before = len(first)
        if end - begin > LEAF_DOCS and depth < BRANCH_LEVELS:
            column = beginnings[begin:end, depth]
            cuts = [begin, *(np.flatnonzero(column[1:] != column[:-1]) + begin + 1).tolist(), end]
            first += cuts[:-1]
            last += cuts[1:]
            level += [depth + 1] * (len(cuts) - 1)
        children.append(range(before, len(first)))
        node += 1

    # A term's most uses below a node: the most among its documents, which lie side by side.
    nodes, held_terms, most = [], [], []
    for node, (begin, end) in enumerate(zip(first, last, strict=True)):
        part = slice(entries[begin], entries[end])
        if part.start < part.stop:
            below = np.zeros(n_terms, dtype=np.int64) if end - begin > LEAF_DOCS else None
            if below is not None:
                np.maximum.at(below, terms[part], uses[part])
                present = np.flatnonzero(below)
                peak = below[present]
            else:
                sort = np.lexsort((uses[part], terms[part]))
                ordered = terms[part][sort]
                ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
                present, peak = ordered[ends], uses[part][sort][ends]
            held_terms.append(present)
            most.append(peak)
            nodes.append(np.full(len(present), node))
    held_terms, most, nodes = (np.concatenate(part) if part else np.zeros(0, dtype=np.int64) for part in (held_terms, most, nodes))
    by_term = np.argsort(held_terms, kind="stable")
    held = np.searchsorted(held_terms[by_term], np.arange(n_terms + 1))
    least = np.array([factors[begin:end].min() if begin < end else 1 for begin, end in zip(first, last, strict=True)])
    return TermTree([docs[k] for k in order.tolist()], factors, entries, terms, uses, first, last, children, least, held, nodes[by_term], most[by_term])


def gain(uses: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What a term's uses are worth in a document with a length factor, before the term's weight."""
    return (1_000_000_000 * uses) // (1000 * uses + 20 * factors)


def best_documents(tree: TermTree, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, object]]:
    """The ``k`` highest scores above 0 for an item of ``terms``, as (score, document), equal scores by document.

    ``weights`` holds a weight for every term of the tree.  The search goes down the most promising
    branch first and leaves out those that can't reach the k-th score so far.
    """
    limit = np.zeros(len(tree.first), dtype=np.int64)
    for term in terms.tolist():
        part = slice(tree.held[term], tree.held[term + 1])
        at = tree.holders[part]
        limit[at] += weights[term] * gain(tree.most[part], tree.least_factor[at])
    own = np.zeros(len(weights), dtype=np.int64)
    own[terms] = weights[terms]
    limits = limit.tolist()
    best: list[tuple[int, object]] = []
    least = 1
    stack = [0]
    while stack:
        node = stack.pop()
        if limits[node] < least:
            continue
        below = tree.children[node]
        if below:
            stack += sorted((child for child in below if limits[child] >= least), key=limits.__getitem__)
            continue
        begin, end = tree.first[node], tree.last[node]
        part = slice(tree.entries[begin], tree.entries[end])
        worth = own[tree.terms[part]]
        used = np.flatnonzero(worth)
        doc = np.searchsorted(tree.entries[begin : end + 1], used + part.start, side="right") - 1
        points = worth[used] * gain(tree.uses[part][used], tree.factors[begin + doc])
        scores = np.zeros(end - begin, dtype=np.int64)
        np.add.at(scores, doc, points)
        found = np.flatnonzero(scores >= least)
        if len(found):
            best = sorted([*best, *((score, tree.docs[begin + d]) for score, d in zip(scores[found].tolist(), found.tolist(), strict=True))], key=lambda hit: (-hit[0], hit[1]))[:k]
            if len(best) == k:
                least = best[-1][0]
    return best


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the terms among ``numbers`` that each document holds, with their uses."""

    def reduce_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = split_terms(text)
            uses: dict[int, int] = {}
            for number in filter(None, map(numbers.get, found)):
                uses[number] = uses.get(number, 0) + 1
            yield doc_id, len(found), [number - 1 for number in uses], list(uses.values())

    numbers = {term: number + 1 for term, number in numbers.items()}  # no term is numbered 0, which filter() drops
    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema["doc_id"]]).add("n_terms", T.LongType()).add("terms", ints).add("uses", ints)
    return map_rows(docs.where("doc_id is not null").select("doc_id", "text"), reduce_texts, schema)


def search_vectors(vectors: DataFrame, items: list[np.ndarray], rank: np.ndarray, weights: np.ndarray, documents: int, length: int, k: int, tree_entries: int) -> DataFrame:
    """item (its place in ``items``), doc_id and score of the best documents of each tree, from ``term_vectors``.

    ``rank`` gives the place of each term by frequency, by which ``items`` and ``weights`` name it.
    """

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        size = 0

        def searched() -> Iterator[tuple]:
            ids, n_terms, terms, uses = zip(*held, strict=True)
            factors = 50 + 50 * np.array(n_terms, dtype=np.int64) * documents // length
            sizes = np.array([len(part) for part in terms])
            tree = term_tree(list(ids), factors, sizes, rank[[t for part in terms for t in part]], np.array([u for part in uses for u in part], dtype=np.int64), len(weights))
            for item, own in enumerate(items):
                for score, doc_id in best_documents(tree, own, weights, k):
                    yield item, doc_id, score

        for row in rows:
            held.append(row)
            size += len(row[2])
            if size > tree_entries:
                yield from searched()
                held, size = [], 0
        if held:
            yield from searched()

    schema = T.StructType().add("item", T.IntegerType()).add("doc_id", vectors.schema["doc_id"].dataType).add("score", T.LongType())
    return map_rows(vectors.where(F.size("terms") > 0).select("doc_id", "n_terms", "terms", "uses"), search, schema, chunk_rows=4096)


def search_block(docs: DataFrame, items: DataFrame, k: int, tree_entries: int) -> DataFrame:
    """``search_documents`` for items few enough for one task to hold their terms."""
    spark = docs.sparkSession
    wanted: dict[object, set[bytes]] = {}
    for item_id, text in items.select("item_id", "text").collect():
        wanted.setdefault(item_id, set()).update(split_terms(text))
    path = f"{new_run_folder(spark, 'lexical-search')}/vectors"
    terms = sorted(set().union(*wanted.values()))
    term_vectors(docs, {term: number for number, term in enumerate(terms)}).write.parquet(path)
    vectors = spark.read.parquet(path)
    documents, length = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(terms), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    by_frequency = np.argsort(-holding, kind="stable")
    rank = np.empty_like(by_frequency)
    rank[by_frequency] = np.arange(len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding[by_frequency].tolist()], dtype=np.int64)
    number = dict(zip(terms, rank.tolist(), strict=True))
    own = [np.array(sorted(number[t] for t in item), dtype=np.int64) for item in wanted.values()]
    own = [part[weights[part] > 0] for part in own]
    found = search_vectors(vectors, own, rank, weights, documents, max(1, length), k, tree_entries)
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    ids = spark.createDataFrame(list(enumerate(wanted)), T.StructType().add("item", T.IntegerType()).add("item_id", items.schema["item_id"].dataType))
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, *, block_chars: int = 20_000_000, tree_entries: int = 2_000_000) -> DataFrame:
    """The ``k`` best of all ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A document scores by the item's terms it holds: rare terms weigh more, further uses count less
    and less, and the more so the longer the text is.  Only scores above 0 are returned, equal ones by
    doc_id.  Items are searched in blocks of about ``block_chars`` characters, and a task holds trees of
    about ``tree_entries`` terms.

    Null texts have no terms.  Documents without an id are left out; rows that repeat an id are documents
    of their own.  Items that share an id are one item with the terms of all.  Other columns are ignored.
    """
    blocks = int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // block_chars + 1
    parts = [search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k, tree_entries) for block in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def ranked_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, which show where benchmark text may have leaked into the corpus."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
