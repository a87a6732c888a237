"""Align the tokens of two tokenizers, and count in how many documents each pair of tokens overlaps.

For every pair of tokens an inverted index keeps bitmaps of the documents that hold it: one per binary digit
of how often they do.  Documents are indexed in blocks, each a row of a stored table.  The bitmaps of a pair
joined by OR count its documents.  Once the counts of all blocks are added up, each block's bitmaps lead
back from its pairs to the documents, which so collect what their pairs score.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelstate.config import new_run_folder
from reelstate.llm.byte_pairs import SPLIT_PATTERN
from reelstate.llm.rows import map_rows
from reelstate.sources.tables import read_table

# A single space between other characters: both tokenizers start a new token there, whatever surrounds it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"
WORDS_HELD = 250_000
DOC_SUMS = ("n_a", "n_b", "n_groups", "n_links")


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class TokenPairs:
    """Both tokenizers of one process, with the tokens of words met before."""

    def __init__(self, byte_level_file: str, pieces_file: str):
        with open(byte_level_file, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"] for token in stored["added_tokens"]}
        byte = visible_bytes()
        ranks = {bytes(map(byte.__getitem__, entry)): number for entry, number in stored["model"]["vocab"].items() if entry not in special}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        size = self.pieces.vocab_size()
        names = [self.pieces.id_to_piece(k) for k in range(size)]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(k) else name.replace(SPACE, " ").encode() for k, name in enumerate(names)]
        self.lengths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths_a[list(ranks.values())] = list(map(len, ranks))
        self.lengths_b = np.array(list(map(len, self.piece_bytes)))
        # An id's text with what may follow it: within a group, or at the end of the group's part.
        self.text_a = [f"{k}{mark}" for k in range(len(self.lengths_a)) for mark in ",|"]
        self.text_b = [f"{k}{mark}" for k in range(size) for mark in ",;"]
        self.words: dict[str, tuple[int, int, bytes, str] | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align the tokens of ``words``, encoded together, and keep each word's part of the result.

        A word is kept as its numbers of tokens, the codes of its links and the text of its groups, or
        as None if the pieces don't spell it.
        """
        joined = " ".join(words)
        ids_b = self.pieces.encode(joined)
        if b"".join(map(self.piece_bytes.__getitem__, ids_b)) != b" " + joined.encode():
            if len(words) > 1:
                for word in words:
                    self.learn([word])
            else:
                self.words[joined] = None
            return
        ids_a, ids_b = np.array(self.byte_level.encode_ordinary(" " + joined)), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        # Each stretch between neighbouring ends of either side lies in one token of each, and is a link.
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        codes = (ids_a[in_a] << 32 | ids_b[in_b]).tobytes()
        common_a, common_b = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a, ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        groups_a, groups_b = np.cumsum(common_a) - common_a, np.cumsum(common_b) - common_b
        parts = np.empty(len(ids_a) + len(ids_b), dtype=object)
        parts[np.arange(len(ids_a)) + np.searchsorted(groups_b, groups_a)] = list(map(self.text_a.__getitem__, (2 * ids_a + common_a).tolist()))
        parts[np.arange(len(ids_b)) + np.searchsorted(groups_a, groups_b, side="right")] = list(map(self.text_b.__getitem__, (2 * ids_b + common_b).tolist()))
        texts = parts.tolist()

        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        cut_a, cut_b, cut = (np.searchsorted(found, word_ends, side="right").tolist() for found in (ends_a, ends_b, ends))
        a = b = link = 0
        for word, next_a, next_b, next_link in zip(words, cut_a, cut_b, cut, strict=True):
            self.words[word] = next_a - a, next_b - b, codes[8 * link : 8 * next_link], "".join(texts[a + b : next_a + next_b])
            a, b, link = next_a, next_b, next_link

    def align(self, text: str) -> tuple[int, int, np.ndarray, str] | None:
        """Tokens of a space and ``text`` in both vocabularies, codes of their links (first id << 32 | second), and the groups as text.

        None if the pieces don't spell the text.
        """
        words = WORD_GAP.split(text)
        if len(self.words) > WORDS_HELD:
            self.words.clear()
        unknown = {word for word in words if word not in self.words}
        outer = {word for word in unknown if word[:1].isspace() or word[-1:].isspace()}
        for word in outer:  # white space at a text's ends would run into the space that joins words
            self.learn([word])
        if unknown - outer:
            self.learn(list(unknown - outer))
        found = list(map(self.words.__getitem__, words))
        if None in found:
            return None
        n_a, n_b, codes, groups = zip(*found, strict=True)
        return sum(n_a), sum(n_b), np.frombuffer(b"".join(codes), np.int64), "".join(groups)[:-1]


@lru_cache(maxsize=1)
def token_pairs(byte_level_file: str, pieces_file: str) -> TokenPairs:
    """The tokenizers of this Python process, which serve all of its tasks."""
    return TokenPairs(byte_level_file, pieces_file)


class Planes(NamedTuple):
    """Bitmaps without their empty bytes: ``bits`` is byte ``place`` of the bitmap for digit ``plane`` of pair ``pair``."""

    pair: np.ndarray
    place: np.ndarray
    plane: np.ndarray
    bits: np.ndarray


def joined_bits(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal ``keys`` starts, and its ``bits`` joined by OR."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return starts, np.bitwise_or.reduceat(bits, starts) if len(starts) else bits


def indexed(pair: np.ndarray, doc: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, Planes]:
    """In how many documents each pair occurs, and its bitmaps; the rows are ordered by pair, then document."""
    bit = (1 << (doc & 7)).astype(np.uint8)
    place = doc >> 3
    starts, held = joined_bits(pair << 32 | place, bit)
    documents = np.bincount(pair[starts], weights=np.bitwise_count(held)).astype(np.int64)
    planes = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(times >> plane & 1)
        starts, held = joined_bits(pair[chosen] << 32 | place[chosen], bit[chosen])
        at = chosen[starts]
        planes.append((pair[at], place[at], np.full(len(at), plane), held))
    return documents, Planes(*(np.concatenate(part) for part in zip(*planes, strict=True)))


def collected(planes: Planes, score: np.ndarray, docs: int) -> np.ndarray:
    """For each document the sum of its pairs' ``score``, as many times as it holds them."""
    sums = np.zeros(docs)
    worth = score[planes.pair] * (1 << planes.plane)
    for bit in range(8):
        held = np.flatnonzero(planes.bits >> bit & 1)
        sums += np.bincount(planes.place[held] * 8 + bit, weights=worth[held], minlength=docs)[:docs]
    return sums.astype(np.int64)


def pair_index(docs: DataFrame, byte_level_file: str, pieces_file: str, block_links: int) -> DataFrame:
    """One row per block of ``docs`` (doc_id, text): the documents with their own figures, the pairs and their bitmaps."""
    figures = T.StructType([docs.schema["doc_id"]])
    for name in DOC_SUMS:
        figures = figures.add(name, T.LongType())
    figures = figures.add("groups_sha256", T.StringType())
    schema = T.StructType().add("block", T.StringType()).add("docs", T.ArrayType(figures))
    for name in ("pairs", "documents", *Planes._fields):
        schema = schema.add(name, T.BinaryType())

    def index(rows: Iterator[tuple]) -> Iterator[tuple]:
        both = token_pairs(byte_level_file, pieces_file)
        figures: list[tuple] = []
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def stored() -> tuple:
            codes, times, doc = (np.concatenate(part) if part else np.zeros(0, dtype=np.int64) for part in (zip(*held, strict=True) if held else [()] * 3))
            order = np.argsort(codes, kind="stable")
            pairs, pair = np.unique(codes[order], return_inverse=True)
            if not len(pairs):
                return uuid.uuid4().hex, figures, *[b""] * 6
            documents, planes = indexed(pair, doc[order], times[order])
            kinds = (np.int64, np.uint32, np.uint32, np.uint32, np.uint8, np.uint8)
            return uuid.uuid4().hex, figures, *(part.astype(kind).tobytes() for part, kind in zip((pairs, documents, *planes), kinds, strict=True))

        for doc_id, text in rows:
            aligned = both.align(text) if text else None
            if aligned is None:
                figures.append((doc_id, 0, 0, 0, 0, ""))
                continue
            n_a, n_b, links, groups = aligned
            codes, times = np.unique(links, return_counts=True)
            held.append((codes, times, np.full(len(codes), len(figures))))
            figures.append((doc_id, n_a, n_b, n_a + n_b - len(links), len(links), hashlib.sha256(groups.encode()).hexdigest()))
            size += len(codes)
            if size > block_links:
                yield stored()
                figures, held, size = [], [], 0
        if figures:
            yield stored()

    return map_rows(docs.select("doc_id", "text"), index, schema, chunk_rows=64)


def block_pairs(index: DataFrame) -> DataFrame:
    """block, a and b (ids) and documents (how many of the block hold the pair) for each pair of each block."""
    schema = T.StructType().add("block", T.StringType())
    for name in ("a", "b", "documents"):
        schema = schema.add(name, T.IntegerType())
    target = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, documents in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                codes = np.frombuffer(pairs, np.int64)
                columns = (codes >> 32, codes & 0xFFFFFFFF, np.frombuffer(documents, np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(codes), pa.string()), *(pa.array(c.astype(np.int32)) for c in columns)], schema=target)

    return index.select("block", "pairs", "documents").mapInArrow(unpack, schema)


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, *, block_links: int = 2_000_000) -> DataFrame:
    """How the tokens of two vocabularies overlap in each of ``docs`` (doc_id, text), and how common their pairs are.

    The vocabularies are a byte-level one (a ``tokenizers`` file) and one of pieces (a ``sentencepiece``
    model); both read the text after one space.  Ends that both have cut the tokens into groups.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping pairs of tokens), n_best (links
    to the piece that most documents link to the link's first token), count_sum (over all links, the
    documents that hold the pair) and groups_sha256 (a digest of the groups' ids).  A null or empty text,
    or one that the pieces can't spell, has no tokens.  Rows that repeat an id are documents of their own.
    Other columns are ignored.  A block has about ``block_links`` different pairs of its documents.
    """
    spark = docs.sparkSession
    path = f"{new_run_folder(spark, 'alignment')}/index"
    pair_index(docs, byte_level_file, pieces_file, block_links).write.option("compression", "zstd").parquet(path)
    index = spark.read.parquet(path)
    pairs = block_pairs(index)
    totals = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = totals.groupBy("a").agg(F.max("count").alias("highest"))
    scored = totals.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = pairs.select("block", "a", "b").join(scored, ["a", "b"])

    figures = index.schema["docs"].dataType.elementType
    schema = T.StructType([*figures.fields[:-1], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), figures["groups_sha256"]])
    target = to_arrow_schema(schema)

    def collect(block: pa.Table, found: pa.Table) -> pa.Table:
        docs = block["docs"].combine_chunks().flatten()
        planes = Planes(*(np.frombuffer(block[name][0].as_py(), kind).astype(np.int64) for name, kind in zip(Planes._fields, (np.uint32, np.uint32, np.uint8, np.uint8), strict=True)))
        a, b, count, best = (found[name].to_numpy() for name in ("a", "b", "count", "best"))
        order = np.lexsort((b, a))
        sums = {"n_best": collected(planes, best[order].astype(np.int64), len(docs)), "count_sum": collected(planes, count[order], len(docs))}
        columns = [pa.array(sums[field.name]) if field.name in sums else docs.field(field.name) for field in target]
        return pa.Table.from_arrays([column.cast(field.type) for column, field in zip(columns, target, strict=True)], schema=target)

    return index.drop("pairs", "documents").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(collect, schema)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents under a byte-level and a piece vocabulary, to see how well models of the two could share token scores."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
