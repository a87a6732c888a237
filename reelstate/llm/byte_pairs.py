"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

A text's encoding ends in exactly one token for every byte prefix: the vocabulary entry that the
merge rules leave next to the last token of the prefix before it.  Storing that token per prefix
gives the encoding by walking back from the end, lets a text grow without encoding it again, and
keeps everything before and after an edit.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.llm.rows import map_rows
from reelstate.sources.tables import read_table

# How a text is split before encoding: the published pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """A vocabulary of byte strings with merge ranks, read from a ``.tiktoken`` rank file."""

    def __init__(self, ranks_file: str, cached_pieces: int = 700_000):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces: dict[str, bytes] = {}
        self.cached_pieces = cached_pieces
        self.adjacent = lru_cache(maxsize=500_000)(self._adjacent)

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens by rank gives these two tokens again."""
        joined = self.tokens[left] + self.tokens[right]
        parts = [joined[k : k + 1] for k in range(len(joined))]
        while True:
            ranked = [(self.ranks.get(a + b, len(self.ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            rank, k = min(ranked, default=(len(self.ranks), 0))
            if rank == len(self.ranks):
                return parts == [self.tokens[left], self.tokens[right]]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 1:
                return False

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each byte prefix of ``piece``, from where it ends."""
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(piece[start:end])
                if token is not None and (not start or self.adjacent(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes describe."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece between splits, as little-endian unsigned 32-bit integers."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= self.cached_pieces:
                self.pieces.clear()
            ids = np.array(self.walk_back(self.extend(piece.encode(), [])), "<u4").tobytes()
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.encode_piece, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def byte_pairs(ranks_file: str) -> BytePairs:
    """The vocabulary of this Python process, whose encoded pieces serve all of its tasks."""
    return BytePairs(ranks_file)


class EditableEncoding:
    """A text with its encoding, kept exact while the text grows or is edited.

    An edit splits and encodes again from the piece that touches it up to the first split that the
    old text has as well.  An append inside a piece continues its prefix table.
    """

    def __init__(self, pairs: BytePairs, text: str = ""):
        self.pairs = pairs
        self.text = ""
        self.starts: list[int] = []
        self.tables: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in the place of the characters from ``start`` to ``end``."""
        ends = [*self.starts[1:], len(self.text)] if self.starts else []
        first = next((k for k, stop in enumerate(ends) if stop >= start), len(ends))
        begin = self.starts[first] if first < len(ends) else len(self.text)
        edited = self.text[:start] + text + self.text[end:]
        shift = len(edited) - len(self.text)
        kept = {old + shift: k for k, old in enumerate(self.starts) if old >= end}
        starts, tables = [], []
        rest = len(self.starts)
        for match in self.pairs.split.finditer(edited, begin):
            if match.start() in kept and match.start() >= start + len(text):
                rest = kept[match.start()]
                break
            piece, table = match.group().encode(), []
            if not starts and first < len(self.starts):
                old = self.text[begin : ends[first]].encode()
                same = next((k for k, (a, b) in enumerate(zip(old, piece, strict=False)) if a != b), min(len(old), len(piece)))
                table = self.tables[first][:same]
            starts.append(match.start())
            tables.append(self.pairs.extend(piece, table))
        self.starts = self.starts[:first] + starts + [old + shift for old in self.starts[rest:]]
        self.tables = self.tables[:first] + tables + self.tables[rest:]
        self.text = edited

    def ids(self) -> list[int]:
        return [token for table in self.tables for token in self.pairs.walk_back(table)]


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of every text of ``docs`` (doc_id, text).

    A null or empty text has no ids.  Rows are encoded one by one, so repeated rows, null ids and
    empty tables need no special case; other columns are ignored.
    """

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        pairs = byte_pairs(ranks_file)
        for doc_id, text in rows:
            yield doc_id, pairs.encode(text or "")

    schema = T.StructType().add("doc_id", docs.schema["doc_id"].dataType).add("ids", T.BinaryType())
    return map_rows(docs.select("doc_id", "text"), encode, schema)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, ids and the bytes that they stand for, as ``decoded``; null ids give no bytes."""

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        pairs = byte_pairs(ranks_file)
        for doc_id, ids in rows:
            yield doc_id, ids, pairs.decode(ids or b"")

    schema = T.StructType().add("doc_id", encoded.schema["doc_id"].dataType).add("ids", T.BinaryType()).add("decoded", T.BinaryType())
    return map_rows(encoded.select("doc_id", "ids"), decode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digest of each document's ids, and digest of what they decode to."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
