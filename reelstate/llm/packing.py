"""Pack tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reelstate.llm.rows import map_rows
from reelstate.llm.words import ASCII_LOWER
from reelstate.sources.tables import read_table

ID_BYTES = 4


class WordTokens(dict):
    """Token ids (little-endian unsigned 32-bit) of each chunk between white space, encoded once.

    The tokenizer drops white space and lower-cases, so a text's ids are those of its chunks in
    order.  The memory is emptied when ``limit`` chunks are held.
    """

    def __init__(self, tokenizer_file: str, limit: int = 900_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.limit = limit

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        word, mark = chunk[:-1], chunk[-1:]
        if mark in (b".", b",") and word.isalpha():
            ids = self[word] + self[mark]
        elif chunk.isalpha():  # ASCII letters only: one unit for the merge rules as it is
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(chunk.decode())], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        chunks = (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The tokenizer of this Python process, whose chunks serve all of its tasks."""
    return WordTokens(tokenizer_file)


def balance(lengths: np.ndarray, capacity: int, quadratic_cost: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of fewer than ``capacity`` tokens into the fewest sequences that can hold them.

    A piece of n tokens costs ``n + quadratic_cost * n * n``.  Documents go in descending order,
    each to the cheapest sequence with room for all of it.  Where none has room, the document is
    cut and fills the emptiest sequence first.  Returns (document, start, length, sequence,
    offset) per piece.
    """
    room = np.full(-(-int(lengths.sum()) // capacity), capacity, dtype=np.int64)
    cost = np.zeros(len(room))
    placed = []
    for document in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[document])
        while left:
            fits = room >= left
            sequence = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            length = min(left, int(room[sequence]))
            placed.append((int(document), start, length, sequence, capacity - int(room[sequence])))
            room[sequence] -= length
            cost[sequence] += length + quadratic_cost * length * length
            start, left = start + length, left - length
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    window_documents: int = 4096,
    quadratic_cost: float = 1 / 2048,
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every token into sequences of ``sequence_tokens``.

    One row per piece: doc_id, start (its document's ids before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset, where a sequence's pieces lie without
    gaps.  Stretches of ``sequence_tokens`` are cut off long documents as sequences of their own;
    what remains of ``window_documents`` documents at a time is packed by ``balance``, which leaves
    at most one sequence of each window part full.  Nothing is shuffled: each task packs its own
    documents, and its memory is bounded by the window and its longest document.

    A null or empty text is the end token alone.  Repeated rows are packed as often as they occur,
    a null doc_id is kept, other columns are ignored, and an empty table gives no rows.
    """

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokens = word_tokens(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        whole = sequence_tokens * ID_BYTES
        next_sequence = TaskContext.get().partitionId() << 40
        while window := list(islice(rows, window_documents)):
            rests = []
            for doc_id, text in window:
                ids = tokens.encode(text) + end
                total = len(ids) // ID_BYTES
                cut = total - total % sequence_tokens
                for start in range(0, cut, sequence_tokens):
                    yield doc_id, start, sequence_tokens, ids[start * ID_BYTES : start * ID_BYTES + whole], total, next_sequence, 0
                    next_sequence += 1
                if cut < total:
                    rests.append((doc_id, cut, ids[cut * ID_BYTES :], total))
            lengths = np.array([len(ids) // ID_BYTES for _, _, ids, _ in rests], dtype=np.int64)
            for document, start, length, sequence, offset in balance(lengths, sequence_tokens, quadratic_cost):
                doc_id, cut, ids, total = rests[document]
                yield doc_id, cut + start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], total, next_sequence + sequence, offset
            next_sequence += -(-int(lengths.sum()) // sequence_tokens)

    schema = T.StructType().add("doc_id", docs.schema["doc_id"].dataType)
    for name in ("start", "length"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("ids", T.BinaryType())
    for name in ("doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, T.LongType())
    return map_rows(docs.select("doc_id", "text"), pack, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
