"""Exact top-k inner products over a bit-sliced index.

The index holds one bitmap per component and binary digit over a block of vectors.  A query adds the
bitmaps that its components select, which gives the binary digits of all scores of the block at
once.  Going through these from the most significant one finds the k best rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstate.sources.tables import read_table

WORD = np.dtype("<u8")


def slice_components(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of shape (components, digits, words) of ``values`` (rows, components) less their minimum."""
    low = int(values.min(initial=0))
    shifted = (values - low).T
    digits = max(1, int(shifted.max(initial=0)).bit_length())
    padded = np.zeros((shifted.shape[0], -(-shifted.shape[1] // 64) * 64), dtype=np.int64)
    padded[:, : shifted.shape[1]] = shifted
    bits = (padded[:, None, :] >> np.arange(digits)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=-1, bitorder="little").view(WORD), low


def add_bitmaps(by_weight: list[np.ndarray]) -> list[np.ndarray]:
    """Binary digits of the sum of bitmaps, given those that count 1, 2, 4 and so on."""
    total = []
    carried: list[np.ndarray] = []
    while by_weight or carried:
        rows = np.concatenate([*by_weight[:1], *carried])
        by_weight, carried = by_weight[1:], []
        while len(rows) > 1:
            third = len(rows) // 3
            if third:
                a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                either = a ^ b
                carried.append(a & b | either & c)
                rows = np.concatenate([either ^ c, rows[3 * third :]])
            else:
                carried.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
        total.append(rows[0] if len(rows) else np.zeros(rows.shape[1], dtype=WORD))
    return total


def best_rows(digits: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest sums among the bitmap ``rows``; equal sums by lower position."""
    sure = np.zeros_like(rows)
    tied = rows.copy()
    for digit in reversed(digits):
        higher = tied & digit
        if int(np.bitwise_count(sure | higher).sum()) >= k:
            tied = higher
        else:
            sure |= higher
            tied &= ~digit
    first = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
    return np.concatenate([first, np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))[: k - len(first)]])


def search_block(slices: np.ndarray, low: int, ids: np.ndarray, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """vec_ids and scores of the ``k`` best rows of a block for ``query``, whose own row is left out."""
    components, width, words = slices.shape
    size = np.abs(query)
    negative = query < 0
    chosen: list[list[np.ndarray]] = []
    for digit in range(int(size.max(initial=0)).bit_length()):
        holds = size >> digit & 1 == 1
        # A negative factor adds the complement: -f * u is f * (2**width - 1 - u) less a constant.
        part = np.concatenate([slices[holds & ~negative], ~slices[holds & negative]])
        for position in range(width):
            while len(chosen) <= digit + position:
                chosen.append([])
            chosen[digit + position].append(part[:, position])
    digits = add_bitmaps([np.concatenate(parts) for parts in chosen])
    constant = low * int(query.sum()) - int(size[negative].sum()) * ((1 << width) - 1)
    present = np.zeros(words * 64, dtype=np.uint8)
    present[: len(ids)] = ids != query_id
    found = best_rows(digits, np.packbits(present, bitorder="little").view(WORD), k)
    scores = np.full(len(found), constant, dtype=np.int64)
    for position, digit in enumerate(digits):
        scores += (digit[found // 64] >> (found % 64).astype(WORD) & np.uint64(1)).astype(np.int64) << position
    return ids[found], scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, *, k: int = 20, block_rows: int = 32_768, query_rows: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` highest inner products for each row of ``queries``.

    Both tables have vec_id and ``values``, an array of integers.  Rows with a null id or array take
    no part; vectors are compared with those of their own length.  Rows with the query's id are
    its own; a repeated query counts once, a repeated vector as often as it occurs.  Equal scores
    go to the smaller vec_id.  An empty table on either side gives no rows.

    Every query meets every vector, in pairs of blocks of bounded size, each of which returns k rows
    per query.
    """
    usable = F.col("vec_id").isNotNull() & F.col("values").isNotNull()
    vectors, queries = (table.where(usable).select("vec_id", "values", F.size("values").alias("width")) for table in (vectors, queries.dropDuplicates(["vec_id"])))
    blocks = -(-vectors.count() // block_rows)
    parts = -(-queries.count() // query_rows)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        slices, low = slice_components(np.stack(rows["values"].to_list()).astype(np.int64))
        return pd.DataFrame({"width": rows["width"].iloc[:1], "block": rows["block"].iloc[:1], "ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "low": [low], "slices": [slices.tobytes()]})

    index = (
        vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))))
        .groupBy("width", "block")
        .applyInPandas(build, "width int, block long, ids binary, low long, slices binary")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(1, parts) - 1))))
    )
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, blocks) - 1).cast("long"))))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for ids, low, slices in zip(block["ids"], block["low"], block["slices"], strict=True):
            ids = np.frombuffer(ids, "<i8")
            width = int(block["width"].iloc[0])
            slices = np.frombuffer(slices, WORD).reshape(width, -1, -(-len(ids) // 64)) if width else np.zeros((0, 1, -(-len(ids) // 64)), WORD)
            for query_id, values in zip(asked["vec_id"], asked["values"], strict=True):
                vec_ids, scores = search_block(slices, low, ids, np.asarray(values, dtype=np.int64), query_id, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": vec_ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ("width", "block", "part")
    near = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``values``, floor(scale * x) of each component; null where one is null or not finite."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.select("vec_id", F.when(finite, F.transform(parts, lambda x: F.floor(x * scale))).alias("values"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth embedding, over all embeddings."""
    vectors = quantised_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
