"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.config import new_run_folder
from reelstate.llm.near_duplicates import near_duplicate_groups
from reelstate.llm.packing import pack_documents
from reelstate.llm.secrets import find_secrets, mask_secrets
from reelstate.llm.toxic_spans import learned_toxicity, tag_documents
from reelstate.sources.tables import read_table


def shielded(docs: DataFrame) -> DataFrame:
    """``docs`` with a prefix before all names but doc_id and text, so that none clashes with an operator's."""
    return docs.select(*(F.col(name) if name in ("doc_id", "text") else F.col(name).alias(f"kept_{name}") for name in docs.columns))


def restored(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``shielded`` documents in their own ``columns`` again."""
    return rows.select(*(F.col(name) if name in ("doc_id", "text") else F.col(f"kept_{name}").alias(name) for name in columns))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject; a null text counts as empty."""
    model = learned_toxicity(docs, read_table(spark, tables_dir, "labels"))
    own = shielded(docs)
    return restored(tag_documents(own, model, keep=own.columns).where("score < 0.5"), docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; documents without words all stay.

    Rows that share a doc_id are one document, and stay or go together.
    """
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of each secret in its place; ``n_chars``, where there is one, follows the text."""
    found = find_secrets(shielded(docs))
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("kept_n_chars", F.when(F.size("secrets") > 0, length).otherwise(F.col("kept_n_chars")))
    return restored(masked, docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048, as pieces of documents with their place."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in a new folder on shared storage."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{place}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
