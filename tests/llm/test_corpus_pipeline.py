"""Stages of the corpus pipeline on small made-up rows."""

import random

import corpus_pipeline
import pytest

# Columns with the names that operators use inside.
CLASHING = "doc_id long, text string, score string, spans int, secrets string, kinds string, kept boolean, n_chars int"


@pytest.fixture
def stored_labels(spark, tmp_path):
    rows = [(k, int(k % 4 == 0)) for k in range(1, 241)]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def docs_of(spark, texts, schema=CLASHING):
    return spark.createDataFrame([(k, text, "s", 5, "x", None, True, len(text or "")) for k, text in enumerate(texts, 1)], schema)


def test_toxic_documents_go(spark, stored_labels):
    # Made-up texts: every fourth holds a word that only toxic documents have.
    chance = random.Random(1)
    texts = []
    for k in range(1, 241):
        words = ["".join(chance.choices("abcdefghij", k=3)) for _ in range(12)]
        texts.append(" ".join([*words[:6], "thanks" if k % 4 else "grumpf", *words[6:]]))
    texts += [None, ""]
    docs = docs_of(spark, texts)
    kept = corpus_pipeline.without_toxic(spark, docs, stored_labels)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(row for row in docs.collect() if "grumpf" not in (row.text or ""))


def test_one_of_each_group_stays(spark, tmp_path):
    text = " ".join(f"word{k}" for k in range(60))
    docs = docs_of(spark, ["", text, f"{text} more", None, "another text of a few words"])
    kept = corpus_pipeline.without_copies(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 4, 5] and kept.columns == docs.columns


def test_secrets_are_masked_and_the_rest_stays(spark, tmp_path):
    # Made-up credentials.
    docs = docs_of(spark, ["the token=abcdefgh12 here", "nothing to hide", None])
    first, *others = sorted(corpus_pipeline.without_secrets(spark, docs, str(tmp_path)).collect())
    assert (first.text, first.n_chars, first.secrets) == ("the [assign] here", 17, "x")
    assert others == sorted(docs.collect())[1:]
    bare = docs.select("text", "doc_id")
    assert corpus_pipeline.without_secrets(spark, bare, str(tmp_path)).columns == bare.columns
