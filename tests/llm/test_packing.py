import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstate.llm.packing import WordTokens, balance, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER)
LIBRARY.encode_special_tokens = True
WORDS = WordTokens(TOKENIZER)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("aBc 's\n\t.,0é́İ")))
def test_chunks_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(WORDS.encode(text), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 63), max_size=40))
def test_balance_places_every_token_once_and_leaves_one_sequence_part_full(lengths):
    placed = balance(np.array(lengths, dtype=np.int64), 64, 1 / 64)
    for document, length in enumerate(lengths):
        own = sorted((start, n) for d, start, n, _, _ in placed if d == document)
        assert [start for start, _ in own] == list(np.cumsum([0, *(n for _, n in own)])[:-1])
        assert sum(n for _, n in own) == length
    fill: dict[int, int] = {}
    for _, _, length, sequence, offset in placed:
        assert offset == fill.get(sequence, 0)
        fill[sequence] = offset + length
    assert all(n <= 64 for n in fill.values())
    assert sum(64 - n for n in fill.values()) < 64


def test_balance_spreads_long_documents():
    placed = balance(np.array([40, 40, 20, 20, 4, 4]), 64, 1.0)
    assert {sequence for document, _, _, sequence, _ in placed if document < 2} == {0, 1}


def test_packs_odd_rows(spark):
    texts = [None, "", "a b", "a b", "word " * 5000, "x" * 3000]
    docs = spark.createDataFrame([(k if k else None, text, "other") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pack_documents(docs, TOKENIZER, sequence_tokens=64, window_documents=3).collect()
    for k, text in enumerate(texts):
        own = sorted((row for row in rows if row.doc_id == (k or None)), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1]
        assert {row.doc_tokens for row in own} == {len(ids)}
    sequences: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 64
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
