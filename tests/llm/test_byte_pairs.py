import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstate.llm.byte_pairs import SPLIT_PATTERN, BytePairs, EditableEncoding, decode_documents, encode_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PAIRS = BytePairs(RANKS)
LIBRARY = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=PAIRS.ranks, special_tokens={})
TEXTS = st.one_of(st.text(), st.text("abc 's\n\t.0"), st.text("aeinrst", min_size=5, max_size=60))


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encodes_as_the_library_does(text):
    assert ids_of(PAIRS.encode(text)) == LIBRARY.encode_ordinary(text)


@pytest.mark.parametrize("text", ["a" * 3000, " " * 3000 + "x", "-" * 1001, "  \x1c\x85x", "ab" * 2000, "<|endoftext|>"])
def test_long_runs_and_odd_white_space(text):
    assert ids_of(PAIRS.encode(text)) == LIBRARY.encode_ordinary(text)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.lists(st.tuples(st.integers(0, 80), st.integers(0, 20), TEXTS), max_size=4))
def test_edits_keep_the_encoding_exact(text, edits):
    encoding = EditableEncoding(PAIRS, text)
    for start, length, new in edits:
        start = min(start, len(encoding.text))
        encoding.replace(start, min(start + length, len(encoding.text)), new)
        assert encoding.ids() == LIBRARY.encode_ordinary(encoding.text)
    encoding.append(text)
    assert encoding.ids() == LIBRARY.encode_ordinary(encoding.text)


def test_round_trip_of_odd_rows(spark):
    random.seed(5)
    rows = [(1, None, "x"), (2, "", None), (None, "text", "y"), (3, "twice"), (3, "twice"), (4, "".join(map(chr, random.choices(range(1, 3000), k=20000))))]
    docs = spark.createDataFrame([(*row, None)[:3] for row in rows], "doc_id long, text string, ids string")
    decoded = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
    assert sorted(hashlib.sha256(row.decoded).hexdigest() for row in decoded) == sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text, *_ in rows)
    assert encode_documents(docs.limit(0), RANKS).count() == 0
