"""Token alignment and ranked search against brute force, and quality scores on texts kept from learning."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelstate.llm import alignment, lexical_search, quality

DOCS = "doc_id long, text string, block string, score long"


def docs_of(spark, texts):
    """Documents 1, 2, ... with columns whose names operators use inside."""
    return spark.createDataFrame([(k, text, "other", 7) for k, text in enumerate(texts, 1)], DOCS)


def token_bytes(folder, text):
    """(id, start, end) in bytes of the tokens of a space and ``text``, by the two vocabularies' own libraries."""
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = alignment.visible_bytes()
    ids = byte_level.encode(" " + text, add_special_tokens=False).ids
    sides = [[(k, bytes(byte[c] for c in byte_level.id_to_token(k))) for k in ids]]
    sides.append([(k, bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()) for k in pieces.encode(text)])
    spans = []
    for side in sides:
        end = 0
        spans.append([(k, end, end := end + len(part)) for k, part in side])
        if b"".join(part for _, part in side) != b" " + text.encode():
            return None
    return spans


def plain_alignment(folder, texts):
    found, counts = {}, Counter()
    for k, text in enumerate(texts, 1):
        spans = token_bytes(folder, text) if text else None
        if spans is None:
            found[k] = None
            continue
        one, two = spans
        links = [(a, b) for a, start, end in one for b, begin, stop in two if begin < end and start < stop]
        counts.update(set(links))
        groups, start = [], 0
        for end in sorted({end for *_, end in one} & {end for *_, end in two}):
            groups.append("|".join(",".join(str(a) for a, begin, stop in side if start <= begin and stop <= end) for side in spans))
            start = end
        found[k] = len(one), len(two), groups, links
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for k, parts in found.items():
        if parts is None:
            yield k, 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = parts
            yield k, n_a, n_b, len(groups), len(links), sum(counts[link] == highest[link[0]] for link in links), sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("block_links", [2_000_000, 40])
def test_alignment_matches_all_pairs(spark, block_links):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " ", "a", "The cat's hat, unbelievably", "The cat's hat, unbelievably", " two  spaces \n\n x ", "naïve 東京 🎉 ok", "spelt ▁ otherwise", "<|endoftext|> </s> plain", "\ttab\t", "a " * 300]
    random.seed(5)
    texts += ["".join(random.choices(["un", "believ", "able", " ", "  ", "\n", "é", "9", "'s", ".", " "], k=40)) for _ in range(25)]
    rows = alignment.align_tokens(docs_of(spark, texts), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), block_links=block_links)
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, rows.collect())) == list(plain_alignment(folder, texts))


def plain_search(texts, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = {doc: Counter(terms(text)) for doc, text in enumerate(texts, 1)}
    documents, length = sum(map(bool, held.values())), sum(map(Counter.total, held.values()))
    holding = Counter(term for uses in held.values() for term in uses)
    for item, text in items:
        scores = []
        for doc, uses in held.items():
            factor = 50 + 50 * uses.total() * documents // length
            weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in set(terms(text)) if uses[t]}
            scores.append((-sum(w * (10**9 * uses[t] // (1000 * uses[t] + 20 * factor)) for t, w in weights.items()), doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1))


@pytest.mark.parametrize(("tree_entries", "block_chars"), [(2_000_000, 20_000_000), (3000, 200)])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, tree_entries, block_chars):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    random.seed(6)
    words = [f"w{k}" for k in range(80)] + ["Été", "ÉTÉ", "x1"]
    weights = [1 / (k + 1) for k in range(len(words))]
    texts = [None, "", "...", "W1-w2_w3", *(" ".join(random.choices(words, weights, k=random.randrange(1, 60))) for _ in range(400))]
    texts += [texts[9]] * 30
    items = [(k, " ".join(random.choices(words, k=8))) for k in range(20)] + [(20, None), (21, "absent"), (22, "w1 w1 W1")]
    found = lexical_search.search_documents(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 10, tree_entries=tree_entries, block_chars=block_chars)
    assert sorted(map(tuple, found.collect())) == list(plain_search(texts, items, 10))


def test_search_of_empty_tables(spark):
    docs, items = docs_of(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0


def test_quality_is_learned_without_bad_labels(spark):
    random.seed(9)
    words = [a + b for a in ("lor", "ips", "dol", "sit") for b in ("em", "um", "or", "amet", "ing")]

    def text(good):
        chosen = random.choices(words, k=random.randrange(30, 80))
        return " ".join(chosen).capitalize() + "." if good else random.choice([" | ".join(chosen), " ".join(w.upper() + "!!" for w in chosen), " ".join([chosen[0]] * 50)])

    truth = [k % 5 > 0 for k in range(1500)]
    docs = docs_of(spark, [text(good) for good in truth])
    good = docs.where("doc_id <= 500 and (doc_id - 1) % 5 > 0")
    model = quality.fit_quality(docs, good, docs.where("doc_id <= 1000"), 0.8)
    scored = {row.doc_id: row.score for row in quality.score_quality(docs.where("doc_id > 1000"), model).collect()}
    wrong = sum((score >= 0.3) != truth[doc - 1] for doc, score in scored.items())
    assert len(scored) == 500 and wrong <= 5


def test_quality_without_anything_to_learn(spark):
    docs = docs_of(spark, [None, "", "some text"])
    for good, mixed in ((docs.limit(0), docs), (docs, docs.limit(0))):
        model = quality.fit_quality(docs, good, mixed, 0.7)
        assert [row.score for row in quality.score_quality(docs, model).collect()] == [pytest.approx(0.7)] * 3
