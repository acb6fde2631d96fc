"""Ranked word search, against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from trigram_lm.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, queries, k):
    """``query id, rank, doc id, score`` by plain scoring of all pairs."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in held)
    n_terms = sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    found = []
    for query, text in queries:
        scores = []
        for i, counts in held:
            if not counts:
                continue
            m = 100 - 50 + (50 * counts.total() * n_docs) // n_terms
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            score = sum(weight(w) * (10**9 * counts[w] // (1000 * counts[w] + 20 * m)) for w in set(terms(text)) if counts[w])
            if score:
                scores.append((-score, i is None, i or 0))
        found += [(query, rank, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def corpus(n):
    source = random.Random(5)
    vocabulary = [f"w{i}" for i in range(600)]
    weights = [1 / (i + 1) for i in range(600)]
    docs = [(i, " ".join(source.choices(vocabulary, weights, k=source.choice([1, 5, 40, 300])))) for i in range(n)]
    queries = [(i, " ".join(source.choices(vocabulary, weights, k=source.choice([1, 4, 30])))) for i in range(30)]
    return docs, queries


def result(found):
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize("k", [1, 5, 50])
def test_equals_scoring_every_document(spark, k):
    docs, queries = corpus(700)
    docs += [(900 + i, docs[3][1]) for i in range(60)]  # ties
    docs += [(5000, None), (5001, ""), (5002, "?!"), (None, docs[4][1]), (7, docs[4][1]), (5003, "Éa é W1 w1_W2 " * 9000), (2**60 + 1, "w1 W599")]
    queries += [(90, None), (91, "unseen words"), (92, "É W1"), (7, docs[3][1])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame([(*q, 1) for q in queries + queries[:2]], "item_id long, text string, rank int")
    assert result(ls.search(frame, items, k)) == ranked(docs, queries, k)


def test_common_terms_make_no_accumulators():
    texts = ["rare common"] * 5 + ["common"] * 500
    collection = ls.Collection(505, 510, {b"rare": 5, b"common": 505})
    index = ls.BatchIndex(ls.pa.array(texts), {b"rare": 0, b"common": 1}, np.array([4000, 1]), collection)
    found, scores = index.best(np.array([0, 1]), 5, 0)
    assert found.tolist() == [0, 1, 2, 3, 4] and len(set(scores)) == 1
    assert len(index.best(np.array([0, 1]), 5, int(scores[0]) + 1)[0]) == 0


def test_blocks_of_queries_and_text_ids(spark, monkeypatch):
    monkeypatch.setattr(ls, "QUERY_BYTES", 300)
    monkeypatch.setattr(ls, "MERGED_TASKS", 1)
    docs, queries = corpus(200)
    queries = [(f"q{i}", t) for i, t in queries]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    items = spark.createDataFrame(queries, "name string, text string")
    assert result(ls.search(frame, items, 3, "name")) == ranked(docs, queries, 3)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for found in (ls.search(docs.limit(0), items), ls.search(docs, items.limit(0))):
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
