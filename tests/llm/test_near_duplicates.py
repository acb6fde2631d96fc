"""Near-duplicate groups, against exact comparison of all pairs."""

import random

import numpy as np
import pytest

from test_components import roots_of
from trigram_lm.llm import near_duplicates as nd


def shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def corpus():
    source = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", "É é", "é é"]
    for words in (6, 40, 150):
        for _ in range(6):
            base = source.choices(vocabulary, k=words)
            texts.append(" ".join(base))
            for _ in range(source.randrange(12)):
                copy = list(base)
                for _ in range(source.randrange(max(2, words // 8))):
                    copy[source.randrange(len(copy))] = source.choice(vocabulary)
                texts.append("\n".join(copy) if source.random() < 0.3 else " ".join(copy))
    texts += [texts[20]] * 5 + [" ".join(source.choices(vocabulary, k=6000))]
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_groups(spark, size):
    texts = corpus()
    sets = [shingles(t, size) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    roots = roots_of(links)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    for row in nd.near_duplicates(docs, size).collect():
        root = roots.get(row.doc_id, row.doc_id)
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root, root == row.doc_id)


def test_exact_roots_of_a_large_group():
    source = np.random.default_rng(4)
    sets = [np.unique(np.concatenate([np.arange(100), source.integers(200, 10**6, source.integers(0, 30))])) for _ in range(300)]
    sets += [np.arange(10**7, 10**7 + 50)]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    roots = roots_of(links)
    assert nd.exact_roots(sets, 80).tolist() == [roots.get(i, i) for i in range(len(sets))]


def test_signatures_estimate_similarity():
    source = np.random.default_rng(6)
    pool = source.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = nd.signature(np.unique(pool[:2000])), nd.signature(np.unique(pool[1000:]))
    assert abs((a == b).mean() - 1 / 3) < 0.12


def test_tiles_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr(nd, "BUCKET_ITEMS", 8)
    monkeypatch.setattr(nd, "CLUSTER_SHINGLES", 500)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base, f"end{i}"]) for i in range(60)] + ["something else entirely here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in nd.near_duplicates(docs).filter("kept").collect()) == [0, 60]


def test_dropping_keeps_one_row_per_group(spark):
    text = "a text of more than five words"
    rows = [(1, text, "a"), (1, text, "a"), (2, text.upper(), "b"), (3, None, "c"), (None, text, "d"), (4, "other words", "e"), (5, "", "f"), (6, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["a.b"]) for r in kept.collect()) == [(1, "a"), (3, "c"), (4, "e"), (5, "f"), (6, "g")]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_or_lack_an_id_are_judged_by_their_texts(spark):
    one, other, third = "a text of more than five words", "quite another text with more than five", "a third one that is like no other at all"
    rows = [(1, one), (1, other), (0, other), (2, other), (None, third), (None, third + "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in nd.drop_near_duplicates(docs).collect()) == [(0, third), (0, other), (1, one)]
