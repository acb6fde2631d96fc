"""Toxicity: held-out accuracy on made-up text, where a few words stand for insults."""

import random
import zlib

import numpy as np

from trigram_lm.llm.toxicity import drop_toxic, fit_positive_unlabelled, toxicity_scores


def corpus(n=1500):
    source = random.Random(9)
    words, insults = [f"word{i}x" for i in range(300)], ["badone", "badtwo", "badthree"]
    rows, labels = [], []
    for i in range(n):
        text = source.choices(words, k=source.choice([3, 30, 300]))
        toxic = int(i % 8 == 0)
        for _ in range(toxic * 2):
            text.insert(source.randrange(len(text)), source.choice(insults) + source.choice(["", "en", "er"]))
        rows.append((i, " ".join(text), "x"))
        if source.random() < 0.6:
            labels.append((i, toxic))
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labelled = spark.createDataFrame(labels + [(5, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity_scores(docs, labelled).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.score >= 0.5) for r in got)
    assert np.mean([r.predicted == int(r.doc_id % 8 == 0) for r in got if r.held_out]) > 0.97
    kept = drop_toxic(docs, labelled)
    assert kept.columns == docs.columns and abs(kept.count() - 1500 * 7 / 8) < 25


def test_risk_correction_separates():
    source = np.random.default_rng(0)
    toxic = np.c_[np.ones(200), source.integers(0, 2, 200)]
    unlabelled = np.c_[source.random(2000) < 0.1, source.integers(0, 2, 2000)]
    weights, bias = fit_positive_unlabelled(toxic, unlabelled, 0.1)
    assert weights[0] + bias > 0 > bias and abs(weights[1]) < 0.5 * weights[0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "text"), (2, ""), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity_scores(docs, labels).collect()] == [0] * 4
    assert toxicity_scores(docs.limit(0), labels).count() == 0
