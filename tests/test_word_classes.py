"""Word classes against trying every other class for every word."""

import numpy as np

from trigram_lm.operators import word_classes as word_classes_module
from trigram_lm.operators.word_classes import word_classes
from trigram_lm.plans import corpus_jobs, word_jobs
from trigram_lm.sources.stages import materialize

TRIPLE = "w1 string, w2 string, w3 string"


def neighbour_pairs(triples):
    return {p for a, b, c in triples for p in ((a, b), (b, c))}


def score(first, second, classes):
    """The mutual information of neighbouring classes, times the number of pairs, less a constant."""
    cells = np.bincount(first * classes + second, minlength=classes**2).reshape(classes, classes)
    return sum((x[x > 0] * np.log(x[x > 0])).sum() * sign for x, sign in ((cells, 1), (cells.sum(0), -1), (cells.sum(1), -1)))


def unsettled(pairs, group, classes):
    """How many words would raise the score by moving alone."""
    a, b = np.array(sorted(pairs)).T
    first, second = (np.array([group[w] - 1 for w in side]) for side in (a, b))
    now = score(first, second, classes)

    def gains(word):
        return any(score(np.where(a == word, c, first), np.where(b == word, c, second), classes) > now + 0.001 for c in range(classes))

    return sum(map(gains, group))


def test_no_word_gains_by_moving(spark):
    nouns, verbs, names = ([f"{kind}{i}" for i in range(8)] for kind in ("noun", "verb", "name"))
    triples = [(names[i], verbs[j], nouns[(i * j) % 8]) for i in range(8) for j in range(8)] + [("ha", "ha", "ha")]
    rows = triples + triples[:9] + [(None, "lost", "lost"), ("lost", None, "lost")]
    found = word_classes(spark.createDataFrame(rows, TRIPLE), 4).collect()
    group = {r.word: r["class"] for r in found}
    assert len(found) == len(group) == 25 and set(group.values()) <= {1, 2, 3, 4}
    assert unsettled(neighbour_pairs(triples), group, 4) == 0


def test_corpus_words_are_settled(spark, sf0001):
    pairs = neighbour_pairs(corpus_jobs.trigram_counts(spark, sf0001).select("w1", "w2", "w3").collect())
    found = word_jobs.group_words_into_classes(spark, sf0001).collect()
    group = {r.word: r["class"] for r in found}
    assert len(found) == len(group) and group.keys() == {w for p in pairs for w in p}
    assert set(group.values()) <= set(range(1, 51))
    assert unsettled(pairs, group, 50) <= 0.03 * len(group)


def test_no_words(spark):
    assert word_classes(spark.createDataFrame([], TRIPLE)).collect() == []


def test_passes_leave_the_links_in_place(spark, monkeypatch):
    plans = []

    def saved(df, label):
        if label == "word-neighbours":
            df.collect()  # settles the plan
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(word_classes_module, "materialize", saved)
    word_classes(spark.createDataFrame([("a", "b", "c"), ("b", "b", "d")], TRIPLE), 2)
    # What stands above the links' own plan works on them where they are.
    assert plans and not any("hashpartitioning" in plan.split("InMemoryRelation")[0] for plan in plans)
