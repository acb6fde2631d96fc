"""Requests answered in spite of misspellings, and suggested phrases, against trying everything."""

import random
from collections import defaultdict

from helpers import assert_same_rows, duck

from trigram_lm.operators.phrases import likeliest_phrases
from trigram_lm.operators.spelling import nearest_pairs, single_edits
from trigram_lm.plans import request_jobs, request_sql
from trigram_lm.sources.stages import materialize


def edits(a, b):
    """0, 1 or None, by making every single edit of ``a`` that could give ``b``."""
    if a == b:
        return 0
    made = {a[:i] + a[i + 1 :] for i in range(len(a))}
    made |= {a[:i] + c + a[i + j :] for i in range(len(a) + 1) for j in (0, 1) for c in b}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return 1 if b in made else None


def short_words(seed, n):
    source = random.Random(seed)
    return sorted({"".join(source.choices("אבג😀", k=source.randint(1, 5))) for _ in range(n)})


def test_single_edits(spark):
    words = short_words(1, 60)
    pairs = [(a, b) for a in words for b in words]
    frame = spark.createDataFrame(pairs, "a string, b string")
    assert [r.n for r in frame.select(single_edits("a", "b").alias("n")).collect()] == [edits(a, b) for a, b in pairs]


def test_nearest_pairs(spark):
    source, words = random.Random(2), short_words(3, 80)
    known = {(source.choice(words), source.choice(words)): source.randint(0, 3) for _ in range(400)} | {("א" * 3000, "ב"): 1}
    asked = sorted({(a, b) for a, b in zip(short_words(4, 200), reversed(short_words(5, 200)))})
    want = {}
    for w1, w2 in asked:
        near = [(edits(w1, a) + edits(w2, b), -n, a, b) for (a, b), n in known.items() if edits(w1, a) is not None and edits(w2, b) is not None]
        if near:
            want[w1, w2] = min(near)[2:]
    pairs = materialize(spark.createDataFrame([(*p, n) for p, n in known.items()], "a string, b string, n long"), "test-pairs")
    found = nearest_pairs(spark.createDataFrame(asked, "w1 string, w2 string"), pairs)
    assert {(r.w1, r.w2): (r.a, r.b) for r in found.collect()} == want
    assert len(want) > 20


def test_misspelled_requests(spark, sf0001):
    found = request_jobs.answer_misspelled_context_requests(spark, sf0001)
    assert found.columns == ["request_id", "context", "rank", "w3", "probability"]
    known = {r[0] for r in duck(sf0001).sql(request_sql.ANSWERED_REQUESTS_SQL).fetchall()}
    ranks = defaultdict(list)
    for r in found.collect():
        ranks[r.request_id].append(r["rank"])
    assert ranks and not known & ranks.keys()
    assert all(sorted(x) == list(range(1, len(x) + 1)) for x in ranks.values())


def test_phrases_match_sql(spark, sf0001):
    df, rel = request_jobs.suggest_phrases_for_requests(spark, sf0001), duck(sf0001).sql(request_sql.SUGGESTED_PHRASES_SQL)
    assert df.columns == rel.columns
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())


def test_phrases_with_many_ties(spark):
    source = random.Random(6)
    model = {(source.choice("abcd"), source.choice("abcd"), w): source.choice([0.1, 0.2, 0.4, 0.5]) for w in "abcdabcdabcd" for _ in range(14)}
    want = []
    for a in "abcd":
        for b in "abcd":
            phrases = [
                (-float(f"{p * model[b, x, y] * model[x, y, z]:.8e}"), x, y, z)
                for (u, v, x), p in model.items() if (u, v) == (a, b)
                for y in "abcd" if (b, x, y) in model for z in "abcd" if (x, y, z) in model
            ]
            want += [(a, b, i, f"{x} {y} {z}") for i, (_, x, y, z) in enumerate(sorted(phrases)[:5], 1)]
    frame = materialize(spark.createDataFrame([(*t, p) for t, p in model.items()], "w1 string, w2 string, w3 string, probability double"), "test-model")
    assert sorted(tuple(r)[:4] for r in likeliest_phrases(frame, frame).collect()) == sorted(want)
    assert likeliest_phrases(frame, frame.limit(0)).count() == 0
