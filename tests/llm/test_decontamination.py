"""Leaks of benchmark items, planted in made-up text."""

import random

from trigram_lm.llm import decontamination
from trigram_lm.llm.decontamination import common_subsequence, drop_leaks, find_leaks

SOURCE = random.Random(12)
WORDS = [f"w{i}" for i in range(3000)]
COMMON = ["the", "of", "and", "to", "a"]


def prose(n):
    return [SOURCE.choice(COMMON) if SOURCE.random() < 0.4 else SOURCE.choice(WORDS) for _ in range(n)]


def test_planted_items(spark):
    items = [(i, prose(SOURCE.randrange(16, 56))) for i in range(30)]
    docs, want = [], set()
    for doc_id in range(400):
        text = prose(SOURCE.choice([5, 60, 700]))
        if doc_id % 4 == 0:
            item_id, words = SOURCE.choice(items)
            words = list(words)
            if doc_id % 8 == 0:  # a paraphrase: a word in eight is another one
                for k in range(0, len(words) - 1, 8):
                    words[k] = SOURCE.choice(WORDS)
            at = SOURCE.randrange(len(text) + 1)
            text[at:at] = words
            want.add((doc_id, item_id))
        docs.append((doc_id, " ".join(text).upper() if doc_id % 3 else " ".join(text) + ".", "x"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(99, None), (98, "")], "item_id long, text string")
    found = find_leaks(frame, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    kept = drop_leaks(frame, benchmark)
    assert kept.columns == frame.columns and kept.count() == 300


def test_items_whose_rare_words_were_replaced(spark):
    items = [[w for k in range(12) for w in (SOURCE.choice(COMMON), SOURCE.choice(COMMON), SOURCE.choice(WORDS))][:35] for _ in range(20)]
    docs = [prose(150) for _ in range(40)]
    for i, words in enumerate(items):
        docs[i][100:100] = [w if w in COMMON else f"new{k}" for k, w in enumerate(words)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()}
    assert {(i, i) for i in range(20)} <= found


def test_common_subsequence():
    for _ in range(50):
        a, b = SOURCE.choices(COMMON, k=SOURCE.randrange(12)), SOURCE.choices(COMMON, k=SOURCE.randrange(20))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]


def test_answers_decide(spark):
    question, answer = prose(30), ["blue", "whale", "heart"]
    docs = spark.createDataFrame([(1, " ".join(question + answer)), (2, " ".join(question)), (2, " ".join(question)), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(question), " ".join(answer))], "item_id long, text string, answer string")
    assert [r.doc_id for r in find_leaks(docs, benchmark).collect()] == [1]
    assert find_leaks(docs.limit(0), benchmark).count() == 0 == find_leaks(docs, benchmark.limit(0)).count()


def test_leaks_are_found_in_the_latent_space(spark, monkeypatch):
    items = [[f"q{SOURCE.randrange(10**6)}" for _ in range(40)] for _ in range(10)]
    docs = [prose(300) + items[i % 10] + prose(20) for i in range(40)] + [prose(50) for _ in range(300)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()} == {(i, i % 10) for i in range(40)}
    monkeypatch.setattr(decontamination, "COSINE", 2.0)  # nothing is near
    assert find_leaks(frame, benchmark).count() == 0


def test_rows_are_judged_by_their_texts(spark):
    item = " ".join(prose(30))
    rows = [(None, f"so {item}"), (None, "clean"), (5, item), (5, "clean too"), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "doc.id").selectExpr("`doc.id`", "text", "`doc.id` as doc_id")
    kept = drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "clean"), (5, "clean too"), (6, ""), (6, "")]
