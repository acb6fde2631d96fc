"""Global numbering, per-context ranks and top-k lists against plain Python."""

import random

from trigram_lm.operators.ranking import best_continuation, number_in_order, rank_within_context, top_continuations


def model_rows(seed=1, contexts=6, per=12):
    rng = random.Random(seed)
    rows = []
    for c in range(contexts):
        w1, w2 = f"a{c % 3}", f"b{c}"
        for j in range(rng.randint(1, per)):
            # Repeated scores exercise the tie on w3.
            rows.append((w1, w2, f"c{j:02d}", rng.choice([0.1, 0.2, 0.25, 0.5, 0.0])))
    return rows


def expected_ranks(rows):
    ranks = {}
    for ctx in {(r[0], r[1]) for r in rows}:
        members = sorted((r for r in rows if (r[0], r[1]) == ctx), key=lambda r: (-r[3], r[2]))
        for i, r in enumerate(members, 1):
            ranks[(r[0], r[1], r[2])] = i
    return ranks


def test_rank_within_context_matches_python(spark):
    rows = model_rows()
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double").repartition(5)
    got = {(r.w1, r.w2, r.w3): r.position for r in rank_within_context(model).collect()}
    assert got == expected_ranks(rows)


def test_number_in_order_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("(id * 7919) % 1000 AS k").repartition(7)
    got = sorted((r.global_position, r.k) for r in number_in_order(df, ["k"]).collect())
    assert [p for p, _ in got] == list(range(1000))
    assert [k for _, k in got] == list(range(1000))


def test_top_continuations_and_best(spark):
    rows = model_rows(seed=3)
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double")
    ranks = expected_ranks(rows)
    got = {(r.w1, r.w2, r.w3): r.rank for r in top_continuations(model, 3).collect()}
    assert got == {k: v for k, v in ranks.items() if v <= 3}
    best = {(r.w1, r.w2): r.next_word for r in best_continuation(model).collect()}
    assert best == {(k[0], k[1]): k[2] for k, v in ranks.items() if v == 1}
