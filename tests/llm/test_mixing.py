"""Mixes of sources: targets, budgets and weighted sampling."""

from collections import defaultdict

import pytest

from trigram_lm.llm import mixing


def levelled(sizes, weights, share, most):
    """Targets by repeated resharing of what exceeds a source's limit."""
    limited, total = set(), share * sum(sizes)
    while True:
        rest = total - sum(most * sizes[i] for i in limited)
        weight = sum(w for i, w in enumerate(weights) if i not in limited)
        targets = [most * s if i in limited else rest * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, t in enumerate(targets) if i not in limited and t > most * sizes[i]}
        if not above:
            return targets
        limited |= above


@pytest.mark.parametrize("sizes", [[100, 100, 100], [5000, 10, 3, 0, 700, 41], [0, 0], [1, 10**12, 7]])
def test_targets(spark, sizes):
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    rows = [(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights))]
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, weight int"))
    expected = levelled(sizes, weights, 1.5, 2.0)
    assert [r.target for r in found.orderBy("source").collect()] == pytest.approx(expected)


def mixed(spark, rows, targets, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size
    plan = [(s, sizes[s], float(targets[s])) for s in sizes]
    return mixing.mix_to_targets(docs, spark.createDataFrame(plan, "source string, source_size long, target double"), **options)


def test_passes_then_a_sample(spark):
    rows = [(i, "a", i % 7, 1.0) for i in range(500)] + [(i, None, 3, None) for i in range(40)] + [(900, "empty", 0, 1.0)]
    rows += [(1000 + i, "whole", 5, 0.0) for i in range(9)] + [(None, "one long text", 10**6, 1.0)]
    targets = {"a": 2000.4, None: 50, "empty": 0, "whole": 90, "one long text": 1.5e6}
    found = mixed(spark, rows, targets).collect()
    assert sorted((r.doc_id or 0, r.source or "", r.size) for r in found) == sorted((r[0] or 0, r[1] or "", r[2]) for r in rows)
    taken = defaultdict(int)
    for r in found:
        taken[r.source] += r.taken
        passes = int(targets[r.source] // r.source_size) if r.source_size else 0
        assert passes * r.size <= r.taken <= (passes + 1) * r.size
    assert taken == {"a": 2000, None: 50, "empty": 0, "whole": 90, "one long text": 1_500_000}
    # Apart from the document in which the budget ends, each is taken whole or not at all.
    assert sum(r.taken % r.size != 0 for r in found if r.source == "a" and r.size) <= 1


def test_quality_decides_and_runs_agree(spark):
    rows = [(i, "a", 1, 4.0 if i % 2 else 1.0) for i in range(4000)]
    take = lambda seed: {r.doc_id for r in mixed(spark, rows, {"a": 400}, seed=seed).filter("taken > 0").collect()}
    first = take(1)
    assert len(first) == 400 and first == take(1) != take(2)
    assert 0.74 < sum(i % 2 for i in first) / 400 < 0.86  # four in five, less as the good ones run out


def test_repeated_and_no_rows(spark):
    same = mixed(spark, [(1, "a", 4, 1.0)] * 10, {"a": 22})
    assert sorted(r.taken for r in same.collect()) == [0, 0, 0, 0, 2, 4, 4, 4, 4, 4]
    assert mixed(spark, [(1, "a", 4, 1.0)], {"a": 4}).filter("doc_id > 1").count() == 0
    docs = spark.createDataFrame([], "doc_id long, source string, size long, quality double")
    assert mixing.mix_to_targets(docs, spark.createDataFrame([], "source string, source_size long, target double")).count() == 0


def test_documents_table(spark, tmp_path):
    texts = [(1, "b", "two words"), (2, None, None), (3, "a", "\t\v one word\n"), (3, "a", "x " * 400), (None, "b", "")]
    spark.createDataFrame(texts, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 1), (3, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = mixing.mix_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.size, r.source_size) for r in found) == [(0, 0, 2), (1, 2, 2), (2, 0, 0), (3, 1, 401), (3, 400, 401)]
    # The corpus has 403 words; "b" is limited to two passes and the rest goes to "a".
    assert {r.source: r.target for r in found} == pytest.approx({"a": 600.5, "b": 4.0, None: 0.0})
    assert sum(r.taken for r in found) in (604, 605)
