"""Connected components and group comparison, against simple versions."""

import random

from pyspark.sql import functions as F

from trigram_lm.llm.components import by_tile, comparison_tiles, connected_components, tiles


def roots_of(edges):
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in parent}


def test_components(spark):
    source = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    loose = [(source.randrange(2000, 2400), source.randrange(2000, 2400)) for _ in range(180)]
    edges = [e if source.random() < 0.5 else e[::-1] for e in chain + star + loose + star[:20]]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in roots_of([e for e in edges if e[0] != e[1]]).items()}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_every_pair_of_a_group_meets(spark):
    rows = spark.createDataFrame([(g, 100 * g + i) for g, n in ((1, 1), (2, 5), (3, 60)) for i in range(n)], "bucket long, item long")
    dealt = by_tile(comparison_tiles(rows, "bucket", "item", F.lit(1), 10), "bucket")

    def pairs(batches):
        import pandas as pd

        for tile in tiles(batches, "bucket"):
            items = sorted(tile["item"])
            found = [(a, b, len(items)) for i, a in enumerate(items) for b in items[i + 1 :]]
            yield pd.DataFrame(found, columns=["a", "b", "size"])

    found = dealt.mapInPandas(pairs, "a long, b long, size long").collect()
    assert {(r.a, r.b) for r in found} == {(100 * g + i, 100 * g + j) for g, n in ((2, 5), (3, 60)) for j in range(n) for i in range(j)}
    assert max(r["size"] for r in found) < 40
