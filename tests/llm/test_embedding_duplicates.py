"""Near-duplicate vectors, against all cosines."""

import numpy as np

from trigram_lm.llm import embedding_duplicates as ed
from trigram_lm.llm.components import block_roots


def compare(spark, vectors, labels):
    rows = [(i, [float(x) for x in v], int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    got = {r.vec_id: r for r in ed.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    roots = block_roots(linked)
    assert linked.any()
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(len(rows))] == [
        (n, r, r == i) for i, (n, r) in enumerate(zip(linked.sum(axis=1).tolist(), roots.tolist()))
    ]


def groups(random):
    centres = random.standard_normal((12, 24))
    near = np.repeat(centres, 15, axis=0)
    near += random.standard_normal(near.shape) * random.uniform(0, 0.25, (len(near), 1))
    return np.concatenate([near, near[:10], 3 * near[:5], random.standard_normal((60, 24))])


def test_links_and_components(spark):
    random = np.random.default_rng(3)
    vectors = groups(random)
    compare(spark, vectors, random.integers(0, 2, len(vectors)))


def test_tiles_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(ed, "BUCKET_ITEMS", 4)
    vectors = groups(np.random.default_rng(8))
    compare(spark, vectors, np.zeros(len(vectors), int))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [0.0, 0.0], 1),
        (7, [1.0, None], 1), (8, [nan, 1.0], 1), (9, [inf, 0.0], 1), (10, [], 1), (11, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, weight string")
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id) for r in ed.near_duplicate_vectors(frame).collect()))
    assert got[:4] == [(0, 0, None), (1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert got[4:] == [(i, 0, i) for i in range(3, 12)]
    assert ed.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_tables_keep_their_recall_and_buckets_their_size():
    random = np.random.default_rng(5)
    a = random.standard_normal((1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    aside = random.standard_normal(a.shape)
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    for vectors in (500, 5000, 500_000):
        tables, projections = ed.table_plan(vectors)
        one, other = (ed.hash_tables(x, tables, projections, 7) for x in (a, b))
        assert (one == other).any(axis=1).mean() > 0.999
        met = (one[:750] == one[750:]).mean() * vectors
        assert met < 6  # unrelated vectors in a bucket, whatever their number
