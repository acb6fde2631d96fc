"""Shards of equal size that all hold the mixture of sources."""

from collections import Counter

from trigram_lm.llm.sharding import stratified_shards


def test_mixture_and_slots(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(1000)] + [(5000 + i, None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    placed = stratified_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    sizes = Counter(r.shard for r in placed)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))
    for source, total in Counter(r[1] for r in rows).items():
        for shard in range(7):
            own = sum(r.shard == shard and r.source == source for r in placed)
            assert abs(own - total / 7) < 3


def test_seed_decides_and_runs_agree(spark):
    docs = spark.createDataFrame([(i, "a") for i in range(200)], "doc_id long, source string")
    place = lambda seed: {r.doc_id: (r.shard, r.slot) for r in stratified_shards(docs, 4, seed=seed).collect()}
    assert place(1) == place(1) != place(2)


def test_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 5 + [(None, "a")] * 5, "doc_id long, source string")
    assert sorted((r.shard, r.slot) for r in stratified_shards(docs, 2).collect()) == [(s, i) for s in (0, 1) for i in range(5)]
    assert stratified_shards(docs.limit(0), 2).count() == 0
