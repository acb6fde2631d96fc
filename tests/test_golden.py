"""The eight-trigram fixture in all three modes, with hand-computed expected values."""

import pytest
from helpers import lines_frame
from pyspark.sql import functions as F

from trigram_lm.operators.counts import prefix_count_rollup, trigram_counts
from trigram_lm.plans.model import corpus_records, trigram_model

RECORDS = [
    "b c d\t1900\t2",
    "b c d\t1901\t1",
    "b c f\t1900\t1",
    "b c g\t1900\t1",
    "b e b\t1900\t1",
    "c d b\t1900\t2",
    "d a b\t1900\t1",
    "d b c\t1900\t10",
    "e g b\t1900\t1",
]

EXPECTED = {
    "prefix": [
        ("b", "c", "d", 3, 5, 2, 2, 11, 0.675236725),
        ("b", "c", "f", 1, 5, 0, 2, 0, 0.125737442),
        ("b", "c", "g", 1, 5, 0, 2, 0, 0.125737442),
        ("b", "e", "b", 1, 1, 0, 1, 6, 0.684384126),
        ("c", "d", "b", 2, 2, 10, 11, 6, 0.925965216),
        ("d", "a", "b", 1, 1, 0, 0, 6, 0.684384126),
        ("d", "b", "c", 10, 10, 5, 6, 2, 0.918127080),
        ("e", "g", "b", 1, 1, 0, 0, 6, 0.684384126),
    ],
    "carry": [
        ("b", "c", "d", 3, 5, 2, 2, 11, 0.675236725),
        ("b", "c", "f", 1, 5, 2, 2, 1, 0.383209869),
        ("b", "c", "g", 1, 5, 2, 2, 1, 0.383209869),
        ("b", "e", "b", 1, 1, 10, 1, 6, 3.522847452),
        ("c", "d", "b", 2, 2, 10, 11, 6, 0.925965216),
        ("d", "a", "b", 1, 1, 0, 0, 6, 0.684384126),
        ("d", "b", "c", 10, 10, 5, 6, 2, 0.918127080),
        ("e", "g", "b", 1, 1, 1, 1, 6, 0.903488767),
    ],
    "positional": [
        ("b", "c", "d", 3, 5, 3, 5, 3, 0.560756919),
        ("b", "c", "f", 1, 5, 1, 5, 1, 0.179319022),
        ("b", "c", "g", 1, 5, 1, 5, 1, 0.179319022),
        ("b", "e", "b", 1, 1, 1, 1, 5, 0.896595108),
        ("c", "d", "b", 2, 2, 2, 2, 5, 0.921886376),
        ("d", "a", "b", 1, 1, 1, 1, 5, 0.896595108),
        ("d", "b", "c", 10, 10, 10, 10, 10, 0.974148828),
        ("e", "g", "b", 1, 1, 1, 1, 5, 0.896595108),
    ],
}


@pytest.mark.parametrize("mode", ["prefix", "carry", "positional"])
def test_golden_model(spark, mode):
    build = trigram_model(spark, lines_frame(spark, RECORDS), alphabet="a-z", mode=mode)
    rows = (
        build.features.join(build.model, ["w1", "w2", "w3"])
        .orderBy("w1", "w2", F.desc("probability"), "w3")
        .collect()
    )
    got = [(r.w1, r.w2, r.w3, r.n3, r.c2, r.n2, r.c1, r.n1, r.probability) for r in rows]
    assert [g[:8] for g in got] == [e[:8] for e in EXPECTED[mode]]
    for g, e in zip(got, EXPECTED[mode]):
        assert g[8] == pytest.approx(e[8], abs=1e-9)
    assert {r.c0 for r in build.features.collect()} == {20}


def test_golden_export_is_sorted_text(spark):
    build = trigram_model(spark, lines_frame(spark, RECORDS), alphabet="a-z")
    lines = [r.value for r in spark.read.text(build.export_path).collect()]
    words = [line.split("\t")[0] for line in lines]
    assert words == ["b c d", "b c f", "b c g", "b e b", "c d b", "d a b", "d b c", "e g b"]
    assert all(len(line.split("\t")) == 2 for line in lines)


def test_golden_rollup_has_nineteen_rows(spark):
    trigrams = trigram_counts(corpus_records(lines_frame(spark, RECORDS), alphabet="a-z"))
    rollup = prefix_count_rollup(trigrams).collect()
    by_level = {}
    for r in rollup:
        by_level.setdefault(r.level, []).append(r.n)
    assert {k: len(v) for k, v in by_level.items()} == {0: 8, 1: 6, 3: 4, 7: 1}
    assert all(sum(v) == 20 for v in by_level.values())


def test_repeated_record_counts_once_and_years_split_counts(spark):
    lines = spark.createDataFrame(
        [("s", 0, "b c d\t1900\t2"), ("s", 0, "b c d\t1900\t2"), ("t", 0, "b c d\t1900\t2"), ("s", 1, "b c d\t1901\t1")],
        "shard string, offset bigint, value string",
    )
    counts = trigram_counts(corpus_records(lines, alphabet="a-z")).collect()
    assert [(r.w1, r.w2, r.w3, r.n3) for r in counts] == [("b", "c", "d", 5)]
