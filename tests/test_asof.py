"""The carry (backward as-of) lookup against a brute-force search."""

import bisect
import random

import pytest

from trigram_lm.operators.features import carry_lookup, trigram_features
from trigram_lm.sources.stages import persist_stage


def brute_force(table, probe):
    keys = sorted(table)
    i = bisect.bisect_right(keys, probe)
    return table[keys[i - 1]] if i else 0


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_pairs_match_brute_force(spark, buckets):
    rng = random.Random(buckets)
    alphabet = "abcde"
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 3))) for _ in range(60)]
    table = {}
    for _ in range(40):
        table[(rng.choice(words), rng.choice(words))] = rng.randint(0, 9)
    probes = {(rng.choice(words), rng.choice(words)) for _ in range(80)} | set(list(table)[:5])
    table_df = spark.createDataFrame([(a, b, n) for (a, b), n in table.items()], "a string, b string, n long")
    probe_df = spark.createDataFrame(sorted(probes), "a string, b string")
    got = {(r.a, r.b): r.n for r in carry_lookup(probe_df, table_df, ["a", "b"], "n", buckets).collect()}
    assert got == {p: brute_force(table, p) for p in probes}


def test_words_before_every_key_get_zero_and_zero_counts_are_kept(spark):
    table_df = spark.createDataFrame([("m", 0), ("t", 5)], "a string, n long")
    probe_df = spark.createDataFrame([("a",), ("m",), ("p",), ("z",)], "a string")
    got = {r.a: r.n for r in carry_lookup(probe_df, table_df, ["a"], "n", 2).collect()}
    assert got == {"a": 0, "m": 0, "p": 0, "z": 5}


def test_code_point_order_not_locale_order(spark):
    # 'Z' (U+005A) sorts before 'a' (U+0061); 'é' (U+00E9) after 'z'.
    table_df = spark.createDataFrame([("Z", 1), ("a", 2), ("z", 3)], "a string, n long")
    probe_df = spark.createDataFrame([("b",), ("é",), ("[",)], "a string")
    got = {r.a: r.n for r in carry_lookup(probe_df, table_df, ["a"], "n", 2).collect()}
    assert got == {"b": 2, "é": 3, "[": 1}


def test_groups_never_carry_into_each_other(spark):
    table_df = spark.createDataFrame([(0, "b", 7), (1, "x", 3)], "g int, a string, n long")
    probe_df = spark.createDataFrame([(0, "a"), (0, "c"), (1, "c"), (1, "y"), (2, "z")], "g int, a string")
    got = {(r.g, r.a): r.n for r in carry_lookup(probe_df, table_df, ["a"], "n", 3, by=["g"]).collect()}
    assert got == {(0, "a"): 0, (0, "c"): 7, (1, "c"): 0, (1, "y"): 3, (2, "z"): 0}


def test_carried_counts_are_told_from_found_ones(spark, tmp_path):
    rows = [("a", "b", "c", 2), ("b", "c", "a", 3), ("b", "d", "d", 1)]
    trigrams = persist_stage(spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n3 bigint"), f"{tmp_path}/counts")
    got = {r.w1 + r.w2 + r.w3: tuple(r)[5:8] + tuple(r)[9:] for r in trigram_features(trigrams, mode="carry", hits=True).collect()}
    assert got == {"abc": (3, 4, 4, True, True, False), "bca": (1, 4, 2, False, False, True), "bdd": (1, 4, 4, False, False, False)}


def test_counts_are_carried_from_batch_to_batch(spark):
    """Each task fills its sorted keys in place, however few rows it gets at once."""
    table = spark.createDataFrame([("x", "a", 1), ("x", "c", 2), ("y", "m", 3)], "g string, a string, n bigint")
    probes = spark.createDataFrame([("x", f"b{i}") for i in range(9)] + [("x", "z"), ("y", "b"), ("y", "n")], "g string, a string")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        found = carry_lookup(probes, table, ["a"], "n", 1, by=["g"])
    finally:
        spark.conf.set(key, before)
    assert {(r.g, r.a): r.n for r in found.collect()} == {("x", f"b{i}"): 1 for i in range(9)} | {("x", "z"): 2, ("y", "b"): 0, ("y", "n"): 3}
    # Only the summary of the buckets is shuffled by bucket, not their rows.
    assert found.select("*")._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(_bucket") == 1
