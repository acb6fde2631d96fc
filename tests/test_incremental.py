"""Merging shards one at a time: idempotent per shard, equal to one pass, safe to retry."""

from trigram_lm.plans.incremental import ShardMergedCounts
from trigram_lm.plans.model import corpus_records
from trigram_lm.session import new_run_folder

A, B, C = "א", "ב", "ג"
SCHEMA = "shard string, offset bigint, value string"


def current(counts):
    return {(r.w1, r.w2, r.w3): (r.n3, r.shards) for r in counts.current().collect()}


def test_merges_add_up_and_repeats_are_skipped(spark):
    lines = spark.createDataFrame(
        [
            ("s2", 0, f"{A} {B} {C}\t1900\t2"),
            ("s1", 0, f"{A} {B} {C}\t1900\t1"),
            ("s1", 0, f"{A} {B} {C}\t1900\t1"),  # a re-delivered copy
            ("s1", 1, f"{B} {C} {A}\t1900\t5"),
            ("s3", 0, "x y z\t1900\t1"),
        ],
        SCHEMA,
    )
    counts = ShardMergedCounts(spark, new_run_folder(spark, "test-merge"))
    assert current(counts) == {}
    assert counts.merge_all(lines, ["s2", "s1"]) == ["s1", "s2"]
    assert counts.merge_all(lines, ["s1", "s2", "s3"]) == ["s3"]
    assert counts.merge_all(lines, ["s1", "s2", "s3"]) == []
    assert current(counts) == {(A, B, C): (3, 2), (B, C, A): (5, 1)}
    assert counts.merged() == {"s1", "s2", "s3"}


def test_a_merge_stopped_before_its_log_entry_is_retried(spark):
    lines = spark.createDataFrame([(f"s{i}", 0, f"{A} {B} {C}\t1900\t{10**i}") for i in range(3)], SCHEMA)
    counts = ShardMergedCounts(spark, new_run_folder(spark, "test-merge-retry"))
    counts.merge_all(lines, ["s0"])
    counts.save_counts(corpus_records(lines.where("shard = 's1'")))  # stops here
    counts.merge_all(lines, ["s2"])
    assert current(counts) == {(A, B, C): (101, 2)}
    counts.merge_all(lines, ["s1"])
    assert current(counts) == {(A, B, C): (111, 3)}


def test_a_shard_without_a_name_counts(spark):
    lines = spark.createDataFrame([("", 0, f"{A} {B} {C}\t1900\t3"), ("s=1/x", 0, f"{A} {B} {C}\t1900\t4")], SCHEMA)
    counts = ShardMergedCounts(spark, new_run_folder(spark, "test-merge-unnamed"))
    assert counts.merge_all(lines, ["", "s=1/x"]) == ["", "s=1/x"]
    assert current(counts) == {(A, B, C): (7, 2)}
