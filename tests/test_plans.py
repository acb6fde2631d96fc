"""Physical plans: no Python evaluation, no cartesian joins, column pruning and partial top-k."""

import re

from pyspark.sql import DataFrame

from trigram_lm.operators.counts import prefix_count_rollup
from trigram_lm.operators.features import trigram_features
from trigram_lm.operators.ranking import top_continuations
from trigram_lm.plans import corpus_jobs, text_jobs
from trigram_lm.sources.stages import materialize

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm_without_cartesian_joins(spark, sf0001):
    plan = plan_of(trigram_features(corpus_jobs.corpus_trigrams(spark, sf0001)))
    assert not any(node in plan for node in PYTHON_NODES + CARTESIAN_NODES)
    assert "Subquery" in plan  # the corpus total is a scalar subquery, not a join


def test_features_read_the_triples_once(spark):
    """The corpus total comes from the saved word counts, also where counts or words are null."""
    rows = [("a", "b", "c", 2), ("a", "b", "d", None), (None, "b", "c", 5), ("b", "c", "a", 0)]
    trigrams = materialize(spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n3 bigint"), "plan-counts")
    for mode in ("prefix", "carry"):
        features = trigram_features(trigrams, mode=mode)
        assert len(re.findall(r"FileScan parquet [^\n]*plan-counts", plan_of(features))) == 1
        assert {r.c0 for r in features.collect()} == {7}


def test_carry_plan_has_no_cartesian_join(spark, sf0001):
    plan = plan_of(trigram_features(corpus_jobs.corpus_trigrams(spark, sf0001), mode="carry"))
    assert not any(node in plan for node in PYTHON_NODES + CARTESIAN_NODES)


def test_top_k_limits_each_context_before_the_shuffle(spark, sf0001):
    model = spark.createDataFrame([("a", "b", "c", 0.5)], "w1 string, w2 string, w3 string, probability double")
    plan = plan_of(top_continuations(model, 5))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_rollup_leaves_counted_triples_in_place(spark):
    trigrams = spark.createDataFrame([("a", "b", "c", 2), ("a", "b", "d", 1)], "w1 string, w2 string, w3 string, n3 bigint")
    assert "hashpartitioning" not in plan_of(prefix_count_rollup(trigrams))
    assert prefix_count_rollup(trigrams.limit(0)).collect() == []


def test_scans_read_only_the_needed_columns(spark, sf0001):
    plan = plan_of(text_jobs.document_trigrams(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in scan


def test_counts_aggregate_partially_before_shuffling(spark, sf0001):
    plan = plan_of(corpus_jobs.corpus_trigrams(spark, sf0001))
    assert "partial_sum" in plan
