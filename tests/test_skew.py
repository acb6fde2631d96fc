"""Hot keys: results stay exact when one word, one record or one context dominates."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trigram_lm.operators.counts import trigram_counts
from trigram_lm.operators.features import attach_last_word_count, attach_middle_word_count, saved_prefix_counts, trigram_features
from trigram_lm.operators.kneser_ney import kneser_ney
from trigram_lm.operators.ranking import rank_within_context, top_continuations
from trigram_lm.plans import corpus_jobs
from trigram_lm.plans.model import corpus_records, score
from trigram_lm.sources.stages import persist_stage

LETTERS = "אבגדהוזחטיכלמנסעפצקרשת"


def word(rng):
    return "".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 3)))


def skewed_lines(seed=7, n=3000):
    """Made-up records: a third start with one word, and one record is re-delivered
    as often as all the others together."""
    rng = random.Random(seed)
    rows = []
    for offset in range(n):
        w1 = "שדז" if offset % 3 == 0 else word(rng)
        rows.append(("s1", offset, f"{w1} {word(rng)} {word(rng)}\t{1900 + offset % 50}\t{rng.randint(0, 9)}"))
    hot = ("s2", 0, "שדז שדז שדז\t1900\t4")
    rows += [hot] * n
    rng.shuffle(rows)
    return rows


def brute_counts(rows):
    seen = {}
    for shard, offset, value in rows:
        seen[(shard, offset)] = value
    counts = Counter()
    for value in seen.values():
        words, _, count = value.split("\t")
        counts[tuple(words.split(" "))] += int(count)
    return counts


def test_counts_exact_under_hot_word_and_hot_copies(spark):
    rows = skewed_lines()
    lines = spark.createDataFrame(rows, "shard string, offset bigint, value string").repartition(6)
    got = {(r.w1, r.w2, r.w3): r.n3 for r in trigram_counts(corpus_records(lines)).collect()}
    assert got == dict(brute_counts(rows))


def test_hot_context_ranks_span_partitions(spark):
    rng = random.Random(3)
    # Made-up model: one context holds most rows, with many tied scores.
    rows = [("שדז", "דשרט", f"w{i:04d}", rng.choice([0.1, 0.2, 0.3])) for i in range(2000)]
    rows += [(word(rng), word(rng), f"v{i}", rng.random()) for i in range(300)]
    rows = list({(a, b, c): (a, b, c, p) for a, b, c, p in rows}.values())
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, probability double").repartition(5)
    by_context = defaultdict(list)
    for a, b, c, p in rows:
        by_context[(a, b)].append((-p, c))
    expected = {}
    for (a, b), members in by_context.items():
        for rank, (_, c) in enumerate(sorted(members), 1):
            expected[(a, b, c)] = rank
    got = {(r.w1, r.w2, r.w3): r.position for r in rank_within_context(model).collect()}
    assert got == expected
    top = {(r.w1, r.w2, r.w3): r.rank for r in top_continuations(model, 5).collect()}
    assert top == {k: v for k, v in expected.items() if v <= 5}


def test_features_laws_hold_under_skew(spark):
    lines = spark.createDataFrame(skewed_lines(11), "shard string, offset bigint, value string")
    features = trigram_features(trigram_counts(corpus_records(lines))).collect()
    assert all(r.n3 <= r.c2 <= r.c0 and r.n2 <= r.c1 for r in features)


@pytest.fixture
def low_thresholds(spark):
    """Even these small tables count as skewed, and no join is a broadcast."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key) for key in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_neighbouring_records_stay_together(spark, low_thresholds):
    """So a triple's counts are summed before they are shuffled again."""
    lines = spark.createDataFrame([("s1", i, f"אב גד הו\t{i}\t1") for i in range(512)], "shard string, offset bigint, value string")
    placed = corpus_records(lines.repartition(5)).select((F.col("offset") >= 256).alias("later"), F.spark_partition_id().alias("task"))
    assert placed.count() == 512 and placed.distinct().count() == 2


def hot_trigrams(spark, folder):
    """Made-up counts: the middle word of half of all triples is the same."""
    rng = random.Random(5)
    keys = {(word(rng) + word(rng), "שדז" if i % 2 else word(rng), word(rng) + word(rng)) for i in range(12_000)}
    rows = spark.createDataFrame([(*k, rng.randint(1, 9)) for k in sorted(keys)], "w1 string, w2 string, w3 string, n3 bigint")
    return persist_stage(rows.repartition(8), f"{folder}/counts")


def final_plan(df):
    """The plan as adaptive execution left it after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_words_are_split_in_every_lookup(spark, low_thresholds, tmp_path):
    trigrams = hot_trigrams(spark, tmp_path)
    bigrams, unigrams = saved_prefix_counts(trigrams)
    assert "skew=true" in final_plan(attach_middle_word_count(trigrams, unigrams))
    swapped = trigrams.select("w1", F.col("w3").alias("w2"), F.col("w2").alias("w3"), "n3")
    assert "skew=true" in final_plan(attach_last_word_count(swapped, unigrams))
    # The whole count table, in each way of filling it.
    for mode in ("prefix", "positional"):
        assert "skew=true" in final_plan(trigram_features(trigrams, mode=mode))


def test_positional_word_counts_are_joined_to_pairs(spark, low_thresholds, tmp_path):
    plan = final_plan(trigram_features(hot_trigrams(spark, tmp_path), mode="positional"))
    assert "hashpartitioning(w2" in plan and "hashpartitioning(w3" not in plan


def test_scored_contexts_are_ranked_where_they_are(spark, low_thresholds, tmp_path):
    """Only the lookup of the context's count shuffles triples and pairs by context."""
    top = top_continuations(score(trigram_features(hot_trigrams(spark, tmp_path))))
    assert top._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(w1") == 2


def test_triples_travel_as_one_string(spark, low_thresholds, tmp_path):
    """Between the lookups; the last one leaves the words apart for those who rank them."""
    features = trigram_features(hot_trigrams(spark, tmp_path))
    assert features._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(substring_index(") == 3


def test_discounted_triples_travel_as_one_string(spark, low_thresholds, tmp_path):
    triples = kneser_ney(hot_trigrams(spark, tmp_path)).triples
    assert triples._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(substring_index(") == 2


def test_hot_words_give_the_same_counts(spark, low_thresholds, tmp_path):
    trigrams = hot_trigrams(spark, tmp_path)
    starts = Counter()
    for r in trigrams.collect():
        starts[r.w1] += r.n3
        starts[r.w1, r.w2] += r.n3
    for mode in ("prefix", "carry"):
        for r in trigram_features(trigrams, mode=mode).collect():
            assert r.c2 == starts[r.w1, r.w2]
            for got, key in ((r.n2, (r.w2, r.w3)), (r.c1, r.w2), (r.n1, r.w3)):
                assert got == starts[key] or (mode == "carry" and key not in starts)


def test_records_are_judged_before_they_are_shuffled(spark, sf0001):
    for job in (corpus_jobs.filter_trigram_arity, corpus_jobs.filter_alphabet, corpus_jobs.trigram_counts):
        logical = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        # Plans print from the result down to the scan: the filter stands below the last aggregate.
        assert logical.rindex("Filter") > logical.rindex("Aggregate"), logical


def test_ngrams_are_shuffled_once(spark, sf0001):
    """The shuffle that drops the records' copies also serves to sum their counts."""
    plan = corpus_jobs.trigram_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("hashpartitioning(ngram") == 1


def test_only_asked_triples_look_up_their_counts(spark, tmp_path):
    trigrams = hot_trigrams(spark, tmp_path)
    asked = trigrams.where("n3 = 9").select("w1", "w2").limit(50)
    asked = persist_stage(asked, f"{tmp_path}/asked")
    for mode in ("prefix", "carry", "positional"):
        some = {tuple(r) for r in trigram_features(trigrams, mode=mode, asked=asked).collect()}
        full = trigram_features(trigrams, mode=mode).join(asked, ["w1", "w2"], "left_semi").select("w1", "w2", "w3", "n3", "c2", "n2", "c1", "n1", "c0")
        assert some and some == {tuple(r) for r in full.collect()}
