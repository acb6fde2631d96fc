"""Laws the count tables and the model keep, on the sf0.01 corpus."""

from helpers import lines_frame
from pyspark.sql import functions as F

from trigram_lm.operators.counts import prefix_count_rollup, trigram_counts
from trigram_lm.operators.features import trigram_features
from trigram_lm.operators.scoring import trigram_probability
from trigram_lm.plans import corpus_jobs
from trigram_lm.plans.model import corpus_records
from trigram_lm.sources.tables import read_ngram_lines


def test_rollup_levels_each_sum_to_the_total(spark, sf001):
    trigrams = corpus_jobs.saved_corpus_trigrams(spark, sf001)
    sums = {r.level: r.n for r in prefix_count_rollup(trigrams).groupBy("level").agg(F.sum("n").alias("n")).collect()}
    total = trigrams.agg(F.sum("n3")).first()[0]
    assert set(sums) == {0, 1, 3, 7} and set(sums.values()) == {total}


def test_lookups_keep_every_triple_and_laws_hold(spark, sf001):
    trigrams = corpus_jobs.saved_corpus_trigrams(spark, sf001)
    scored = trigram_probability(trigram_features(trigrams))
    assert scored.count() == trigrams.count()
    broken = scored.where(
        (F.col("n3") > F.col("c2")) | (F.col("n2") > F.col("c1")) | (F.col("c2") > F.col("c0"))
        | (F.col("probability") < 0) | (F.col("probability") > 1)
    )
    assert broken.count() == 0


def test_carry_equals_prefix_where_every_lookup_hits(spark, sf001):
    trigrams = corpus_jobs.saved_corpus_trigrams(spark, sf001)
    prefix = trigram_probability(trigram_features(trigrams, hits=True)).where("hit_n2 AND hit_c1 AND hit_n1")
    carry = trigram_probability(trigram_features(trigrams, mode="carry"))
    joined = prefix.alias("p").join(carry.alias("c"), ["w1", "w2", "w3"])
    assert joined.count() == prefix.count()
    assert joined.where(F.abs(F.col("p.probability") - F.col("c.probability")) > 1e-12).count() == 0


def test_partitioning_does_not_change_counts(spark, sf001):
    lines = read_ngram_lines(spark, sf001)
    base = {tuple(r) for r in trigram_counts(corpus_records(lines)).collect()}
    spread = {tuple(r) for r in trigram_counts(corpus_records(lines.repartition(7))).collect()}
    assert base == spread


def test_splitting_a_count_across_years_changes_nothing(spark):
    whole = lines_frame(spark, ["א ב ג\t1900\t5", "ב ג ד\t1900\t2"])
    split = lines_frame(spark, ["א ב ג\t1900\t2", "א ב ג\t1901\t3", "ב ג ד\t1950\t1", "ב ג ד\t1990\t1"])
    counts = [{tuple(r) for r in trigram_counts(corpus_records(df)).collect()} for df in (whole, split)]
    assert counts[0] == counts[1]
