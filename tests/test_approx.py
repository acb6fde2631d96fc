"""Approximate statistics checked against exact answers."""

from pyspark.sql import functions as F

from trigram_lm.plans import corpus_jobs


def test_distinct_triples_within_two_percent(spark, sf001):
    estimate = corpus_jobs.approx_distinct_triples(spark, sf001).first().estimate
    exact = corpus_jobs.trigram_counts(spark, sf001).count()
    assert abs(estimate - exact) <= 0.02 * exact


def test_heavy_first_words_bounds(spark, sf001):
    got = {r.word: r.estimated_share for r in corpus_jobs.approx_heavy_first_words(spark, sf001).collect()}
    words = corpus_jobs.unigram_prefix_counts_job(spark, sf001)
    total = words.agg(F.sum("n")).first()[0]
    shares = {r.a: r.n / total for r in words.collect()}
    assert {w for w, s in shares.items() if s >= 0.02} <= set(got)
    assert all(shares[w] >= 0.01 for w in got)
    assert all(abs(got[w] - shares[w]) <= 0.005 for w in got)


def test_quantile_ranks_within_one_percent(spark, sf001):
    got = corpus_jobs.approx_probability_quantiles(spark, sf001).collect()
    probs = sorted(r.probability for r in corpus_jobs.build_model_from_sequence_records(spark, sf001).collect())
    n = len(probs)
    assert [r.q for r in got] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in got:
        below = sum(p < r.value for p in probs)
        at_or_below = sum(p <= r.value for p in probs)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
