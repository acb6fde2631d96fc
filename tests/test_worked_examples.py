"""Small tables with results worked out by hand."""

import math

import pytest

from trigram_lm.operators.analysis import model_comparison
from trigram_lm.operators.counts import counts_by_year, trigram_counts, vocabulary_counts
from trigram_lm.operators.ranking import sort_by_context
from trigram_lm.plans import text_jobs
from trigram_lm.plans.corpus_jobs import validate_counts_strict
from trigram_lm.plans.model import build_model, corpus_records, resume_from_pair_counts
from trigram_lm.plans.prior_jobs import answer_changes
from trigram_lm.plans.request_jobs import answer_requests, continuation_chains, normalised_requests, ranked_continuations, unseen_continuations
from trigram_lm.session import new_run_folder

A, B, C, D = "א", "ב", "ג", "ד"
MODEL = "w1 string, w2 string, w3 string, probability double"
COUNTS = "w1 string, w2 string, w3 string, n3 bigint"


def k(x):
    return (math.log(x + 1) + 1) / (math.log(x + 1) + 2)


def lines(spark, *values):
    return spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "shard string, offset bigint, value string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_come_back_in_context_order(spark):
    triples = [(a, b, c, p / 10) for a in (A, B, C) for b in (A, B) for c, p in ((A, 1), (B, 3), (C, 3), (D, 2))]
    model = spark.createDataFrame(triples, MODEL).repartition(7)
    got = [tuple(r) for r in sort_by_context(model).collect()]
    assert got == [(a, b, c, p, i) for a in (A, B, C) for b in (A, B) for i, (c, p) in enumerate(((B, 0.3), (C, 0.3), (D, 0.2), (A, 0.1)), 1)]


def test_requests(spark):
    model = spark.createDataFrame([(A, B, C, 0.2), (A, B, D, 0.5), (A, B, A, 0.2), (B, C, A, 0.9)], MODEL)
    schema = "request_id bigint, requested_at timestamp, context string, k int"
    asked = [(1, None, f"{A} {B}", 2), (1, None, f"{A} {B}", 2), (2, None, f"  {B}\t{C} ", None), (3, None, "x y", 3), (4, None, A, 1), (5, None, f"{A} {B}", 0)]
    requests = normalised_requests(spark.createDataFrame(asked, schema))
    answers = answer_requests(requests, ranked_continuations(model, requests))
    assert rows(answers) == [(1, 1, D, 0.5), (1, 2, A, 0.2), (2, 1, A, 0.9)]
    old = spark.createDataFrame([(A, B, A, 0.9), (A, B, C, 0.8), (A, B, D, 0.1)], MODEL)
    assert rows(answer_changes(requests, model, old)) == [(1, 2, 2, 1, False), (2, 1, 0, 0, None), (3, 0, 0, 0, None)]


def test_chains_stop_where_the_model_ends(spark):
    model = spark.createDataFrame([(A, B, C, 0.2), (A, B, D, 0.5), (B, D, A, 0.1)], MODEL)
    contexts = spark.createDataFrame([(A, B), (C, C)], "w1 string, w2 string")
    assert rows(continuation_chains(contexts, model)) == [(f"{A} {B}", 1, D), (f"{A} {B}", 2, A)]


def test_unseen_pairs_score_from_pair_and_word_counts(spark):
    trigrams = spark.createDataFrame([(A, B, C, 6), (B, D, A, 1), (C, A, B, 3)], COUNTS)
    asked = spark.createDataFrame([(B, 2), ("x", 9)], "w2 string, k bigint")
    got = {(r.w2, r["rank"]): (r.w3, r.probability) for r in unseen_continuations(asked, trigrams).collect()}
    # After B only D has followed, once of once; D starts no triple. A starts 6 of all 10, C 3, B 1.
    assert got[B, 1] == (D, pytest.approx(0.5 * k(1)))
    assert got[B, 2] == (A, pytest.approx(0.25 * 6 / 10))
    assert [got["x", i][0] for i in (1, 2, 3)] == [A, C, B] and ("x", 4) not in got


def test_passages_and_perplexity(spark, tmp_path):
    # Training text: A B C twice and B C D once; held out: A B C, and a window without any evidence.
    texts = [(1, f"{A} {B} {C}"), (2, f"{A} {B} {C} {D}"), (10, f"{A} {B} {C}"), (20, f"{D} {D} {D}"), (30, "one")]
    passages = spark.createDataFrame([(i, "s", None, t) for i, t in texts], "passage_id bigint, source string, year int, body string")
    passages.write.parquet(f"{tmp_path}/passages.parquet")
    score = k(2) * 1 + (1 - k(2)) * k(1) * 1 + (1 - k(2)) * (1 - k(1)) * 0
    row = text_jobs.heldout_perplexity(spark, str(tmp_path)).first()
    assert (row.windows, row.scored, row.unscored) == (2, 1, 1)
    assert row.log_prob == pytest.approx(math.log(score)) and row.perplexity == pytest.approx(1 / score)
    fit = text_jobs.fit_interpolation_weights(spark, str(tmp_path)).first()
    # Triple and pair both predict the window for certain, so any split between them is best.
    assert fit.windows == 1 and fit.word_weight == pytest.approx(0, abs=1e-3) and fit.log_prob == pytest.approx(0, abs=1e-3)
    assert fit.model_log_prob == pytest.approx(math.log(score))


def test_constant_weights(spark):
    # 30 windows that only the triple knows and 10 that only the word does: 3 to 1.
    ratios = spark.createDataFrame([(0.5, 0.0, 0.0, 30), (0.0, 0.0, 0.1, 10)], "triple double, pair double, word double, windows bigint")
    assert text_jobs.best_constant_weights(ratios) == pytest.approx((0.75, 0, 0.25), abs=1e-6)
    assert text_jobs.best_constant_weights(ratios.limit(0)) is None


def test_passages_are_dated_by_their_words(spark):
    counts = [(1800, A, B, C, 5), (1800, C, C, C, 5), (1900, A, B, C, 1), (1900, C, C, C, 9), (2000, A, B, C, 1), (2000, C, C, C, 9)]
    trigrams = spark.createDataFrame(counts, "century int, w1 string, w2 string, w3 string, n3 bigint")
    passages = spark.createDataFrame([(1, f"{A} {B} {C}"), (2, f"{C} {C} {C}"), (3, f"{D} {D} {D}"), (4, None)], "passage_id bigint, body string")
    got = {r.passage_id: (r.windows, r.century) for r in text_jobs.likeliest_century(passages, trigrams).collect()}
    assert got == {1: (1, 1800), 2: (1, 1900), 3: (0, None), 4: (0, None)}


def test_scored_passages(spark, tmp_path):
    lines(spark, f"{A} {B} {C}\t1900\t1").write.parquet(f"{tmp_path}/ngram_lines.parquet")
    passages = [(1, f"{A} {B} {C} {A}"), (2, "x")]
    spark.createDataFrame(passages, "passage_id bigint, body string").write.parquet(f"{tmp_path}/passages.parquet")
    got = rows(text_jobs.score_passages(spark, str(tmp_path)))
    assert got == [(1, 2, 1, pytest.approx(math.log(k(1)))), (2, 0, 0, 0.0)]


def test_word_and_year_counts(spark):
    records = corpus_records(lines(spark, f"{A} {B} {A}\t1900\t2", f"{A} {B} {A}\t1900\t3", f"{B} {C} {A}\t\t4"))
    assert rows(vocabulary_counts(trigram_counts(records))) == [(A, 5, 0, 9), (B, 4, 5, 0), (C, 0, 4, 0)]
    assert {r.year: (r.records, r.total, r.triples) for r in counts_by_year(records).collect()} == {1900: (2, 5, 1), None: (1, 4, 1)}


def test_model_comparison_pairs_triples(spark):
    new = spark.createDataFrame([(A, B, C, 0.5), (A, B, D, 0.25)], MODEL)
    old = spark.createDataFrame([(A, B, C, 0.75), (C, C, C, 0.5)], MODEL)
    got = {(r.w1, r.w2, r.w3): (r.status, r.new_probability, r.old_probability, r.diff) for r in model_comparison(new, old).collect()}
    assert got[A, B, C][:3] == ("both", 0.5, 0.75) and abs(got[A, B, C][3]) == 0.25
    assert got[A, B, D] == ("new_only", 0.25, None, None) and got[C, C, C] == ("old_only", None, 0.5, None)


def test_resuming_from_pair_counts(spark):
    trigrams = spark.createDataFrame([(A, B, C, 3), (B, C, A, 2), (B, C, B, 1)], COUNTS)
    whole = build_model(spark, trigrams, export=False)
    folder = new_run_folder(spark, "test-resume")
    whole.features.select("w1", "w2", "w3", "n3", "c2", "n2", "c1").write.parquet(f"{folder}/stage")
    assert rows(resume_from_pair_counts(spark, f"{folder}/stage", export=False).model) == rows(whole.model)


def test_a_bad_count_stops_the_strict_job_before_it_writes(spark, tmp_path):
    lines(spark, f"{A} {B} {C}\t1900\t12a").write.parquet(f"{tmp_path}/ngram_lines.parquet")
    with pytest.raises(Exception, match="bad count in record s:0: '12a'"):
        validate_counts_strict(spark, str(tmp_path), folder=f"{tmp_path}/out").collect()
    assert not list(tmp_path.glob("out/**/_SUCCESS"))
