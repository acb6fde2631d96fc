"""Jobs compared with the DuckDB SQL that states what they return, at sf0.01."""

import pytest
from helpers import assert_same_rows, duck

from trigram_lm.plans import corpus_jobs, prior_jobs, prior_sql, reference_sql, request_jobs, request_sql
from trigram_lm.plans import text_jobs, text_sql

CASES = [
    (corpus_jobs.build_model_from_sequence_records, reference_sql.CORPUS_MODEL_SQL),
    (corpus_jobs.build_model_carry_mode, reference_sql.CARRY_MODEL_SQL),
    (corpus_jobs.build_model_positional_mode, reference_sql.POSITIONAL_MODEL_SQL),
    (corpus_jobs.resume_model_from_saved_stage, reference_sql.CORPUS_MODEL_SQL),
    (corpus_jobs.persist_and_reload_counts, reference_sql.PERSISTED_COUNTS_SQL),
    (corpus_jobs.merge_shards_into_trigram_counts, reference_sql.SHARD_MERGED_COUNTS_SQL),
    (corpus_jobs.trigram_probability, reference_sql.TRIGRAM_PROBABILITY_SQL),
    (corpus_jobs.attach_counts_asof, reference_sql.COUNTS_ASOF_SQL),
    (corpus_jobs.carry_vs_prefix_diff, reference_sql.CARRY_VS_PREFIX_DIFF_SQL),
    (corpus_jobs.build_model_per_century, reference_sql.CENTURY_MODEL_SQL),
    (corpus_jobs.century_word_shift, reference_sql.CENTURY_WORD_SHIFT_SQL),
    (corpus_jobs.corpus_funnel_counts, reference_sql.CORPUS_FUNNEL_COUNTS_SQL),
    (corpus_jobs.quarantine_rejected_records, reference_sql.QUARANTINE_REJECTED_RECORDS_SQL),
    (corpus_jobs.parse_ngram_records, reference_sql.PARSE_NGRAM_RECORDS_SQL),
    (corpus_jobs.filter_trigram_arity, reference_sql.FILTER_TRIGRAM_ARITY_SQL),
    (corpus_jobs.filter_alphabet, reference_sql.FILTER_ALPHABET_SQL),
    (corpus_jobs.counts_by_year, reference_sql.COUNTS_BY_YEAR_SQL),
    (corpus_jobs.trigram_counts_by_decade, reference_sql.TRIGRAM_COUNTS_BY_DECADE_SQL),
    (corpus_jobs.prefix_count_rollup, reference_sql.PREFIX_COUNT_ROLLUP_SQL),
    (corpus_jobs.positional_counts, reference_sql.POSITIONAL_COUNTS_SQL),
    (corpus_jobs.vocabulary_counts, reference_sql.VOCABULARY_COUNTS_SQL),
    (corpus_jobs.lookup_miss_counts, reference_sql.LOOKUP_MISS_COUNTS_SQL),
    (corpus_jobs.first_word_load_share, reference_sql.FIRST_WORD_LOAD_SHARE_SQL),
    (corpus_jobs.interpolation_weights, reference_sql.INTERPOLATION_WEIGHTS_SQL),
    (corpus_jobs.sort_by_context, reference_sql.SORT_BY_CONTEXT_SQL),
    (corpus_jobs.top_continuations, reference_sql.TOP_CONTINUATIONS_SQL),
    (corpus_jobs.context_probability_mass, reference_sql.CONTEXT_PROBABILITY_MASS_SQL),
    (corpus_jobs.context_entropy, reference_sql.CONTEXT_ENTROPY_SQL),
    (corpus_jobs.model_invariant_check, reference_sql.MODEL_INVARIANT_CHECK_SQL),
    (request_jobs.answer_context_requests, request_sql.ANSWERED_REQUESTS_SQL),
    (request_jobs.hot_context_requests, request_sql.HOT_CONTEXTS_SQL),
    (request_jobs.request_coverage_by_day, request_sql.REQUEST_COVERAGE_BY_DAY_SQL),
    (request_jobs.greedy_continuation_chains, request_sql.GREEDY_CHAINS_SQL),
    (prior_jobs.parse_prior_model, prior_sql.PARSED_PRIOR_MODEL_SQL),
    (prior_jobs.compare_with_prior_model, prior_sql.PRIOR_COMPARISON_SQL),
    (prior_jobs.audit_prior_model_export, prior_sql.PRIOR_AUDIT_SQL),
    (text_jobs.read_text_corpus, text_sql.READ_TEXT_CORPUS_SQL),
    (text_jobs.build_model_from_text_corpus, text_sql.TEXT_CORPUS_MODEL_SQL),
    (text_jobs.build_model_from_passages, text_sql.PASSAGE_MODEL_SQL),
    (text_jobs.text_to_trigram_records, text_sql.PASSAGE_RECORDS_SQL),
    (text_jobs.trigram_counts_from_passages, text_sql.PASSAGE_TRIGRAM_COUNTS_SQL),
    (text_jobs.score_passages, text_sql.SCORED_PASSAGES_SQL),
    (text_jobs.heldout_next_word_accuracy, text_sql.HELDOUT_ACCURACY_SQL),
]

DOCUMENT_CASES = [
    (text_jobs.build_model_from_documents, text_sql.DOCUMENT_MODEL_SQL),
    (text_jobs.top_continuations_from_documents, text_sql.DOCUMENT_TOP_CONTINUATIONS_SQL),
    (text_jobs.prefix_count_rollup_from_documents, text_sql.DOCUMENT_PREFIX_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    rel = duck(sf001).sql(sql)
    assert df.columns == rel.columns
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())


@pytest.mark.parametrize("job,sql", DOCUMENT_CASES, ids=[c[0].__name__ for c in DOCUMENT_CASES])
def test_document_job_matches_sql(spark, sf0001, job, sql):
    df = job(spark, sf0001)
    rel = duck(sf0001).sql(sql)
    assert df.columns == rel.columns
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())


def test_strict_validation_fails_on_bad_counts(spark, sf001):
    with pytest.raises(Exception, match="bad count"):
        corpus_jobs.validate_counts_strict(spark, sf001)


def test_export_positions_follow_model_order(spark, sf001):
    got = corpus_jobs.export_model_text(spark, sf001).orderBy("position").collect()
    rel = duck(sf001).sql(reference_sql.EXPORTED_MODEL_LINES_SQL).fetchall()
    assert [r.position for r in got] == list(range(len(rel)))
    expected = sorted(rel)
    for row, (pos, line) in zip(got, expected):
        words, prob = row.line.split("\t")
        e_words, e_prob = line.split("\t")
        assert (row.position, words) == (pos, e_words)
        assert float(prob) == pytest.approx(float(e_prob), rel=1e-12)
