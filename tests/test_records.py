"""Edge-case corpus lines: what is kept, what is rejected and why."""

import pytest
from helpers import lines_frame

from trigram_lm.operators.counts import trigram_counts
from trigram_lm.operators.records import classify_records, parse_ngram_records, valid_trigram_records
from trigram_lm.plans.model import corpus_records, trigram_model

A, B, C = "א", "ב", "ת"  # both ends of the Hebrew letter range

# (line, expected reason or None when kept)
EDGE_LINES = [
    (f"{A} {B} {C}\t1900\t2", None),
    (f"{A} {B} {C}\t1901\t3\t2\t1", None),
    (f"{A} {B} {C} \t1902\t1", None),
    (f"{A} {B} {C}\tn/a\t1", None),
    (f"{A} {B}\t1900\t1", "arity"),
    (f"{A} {B} {C} {A}\t1900\t1", "arity"),
    ("", "arity"),
    (f"x {B} {C}\t1900\t1", "alphabet"),
    (f"{A} {B} {C}.\t1900\t1", "alphabet"),
    (f"{A}ָ {B} {C}\t1900\t1", "alphabet"),
    ("x y z\t1900\tbad", "alphabet"),
    (f"{A}  {B}\t1900\t1", "alphabet"),
    (f" {A} {B}\t1900\t1", "alphabet"),
    (f"{A} {B} {C}\t1900\tbad", "bad_count"),
    (f"{A} {B} {C}\t1900", "bad_count"),
    (f"{A} {B} {C}\t1900\t-1", "bad_count"),
    (f"{B} {C} {A}\t1900\t3000000000", None),
]


def test_reasons(spark):
    lines = lines_frame(spark, [line for line, _ in EDGE_LINES])
    got = {r.offset: r.reason for r in classify_records(lines).collect()}
    assert [got[i] for i in range(len(EDGE_LINES))] == [reason for _, reason in EDGE_LINES]


def test_fast_validity_path_agrees_with_reasons(spark):
    lines = lines_frame(spark, [line for line, _ in EDGE_LINES])
    kept = {r.offset for r in valid_trigram_records(lines).collect()}
    assert kept == {i for i, (_, reason) in enumerate(EDGE_LINES) if reason is None}


def test_parse_keeps_empty_tokens_and_null_fields(spark):
    lines = lines_frame(spark, [f" {A}  {B}\t n/a \t 7 \r", "", f"{A} {B} {C}\t1900"])
    rows = {r.offset: r for r in parse_ngram_records(lines).collect()}
    assert rows[0].tokens == ["", A, "", B] and rows[0].year is None and rows[0].match_count == 7
    assert rows[1].tokens == [""] and rows[1].match_count is None
    assert rows[2].year == 1900 and rows[2].match_count is None


def test_drop_gives_the_documented_counts(spark):
    lines = lines_frame(spark, [line for line, _ in EDGE_LINES])
    counts = {(r.w1, r.w2, r.w3): r.n3 for r in trigram_counts(corpus_records(lines)).collect()}
    assert counts == {(A, B, C): 7, (B, C, A): 3000000000}


def test_strict_mode_fails_naming_the_count(spark):
    lines = lines_frame(spark, [line for line, _ in EDGE_LINES])
    strict = valid_trigram_records(lines, on_bad_count="error")
    with pytest.raises(Exception, match="bad count"):
        trigram_counts(strict).collect()


def test_strict_mode_passes_clean_input(spark):
    lines = lines_frame(spark, [f"{A} {B} {C}\t1900\t2", "x y z\t1900\tbad"])
    strict = valid_trigram_records(lines, on_bad_count="error")
    assert [r.n3 for r in trigram_counts(strict).collect()] == [2]


def test_empty_and_all_rejected_input_give_empty_model_with_schema(spark):
    for values in ([], ["x y z\t1900\t1", ""]):
        build = trigram_model(spark, lines_frame(spark, values))
        assert build.model.count() == 0
        assert build.model.columns == ["w1", "w2", "w3", "probability"]
        assert build.features.columns == ["w1", "w2", "w3", "n3", "c2", "n2", "c1", "n1", "c0"]


def test_counts_above_32_bits_sum_in_64_bits(spark):
    lines = lines_frame(spark, [f"{A} {B} {C}\t1900\t3000000000", f"{A} {B} {C}\t1901\t3000000000"])
    n3 = trigram_counts(corpus_records(lines)).select("n3").first()[0]
    assert n3 == 6000000000


def test_text_windows_never_cross_texts(spark):
    from trigram_lm.operators.records import text_to_trigram_records

    # Made-up passages for the test.
    passages = spark.createDataFrame(
        [(1, "a", 1900, "w1 w2\tw3\r\nw4"), (2, "b", None, "x y"), (3, "c", 2000, None)],
        "passage_id long, source string, year int, body string",
    )
    rows = text_to_trigram_records(passages).orderBy("passage_id", "position").collect()
    assert [(r.passage_id, r.position, r.w1, r.w2, r.w3, r.year, r.match_count) for r in rows] == [
        (1, 0, "w1", "w2", "w3", 1900, 1),
        (1, 1, "w2", "w3", "w4", 1900, 1),
    ]


def test_record_funnel_counts_each_record_at_its_first_failure(spark):
    from trigram_lm.operators.analysis import record_funnel

    values = [line for line, _ in EDGE_LINES]
    rows = [("s", i, v) for i, v in enumerate(values)] + [("s", 0, values[0])]  # one re-delivered copy
    lines = spark.createDataFrame(rows, "shard string, offset bigint, value string")
    got = {r.metric: r.value for r in record_funnel(lines).collect()}
    reasons = [reason for _, reason in EDGE_LINES]
    assert got == {
        "input_rows": len(values) + 1,
        "distinct_records": len(values),
        "arity_rejects": reasons.count("arity"),
        "alphabet_rejects": reasons.count("alphabet"),
        "bad_count_rejects": reasons.count("bad_count"),
        "valid_records": reasons.count(None),
        "distinct_triples": 2,
        "distinct_pairs": 2,
        "distinct_first_words": 2,
    }
