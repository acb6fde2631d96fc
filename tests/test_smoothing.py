"""Kneser-Ney, ARPA and pruned models: their SQL, and the laws they keep."""

import glob
import math
from collections import defaultdict

import pytest
from helpers import assert_same_rows, duck

from trigram_lm.operators import kneser_ney as kneser_ney_module
from trigram_lm.operators.kneser_ney import kneser_ney
from trigram_lm.plans import smoothing_jobs, smoothing_sql
from trigram_lm.sources.arpa import arpa_lines, read_arpa, write_arpa
from trigram_lm.sources.stages import materialize

CASES = [
    (smoothing_jobs.build_kneser_ney_model, smoothing_sql.KNESER_NEY_MODEL_SQL),
    (smoothing_jobs.export_model_arpa, smoothing_sql.ARPA_ENTRIES_SQL),
    (smoothing_jobs.build_pruned_model, smoothing_sql.PRUNED_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf0001, job, sql):
    df, rel = job(spark, sf0001), duck(sf0001).sql(sql)
    assert df.columns == rel.columns
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())


COUNTS = [("a", "b", "c", 3), ("a", "b", "d", 1), ("b", "c", "a", 2), ("b", "c", "b", 1), ("c", "a", "b", 1), ("x", "a", "b", 1), ("b", "b", "b", 0)]


@pytest.fixture
def model(spark):
    return kneser_ney(materialize(spark.createDataFrame(COUNTS, "w1 string, w2 string, w3 string, n3 bigint"), "test-counts"))


def backed_off(entries, words):
    """An n-gram's probability by the format's own rule."""
    if (found := entries.get(" ".join(words))) is not None:
        return found[0]
    context = entries.get(" ".join(words[:-1]))
    return (context[1] if context else 1.0) * backed_off(entries, words[1:])


def test_scores_sum_to_one_by_the_rule_of_the_file(spark, model, tmp_path):
    write_arpa(model, f"{tmp_path}/arpa")
    entries = {r.words: (r.probability, r.backoff) for r in read_arpa(spark, f"{tmp_path}/arpa").collect()}
    words = [w for w in entries if " " not in w]
    for w1, w2, _, n in COUNTS:
        total = sum(backed_off(entries, [w1, w2, w]) for w in words)
        assert total == pytest.approx(1) or not n


def test_the_file_is_complete(model, tmp_path):
    write_arpa(model, f"{tmp_path}/arpa")
    [file] = glob.glob(f"{tmp_path}/arpa/part-*")
    lines = open(file, encoding="utf-8").read().split("\n")
    sections = defaultdict(list)
    for line in lines:
        if line.startswith("\\"):
            section = line
        elif line:
            sections[section].append(line)
    assert lines[0] == "\\data\\" and lines[-2:] == ["\\end\\", ""]
    assert sections["\\data\\"] == [f"ngram {n}={len(sections[f'\\{n}-grams:'])}" for n in (1, 2, 3)]
    assert [len(x.split("\t")) for x in sections["\\3-grams:"]] == [2] * 6


def test_lines_are_made_after_the_sort(spark):
    """The one task that sorts them holds numbers, not text; odd entries keep their place and form."""
    rows = [(1, "b", 0.0, 1.0), (1, "", 0.1, None), (1, "a", None, 0.01), (2, "a b", 1.0, None)]
    lines = arpa_lines(spark.createDataFrame(rows, "ngram_order int, words string, probability double, backoff double"))
    above, below = lines._jdf.queryExecution().optimizedPlan().toString().split("Repartition 1")
    assert "concat_ws" in above and "concat_ws" not in below
    text = "\\data\\\nngram 1=3\nngram 2=1\nngram 3=0\n\n\\1-grams:\n-1.0\t\na\t-2.0\n-99.0\tb\t0.0\n\n\\2-grams:\n0.0\ta b\n\n\\3-grams:\n\n\\end\\"
    assert "\n".join(r.value for r in lines.collect()) == text


def test_no_counts(spark):
    empty = kneser_ney(spark.createDataFrame([], "w1 string, w2 string, w3 string, n3 bigint"))
    assert empty.triples.count() == empty.pairs.count() == empty.words.count() == 0


def test_pruning_keeps_what_costs_most(spark):
    rows = [("a", "b", f"w{i}", i, 100, 0 if i % 2 else 5, 10, 0, 200) for i in range(9)]
    features = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n3 long, c2 long, n2 long, c1 long, n1 long, c0 long")
    kept = {r.w3 for r in smoothing_jobs.most_costly_triples(features).collect()}
    # Odd ones can't be replaced at all; of the others, w0 never occurs and costs nothing.
    assert len(kept) == math.ceil(9 / 2) and {"w1", "w3", "w5", "w7"} < kept


def test_pairs_are_counted_in_one_table(spark, monkeypatch):
    """So the pairs that start triples need not be joined to those that end them."""
    plans, save = [], kneser_ney_module.materialize

    def noted(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return save(df, label)

    monkeypatch.setattr(kneser_ney_module, "materialize", noted)
    kneser_ney_module.kneser_ney(spark.createDataFrame([("a", "b", "c", 2), ("b", "c", "d", 1)], "w1 string, w2 string, w3 string, n3 bigint"))
    assert plans and not any("FullOuter" in p for p in plans)
