"""Collocations against their SQL, and periods of use against trying every division."""

import itertools
import math
import random

import pytest
from helpers import duck

from trigram_lm.operators.word_use import collocations, use_periods
from trigram_lm.plans import word_jobs, word_sql


def test_collocations_match_sql(spark, sf001):
    df, rel = word_jobs.find_collocations(spark, sf001), duck(sf001).sql(word_sql.COLLOCATIONS_SQL)
    assert df.columns == rel.columns
    got, want = ({(r[0], r[1]): r[2:] for r in rows} for rows in (df.collect(), rel.fetchall()))
    # A pair may be on either side of the limit by rounding.
    assert all(abs((got.get(k) or want[k])[2] - 10.83) < 0.01 for k in got.keys() ^ want.keys())
    assert len(got.keys() & want.keys()) > 10
    for k in got.keys() & want.keys():
        assert got[k] == pytest.approx(want[k], rel=1e-4)  # the SQL loses digits that the job keeps


def test_huge_counts_do_not_spoil_the_ratio(spark):
    big = 10**13
    rows = [("a", "b", "c", 60), ("a", "x", "c", 40), ("y", "b", "c", 40), ("y", "x", "c", big)]
    found = {(r.a, r.b): r.strength for r in collocations(spark.createDataFrame(rows, "w1 string, w2 string, w3 string, n3 long")).collect()}
    # With 100 of each word, 1e-9 of the pair are expected; the rare cells decide.
    expected = 100 * 100 / (big + 140)
    exact = 2 * (60 * math.log(60 / expected) + 2 * 40 * math.log(40 / (100 - expected)) + (60 - expected))
    assert found["a", "b"] == pytest.approx(exact, rel=1e-3)


def best_division(shares):
    """The cuts of the best division, by trying all."""
    deviation = lambda x: sum((v - sum(x) / len(x)) ** 2 for v in x)
    whole, found = deviation(shares), []
    for n in range(len(shares)):
        for cuts in itertools.combinations(range(1, len(shares)), n):
            bounds = [0, *cuts, len(shares)]
            error = sum(deviation(shares[a:b]) for a, b in zip(bounds, bounds[1:]))
            found.append((round(error + 0.1 * whole * n, 12), n, cuts))
    return min(found)[2]


def test_periods(spark):
    source = random.Random(4)
    years = [1800, 1801, 1805, 1900, 1901, 1950, 2000, 2001]
    counts = {w: [source.choice([0, 0, 1, 5, 50]) for _ in years] for w in map(str, range(60))}
    counts |= {"steady": [7] * 8, "once": [0, 0, 3, 0, 0, 0, 0, 0], "never": [0] * 8, "late": [0, 0, 0, 0, 9, 9, 9, 9]}
    total = [sum(c[i] for c in counts.values()) for i in range(8)]
    rows = [(y, w, c[i]) for w, c in counts.items() for i, y in enumerate(years)] + [(None, "undated", 5), (1700, "steady", 0)]
    found = use_periods(spark.createDataFrame(rows, "year int, w1 string, match_count long")).collect()
    want = []
    for word, own in counts.items():
        if any(own):
            shares = [n / t for n, t in zip(own, total)]
            bounds = [0, *best_division(shares), len(years)]
            want += [(word, years[a], years[b - 1], sum(shares[a:b]) / (b - a)) for a, b in zip(bounds, bounds[1:])]
    assert [tuple(r)[:3] for r in sorted(found)] == [w[:3] for w in sorted(want)]
    assert [r.share for r in sorted(found)] == pytest.approx([w[3] for w in sorted(want)])


def test_periods_cover_all_years(spark, sf0001):
    found = word_jobs.word_use_periods(spark, sf0001).toPandas().sort_values(["word", "first_year"])
    first, last = found.groupby("word")["first_year"].min(), found.groupby("word")["last_year"].max()
    assert first.nunique() == last.nunique() == 1 and (found["share"] >= 0).all()
    inner = found["word"].eq(found["word"].shift())
    assert (found["first_year"][inner] > found["last_year"].shift()[inner]).all()
    assert word_jobs.use_periods(spark.createDataFrame([], "year int, w1 string, match_count long")).count() == 0
