"""How words are used: pairs that belong together, and when a word was in use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigram_lm.operators.features import saved_prefix_counts
from trigram_lm.sources.stages import materialize

SIGNIFICANT = 10.83  # a log-likelihood ratio that chance exceeds once in a thousand pairs
CUT_PENALTY = 0.1  # of a word's whole variation, per cut between two periods
SERIES_AT_ONCE = 2_000_000  # words times years compared in one step


def collocations(trigrams: DataFrame, least: float = SIGNIFICANT) -> DataFrame:
    """``a, b, n, expected, strength`` for the pairs that start triples more often than chance has it.

    ``strength`` is the log-likelihood ratio of the two-by-two table of first and second
    words. All four cells differ from what is expected by the same amount, so the ratio is
    taken from that difference; large counts then don't cancel each other out. Reads
    ``trigrams`` more than once.
    """
    bigrams, firsts = saved_prefix_counts(trigrams)
    seconds = materialize(bigrams.groupBy("b").agg(F.sum("n").cast("bigint").alias("cb")), "second-words")
    counted = bigrams.join(firsts.select("a", F.col("n").alias("ca")), "a").join(seconds, "b")
    counted = counted.withColumn("c0", firsts.agg(F.sum("n")).scalar())
    expected = F.try_divide(F.col("ca").cast("double") * F.col("cb"), F.col("c0"))
    surplus = F.col("n") - F.col("expected")

    def part(cell: Column, more: Column) -> Column:
        """cell * ln(cell / expectation), for a cell that is ``more`` above its expectation."""
        return F.when(cell > 0, -cell * F.log1p(-more / F.when(cell > 0, cell))).otherwise(F.lit(0.0))

    neither = F.col("c0") - F.col("ca") - F.col("cb") + F.col("n")
    parts = part(F.col("n"), surplus) + part(F.col("ca") - F.col("n"), -surplus) + part(F.col("cb") - F.col("n"), -surplus) + part(neither, surplus)
    scored = counted.withColumn("expected", expected).where(F.col("n") > F.col("expected")).withColumn("strength", 2 * parts)
    return scored.where(F.col("strength") >= least).select("a", "b", "n", "expected", "strength")


def steady_periods(shares: np.ndarray, penalty: float = CUT_PENALTY) -> np.ndarray:
    """For each row of ``shares`` and each place, where the period that starts there would best end.

    From the last place back, every period's squared deviation from its mean is weighed
    against what follows it; a cut costs ``penalty`` times the row's whole deviation. Of
    equally good divisions the one with fewer cuts counts, then the one cut earlier.
    """
    rows, places = shares.shape
    centred = shares - shares.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(x, axis=1)], axis=1) for x in (centred, centred**2))
    cut = penalty * squares[:, -1:]
    tolerance = 1e-12 * (shares**2).sum(axis=1, keepdims=True)
    error, cuts = np.zeros((rows, places + 1)), np.zeros((rows, places + 1), np.int64)
    end = np.zeros((rows, places), np.int64)
    for start in range(places - 1, -1, -1):
        after = slice(start + 1, places + 1)
        length = np.arange(1, places - start + 1)
        total = squares[:, after] - squares[:, start, None] - (sums[:, after] - sums[:, start, None]) ** 2 / length
        total[:, :-1] += cut + error[:, start + 1 : places]
        needed = cuts[:, after] + (length < places - start)
        best = np.where(total <= total.min(axis=1, keepdims=True) + tolerance, needed, places + 1).argmin(axis=1)
        at = np.arange(rows), best
        error[:, start], cuts[:, start], end[:, start] = total[at], needed[at], start + 1 + best
    return end


def use_periods(records: DataFrame) -> DataFrame:
    """``word, first_year, last_year, share``: the periods of steady use of every first word.

    ``records`` holds ``year, w1, match_count``. A word's share of a year is its part of the
    year's summed counts; years that sum to 0 are no years. Only the yearly totals, a row
    per year, go to every task.
    """
    counts = records.where("year is not null").groupBy(F.col("w1").alias("word"), "year").agg(F.sum("match_count").alias("n"))
    counts = materialize(counts.where("n > 0"), "yearly-words")
    totals = counts.groupBy("year").agg(F.sum("n").alias("n")).orderBy("year").toPandas()
    years, total = totals["year"].to_numpy(np.int64), totals["n"].to_numpy(np.float64)

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, SERIES_AT_ONCE // max(len(years), 1))
        for batch in batches:
            for i in range(0, len(batch), step):
                part = batch.iloc[i : i + step]
                shares = np.zeros((len(part), len(years)))
                for row, (own, n) in enumerate(zip(part["years"], part["counts"])):
                    at = np.searchsorted(years, own)
                    shares[row, at] = n / total[at]
                ends, found = steady_periods(shares), []
                for row, word in enumerate(part["word"]):
                    start = 0
                    while start < len(years):
                        end = ends[row, start]
                        found.append((word, years[start], years[end - 1], shares[row, start:end].mean()))
                        start = end
                yield pd.DataFrame(found, columns=["word", "first_year", "last_year", "share"])

    entries = F.array_sort(F.collect_list(F.struct("year", "n"))).alias("entries")  # a year each
    series = counts.groupBy("word").agg(entries).select("word", F.col("entries.year").alias("years"), F.col("entries.n").alias("counts"))
    return series.mapInPandas(divide, "word string, first_year int, last_year int, share double")
