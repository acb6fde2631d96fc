"""Count tables over valid trigram records.

Every count is an integer sum. Spark runs each as a partial aggregate in the map
tasks and a final aggregate after the shuffle, so a frequent word or triple reaches
the shuffle as one partial row per task, never as its raw records.

``by`` adds grouping keys (for instance a century) in front of every count, so one
plan builds separate count tables per group.

Words never hold a space, so a triple's or pair's words are shuffled as one string. That
takes about a third less than a string per word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize


def ngram_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, w1, w2, w3, n3`` of records ``*by, ngram, match_count``, words joined by single spaces."""
    counts = records.groupBy(*by, "ngram").agg(F.sum("match_count").cast("bigint").alias("n3"))
    words = F.split("ngram", " ", -1)
    return counts.select(*by, *[F.get(words, i).alias(f"w{i + 1}") for i in range(3)], "n3")


def trigram_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, w1, w2, w3, n3``: each triple's counts summed over years, shards and records."""
    return ngram_counts(records.select(*by, F.concat_ws(" ", "w1", "w2", "w3").alias("ngram"), "match_count"), by)


def bigram_prefix_counts(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, a, b, n``: how often each pair starts a triple, c(a, b, *)."""
    pairs = trigrams.groupBy(*by, F.concat_ws(" ", "w1", "w2").alias("pair")).agg(F.sum("n3").cast("bigint").alias("n"))
    a, b = F.substring_index("pair", " ", 1).alias("a"), F.substring_index("pair", " ", -1).alias("b")
    return pairs.select(*by, a, b, "n")


def unigram_prefix_counts(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, a, n``: how often each word starts a triple, c(a, *, *)."""
    return trigrams.groupBy(*by, F.col("w1").alias("a")).agg(F.sum("n3").cast("bigint").alias("n"))


def corpus_total(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, c0``: the total of all triple occurrences; one row (0 on empty input) when ``by`` is empty."""
    total = F.coalesce(F.sum("n3"), F.lit(0)).cast("bigint").alias("c0")
    if by:
        return trigrams.groupBy(*by).agg(total)
    return trigrams.agg(total)


def prefix_count_rollup(trigrams: DataFrame) -> DataFrame:
    """Triple, leading-pair, leading-word and grand-total counts in one table.

    ``trigrams`` has one row per triple. ``level`` is 0 for triples, 1 for pairs (``w3`` null), 3
    for words (``w2, w3`` null) and 7 for the total (all null). Each level is summed from the
    one before, which is saved, so triples are not shuffled again.
    """
    none = F.lit(None).cast("string")
    triples = materialize(trigrams.select("w1", "w2", "w3", F.col("n3").cast("bigint").alias("n3")), "triple-counts")
    pairs = materialize(bigram_prefix_counts(triples), "pair-counts")
    words = materialize(pairs.groupBy("a").agg(F.sum("n").cast("bigint").alias("n")), "word-counts")
    total = words.agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("words")).where("words > 0")
    levels = (
        (triples, "w1", "w2", "w3", 0, "n3"),
        (pairs, "a", "b", none, 1, "n"),
        (words, "a", none, none, 3, "n"),
        (total, none, none, none, 7, "n"),
    )
    parts = [
        df.select(*(F.col(c).alias(w) if isinstance(c, str) else c.alias(w) for c, w in zip(keys, ("w1", "w2", "w3"))), F.lit(level).cast("bigint").alias("level"), F.col(n).alias("n"))
        for df, *keys, level, n in levels
    ]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def positional_counts(trigrams: DataFrame) -> DataFrame:
    """Pair and word counts by middle and last position, the counts c(*, w2, w3),
    c(*, w2, *) and c(*, *, w3).

    ``level`` 0: per ``(w2, w3)``; 1: per ``w2`` (``w3`` null); 2: per ``w3`` (``w2`` null).
    """
    return (
        trigrams.groupingSets([["w2", "w3"], ["w2"], ["w3"]], "w2", "w3")
        .agg(F.grouping_id().cast("bigint").alias("level"), F.sum("n3").cast("bigint").alias("n"))
        .select("w2", "w3", "level", "n")
    )


def vocabulary_counts(trigrams: DataFrame) -> DataFrame:
    """``word, first, second, third``: each word's summed counts in each triple position.

    A word in two positions of one triple counts in both.
    """
    positions = trigrams.select(
        F.inline(
            F.array(
                F.struct(F.col("w1").alias("word"), F.lit(1).alias("pos"), F.col("n3").alias("n")),
                F.struct(F.col("w2").alias("word"), F.lit(2).alias("pos"), F.col("n3").alias("n")),
                F.struct(F.col("w3").alias("word"), F.lit(3).alias("pos"), F.col("n3").alias("n")),
            )
        )
    )

    def at(pos: int, name: str):
        return F.sum(F.when(F.col("pos") == pos, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(name)

    return positions.groupBy("word").agg(at(1, "first"), at(2, "second"), at(3, "third"))


def counts_by_year(records: DataFrame) -> DataFrame:
    """``year, records, total, triples`` over valid records; a null year is its own row.

    Two levels of grouping (per year and triple, then per year) count the distinct
    triples; both combine partially in the map tasks.
    """
    per_triple = records.groupBy("year", "w1", "w2", "w3").agg(
        F.count(F.lit(1)).alias("records"), F.sum("match_count").alias("total")
    )
    return per_triple.groupBy("year").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("total").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("triples"),
    )


def trigram_counts_by_decade(records: DataFrame) -> DataFrame:
    """``decade, w1, w2, w3, n3`` for records with a year; decade = year rounded down to 10."""
    dated = records.where(F.col("year").isNotNull()).withColumn(
        "decade", (F.floor(F.col("year") / 10) * 10).cast("int")
    )
    return trigram_counts(dated, by=("decade",)).select("decade", "w1", "w2", "w3", "n3")
