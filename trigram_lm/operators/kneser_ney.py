"""Kneser-Ney smoothing: scores of all next words of a context sum to 1.

Every observed triple gives up a discount, and what a context's triples gave up goes to
the last two words' score, which in turn backs off to the last word's. The lower orders
count in how many different contexts a word or pair ends a triple, not how often. The
discounts follow from how many triples and pairs are seen once and twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize


@dataclass
class BackoffModel:
    """Scores of words, pairs and triples, with the weight of the next lower order after them."""

    words: DataFrame  # word, probability, backoff
    pairs: DataFrame  # a, b, probability, backoff
    triples: DataFrame  # w1, w2, w3, probability


def discount(counts: DataFrame, count: str) -> float:
    """x1 / (x1 + 2 * x2) for x1 rows that count 1 and x2 that count 2; 0 when none counts 1."""
    once, twice = counts.agg(F.count_if(F.col(count) == 1), F.count_if(F.col(count) == 2)).first()
    return once / (once + 2 * twice) if once else 0.0


def _shared_out(discounted: float, kinds: str, total: str) -> Column:
    """The share of a context's count that discounts took; 1 for a context never seen."""
    return F.when(F.col(total) > 0, F.lit(discounted) * F.col(kinds) / F.col(total)).otherwise(F.lit(1.0))


def kneser_ney(trigrams: DataFrame) -> BackoffModel:
    """The model of ``w1, w2, w3, n3``, a saved table; triples that count 0 are left out.

    ``words`` has every word of a triple and ``pairs`` every pair that starts or ends one. The
    tables that are looked up are saved first, so Spark can split a hot word's rows. Triples and
    pairs are shuffled as one string each, from which the words looked up are cut on the way.
    """
    seen = trigrams.where("n3 > 0")
    # Each triple starts with one pair and ends with another; both are counted in one table.
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    start = F.struct(F.concat_ws(" ", "w1", "w2").alias("pair"), F.col("n3").alias("c2"), one.alias("next"), none.alias("m"))
    end = F.struct(F.concat_ws(" ", "w2", "w3").alias("pair"), none.alias("c2"), none.alias("next"), one.alias("m"))
    counted = seen.select(F.inline(F.array(start, end))).groupBy("pair").agg(*(F.sum(c).alias(c) for c in ("c2", "next", "m")))
    counted = materialize(counted, "pair-counts")
    a, b = F.substring_index("pair", " ", 1), F.substring_index("pair", " ", -1)
    ends = counted.where("m > 0")
    triple_discount, pair_discount = discount(seen, "n3"), discount(ends, "m")

    word = F.col("word")
    is_end = F.when(F.col("m") > 0, 1).otherwise(0)
    first = counted.select(a.alias("word"), "m", is_end.alias("next"), F.lit(0).alias("before"))
    parts = first.unionByName(counted.select(b.alias("word"), F.lit(0).alias("m"), F.lit(0).alias("next"), is_end.alias("before")))
    words = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("m", "next", "before")))
    share = F.col("before") / ends.agg(F.count(F.lit(1))).scalar()
    words = materialize(words.select("word", "m", "next", share.alias("probability")), "word-scores")

    first = words.select(word.alias("first"), F.col("m").alias("all"), F.col("next").alias("kinds"))
    second = words.select(word.alias("second"), F.col("probability").alias("alone"))
    pairs = counted.join(first, a == F.col("first")).join(second, b == F.col("second"))
    kept = F.when(F.col("all") > 0, F.greatest(F.col("m") - F.lit(pair_discount), F.lit(0.0)) / F.col("all")).otherwise(F.lit(0.0))
    pairs = pairs.select(
        "pair", "c2",
        (kept + _shared_out(pair_discount, "kinds", "all") * F.col("alone")).alias("probability"),
        _shared_out(triple_discount, "next", "c2").alias("backoff"),
    )
    pairs = materialize(pairs, "pair-scores")

    context = pairs.where("c2 > 0").select(F.col("pair").alias("start"), "c2", "backoff")
    lower = pairs.select(F.col("pair").alias("end"), F.col("probability").alias("lower"))
    kept = F.greatest(F.col("n3") - F.lit(triple_discount), F.lit(0.0)) / F.col("c2")
    triples = seen.select(F.concat_ws(" ", "w1", "w2", "w3").alias("ngram"), "n3")
    triples = triples.join(context, F.substring_index("ngram", " ", 2) == F.col("start"))
    triples = triples.join(lower, F.substring_index("ngram", " ", -2) == F.col("end"))
    w1, w2, w3 = (F.get(F.split("ngram", " ", -1), i).alias(f"w{i + 1}") for i in range(3))
    return BackoffModel(
        words.select("word", "probability", _shared_out(pair_discount, "next", "m").alias("backoff")),
        pairs.select(a.alias("a"), b.alias("b"), "probability", "backoff"),
        triples.select(w1, w2, w3, (kept + F.col("backoff") * F.col("lower")).alias("probability")),
    )
