"""The nearest known word pair for one that isn't known, misspelled words included.

Two words one edit apart have a common form: the word itself or what is left of it
without one of its characters. So near words are found by equal forms instead of
comparing every word with every other, and the few found are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize


def spelling_forms(word: Column | str) -> Column:
    """Hashes of a non-empty word and of each version that lacks one character."""
    word = F.col(word) if isinstance(word, str) else word
    length = F.length(word)
    without = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, length))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(word)), without))


def single_edits(a: str, b: str) -> Column:
    """0 for equal words, 1 for words one edit apart, else null.

    An edit inserts, removes or replaces one character or swaps two neighbouring ones.
    """
    one, other, length = F.col(a), F.col(b), F.length(a)
    swapped = lambda i: F.concat(F.substring(one, F.lit(1), i - 1), F.substring(one, i + 1, F.lit(1)), F.substring(one, i, F.lit(1)), F.substring(one, i + 2, length))
    edits = F.levenshtein(one, other)
    swap = (edits == 2) & (length == F.length(b)) & F.exists(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), lambda i: swapped(i) == other)
    return F.when(edits <= 1, edits).when(swap, F.lit(1))


def _near_words(asked: DataFrame, known: DataFrame, name: str, match: str) -> DataFrame:
    """``<name>, <match>, <name>_edits``: every known word at most one edit from an asked one."""
    longest = asked.agg(F.max(F.length(name)) + 1).scalar()  # keeps freak words out of the index
    forms = known.where(F.length(match) <= longest).select(match, F.explode(spelling_forms(match)).alias("form"))
    near = asked.select(name, F.explode(spelling_forms(name)).alias("form")).join(forms, "form").select(name, match).distinct()
    return near.withColumn(f"{name}_edits", single_edits(name, match)).where(F.col(f"{name}_edits").isNotNull())


def nearest_pairs(asked: DataFrame, pairs: DataFrame) -> DataFrame:
    """``w1, w2, a, b``: for each asked pair the known one with the fewest edits in total.

    ``asked`` has distinct ``w1, w2`` of non-empty words, ``pairs`` has ``a, b, n``; both saved. At
    most one edit per word is allowed. Equally near pairs go by the larger ``n``, then the
    smaller ``a`` and ``b``. Asked pairs without a near one have no row.
    """
    first = materialize(_near_words(asked.select("w1").distinct(), pairs.select("a").distinct(), "w1", "a"), "near-first-words")
    possible = pairs.join(first.select("a").distinct(), "a", "left_semi")
    second = materialize(_near_words(asked.select("w2").distinct(), possible.select("b").distinct(), "w2", "b"), "near-second-words")
    # Known pairs are met by their own first word and a form of the second, never by all words that follow the first.
    by_form = possible.where(F.length("b") <= second.agg(F.max(F.length("b"))).scalar()).select("a", "b", "n", F.explode(spelling_forms("b")).alias("form"))
    wanted = asked.join(first, "w1").withColumn("form", F.explode(spelling_forms("w2")))
    found = wanted.join(by_form, ["a", "form"]).join(second, ["w2", "b"])
    order = F.struct((F.col("w1_edits") + F.col("w2_edits")).alias("edits"), (-F.col("n")).alias("n"), "a", "b")
    return found.groupBy("w1", "w2").agg(F.min(order).alias("best")).select("w1", "w2", "best.a", "best.b")
