"""The likeliest phrases of several words after a context, pruned at every step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize


def significant(value: Column) -> Column:
    """A probability rounded to nine significant digits, so that products in any order tie."""
    return F.format_string("%.8e", value).cast("double")


def likeliest_phrases(model: DataFrame, contexts: DataFrame, words: int = 3, k: int = 5) -> DataFrame:
    """``w1, w2, rank, phrase, probability``: the ``k`` likeliest phrases of ``words`` words per context.

    A phrase's probability is the product of its words' scores in ``model`` (``w1, w2, w3,
    probability``, saved), each after the two words before it. Equal ones, to nine digits, go by
    their words.

    First the contexts that phrases can reach are followed word by word. Then the phrases
    are put together from their end: the ``k`` best of a context start with any of its
    words, but go on with one of the ``k`` best phrases after that word. No context ever
    keeps more than ``k``, and none of the best is lost.
    """
    triples, asked = [], contexts.select("w1", "w2").distinct()
    for _ in range(words):
        triples.append(materialize(model.join(asked, ["w1", "w2"], "left_semi").select("w1", "w2", "w3", "probability"), "phrase-words"))
        asked = triples[-1].select(F.col("w2").alias("w1"), F.col("w3").alias("w2")).distinct()

    best = None
    for step in reversed(triples):
        if best is None:
            longer = step.select("w1", "w2", F.array("w3").alias("words"), "probability")
        else:
            after = best.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), "words", F.col("probability").alias("_after"))
            product = (F.col("probability") * F.col("_after")).alias("probability")
            longer = step.join(after, ["w2", "w3"]).select("w1", "w2", F.concat(F.array("w3"), "words").alias("words"), product)
        order = Window.partitionBy("w1", "w2").orderBy(significant(F.col("probability")).desc(), "words")
        best = materialize(longer.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-phrases")
    return best.select("w1", "w2", F.col("rank").cast("bigint").alias("rank"), F.array_join("words", " ").alias("phrase"), "probability")
