"""Scoring the count table: interpolation weights and the smoothed probability."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trigram_lm.functions.scoring import interpolated_probability, smoothing_weight


def interpolation_weights(features: DataFrame) -> DataFrame:
    """Adds ``k2`` and ``k3``, the count-dependent weights in [0.5, 1) of the pair and triple ratios."""
    return features.withColumn("k2", smoothing_weight("n2")).withColumn("k3", smoothing_weight("n3"))


def trigram_probability(features: DataFrame) -> DataFrame:
    """Adds ``probability``, the smoothed score of ``w3`` after ``(w1, w2)``.

    Only observed triples are scored and nothing is renormalised, so a context's
    scores need not sum to 1.
    """
    return features.withColumn("probability", interpolated_probability())
