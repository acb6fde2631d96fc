"""Ordering and ranking the model's continuations.

Continuations of a context are ranked by falling probability, ties broken by ``w3``
in code-point order. Ranks are computed without putting a whole context in one task:

* Top-k lists use ``row_number() <= k``, which Spark plans with a partial per-context
  limit before the shuffle, so at most k rows per context leave each map task.
* Full ranks number the model in its global order (a range-partitioned sort) and
  subtract the position where the context starts, a min aggregate. A context larger
  than a partition simply spans several range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize

CONTEXT = ("w1", "w2")

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def continuation_order() -> tuple[Column, ...]:
    """Falling probability, ties broken by ``w3`` in code-point order."""
    return (F.col("probability").desc(), F.col("w3").asc())


def number_in_order(df: DataFrame, order: Sequence[Column], name: str = "global_position") -> DataFrame:
    """Adds the 0-based position of each row in the total ``order``.

    The sort is range-partitioned and saved once with a per-partition row id; the
    offset of each partition is a running sum over one row per partition.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned(F.col("_rid"), _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_part = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ordered.join(F.broadcast(offsets), part == F.col("_part")).select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + in_part).cast("bigint").alias(name)
    )


def rank_within_context(model: DataFrame, name: str = "position") -> DataFrame:
    """Adds the 1-based rank of each triple among its context's continuations."""
    numbered = number_in_order(model, (F.col("w1").asc(), F.col("w2").asc(), *continuation_order()), "_g")
    # Saved, so that Spark can split the join at a hot context.
    starts = materialize(numbered.groupBy(*CONTEXT).agg(F.min("_g").alias("_start")), "context-starts")
    return numbered.join(starts, list(CONTEXT)).select(
        *[F.col(c) for c in model.columns], (F.col("_g") - F.col("_start") + F.lit(1)).cast("bigint").alias(name)
    )


def sort_by_context(model: DataFrame) -> DataFrame:
    """The model in context order with each row's 1-based ``position`` in its context.

    Returns ``w1, w2, w3, probability, position`` ordered by ``w1, w2``, falling
    probability, then ``w3``.
    """
    ranked = rank_within_context(model.select("w1", "w2", "w3", "probability"))
    return ranked.orderBy("w1", "w2", "position")


def top_continuations(model: DataFrame, k: int = 5, contexts: DataFrame | None = None) -> DataFrame:
    """The ``k`` likeliest next words per context: ``w1, w2, rank, w3, probability``.

    ``contexts`` (columns ``w1, w2``) keeps only those contexts; it is applied after
    scoring, so it never changes a score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scored = model.select("w1", "w2", "w3", "probability")
    if contexts is not None:
        scored = scored.join(contexts.select(*CONTEXT).distinct(), list(CONTEXT), "left_semi")
    by_rank = Window.partitionBy(*CONTEXT).orderBy(*continuation_order())
    ranked = scored.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
    return ranked.select("w1", "w2", F.col("rank").cast("bigint").alias("rank"), "w3", "probability")


def best_continuation(model: DataFrame, name: str = "next_word") -> DataFrame:
    """The single likeliest next word per context: ``w1, w2, <name>``.

    An aggregate (``min_by`` over falling probability, then ``w3``), so it combines
    partially in the map tasks.
    """
    key = F.struct(F.negative(F.col("probability")).alias("p"), F.col("w3").alias("w"))
    return model.groupBy(*CONTEXT).agg(F.min_by("w3", key).alias(name))
