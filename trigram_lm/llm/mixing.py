"""Mixing sources to target weights by weighted random sampling without replacement.

Every source gets a word budget from its weight. Complete passes over the source come
first; what is left of the budget goes to a sample of its documents, drawn by the method
of Efraimidis and Spirakis: a document's key is a seeded exponential number divided by its
quality weight, and the smallest keys are taken until their summed sizes fill the budget.

A source is never sorted whole. Its keys fall into about as many buckets as each bucket
holds rows, the bucket in which the budget ends is found from the buckets' sums, and only
that one is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

SHARE = 1.5  # words in the mix, as a share of all words
MOST = 2.0  # passes over a source at most
SOURCE_WEIGHTS = (5, 2, 1)
# What the ``labels`` table says of a document's quality, as a sampling weight.
GOOD, UNKNOWN, POOR = 2.0, 1.0, 0.5
BROADCAST_SOURCES = 100_000  # a table with a row per source goes to every task up to this length


def source_targets(sources: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets sum to ``share`` times all sizes, in proportion to the weights, but none is
    above ``most`` times its source's size: what exceeds that goes to the other sources by
    weight. With ``share`` over ``most``, every source has its highest target.
    """
    highest = F.col("source_size") * F.lit(float(most))
    # Sources reach their limit in the order of limit by weight. The level of the others is
    # what remains for them per weight; it rises with every source that is rightly limited
    # and falls afterwards, so the greatest level is the right one.
    order = Window.orderBy(highest / F.col("weight"), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(highest).over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = sources.withColumn("_level", rest / open_weight)
    target = F.least(highest, F.max("_level").over(everything) * F.col("weight"))
    return levelled.withColumn("target", target).drop("_level")


def sampling_key(identity: Sequence[str], weight: Column, seed: int = 0) -> Column:
    """An exponential number with rate ``weight``, fixed by the seed and the identity columns.

    Null weights count as 1; with a weight of 0 or less the key is infinite.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    weight = F.coalesce(weight.cast("double"), F.lit(1.0))
    return F.when(weight > 0, -F.log(uniform) / F.when(weight > 0, weight)).otherwise(F.lit(float("inf")))


def _attach(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Joins a table with one row per source, on the source or its absence."""
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    sources = sources.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(F.broadcast(sources) if few else sources, same).drop("_source")


def mix_to_targets(rows: DataFrame, targets: DataFrame, identity: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``taken``, the words that the mix takes.

    ``rows`` holds ``source``, ``size`` (words, 0 or more), ``quality`` (sampling weight, see
    :func:`sampling_key`) and the ``identity`` columns; ``targets`` has ``source, source_size,
    target`` for every source. Each document is taken once per complete pass that its
    source's target, rounded to a whole word, allows. The sampled documents are taken once
    more; the last of them gives only the words that are still wanted, so a source's taken
    words sum to its rounded target.

    Rows without a source are a source of their own. Rows equal in ``identity`` and size are
    repeats, drawn in either order. ``rows`` is read more than once, so pass a saved table; it
    must have no columns that start with ``_`` or are named like the added ones.
    """
    size, budget = F.col("source_size"), F.round("target").cast("long")
    plan = targets.withColumn("_passes", F.when(size > 0, F.floor(budget / size)).otherwise(F.lit(0)).cast("long"))
    plan = plan.withColumn("_wanted", budget - F.col("_passes") * size)
    lengths = rows.groupBy("source").agg(F.ceil(F.sqrt(F.count("*"))).cast("long").alias("_buckets"))
    plan = materialize(_attach(lengths, plan), "mixture-plan")

    keyed = rows.withColumn("_key", sampling_key(identity, F.col("quality"), seed))
    keyed = _attach(keyed, plan)
    bucket = F.floor((F.lit(1.0) - F.exp(-F.col("_key"))) * F.col("_buckets"))
    keyed = keyed.withColumn("_bucket", F.least(bucket, F.col("_buckets") - 1).cast("long"))

    held = keyed.groupBy("source", "_bucket", "source_size", "_wanted").agg(F.sum("size").alias("_held"))
    upto = F.sum("_held").over(Window.partitionBy("source").orderBy("_bucket"))
    # The budget ends in the first bucket that reaches beyond it; without words, in any.
    beyond = held.withColumn("_upto", upto).filter("_upto > _wanted or source_size = 0")
    left = F.col("_wanted") - F.col("_upto") + F.col("_held")
    ends = beyond.groupBy("source").agg(F.min("_bucket").alias("_last"), F.min_by(left, "_bucket").alias("_left"))
    ends = materialize(ends, "mixture-ends")

    placed = _attach(keyed, ends)
    clear = placed.filter("_bucket != _last").withColumn("_sampled", F.when(F.col("_bucket") < F.col("_last"), F.col("size")).otherwise(F.lit(0)))
    in_order = Window.partitionBy("source").orderBy("_key", *identity, "size").rowsBetween(Window.unboundedPreceding, 0)
    room = F.col("_left") - F.sum("size").over(in_order) + F.col("size")
    last = placed.filter("_bucket = _last").withColumn("_sampled", F.greatest(F.lit(0), F.least(F.col("size"), room)))
    taken = (F.col("_passes") * F.col("size") + F.col("_sampled")).cast("long").alias("taken")
    return clear.unionByName(last).select(*rows.columns, "source_size", "target", taken)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a training mix of one and a half times the corpus takes.

    ``size`` counts the words between ASCII white space, 0 for a null text. Sources in code
    point order, a missing one last, weigh 5, 2, 1 and so on in turn, and none is read more
    than twice. Documents labelled as good quality are four times as likely to be sampled
    first as those labelled poor.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    quality = F.when(F.col("label") == 1, GOOD).when(F.col("label") == 0, POOR).otherwise(UNKNOWN)
    rows = materialize(docs.join(labels, "doc_id", "left").withColumn("quality", quality).drop("label"), "mixture-rows")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(SOURCE_WEIGHTS) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn))
    targets = materialize(source_targets(sources), "mixture-targets").drop("weight")
    mixed = mix_to_targets(rows, targets, identity=("doc_id", "text_hash"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "quality")
