"""Training shards that all hold the corpus's mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked; a row's fractional rank
says how far into its source it stands. Sorting all rows by fractional rank interleaves
the sources in proportion, so any run of consecutive rows, and thus every shard, holds
each source's share of the corpus to within a few rows.

Both rankings work in buckets of an evenly spread value (the hash, then the fractional
rank) with a table of bucket sizes beside them, so no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigram_lm.session import shuffle_partitions
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

_POSITIVE = (1 << 63) - 1
_STEPS = 1 << 20  # resolution of the buckets' bounds


def _rank(rows: DataFrame, keys: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, the 0-based rank within ``keys`` by (bucket, order), and ``name_total``."""
    rows = rows.withColumn("_bucket", bucket)
    sizes = rows.groupBy(*keys, "_bucket").agg(F.count("*").alias("_held"))
    within = Window.partitionBy(*keys)
    before = within.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"),
        F.sum("_held").over(within).alias(f"{name}_total"),
    )
    same = F.col("_bucket") == F.col("_b")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    return (
        rows.withColumn("_place", place)
        .join(sizes, same)
        .withColumn(name, F.col("_before") + F.col("_place") - 1)
        .drop("_bucket", "_b", "_before", "_place", *[f"_{k}" for k in keys])
    )


def stratified_shards(
    rows: DataFrame, shards: int, source: str = "source", tie_break: tuple[str, ...] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most. Rows without a source form a source of their
    own. ``tie_break`` columns seed the shuffle and settle equal hashes; rows equal in all of
    them are repeats, in either order. No rows give no rows. ``rows`` is read more than
    once and must be the same each time, so pass a saved table; it must not have columns
    that start with ``_`` or are named ``rank``, ``rank_total``, ``place``, ``place_total``.
    """
    buckets = 4 * shuffle_partitions(rows.sparkSession)
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), source, *tie_break).bitwiseAND(F.lit(_POSITIVE)))
    in_bucket = lambda step: F.floor(step * buckets / _STEPS).cast("int")
    ranked = _rank(keyed, [source], in_bucket(F.shiftright("_key", 43)), ["_key", *tie_break], "rank")
    # The key goes on breaking ties, so sources of equal size don't keep one order throughout.
    ranked = ranked.withColumn("_fraction", (F.col("rank") + 0.5) / F.col("rank_total"))
    ranked = ranked.withColumn("_all", F.lit(0))
    placed = _rank(ranked, ["_all"], in_bucket(F.floor(F.col("_fraction") * _STEPS)), ["_fraction", "_key", *tie_break], "place")
    shard = F.floor(F.col("place") * shards / F.col("place_total"))
    # The first place of a shard is the least p with p * shards >= shard * total.
    first = F.ceil(F.col("shard") * F.col("place_total") / F.lit(shards))
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("place") - first).cast("long"))
        .drop("_key", "_all", "_fraction", "rank", "rank_total", "place", "place_total")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, with its size and the CRC-32 of its text.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows = materialize(rows, "shard-rows")  # the texts are read once
    placed = stratified_shards(rows, shards, tie_break=("doc_id", "text_crc32", "size"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
