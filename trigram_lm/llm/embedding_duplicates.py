"""Near-duplicate embeddings by Euclidean locality-sensitive hashing, confirmed by exact cosine.

Normalised vectors that point almost the same way lie close together, so projections on
random directions, cut into steps, mostly fall on the same steps. A bucket is one label's
vectors that agree on several projections; there are several tables of such buckets.
Equal vectors are one item from the start. Within a bucket all cosines are computed as
blocks of a matrix product, and what leaves a task are link counts and enough links to
connect what is connected, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.llm.components import block_roots, by_tile, comparison_tiles, connected_components, tiles
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

STEP = 1.2
# How likely one projection has two vectors on one step: at a cosine of 0.98 (a distance of
# 0.2), and unrelated ones.
NEAR, FAR = 0.87, 0.47
MISSED = 2e-5  # of the pairs at that cosine
UNRELATED = 2.0  # vectors that meet one in a table by chance
LEAST_PROJECTIONS = 8
BUCKET_ITEMS = 1024


def table_plan(vectors: int) -> tuple[int, int]:
    """How many tables, and projections in each, suit this many vectors of one label.

    More projections keep buckets as small as they are for few vectors, so the work per
    vector hardly grows; more tables make up for the pairs that these part.
    """
    projections = max(LEAST_PROJECTIONS, math.ceil(math.log(max(vectors, 1) / UNRELATED) / -math.log(FAR)))
    return math.ceil(math.log(MISSED) / math.log(1 - NEAR**projections)), projections


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hash_tables(units: np.ndarray, tables: int, projections: int, seed: int) -> np.ndarray:
    """For each unit vector its bucket number in every table."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((units.shape[1], tables * projections))
    offsets = random.uniform(0, STEP, tables * projections)
    steps = np.floor((units @ directions + offsets) / STEP).astype(np.int64).reshape(-1, tables, projections)
    multipliers = random.integers(1, 1 << 62, projections, dtype=np.int64) | 1
    return (steps * multipliers).sum(axis=2)


def _links(items: DataFrame, cosine: float) -> DataFrame:
    """``item, root, links``: per tile, an item's partners there and the least item it is connected to.

    A pair that meets in several tables counts in the first of them only.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in tiles(batches, "bucket"):
            units = _unit(tile["embedding"])
            linked = units @ units.T >= cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            order = np.argsort(tile["item"].to_numpy())
            tile, linked = tile.iloc[order], linked[np.ix_(order, order)]
            item, weight = tile["item"].to_numpy(), tile["weight"].to_numpy()
            tables = np.array(tile["tables"].tolist(), np.int64)
            here = tile["place"].iloc[0]
            a, b = np.nonzero(linked)
            # Parts of a large bucket are together in several tiles; their own tile counts them.
            apart = tile["tile_a"].iloc[0] != tile["tile_b"].iloc[0]
            part = tile["part"].to_numpy()
            new = np.ones(len(a), bool) if not apart else part[a] != part[b]
            for first in range(0, len(a), 500_000):
                own = slice(first, first + 500_000)
                new[own] &= (tables[a[own]] == tables[b[own]]).argmax(axis=1) == here
            counts = np.bincount(a[new], weights=weight[b[new]], minlength=len(item)).astype(np.int64)
            any_link = linked.any(axis=1)
            yield pd.DataFrame({"item": item, "root": item[block_roots(linked)], "links": counts})[any_link]

    spread = items.select("item", "label", F.size("embedding").alias("size"), F.posexplode("tables").alias("place", "hash"))
    spread = spread.select("item", "place", F.xxhash64("label", "size", "place", "hash").alias("bucket"))
    dealt = comparison_tiles(spread, "bucket", "item", F.lit(1), BUCKET_ITEMS)
    dealt = dealt.join(items.select("item", "embedding", "tables", "weight"), "item")
    return by_tile(dealt, "bucket").mapInPandas(compare, "item long, root long, links long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, seed: int = 7) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked when their labels are equal and their cosine, in double
    precision, is at least ``cosine``. Rows without a label or a vector, and vectors of zeros, with
    null or non-finite components or without any, link with nothing and are components of
    their own. Vectors of different lengths are never compared. ``component_id`` is the least
    ``vec_id`` reachable over links. Other columns are ignored.
    """
    value = F.col("embedding")
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & (F.size(value) > 0)
        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "label", value.cast("array<double>").alias("embedding"))
    good = rows.filter(usable)

    tables, projections = table_plan(good.groupBy("label").count().agg(F.max("count")).first()[0] or 0)

    def tabulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                yield same.assign(tables=list(hash_tables(_unit(same["embedding"]), tables, projections, seed)))

    same = ["label", "embedding"]
    items = good.groupBy(*same).agg(F.count("*").alias("weight"), F.min("vec_id").alias("first"))
    items = items.withColumn("item", F.monotonically_increasing_id())
    schema = items.withColumn("tables", F.lit(None).cast("array<bigint>")).schema
    items = materialize(items.mapInPandas(tabulate, schema), "vector-items")
    links = materialize(_links(items, cosine), "vector-links")
    roots = connected_components(links.select(F.col("item").alias("a"), F.col("root").alias("b")))
    found = (
        items.select("item", *same, "weight", "first")
        .join(links.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
        .join(roots.withColumnRenamed("node", "item"), "item", "left")
    )
    found = materialize(found.withColumn("root", F.coalesce("root", "item")), "vector-roots")
    least = found.groupBy("root").agg(F.min("first").alias("component_id"))
    found = found.join(least, "root").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    linked = good.join(found, same).select("vec_id", "n_links", "component_id")
    single = rows.filter(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(single).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates in the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
