"""Connected components of a graph of any size, and comparison of all rows within groups.

Both keep large groups apart: no task ever needs a whole component or a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trigram_lm.sources.stages import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node with a link to another; ``root`` is the component's least node.

    ``edges`` holds pairs of long ids in either direction, repeats allowed. Each round ties
    every node's larger neighbours, then its smaller ones, to the least node it knows of,
    until nothing changes; the number of rounds grows with the logarithm of a component's
    diameter. Every round is saved, so a lost executor repeats one round at most.
    """
    u, v = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = materialize(edges.select(u, v).filter("u != v").distinct(), "links")  # u > v throughout
    before = _digest(links)
    while before[0]:
        both = links.union(links.select(F.col("v"), F.col("u")))
        # Saved, so that Spark can split the join at a node with very many links.
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        least = materialize(least, "least-neighbours")
        links = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = materialize(links, "links")
        least = materialize(links.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        ties = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(ties.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _digest(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row.n, row.x


def comparison_tiles(rows: DataFrame, group: str, item: str, weight: Column, limit: int) -> DataFrame:
    """Repeats rows over tiles so that any two rows of a group meet in at least one.

    Adds ``part``, ``tile_a`` and ``tile_b``. A group whose weights sum to ``limit`` or less is one tile; a
    larger one is cut into parts by a hash of ``item``, and each pair of parts is a tile of
    about twice ``limit``. Rows alone in their group are left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n"), F.sum(weight).alias("_w")).filter("_n > 1")
    sizes = sizes.select(group, F.ceil(F.col("_w") / limit).cast("int").alias("_parts"))
    part = F.pmod(F.xxhash64(item), F.col("_parts")).cast("int")
    dealt = rows.join(sizes, group).withColumn("part", part)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return dealt.withColumns(
        {"tile_a": F.least("part", "_other"), "tile_b": F.greatest("part", "_other")}
    ).drop("_parts", "_other")


def by_tile(rows: DataFrame, group: str) -> DataFrame:
    """Brings each tile's rows together in one task, one tile after another."""
    keys = [group, "tile_a", "tile_b"]
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def tiles(batches: Iterator[pd.DataFrame], group: str) -> Iterator[pd.DataFrame]:
    """The tiles of :func:`by_tile`, each whole, from a task's batches."""
    keys, held = [group, "tile_a", "tile_b"], []
    for batch in batches:
        if not len(batch):
            continue
        k = batch[keys].to_numpy()
        cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].iloc[-1].to_numpy() != k[0]).any():
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        bounds = [0, *cuts, len(batch)]
        for i, j in zip(bounds[:-1], bounds[1:]):
            held.append(batch.iloc[i:j])
            if j < len(batch):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def block_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric Boolean matrix, the least row it is connected to."""
    n = len(linked)
    linked = linked | np.eye(n, dtype=bool)
    roots = np.arange(n, dtype=np.int32)
    while True:
        new = np.where(linked, roots, n).min(axis=1).astype(np.int32)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new
