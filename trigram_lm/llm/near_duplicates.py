"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A signature's coordinates all come from two permutations of the shingle universe: the
first scatters the shingles, the second is shifted by one more place for each coordinate.
Bands of coordinates bring similar documents into common buckets. There the signatures
say which pairs may reach the threshold; the clusters these form are then compared on
their exact shingle sets.

Documents with equal sets are one item from the start, so copies are never compared.
Buckets and clusters too large for a task are compared in tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.llm.components import block_roots, by_tile, comparison_tiles, connected_components, tiles
from trigram_lm.llm.words import readable_id
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

# Two documents at a similarity of 0.8 miss each other in every band 5 times in a million.
BANDS, ROWS = 40, 6
COORDINATES = BANDS * ROWS
# Signatures must agree to within five standard deviations of the threshold.
DEVIATIONS = 5
BUCKET_ITEMS = 2048  # signatures compared in one tile
CLUSTER_SHINGLES = 4_000_000  # shingles compared in one tile

_SHIFTS = np.arange(1, COORDINATES + 1, dtype=np.uint32)
_BAND_KEYS = (np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _scatter(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 32-bit integers: odd multipliers and shifts lose nothing. Works in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(first)
    x ^= x >> np.uint32(13)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``size`` words.

    Words are split at ASCII white space, A-Z count as a-z. A text of fewer words is one
    shingle, a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9FB21C651E98DF25)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty shingle set."""
    scattered = _scatter(shingles.astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(scattered), 1024):
        shifted = scattered[i : i + 1024, None] + _SHIFTS
        np.minimum(least, _scatter(shifted, 0x85EBCA6B, 0xC2B2AE35).min(axis=0), out=least)
    return least


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                if not len(shingles):
                    rows.append((0, b"", b"", []))
                    continue
                least = signature(shingles)
                bands = ((least.astype(np.uint64) + np.uint64(1)) * _BAND_KEYS).reshape(BANDS, ROWS)
                buckets = np.bitwise_xor.reduce(bands ^ (bands >> np.uint64(29)), axis=1).view(np.int64)
                rows.append((len(shingles), hashlib.blake2b(shingles, digest_size=16).digest(), least.astype(np.uint8).tobytes(), buckets))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature", "buckets"]).assign(doc_id=batch["doc_id"].array)

    sketches = docs.select(readable_id(), "text").mapInPandas(
        sketch, "n_shingles long, digest binary, signature binary, buckets array<long>, doc_id string"
    )
    return sketches.withColumn("doc_id", F.col("doc_id").cast("long"))


def _likely_links(items: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: enough pairs of items to connect all whose signatures may reach ``threshold``."""
    least = COORDINATES * threshold - DEVIATIONS * np.sqrt(COORDINATES * threshold * (1 - threshold))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found_a, found_b = [], []
        for tile in tiles(batches, "bucket"):
            marks = np.frombuffer(b"".join(tile["signature"]), np.uint8).reshape(len(tile), COORDINATES)
            item, n = tile["item"].to_numpy(), tile["n_shingles"].to_numpy()
            if len(tile) == 2:
                if (marks[0] == marks[1]).sum() >= least and n.min() >= threshold * n.max():
                    found_a.append(item[0]), found_b.append(item[1])
                continue
            linked = np.stack([(marks == m).sum(axis=1) >= least for m in marks])
            linked &= np.minimum.outer(n, n) >= threshold * np.maximum.outer(n, n)
            roots = block_roots(linked)
            own = np.flatnonzero(roots != np.arange(len(roots)))
            found_a.extend(item[own]), found_b.extend(item[roots[own]])
            if len(found_a) > 50_000:
                yield pd.DataFrame({"a": found_a, "b": found_b})
                found_a, found_b = [], []
        yield pd.DataFrame({"a": found_a, "b": found_b}, dtype=np.int64)

    spread = items.select("item", F.explode("buckets").alias("bucket"))
    dealt = comparison_tiles(spread, "bucket", "item", F.lit(1), BUCKET_ITEMS)
    dealt = dealt.join(items.select("item", "n_shingles", "signature"), "item")
    return by_tile(dealt, "bucket").mapInPandas(compare, "a long, b long").distinct()


def exact_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least set it is connected to by links of at least ``percent`` % similarity.

    Sets already reached are not compared again, so a group of mutual near-copies costs
    little more than reading it.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    order = np.argsort(code, kind="stable")
    posted = owner[order]
    first = np.searchsorted(code[order], np.arange(code.max() + 2))
    roots = np.full(len(sets), -1)
    indexed = waiting = len(sets)
    for start in range(len(sets)):
        if roots[start] >= 0:
            continue
        roots[start], stack = start, [start]
        waiting -= 1
        while stack and waiting:
            if waiting < indexed // 2:  # index only the sets not reached yet
                keep = roots[posted] < 0
                first = np.concatenate([[0], np.cumsum(keep)])[first]
                posted, indexed = posted[keep], waiting
            i = stack.pop()
            own = code[ends[i] - sizes[i] : ends[i]]
            held = first[own + 1] - first[own]
            at = np.arange(held.sum()) + np.repeat(first[own] - (np.cumsum(held) - held), held)
            shared = np.bincount(posted[at], minlength=len(sets))
            near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (roots < 0))
            roots[near] = start
            waiting -= len(near)
            stack.extend(near)
    return roots


def _confirmed_links(docs: DataFrame, items: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links that connect each cluster's items as their exact similarities do."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i : i + 500]
                sets = [shingle_set(t, size) for t in part.pop("text")]
                same = [hashlib.blake2b(s, digest_size=16).digest() == bytes(d) for s, d in zip(sets, part.pop("digest"))]
                yield part.assign(shingles=[s.view(np.int64) for s in sets])[same]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in tiles(batches, "root"):
            tile = tile.drop_duplicates("item")
            item = tile["item"].to_numpy()
            yield pd.DataFrame({"a": item, "b": item[exact_roots([np.asarray(s) for s in tile["shingles"]], percent)]})

    members = clusters.join(items.select(F.col("item").alias("node"), "n_shingles", "first_doc", "digest"), "node")
    members = members.select(F.col("node").alias("item"), "root", "n_shingles", "first_doc", "digest")
    dealt = comparison_tiles(members, "root", "item", F.col("n_shingles"), CLUSTER_SHINGLES)
    texts = docs.select(F.col("doc_id").cast("long").alias("first_doc"), "text").join(dealt, "first_doc")
    sets = texts.select("item", "root", "tile_a", "tile_b", "digest", "text").mapInPandas(
        shingles, "item long, root long, tile_a int, tile_b int, shingles array<long>"
    )
    return by_tile(sets, "root").mapInPandas(confirm, "a long, b long").filter("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` %. ``component_id`` is the least ``doc_id`` reachable over
    links and ``kept`` marks that document. Null, empty and blank texts link with nothing.
    Rows without an id are kept and have no component of their own; repeated rows share one.
    Other columns are ignored.
    """
    sketches = materialize(_sketches(docs, shingle_words), "sketches")
    items = (
        sketches.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("digest", "n_shingles", "signature", "buckets")
        .agg(F.min("doc_id").alias("first_doc"))
        .withColumn("item", F.monotonically_increasing_id())
    )
    items = materialize(items, "items")  # fixes the item numbers
    clusters = materialize(connected_components(_likely_links(items, percent / 100)), "clusters")
    links = connected_components(_confirmed_links(docs, items, clusters, shingle_words, percent))
    linked = links.join(items.select(F.col("item").alias("node"), "first_doc", "digest"), "node")
    least = linked.groupBy("root").agg(F.min("first_doc").alias("least_doc"))
    linked = linked.join(least, "root").select("digest", "least_doc")
    alone = items.join(links.select(F.col("node").alias("item")), "item", "left_anti").select("digest", F.col("first_doc").alias("least_doc"))
    component = F.coalesce("least_doc", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(linked.union(alone), "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    Rows are judged by their texts, so it doesn't matter whether ids are missing or repeated.
    The row with the group's least id stays. Null, empty and blank texts are no duplicates of
    each other, but of rows repeated with the same id and text one stays. Columns must not
    be named ``_text``, ``_first`` or ``_all``.
    """
    own = F.xxhash64("text")
    component = F.col("component_id")
    judged = near_duplicates(docs.select(own.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_text")).agg(
        F.min(component).alias("_group"),
        # Should unlike texts ever share a hash, all of them stay.
        ((F.max("n_shingles") == 0) | (F.min(component) != F.max(component))).alias("_all"),
    )
    texts = judged.join(docs.groupBy(own.alias("_text")).agg(F.min("doc_id").alias("_first")), "_text")
    texts = materialize(texts, "judged-texts")
    order = F.struct(F.col("_first").isNull(), "_first", "_text")
    least = texts.filter("not _all").groupBy("_group").agg(F.min_by(F.struct("_text", "_first", "_all"), order).alias("least"))
    stay = materialize(least.select("least.*").unionByName(texts.filter("_all").drop("_group")), "texts-that-stay")
    rows = docs.withColumn("_text", own).join(stay, "_text").filter(F.col("_all") | F.col("doc_id").eqNullSafe(F.col("_first")))
    return rows.dropDuplicates(["doc_id", "_text"]).drop("_text", "_first", "_all")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table, on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
