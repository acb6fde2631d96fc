"""The prefix tree of conversations that are put together from parts of others.

A conversation may start with the first turns of another one and go on with its own. Its
text is never put together: every prefix is known by a fingerprint, and fingerprints of
parts combine to that of the whole. They form a monoid of pairs (n, v) for n turns with

    v = x1*B + x2*B^2 + ... + xn*B^n  (mod p),    (n, v)(m, w) = (n + m, v + B^n * w)

where x is a turn's content hash. So the fingerprint of a head and a tail follows from
running sums over the stored conversations alone, and so does that of the prefix one turn
shorter. Prefixes with equal fingerprints are one node. Each keeps a reference to the stored
turn that it ends with, by which every group is checked: equal last turns after equal
shorter prefixes. Should two prefixes ever collide, all is done again with other bases.

Sums over subtrees need no walk through the tree. Whatever a node contributes is entrusted
to the least conversation in it, and every prefix of that conversation is above the node.
Long conversations are summed in blocks of turns, so none needs a task of its own.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigram_lm.operators.ranking import number_in_order
from trigram_lm.session import shuffle_partitions
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

PRIME = (1 << 61) - 1
BLOCK = 1024  # turns of a conversation summed in one group
NODE = ("depth", "f1", "f2")


@dataclass
class Trie:
    """``nodes`` has a row per node, ``ends`` the node at which each conversation ends.

    Both name a node by ``depth, f1, f2``, its number of turns and its fingerprint.
    """

    nodes: DataFrame
    ends: DataFrame


def _whole(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def _modular(total: Column) -> Column:
    return (total % _whole(F.lit(PRIME))).cast("long")


def _power(base: int, exponent: Column) -> Column:
    prime = PRIME

    @F.pandas_udf("long")
    def power(n: pd.Series) -> pd.Series:
        return n.map({e: pow(base, int(e), prime) for e in n.unique()})

    return power(exponent)


def _running_sums(rows: DataFrame, place: str, sums: dict[str, Column]) -> DataFrame:
    """Adds sums over a conversation's rows up to each ``place`` (0 or more, unique). Reads ``rows`` twice."""
    rows = rows.withColumn("_block", F.floor(F.col(place) / BLOCK))
    held = rows.groupBy("conv_id", "_block").agg(*(F.sum(c).alias(f"_{n}") for n, c in sums.items()))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("conv_id", "_block", *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sums))
    within = Window.partitionBy("conv_id", "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({n: F.sum(c).over(within) for n, c in sums.items()}).join(before, ["conv_id", "_block"])
    return rows.withColumns({n: F.col(n) + F.col(f"_{n}") for n in sums}).drop("_block", *(f"_{n}" for n in sums))


def _stored_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``conv_id, place, x1, x2, n_bytes`` per turn, numbered from 1, and ``conv_id, n_turns``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    part = lambda at: F.conv(F.substring(content, at, 15), 16, 10).cast("long")
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", part(1).alias("x1"), part(16).alias("x2"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("x1"), F.col("x2")]
    rows = number_in_order(rows, order, "place")
    starts = rows.groupBy("conv_id").agg(F.min("place").alias("start"), F.count("*").alias("n_turns"))
    starts = materialize(starts, "conversations")
    rows = rows.join(starts, "conv_id").withColumn("place", F.col("place") - F.col("start") + 1)
    return rows.select("conv_id", "place", "x1", "x2", "n_bytes"), starts.select("conv_id", "n_turns")


def _prefixes(turns: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """Adds to each turn its own term ``t1, t2`` and the fingerprint ``v1, v2`` of the turns up to it."""
    terms = {f"t{i}": _modular(_whole(f"x{i}") * _whole(_power(base, F.col("place")))) for i, base in enumerate(bases, 1)}
    turns = materialize(turns.withColumns(terms), "turn-terms")
    sums = _running_sums(turns, "place", {f"v{i}": _whole(f"t{i}") for i in (1, 2)})
    return materialize(sums.withColumns({f"v{i}": _modular(F.col(f"v{i}")) for i in (1, 2)}), "turn-prefixes")


def _assembly(stored: DataFrame, heads: DataFrame, prefixes: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """How each conversation is put together, and the factor and summand of its own turns' fingerprints.

    A prefix that reaches ``place`` of the own turns has the fingerprint ``add + scale * v``.
    """
    plan = stored.join(heads.select("conv_id", "base_id", "head"), "conv_id", "left").fillna(0, "head")
    plan = plan.join(stored.select(F.col("conv_id").alias("base_id"), F.col("n_turns").alias("base_turns")), "base_id", "left")
    plan = plan.withColumn("taken", F.least("head", F.coalesce("base_turns", F.lit(0))))
    at = lambda conv, place, name: prefixes.select(
        F.col("conv_id").alias(conv), F.col("place").alias(place), *(F.col(f"v{i}").alias(f"{name}{i}") for i in (1, 2))
    )
    plan = plan.join(at("base_id", "taken", "from"), ["base_id", "taken"], "left")
    plan = plan.join(at("conv_id", "head", "cut"), ["conv_id", "head"], "left").fillna(0, ["from1", "from2", "cut1", "cut2"])
    for i, base in enumerate(bases, 1):
        plan = plan.withColumn(f"scale{i}", _power(base, F.col("taken") - F.col("head")))
        cut = _modular(_whole(f"scale{i}") * _whole(f"cut{i}"))
        plan = plan.withColumn(f"add{i}", _modular(_whole(f"from{i}") + _whole(F.lit(PRIME)) - _whole(cut)))
    length = F.col("taken") + F.greatest(F.col("n_turns") - F.col("head"), F.lit(0))
    plan = plan.withColumn("length", length)
    return materialize(plan.select("conv_id", "base_id", "head", "taken", "length", "scale1", "scale2", "add1", "add2"), "assembly")


def _paths(plan: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its node, the node above (``p1, p2``) and its last turn."""
    last = ["x1", "x2", "n_bytes", "length"]
    before = lambda i: _whole(f"v{i}") + _whole(F.lit(PRIME)) - _whole(f"t{i}")  # the sum one turn earlier
    root = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in ("f1", "f2", "p1", "p2", *last[:3])), "length")

    longest = plan.select(F.max("taken")).scalar()
    stored = prefixes.filter(F.col("place") <= longest).withColumnRenamed("conv_id", "base_id")
    head = plan.select("conv_id", "base_id", "taken", "length").join(stored, "base_id").filter("place <= taken")
    head = head.select("conv_id", F.col("place").alias("depth"), F.col("v1").alias("f1"), F.col("v2").alias("f2"), _modular(before(1)).alias("p1"), _modular(before(2)).alias("p2"), *last)

    own = prefixes.join(plan, "conv_id").filter("place > head")
    at = lambda i, v: _modular(_whole(f"scale{i}") * _whole(_modular(v)) + _whole(f"add{i}"))
    own = own.select(
        "conv_id", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"),
        at(1, F.col("v1")).alias("f1"), at(2, F.col("v2")).alias("f2"), at(1, before(1)).alias("p1"), at(2, before(2)).alias("p2"), *last,
    )
    return materialize(root.unionByName(head).unionByName(own), "prefix-paths")


def build_trie(turns: DataFrame, heads: DataFrame) -> Trie:
    """The prefix tree of all conversations in ``turns`` (``conv_id, turn, role, text``).

    ``heads`` (``conv_id, base_id, head``, at most one row per conversation) says which ones are
    put together: ``head`` turns of ``base_id``, or all if it has fewer, replace as many own
    ones. A base that doesn't exist has no turns. Turns follow by ``turn``, null first; equal
    numbers follow in a fixed order of their content. Null roles and texts count as empty,
    repeated rows as further turns; rows without a ``conv_id`` and other columns are left out.

    ``nodes`` has ``conv_id`` (the least conversation with that prefix), ``parent_conv_id``, ``n_convs,
    n_children, n_leaves`` and ``saved_bytes``: what storing each turn below and at the node once
    saves. The root has depth 0 and no parent; without conversations there are no nodes.
    """
    turns, stored = _stored_turns(turns)
    turns = materialize(turns, "stored-turns")
    source = random.Random(0)
    while True:
        bases = source.randrange(2, PRIME), source.randrange(2, PRIME)
        prefixes = _prefixes(turns, bases)
        paths = _paths(_assembly(stored, heads, prefixes, bases), prefixes)
        same = [F.min(c) == F.max(c) for c in ("x1", "x2", "p1", "p2")]
        nodes = paths.groupBy(*NODE).agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.min(c).alias(c) for c in ("n_bytes", "p1", "p2")),
            (same[0] & same[1] & same[2] & same[3]).alias("_equal"),
        )
        nodes = materialize(nodes, "prefix-nodes")
        if nodes.filter("not _equal").isEmpty():
            break

    above = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"), F.col("p2").alias("f2")]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, list(NODE), "left").fillna(0, "n_children")
    nodes = materialize(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")), "counted-nodes")

    entrusted = nodes.filter("saved > 0 or n_children = 0").select("conv_id", "depth", "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
    held = paths.select("conv_id", *NODE, (F.col("length") - F.col("depth")).alias("to_go")).join(entrusted, ["conv_id", "depth"], "left")
    held = _running_sums(materialize(held.fillna(0, ["saved", "leaf"]), "entrusted"), "to_go", {"saved_bytes": F.col("saved"), "n_leaves": F.col("leaf")})
    below = materialize(held.groupBy(*NODE).agg(F.sum("saved_bytes").alias("saved_bytes"), F.sum("n_leaves").alias("n_leaves")), "subtree-sums")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(below, list(NODE)).join(parents, ["depth", "p1", "p2"], "left")
    nodes = nodes.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    return Trie(nodes, paths.filter("depth = length").select(*NODE, "conv_id"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int, int], list]]:
    """Consecutive rows of a node, as its key and the values of the fourth column, per batch."""
    for batch in batches:
        held: list = []
        node = None
        for *key, value in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if key != node:
                if held:
                    yield tuple(node), held
                node, held = key, []
            held.append(value)
        if held:
            yield tuple(node), held


def digest_ends(ends: DataFrame) -> DataFrame:
    """``depth, f1, f2, ends_sha256``: the digest of the ids that end at a node, ascending, comma-joined.

    The ids are joined to pieces of text wherever they lie after a sort; only those pieces go
    through one task per node, one after another, since a digest can't be split.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*node, ids[0], ",".join(map(str, ids))) for node, ids in _runs([batch])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for key, pieces in _runs(batches):
            if key == node:
                state.update(b",")
            else:
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(",".join(pieces).encode())
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
                done = []
        if state:
            done.append((*node, state.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])

    order = [*NODE, "conv_id"]
    ordered = ends.select(order).repartitionByRange(shuffle_partitions(ends.sparkSession), *order).sortWithinPartitions(*order)
    pieces = ordered.mapInArrow(join, "depth long, f1 long, f2 long, first long, ids string")
    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids")
    return pieces.mapInArrow(digest, "depth long, f1 long, f2 long, ends_sha256 string")


def index_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of the ``conversations`` table after sharing openings among neighbours.

    Conversation ``c`` takes its first turns from conversation ``c - c % 5``, between none and
    eight of them by a checksum of its id, as when answers to one prompt are drawn anew.
    ``ends_sha256`` digests the ids of the conversations that end at a node.
    """
    turns = read_table(spark, data_dir, "conversations")
    conv = F.col("conv_id")
    heads = turns.filter("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", (conv - conv % 5).alias("base_id"), (F.crc32(conv.cast("string").cast("binary")) % 9).alias("head")
    )
    trie = build_trie(turns, heads)
    return trie.nodes.join(digest_ends(trie.ends), list(NODE), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
