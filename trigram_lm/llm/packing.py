"""Packing of tokenized documents into fixed-length training sequences.

Only how many pieces have each length matters for a packing, and there are no more
lengths than a sequence has tokens. The plan is therefore made from that histogram: a
bounded table of runs, each of which says where the pieces of one length with consecutive
ranks go. Spark then ranks the pieces within their lengths and looks their places up.

The plan follows linear grouping. Large lengths, in descending order, are cut into groups
of equal cardinality and rounded up to their group's largest; the few sizes left make
all combinations that fill a sequence enumerable, and a linear program picks how often
to use each. Actual pieces then take the places of the rounded ones, and what remains,
above all the small pieces, goes best-fit into the gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigram_lm.llm.text_ids import text_slices, tokenizer_file, word_encoder
from trigram_lm.llm.words import readable_id
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

# Shares of a sequence above which a piece counts as large, and the groups they are cut into.
# Fewer large pieces allow more groups, so less is lost to rounding. The best plan is taken.
GROUPINGS = ((0.2, 24), (0.26, 48), (0.34, 64), (0.5, 64))


def combinations(sizes: list[int], capacity: int) -> np.ndarray:
    """Every multiset of ``sizes`` (descending) that fits ``capacity`` and takes no further size."""
    found: list[list[int]] = []

    def extend(first: int, room: int, counts: list[int]) -> None:
        if room < sizes[-1]:
            found.append(counts.copy())
            return
        for i in range(first, len(sizes)):
            if sizes[i] <= room:
                counts[i] += 1
                extend(i, room - sizes[i], counts)
                counts[i] -= 1

    extend(0, capacity, [0] * len(sizes))
    return np.array(found, dtype=np.int64)


def fractional_cover(patterns: np.ndarray, demand: np.ndarray) -> dict[int, float]:
    """How often to use each pattern so that all demands are met with the fewest sequences.

    The revised simplex method over the columns ``patterns``; it starts from the patterns
    that hold the most of each size.
    """
    n = len(demand)
    basis = [int(np.argmax(patterns[:, i])) for i in range(n)]
    matrix = np.zeros((n, n))
    for i in range(n):
        matrix[i, i] = patterns[basis[i], i]
    columns = matrix.copy()
    for _ in range(50 * n):
        inverse = np.linalg.inv(columns)
        use = inverse @ demand
        gain = patterns @ (np.ones(n) @ inverse)
        best = int(np.argmax(gain))
        if gain[best] <= 1 + 1e-9:
            break
        step = inverse @ patterns[best]
        ratios = np.where(step > 1e-9, np.maximum(use, 0) / np.where(step > 1e-9, step, 1), np.inf)
        leaving = int(np.argmin(ratios))
        columns[:, leaving], basis[leaving] = patterns[best], best
    use = np.linalg.solve(columns, demand)
    answer: dict[int, float] = {}
    for b, u in zip(basis, use):
        answer[b] = answer.get(b, 0.0) + max(0.0, float(u))
    return answer


@dataclass
class Plan:
    """Runs of pieces of one length: ranks from ``rank`` on, ``each`` per sequence."""

    capacity: int
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, rank, sequence, each, offset
    sequences: int = 0

    def __post_init__(self):
        self.ranks = np.zeros(self.capacity + 1, np.int64)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]  # by room: (first sequence, how many)

    def new(self, count: int) -> int:
        first, self.sequences = self.sequences, self.sequences + count
        return first

    def put(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, int(self.ranks[length]), sequence, each, offset))
        self.ranks[length] += pieces

    def best_fit(self, length: int, pieces: int) -> None:
        """Puts pieces one after another where they leave the least room."""
        room = length
        while pieces:
            while room < self.capacity and not self.open[room]:
                room += 1
            if self.open[room]:
                first, count = self.open[room].pop()
            else:
                count = -(-pieces // (self.capacity // length))
                first = self.new(count)
            each = room // length
            full = min(count, pieces // each)
            if full:
                self.put(length, full * each, first, each, self.capacity - room)
                self.open[room - each * length].append((first, full))
                pieces, first, count = pieces - full * each, first + full, count - full
            if pieces and count:  # fewer than fill a sequence
                self.put(length, pieces, first, pieces, self.capacity - room)
                self.open[room - pieces * length].append((first, 1))
                pieces, first, count = 0, first + 1, count - 1
            if count:
                self.open[room].append((first, count))


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """Where to put ``histogram[length]`` pieces of each length, 1 to ``capacity``.

    The work and the plan's size depend on the number of distinct lengths, not of pieces.
    """
    plans = (_grouped_plan(histogram, capacity, groups, large) for large, groups in GROUPINGS)
    return min(plans, key=lambda plan: plan.sequences)


def _grouped_plan(histogram: dict[int, int], capacity: int, groups: int, large: float) -> Plan:
    plan = Plan(capacity)
    left = {length: n for length, n in sorted(histogram.items(), reverse=True) if n}
    if n := left.pop(capacity, 0):
        plan.put(capacity, n, plan.new(n), 1, 0)
    big = {length: n for length, n in left.items() if length > capacity * large}
    if big:
        merged = _equal_groups(big, groups)
        sizes = list(merged)
        patterns = combinations(sizes, capacity)
        demand = np.array([sum(n for _, n in q) for q in merged.values()], float)
        for pattern, times in sorted(fractional_cover(patterns, demand).items()):
            _substitute(plan, [(merged[s], int(k)) for s, k in zip(sizes, patterns[pattern]) if k], int(times + 1e-6))
        for length in big:
            left[length] = sum(n for q in merged.values() for x, n in q if x == length)
    for length, n in left.items():
        plan.best_fit(length, n)
    return plan


def _equal_groups(big: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
    """Lengths (descending) with their numbers, by the largest length of their group.

    Groups are of equal cardinality, and one length may span several. No more lengths
    than groups need no rounding.
    """
    if len(big) <= groups:
        return {length: [[length, n]] for length, n in big.items()}
    share = -(-sum(big.values()) // groups)
    queues: list[list[list[int]]] = []
    room = 0
    for length, n in big.items():
        while n:
            if not room:
                queues.append([])
                room = share
            take = min(n, room)
            queues[-1].append([length, take])
            n, room = n - take, room - take
    merged: dict[int, list[list[int]]] = {}
    for queue in queues:
        merged.setdefault(queue[0][0], []).extend(queue)
    return merged


def _substitute(plan: Plan, slots: list[tuple[list[list[int]], int]], times: int) -> None:
    """Fills ``times`` sequences of one pattern with the next actual pieces of its groups."""
    while times:
        for queue, _ in slots:
            while queue and not queue[0][1]:
                queue.pop(0)
        if any(sum(n for _, n in queue[:k]) < k for queue, k in slots):
            return  # a group has run out; the rest goes best-fit
        # As many sequences as the pieces at the heads of the queues last for.
        count = max(1, min(times, *(queue[0][1] // k for queue, k in slots)))
        first, offset = plan.new(count), 0
        for queue, k in slots:
            while k:
                while not queue[0][1]:
                    queue.pop(0)
                length, n = queue[0]
                each = min(k, n // count)
                plan.put(length, each * count, first, each, offset)
                queue[0][1] -= each * count
                k, offset = k - each, offset + each * length
        plan.open[plan.capacity - offset].append((first, count))
        times -= count


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of every document's ids, with its rank among its task's pieces of that length.

    ``tokenizer`` is the text of a tokenizer file that drops white space. ``end_id`` ends
    each document; a null text holds nothing else. Documents over ``capacity`` are cut.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer, False), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for a, b, texts in text_slices(batch.column(1)):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids.astype("<u4"), np.cumsum(sizes), end_id)
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                at = (np.cumsum(sizes) - sizes)[doc] + start
                rank = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                crc = np.array([zlib.crc32(ids[i : i + n]) for i, n in zip(at, length)], np.int64)
                columns = [piece.astype(np.int32), start, length, crc, np.full(len(doc), task, np.int32), rank]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(a + doc)), *map(pa.array, columns)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a saved table of :func:`encode_pieces`."""
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {int(r.length): int(r.n) for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    runs = np.array(sorted(plan_packing(histogram, capacity).runs), np.int64).reshape(-1, 5)
    lengths, ranks = runs[:, 0], runs[:, 1]
    first, last = np.searchsorted(lengths, np.arange(capacity + 1)), np.searchsorted(lengths, np.arange(capacity + 1), "right")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            run = np.zeros(len(batch), np.int64)
            for size in np.unique(length):
                own = length == size
                run[own] = first[size] + np.searchsorted(ranks[first[size] : last[size]], rank[own], "right") - 1
            _, start, sequence, each, offset = runs[run].T
            batch["sequence_id"] = sequence + (rank - start) // each
            batch["offset"] = offset + (rank - start) % each * length
            yield batch

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(counts, ["length", "task"]).select(
        readable_id(), "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("task_rank")).alias("rank")
    )
    placed = ranked.mapInPandas(
        place, "doc_id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Every piece of ``docs`` (``doc_id, text``) and its place in a sequence of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Repeated rows and
    rows without an id are packed like any other; no documents give no rows. Other
    columns of ``docs`` are ignored.
    """
    return place_pieces(materialize(encode_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
