"""Ranked word search over all documents, with a limited number of accumulators.

The documents stay where they are read: every task indexes a batch of them at a time and
answers all queries on it, term by term, the rarest first. A document gets an accumulator
at the first of the query's terms that it holds. Once all remaining terms together can't
lift a new document to the k-th best partial score, no more accumulators are made, and the
remaining terms, the common ones, are looked up for the documents that have one only. Their
scores are exact, and nothing that belongs to the best k is missed.

Scores are whole numbers, so they don't depend on the order of summing. A term's weight
falls with the share of documents that hold it; its occurrences count with diminishing
returns, less in longer documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigram_lm.llm.words import words_of
from trigram_lm.sources.tables import read_table

QUERY_BYTES = 32 << 20  # query text searched for in one pass over the documents
MERGED_TASKS = 256  # tasks whose results are merged before all are
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Collection:
    """What scores need to know of all documents."""

    documents: int  # with at least one term
    terms: int  # of all documents, with repeats
    held: dict[bytes, int]  # documents that hold each searched term

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.held[term] + 1)))


def collection_of(docs: DataFrame, vocabulary: set[bytes]) -> Collection:
    """Counts over all texts of ``docs``. The vocabulary goes to every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, held = 0, 0, Counter()
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                documents += bool(words)
                terms += len(words)
                held.update(vocabulary.intersection(words))
        rows = [(None, documents, terms), *((w, n, 0) for w, n in held.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["term", "documents", "terms"])

    counts = docs.select("text").mapInArrow(count, "term binary, documents long, terms long")
    found = counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    total = next((r for r in found if r.term is None), None)
    return Collection(total.documents if total else 0, total.terms if total else 0, {bytes(r.term): r.documents for r in found if r.term is not None})


class BatchIndex:
    """Postings of one batch of texts: for each term its documents, ascending, and what it adds to their scores."""

    def __init__(self, texts: pa.Array, numbers: dict[bytes, int], weights: np.ndarray, collection: Collection):
        term, doc, often, damping = [], [], [], []
        for at, text in enumerate(texts):
            words = words_of(text.as_py())
            # Python's whole numbers don't overflow, whatever the size of the collection.
            damping.append(50 + 50 * len(words) * collection.documents // max(collection.terms, 1))
            counts = Counter(words)
            found = counts.keys() & numbers.keys()
            term.extend(map(numbers.__getitem__, found))
            often.extend(map(counts.__getitem__, found))
            doc.extend([at] * len(found))
        term, often = np.array(term, np.int64), np.array(often, np.int64)
        order = np.argsort(term, kind="stable")
        term, often, docs = term[order], often[order], np.array(doc, np.int64)[order]
        gains = weights[term] * (1_000_000_000 * often // (1000 * often + 20 * np.array(damping, np.int64)[docs]))
        term, self.docs, self.gains = term[gains > 0], docs[gains > 0], gains[gains > 0]
        self.size = len(damping)
        self.first = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, term, self.gains)

    def best(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores; holds all of the batch's best ``k`` that reach ``floor``.

        ``terms`` come in the order of search.
        """
        terms = terms[self.most[terms] > 0]
        # What the terms after each one can add at most.
        rest = np.cumsum(self.most[terms][::-1])[::-1] - self.most[terms]
        scores = np.zeros(self.size, np.int64)
        holders, limited = np.zeros(0, np.int64), False
        for term, more in zip(terms, rest):
            docs, gains = (a[self.first[term] : self.first[term + 1]] for a in (self.docs, self.gains))
            if limited:
                at = np.minimum(np.searchsorted(docs, holders), len(docs) - 1)
                scores[holders] += np.where(docs[at] == holders, gains[at], 0)
                continue
            holders = np.concatenate([holders, docs[scores[docs] == 0]])
            scores[docs] += gains
            reached = np.partition(scores[holders], -k)[-k] if len(holders) >= k else 0
            # An equal score may still win by its id.
            limited = more < max(reached, floor)
        found = scores[holders]
        if len(found) > k:
            floor = max(floor, np.partition(found, -k)[-k])
        keep = found >= max(floor, 1)
        return holders[keep], found[keep]


def _search(docs: DataFrame, queries: list[tuple[int | str, set[bytes]]], id_name: str, id_type: str, k: int) -> DataFrame:
    vocabulary = set().union(*(terms for _, terms in queries))
    collection = collection_of(docs, vocabulary)
    rarest_first = sorted(collection.held, key=lambda w: (collection.held[w], w))
    numbers = {w: i for i, w in enumerate(rarest_first)}
    weights = np.array([collection.weight(w) for w in rarest_first], np.int64)
    searched = [np.sort(np.array([numbers[w] for w in terms if w in numbers], np.int64)) for _, terms in queries]
    ids = pa.array([i for i, _ in queries], pa.string() if id_type == "string" else pa.int64())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(searched)  # ids and scores, best first
        for batch in batches:
            if not batch.num_rows:
                continue
            index = BatchIndex(batch.column(1), numbers, weights, collection)
            doc_ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for query, terms in enumerate(searched):
                held, scores = best[query]
                found, new = index.best(terms, k, scores[-1] if len(scores) == k else 0)
                if len(found):
                    held, scores = np.concatenate([held, doc_ids[found]]), np.concatenate([scores, new])
                    order = np.lexsort((held, -scores))[:k]
                    best[query] = held[order], scores[order]
        lengths = [len(scores) for _, scores in best]
        query = np.repeat(np.arange(len(best)), lengths)
        doc_id = np.concatenate([held for held, _ in best])
        columns = [query, ids.take(pa.array(query)), pa.array(doc_id, mask=doc_id == _NO_ID), np.concatenate([s for _, s in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", id_name, "doc_id", "score"])

    schema = f"query long, `{id_name}` {id_type}, doc_id long, score long"
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(answer, schema)
    found = found.withColumn("part", F.floor(F.spark_partition_id() / MERGED_TASKS))
    for keys in (["query", "part"], ["query"]):  # no task gets the answers of all tasks at once
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select(id_name, "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_name: str = "item_id") -> DataFrame:
    """The ``k`` best documents for each query: ``<id_name>, rank, doc_id, score``.

    ``docs`` holds ``doc_id, text`` and ``queries`` a whole-number or string ``id_name`` and
    ``text``; other columns are ignored. Terms are runs of digits, letters and characters
    beyond ASCII, A-Z counting as a-z; each of a query's terms counts once. Ranks start at 1;
    equal scores rank by ascending ``doc_id``, a missing one last. Documents that share no
    weighted term with a query aren't returned for it, so null and empty texts never are.
    Repeated documents each take a rank. Queries repeated in id and text are answered once;
    different queries under one id each have their own ranks.

    Queries go to every task, so they are taken in blocks of about ``QUERY_BYTES``; each block
    reads the documents twice.
    """
    queries = queries.select(id_name, F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    id_type = "string" if queries.schema[id_name].dataType.typeName() == "string" else "long"
    answers = docs.sparkSession.createDataFrame([], f"`{id_name}` {id_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64(id_name, "text"), F.lit(blocks)) == block).collect()
        if rows:
            found = _search(docs, [(r[0], set(words_of(r[1]))) for r in rows], id_name, id_type, k)
            answers = answers.unionByName(found) if block else found
    return answers


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each item of the ``benchmark`` table best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
