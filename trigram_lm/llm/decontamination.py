"""Benchmark items that have leaked into training documents, word for word or paraphrased.

Passages and items are compared in a latent space of few dimensions: a randomised singular
value decomposition of all passages, weighted by TF-IDF over the benchmark's words, with the
benchmark's items among them. Documents near an item there are read word by word around the
passage. It is a leak when it shares a long enough common subsequence with the item, in the
item's order, and enough of the item's answer.

Common words have no place in that space. An item that may consist of them alone once its
other words are replaced is searched for by its rarest words instead, some of which every
leak of it must hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.llm.text_ids import slices
from trigram_lm.llm.words import readable_id, text_frequency, words_of
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

BLOCK = 32  # a passage is two blocks, each block part of two passages
ITEMS_AT_ONCE = 256  # items that share a latent space
TOPICS = 24  # dimensions of the space beyond one per item
COSINE = 0.15  # of passages that are compared with an item word by word
KEYS = 4  # of a common-worded item's rarest words that a stretch must hold to be compared
SHARED = 0.6  # of an item's words, in order
SHARED_SHORT = 0.9  # of items under SHORT words, whose common words alone could make up the rest
SHORT = 12
ANSWER = 0.5  # of the answer's words, in order
LEAST_WEIGHT = 3.0  # words in over 5 % of a large corpus say little about a passage

RESULT = "doc_id string, item_id long, cosine double, shared double, first_word long, last_word long"


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """The length of the longest common subsequence of two word lists, one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(a)) - 1
    free = everything
    for word in b:
        if found := free & places.get(word, 0):
            free = (free + found | free - found) & everything
    return len(a) - free.bit_count()


def lies_close(words: list[bytes], text: list[bytes], needed: int) -> bool:
    """Whether ``needed`` of the words stand in order in a stretch of at most twice their number."""
    starts = range(max(1, len(text) - 2 * len(words) + 1))
    return any(common_subsequence(words, text[i : i + 2 * len(words)]) >= needed for i in starts)


class PassageSpace:
    """TF-IDF weights of the benchmark's words, and sums of word vectors over passages."""

    def __init__(self, items: list[list[bytes]], frequency: dict[bytes, int], documents: int):
        weight = {w: math.log((documents + 100) / (frequency.get(w, 0) + 1)) for item in items for w in item}
        self.code = {w: i for i, w in enumerate(sorted(w for w, x in weight.items() if x >= LEAST_WEIGHT))}
        self.weights = np.array([weight[w] for w in self.code], np.float32)
        # Two codes beyond the vocabulary: common words weigh nothing, words the benchmark lacks as much as its own do.
        common, self.other = len(self.code), len(self.code) + 1
        self.all_codes = self.code | {w: common for w, x in weight.items() if x < LEAST_WEIGHT}
        self.power = np.r_[self.weights**2, 0, np.mean(self.weights**2) if self.code else 0]

    def vector(self, words: list[bytes]) -> np.ndarray:
        found = np.bincount([self.code[w] for w in words if w in self.code], minlength=len(self.code))
        vector = found * self.weights
        return vector / max(np.linalg.norm(vector), 1e-9)

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code and block of every known word; the blocks' squared weights; each text's first block.

        An empty block follows each text, so no passage spans two.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        blocks = -(-sizes // BLOCK) + 1
        first = np.cumsum(blocks) - blocks
        codes = np.fromiter(map(self.all_codes.get, chain.from_iterable(texts), repeat(self.other)), np.int32, int(sizes.sum()))
        block = np.repeat(first, sizes) + (np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // BLOCK
        known = codes < len(self.code)
        return codes[known], block[known], np.bincount(block, weights=self.power[codes], minlength=int(blocks.sum())), first


def _block_sums(vectors: np.ndarray, codes: np.ndarray, block: np.ndarray, blocks: int) -> np.ndarray:
    sums = np.zeros((blocks, vectors.shape[1]), np.float32)
    if len(codes):
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        sums[block[starts]] = np.add.reduceat(vectors[codes], starts, axis=0)
    return sums


def _passages(blocks: np.ndarray) -> np.ndarray:
    """Each block together with the next."""
    return blocks + np.concatenate([blocks[1:], np.zeros_like(blocks[:1])])


def latent_space(docs: DataFrame, space: PassageSpace, items: np.ndarray, seed: int = 11) -> np.ndarray:
    """An orthonormal basis, words by dimensions, of the leading right singular vectors.

    The matrix has a row for every passage of ``docs`` and one for each item. Tasks multiply
    their passages with a random matrix and back; only the sums, whose size the
    benchmark's vocabulary bounds, come together.
    """
    words = len(space.code)
    if not words:
        return np.zeros((0, 1), np.float32)
    rank = min(words, len(items) + TOPICS)
    start = np.random.default_rng(seed).standard_normal((words, rank)).astype(np.float32)
    weighted = start * space.weights[:, None]

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((words, rank), np.float64)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in slices(texts):
                codes, block, power, _ = space.read([words_of(t) for t in texts[a:b]])
                if not len(codes):
                    continue
                passages = _passages(_block_sums(weighted, codes, block, len(power)))
                around = passages + np.concatenate([np.zeros_like(passages[:1]), passages[:-1]])
                order = np.argsort(codes, kind="stable")
                starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
                own = codes[order][starts]
                total[own] += np.add.reduceat(around[block[order]], starts, axis=0) * space.weights[own, None]
        seen = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"word": seen, "sums": pd.Series(list(total[seen]), dtype=object)})

    sums = docs.select("text").mapInPandas(multiply, "word int, sums array<double>").groupBy("word")
    rows = sums.agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(rank)]).alias("sums")).toPandas()
    product = np.zeros((words, rank))
    if len(rows):
        product[rows["word"].to_numpy()] = np.array(rows["sums"].tolist())
    own = items.T @ (items @ start)
    # Items count for enough to be in the space themselves, whatever the corpus is about.
    product += own * (100 * max(np.linalg.norm(product), 1) / max(np.linalg.norm(own), 1e-9))
    return np.linalg.svd(product, full_matrices=False)[0].astype(np.float32)


class KeyWords:
    """The rarest words of each item, some of which every leak of it must hold."""

    def __init__(self, items: list[list[bytes]], frequency: dict[bytes, int]):
        needed = np.array([words_needed(w) for w in items], np.int64)
        self.held = np.minimum(KEYS, needed)
        self.reach = np.array([4 * BLOCK + len(w) for w in items], np.int64)
        owners: dict[bytes, list[int]] = {}
        for i, words in enumerate(items):
            # All but ``needed`` words may be missing, so ``held`` of these are there.
            rarest = sorted(words, key=lambda w: (frequency.get(w, 0), w))[: len(words) - needed[i] + self.held[i]]
            for word in set(rarest):
                owners.setdefault(word, []).append(i)
        self.code = {w: i for i, w in enumerate(owners)}
        self.counts = np.array([len(o) for o in owners.values()])
        self.starts = np.cumsum(self.counts) - self.counts
        self.owners = np.fromiter(chain.from_iterable(owners.values()), np.int16)

    def stretches(self, texts: list[list[bytes]]) -> set[tuple[int, int, int]]:
        """``text, item, first block`` of every stretch of ``reach`` words that holds enough of an item's key words."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes)
        codes = np.fromiter(map(self.code.get, chain.from_iterable(texts), repeat(-1)), np.int32, int(sizes.sum()))
        places = np.flatnonzero(codes >= 0)
        codes = codes[places]
        counts = self.counts[codes]
        item = self.owners[np.arange(counts.sum()) + np.repeat(self.starts[codes] - (np.cumsum(counts) - counts), counts)]
        order = np.argsort(item, kind="stable")
        item, place = item[order], np.repeat(places, counts)[order]
        last = np.arange(len(item)) + self.held[item] - 1
        at = np.flatnonzero(last < len(item))
        last = last[at]
        at, last = (x[(item[at] == item[last]) & (place[last] - place[at] < self.reach[item[at]])] for x in (at, last))
        text = np.searchsorted(ends, place[at], "right")
        begin = (ends - sizes)[text]
        latest = (place[at] - begin) // BLOCK
        earliest = np.maximum(0, -((self.reach[item[at]] - 1 - place[last] + begin) // BLOCK))
        rows = zip(text.tolist(), item[at].tolist(), earliest.tolist(), latest.tolist(), (place[last] < ends[text]).tolist())
        return {(t, i, b) for t, i, low, high, same in rows if same for b in range(low, high + 1)}


def words_needed(words: list[bytes]) -> int:
    """How many words of an item a leak of it holds, in order."""
    return math.ceil((SHARED if len(words) >= SHORT else SHARED_SHORT) * len(words) - 1e-9)


def _search(docs: DataFrame, space: PassageSpace, basis: np.ndarray, frequency: dict[bytes, int], items: list[tuple[int, list[bytes], list[bytes]]]) -> DataFrame:
    vectors = basis * space.weights[:, None]
    targets = (np.array([space.vector(words) for _, words, _ in items]) @ basis).T.astype(np.float32)
    needed = [words_needed(words) for _, words, _ in items]
    common = [i for i, (_, words, _) in enumerate(items) if sum(w not in space.code for w in words) >= needed[i]]
    keys = KeyWords([items[i][1] for i in common], frequency)

    def near_in_space(split: list[list[bytes]]) -> Iterator[tuple[int, int, int, float]]:
        """``text, item, first word, cosine`` of the passages near an item."""
        codes, block, power, first = space.read(split)
        passages = _passages(_block_sums(vectors, codes, block, len(power)))
        norms = np.sqrt(np.maximum(_passages(power), 1e-9))
        # No cosine exceeds the share of a passage that lies in the space.
        some = np.flatnonzero(np.einsum("ij,ij->i", passages, passages) >= (COSINE * norms) ** 2)
        cosines = passages[some] @ targets / norms[some, None]
        at, item = np.nonzero(cosines >= COSINE)
        cosines, at = cosines[at, item], some[at]
        text = np.searchsorted(first, at, "right") - 1
        begin = np.maximum(0, at - first[text] - 1) * BLOCK
        return zip(text.tolist(), item.tolist(), begin.tolist(), cosines.tolist())

    def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, found = batch["text"].fillna("").tolist(), batch["doc_id"].tolist(), []
            for a, b in slices(texts):
                split = [words_of(t) for t in texts[a:b]]
                best: dict[tuple[int, int], tuple] = {}
                by_words = ((d, common[i], block * BLOCK, None) for d, i, block in sorted(keys.stretches(split))) if common else ()
                for d, i, begin, cosine in chain(near_in_space(split), by_words):
                    _, words, answer = items[i]
                    near = split[d][begin : begin + 4 * BLOCK + len(words)]
                    shared = common_subsequence(words, near)
                    if shared < needed[i] or shared <= best.get((d, i), (0,))[0]:
                        continue
                    if cosine is None and not lies_close(words, near, needed[i]):
                        continue
                    if common_subsequence(answer, near) >= ANSWER * len(answer):
                        best[d, i] = (shared, cosine, begin, begin + len(near) - 1)
                found += [
                    (ids[a + d], items[i][0], cosine, shared / len(items[i][1]), first, last)
                    for (d, i), (shared, cosine, first, last) in best.items()
                ]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "shared", "first_word", "last_word"]).astype({"cosine": float})

    return docs.select("doc_id", "text").mapInPandas(leaks, RESULT)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for every document of ``docs`` (``doc_id, text``) and item found in it.

    ``benchmark`` (``item_id, text`` and, if it has one, ``answer``) must fit in every task's
    memory; without an answer, an item's last sentence of three words or more stands for it. ``shared`` is the share
    of the item's words found in order between ``first_word`` and ``last_word``, ``cosine`` the
    similarity of the passage there, null where the item was found by its words. Null and empty texts and items match nothing. Repeated rows each
    have their leaks. Other columns are ignored.
    """
    found = _leaks(docs.select(readable_id(), "text"), benchmark)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`find_leaks` with a text as ``doc_id``."""
    columns = ["item_id", "text", *[c for c in ("answer",) if c in benchmark.columns]]
    items = []
    for row in benchmark.select(*columns).distinct().orderBy("item_id", "text").collect():
        if words := words_of(row.text):
            sentences = [s for s in map(words_of, (row.text or "").replace("\n", ". ").split(". ")) if len(s) >= 3]
            given = words_of(row["answer"]) if "answer" in columns else []
            items.append((row.item_id, words, given or (sentences[-1] if sentences else words)))
    frequency = text_frequency(docs, {w for _, words, _ in items for w in words})
    documents = docs.count()
    found = docs.sparkSession.createDataFrame([], RESULT)
    for i in range(0, len(items), ITEMS_AT_ONCE):
        part = items[i : i + ITEMS_AT_ONCE]
        texts = [words for _, words, _ in part]
        space = PassageSpace(texts, frequency, documents)
        basis = latent_space(docs, space, np.array([space.vector(words) for words in texts]))
        found = found.unionByName(_search(docs, space, basis, frequency, part))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found, with all their columns.

    Rows are judged by their texts, so it doesn't matter whether ids are missing or repeated.
    No column may be named ``_text``.
    """
    found = _leaks(docs.select(F.md5(F.col("text").cast("binary")).alias("doc_id"), "text"), benchmark)
    leaked = materialize(found.select(F.col("doc_id").alias("_text")).distinct(), "leaked-texts")
    return docs.withColumn("_text", F.md5(F.col("text").cast("binary"))).join(leaked, "_text", "left_anti").drop("_text")


def decontaminate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
