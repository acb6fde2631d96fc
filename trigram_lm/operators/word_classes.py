"""Classes of words that keep the same company, by exchange clustering.

A grouping is as good as a word's class tells the next word's class, by the mutual
information of neighbouring classes. Every pass works out what each word would gain in any
other class, and some of the words that would gain move. Words that move together can spoil each
other's gains; a pass that makes the grouping worse is taken back and repeated with fewer moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigram_lm.operators.ranking import number_in_order
from trigram_lm.session import shuffle_partitions
from trigram_lm.sources.stages import materialize

LEAST_GAIN = 0.001  # of the whole grouping's score, for which a word would change its class
UNSETTLED = 0.03  # of the words may still have such a gain at the end
MOST_MOVES = 0.5  # of the words that would gain, in one pass
WORDS_AT_ONCE = 2000

BEFORE, AFTER, OWN, TWICE = range(4)  # what a link says of the other word: before or after it, itself, itself before itself


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def grouping_score(pairs: np.ndarray) -> float:
    """The score of a grouping whose ``pairs[g, h]`` pairs lead from class g to class h."""
    return float(_x_log_x(pairs).sum() - _x_log_x(pairs.sum(axis=1)).sum() - _x_log_x(pairs.sum(axis=0)).sum())


def best_classes(pairs: np.ndarray, own: np.ndarray, before: np.ndarray, after: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the class where it would raise the score most, and by how much.

    ``before`` and ``after`` count a word's neighbours per class, without the word itself;
    ``twice`` is 1 for words that follow themselves.
    """
    word = np.arange(len(own))
    first, second = after.sum(axis=1) + twice, before.sum(axis=1) + twice
    firsts, seconds = (np.repeat(pairs.sum(axis=axis)[None], len(own), axis=0) for axis in (1, 0))
    firsts[word, own] -= first
    seconds[word, own] -= second
    score = _x_log_x(firsts) - _x_log_x(firsts + first[:, None]) + _x_log_x(seconds) - _x_log_x(seconds + second[:, None])
    # Only the cells of classes that hold a neighbour change.
    for table, near, far in ((pairs, before, after), (pairs.T, after, before)):
        at, group = np.nonzero(near)
        added, home = near[at, group], own[at]
        rest = table[group]  # the pairs without the word's
        rest[np.arange(len(at)), home] -= added
        inside = np.flatnonzero(group == home)
        rest[inside] -= far[at[inside]]
        rest[inside, home[inside]] -= twice[at[inside]]
        change = _x_log_x(rest + added[:, None]) - _x_log_x(rest)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        if len(at):
            score[at[starts]] += np.add.reduceat(change, starts, axis=0)
    # Within its class a word's pairs of all kinds fall into one cell.
    same = np.repeat(np.diagonal(pairs)[None], len(own), axis=0)
    same[word, own] -= before[word, own] + after[word, own] + twice
    score += _x_log_x(same + before + after + twice[:, None]) + _x_log_x(same) - _x_log_x(same + before) - _x_log_x(same + after)
    best = score.argmax(axis=1)
    return best, score[word, best] - score[word, own]


def _neighbours(links: DataFrame, classes: DataFrame, n: int) -> DataFrame:
    """``word, id, class, codes, counts``: each word's neighbours by ``kind * n + class``."""
    counts = links.join(classes.withColumnRenamed("id", "other"), "other").groupBy("word", "kind", "class").agg(
        F.count("*").alias("n"), F.max("other").alias("other")
    )
    own = F.col("kind") == OWN
    entries = F.collect_list(F.when(~own, F.struct((F.col("kind") * n + F.col("class")).alias("code"), "n")))
    found = counts.groupBy("word").agg(F.max(F.when(own, F.col("other"))).alias("id"), F.max(F.when(own, F.col("class"))).alias("class"), entries.alias("entries"))
    return materialize(found.select("word", "id", "class", F.col("entries.code").alias("codes"), F.col("entries.n").alias("counts")), "word-neighbours")


def _class_pairs(words: DataFrame, n: int) -> np.ndarray:
    """How many pairs lead from each class to each: ``n * n`` numbers."""
    cells = words.select("class", F.explode(F.arrays_zip("codes", "counts")).alias("e")).select("class", "e.*")
    cells = cells.where(F.col("codes") >= n).groupBy("class", (F.col("codes") % n).alias("next")).agg(F.sum("counts").alias("n")).toPandas()
    pairs = np.zeros((n, n))
    pairs[cells["class"], cells["next"]] = cells["n"]
    return pairs


def _gains(words: DataFrame, pairs: np.ndarray) -> DataFrame:
    """``word, id, class, best, gain`` for every word."""
    n = len(pairs)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), WORDS_AT_ONCE):
                part = batch.iloc[i : i + WORDS_AT_ONCE]
                counts = np.zeros((len(part), 4 * n))
                for row, (codes, found) in enumerate(zip(part["codes"], part["counts"])):
                    counts[row, codes.astype(np.int64)] = found
                before, after, _, twice = np.split(counts, 4, axis=1)
                best, gain = best_classes(pairs, part["class"].to_numpy(), before, after, twice.sum(axis=1))
                yield part[["word", "id", "class"]].assign(best=best, gain=gain)

    return materialize(words.mapInPandas(judge, "word string, id int, class int, best int, gain double"), "word-gains")


def word_classes(trigrams: DataFrame, classes: int = 50) -> DataFrame:
    """``word, class`` (from 1) for every word of ``trigrams`` (``w1, w2, w3``).

    Words are grouped by the distinct pairs of neighbours they stand in, however frequent, so that
    at most 3 % of them would still raise the score by changing class alone. Triples with a null word
    are left out, repeated ones count once, and some classes may stay empty. Only the pair
    counts of classes, ``classes`` squared numbers, come to the driver and go to every task.
    """
    triple = trigrams.select("w1", "w2", "w3").dropna()
    ends = F.explode(F.array(F.struct(F.col("w1").alias("a"), F.col("w2").alias("b")), F.struct(F.col("w2").alias("a"), F.col("w3").alias("b"))))
    pairs = materialize(triple.select(ends.alias("p")).select("p.*").distinct(), "word-pairs")

    names = number_in_order(pairs.select(F.explode(F.array("a", "b")).alias("word")).distinct(), (F.col("word"),), "id")
    names = materialize(names.select("word", F.col("id").cast("int")), "word-ids")

    def link(word: str, other: str, kind: int) -> DataFrame:
        named = names.select(F.col("word").alias(other), F.col("id").alias("other"))
        return pairs.where("a != b").join(named, other).select(F.col(word).alias("word"), "other", F.lit(kind).alias("kind"))

    own = names.select("word", F.col("id").alias("other"), F.lit(OWN).alias("kind"))
    twice = own.join(pairs.where("a = b").select(F.col("a").alias("word")), "word").withColumn("kind", F.lit(TWICE))
    # Every pass needs all links by word, so they stay where one shuffle put them.
    links = link("b", "a", BEFORE).union(link("a", "b", AFTER)).union(twice).union(own)
    links = links.repartition(shuffle_partitions(trigrams.sparkSession), "word").persist()
    try:
        return _settled(links, names, classes)
    finally:
        links.unpersist()


def _settled(links: DataFrame, names: DataFrame, classes: int) -> DataFrame:
    """Moves words between classes until few would gain: ``word, class`` (from 1)."""
    start = names.select("id", F.pmod(F.xxhash64("word"), F.lit(classes)).cast("int").alias("class"))
    words = _neighbours(links, start, classes)
    table = _class_pairs(words, classes)
    moving, attempt = MOST_MOVES, 0
    while True:
        gains = _gains(words, table)
        unsettled = gains.agg(F.avg((F.col("gain") > LEAST_GAIN).cast("int"))).first()[0] or 0
        if unsettled <= UNSETTLED:
            return gains.select("word", (F.col("class") + 1).alias("class"))
        score = grouping_score(table)
        while True:
            attempt += 1
            chosen = F.pmod(F.xxhash64("word", F.lit(attempt)), F.lit(1 << 20)) < int(moving * (1 << 20))
            moved = F.when((F.col("gain") > LEAST_GAIN) & chosen, F.col("best")).otherwise(F.col("class"))
            words = _neighbours(links, gains.select("id", moved.alias("class")), classes)
            table = _class_pairs(words, classes)
            if grouping_score(table) >= score - 1e-9 * abs(score):
                break
            moving /= 2
        moving = min(MOST_MOVES, moving * 1.5)
