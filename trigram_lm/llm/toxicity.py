"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so the classifier never sees a negative example.
It minimises the non-negative positive-unlabelled risk: the loss of unlabelled text
counted as negative, less the share that toxic texts hide in it (the class prior), and
never allowed to fall below zero, which is where such a fit would start to memorise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.llm.words import words_of
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table

# The classifier is fitted on samples of at most these many rows; every text is scored.
TOXIC_ROWS = 5_000
UNLABELLED_ROWS = 15_000
MAX_FEATURES = 512
LEAST_ROWS = 5  # toxic examples that must have a feature before it counts
_STEMS = range(4, 9)  # bytes


def features_of(text: str | None) -> set[bytes]:
    """The distinct words of a whole text and their stems, which inflected forms share.

    A stem of several of its words is a further feature: one word may have the stem by chance.
    """
    words = set(words_of(text))
    stems = Counter([w[:n] for n in _STEMS for w in words if len(w) > n])
    return words.union([s + b"*" for s in stems], [s + b"**" for s, n in stems.items() if n > 1])


@dataclass
class Classifier:
    """A linear model over the presence of words and stems."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & features_of(text)
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[w] for w in sorted(found))))))


def fit_positive_unlabelled(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss.

    Rows are examples, columns features. Full-batch Adam; where the corrected negative
    risk is below zero, a step raises it again instead of following the total.
    """
    x_p = np.c_[toxic, np.ones(len(toxic))].astype(np.float32)
    x_u = np.c_[unlabelled, np.ones(len(unlabelled))].astype(np.float32)
    w = np.zeros(x_p.shape[1], np.float64)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        z_p, z_u = (x @ w.astype(np.float32) for x in (x_p, x_u))
        # Loss of calling z positive: log(1 + e^-z); of calling it negative: log(1 + e^z).
        negative_risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        as_positive = prior * ((sigmoid(z_p) - 1) @ x_p) / len(x_p)
        as_negative = (sigmoid(z_u) @ x_u) / len(x_u) - prior * (sigmoid(z_p) @ x_p) / len(x_p)
        gradient = as_positive + as_negative if negative_risk >= 0 else -as_negative
        gradient = gradient + decay * np.r_[w[:-1], 0]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, confirmed: DataFrame, prior: float) -> Classifier:
    """A classifier from ``docs`` (``doc_id, text``) and the ids of ``confirmed`` toxic ones.

    At most ``TOXIC_ROWS`` confirmed and ``UNLABELLED_ROWS`` other documents are read, picked by
    a hash of their ids. Without confirmed examples every text scores the prior.
    """
    pick = F.xxhash64("doc_id")
    toxic = confirmed.select("doc_id").filter("doc_id is not null").distinct().orderBy(pick, "doc_id").limit(TOXIC_ROWS)
    rest = docs.select("doc_id").filter("doc_id is not null").distinct().orderBy(pick, "doc_id").limit(UNLABELLED_ROWS)
    ids = toxic.withColumn("toxic", F.lit(True)).unionByName(rest.withColumn("toxic", F.lit(False)))

    # The ids are at most TOXIC_ROWS + UNLABELLED_ROWS rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("toxic", "text")
    sample = materialize(sample, "toxicity-sample")
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(True) or not sizes.get(False):
        return Classifier({}, float(np.log(prior / (1 - prior))))
    n_p, n_u = sizes[True], sizes[False]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):  # few enough texts for their features to stay small
                toxic, other = Counter(), Counter()
                for is_toxic, text in zip(batch["toxic"].iloc[i : i + 200], batch["text"].iloc[i : i + 200]):
                    (toxic if is_toxic else other).update(features_of(text))
                features = list(toxic.keys() | other.keys())
                yield pd.DataFrame({"feature": features, "p": [toxic[f] for f in features], "u": [other[f] for f in features]})

    # Features that toxic examples have more often than other text, by the gap in standard errors.
    p, u = F.col("p") / n_p, F.col("u") / n_u
    gap = (p - u) / F.sqrt((p * (1 - p) + 1 / n_p) / n_p + (u * (1 - u) + 1 / n_u) / n_u)
    ranked = (
        sample.mapInPandas(count, "feature binary, p long, u long")
        .groupBy("feature")
        .agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
        .filter(F.col("p") >= LEAST_ROWS)
        .withColumn("gap", gap)
        .filter("gap > 4")
        .orderBy(F.desc("gap"), "feature")
        .limit(MAX_FEATURES)
    )
    vocabulary = {bytes(r.feature): i for i, r in enumerate(ranked.collect())}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(vocabulary[f] for f in vocabulary.keys() & features_of(t)) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": found})

    rows = sample.mapInPandas(present, "toxic boolean, found array<int>").toPandas()

    def matrix(found: pd.Series) -> np.ndarray:
        x = np.zeros((len(found), len(vocabulary)), np.float32)
        for i, columns in enumerate(found):
            x[i, np.asarray(columns, np.int64)] = 1
        return x

    weights, bias = fit_positive_unlabelled(matrix(rows.found[rows.toxic]), matrix(rows.found[~rows.toxic]), prior)
    return Classifier(dict(zip(vocabulary, weights.tolist())), bias)


def _fold(doc_id: str, holdout: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % holdout


def toxicity_scorer(docs: DataFrame, labels: DataFrame, holdout: int = 5) -> Callable[[str], Column]:
    """A function that turns the name of a text column into its score, learned from ``labels``.

    ``labels`` (``doc_id, toxic``) confirms toxic documents. One document in ``holdout``, by the
    CRC-32 of its id, is held out: its label is never read. The class prior is the toxic share
    of the labels in use.
    """
    usable = labels.filter("toxic is not null").filter(_fold("doc_id", holdout) != 0)
    counts = usable.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    prior = min(max(counts.toxic / counts.n if counts.n else 0.0, 0.001), 0.5)
    classifier = train(docs.filter(_fold("doc_id", holdout) != 0), usable.filter("toxic = 1"), prior)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(t) for t in texts], dtype=float)

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, holdout: int = 5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    Null texts count as empty and get the score of a text without any known word. Rows
    without an id are scored too and count as held out. See :func:`toxicity_scorer`.
    """
    score = toxicity_scorer(docs, labels, holdout)
    held_out = F.coalesce(_fold("doc_id", holdout) == 0, F.lit(True))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text doesn't score as toxic, with all their columns."""
    return docs.filter(toxicity_scorer(docs, labels)("text") < 0.5)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the ``labels`` table."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
