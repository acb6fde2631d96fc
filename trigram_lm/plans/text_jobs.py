"""Jobs that build the model from plain-text corpus files and running text.

* ``text_corpus_lines``: lines of text files in the record format, with a Latin
  alphabet; CRLF files keep a ``\\r`` that is stripped first.
* ``passages``: running text; every three consecutive tokens of a passage form a
  record with count 1, and only Hebrew-letter windows are valid.
* ``documents``: running text in any script; a window of document ``doc_id`` counts
  ``1 + doc_id mod 3``, and only windows of Unicode letters are valid.

Tokens of running text are maximal runs of characters other than space, tab, CR and
LF, kept as they are; windows never cross texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.functions.scoring import interpolated_probability, safe_ratio
from trigram_lm.functions.text import HEBREW, LATIN, UNICODE_LETTERS
from trigram_lm.operators.counts import prefix_count_rollup as rollup_of
from trigram_lm.operators.counts import trigram_counts as trigram_counts_of
from trigram_lm.operators.features import features_for_windows
from trigram_lm.operators.ranking import best_continuation, top_continuations
from trigram_lm.operators.records import text_to_trigram_records as records_of_text
from trigram_lm.operators.records import text_windows, valid_trigram_records
from trigram_lm.plans.corpus_jobs import century_trigrams, corpus_model
from trigram_lm.plans.model import build_model, saved_counts, trigram_model
from trigram_lm.session import new_run_folder
from trigram_lm.sources.sequence import read_ngram_sequencefile
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_documents, read_passages, read_text_corpus_lines
from trigram_lm.sources.text import read_ngram_text
from trigram_lm.sources.text import read_text_corpus as strip_lines

__all__ = [
    "date_undated_passages",
    "fit_interpolation_weights",
    "build_model_from_documents",
    "build_model_from_passages",
    "build_model_from_text_corpus",
    "heldout_next_word_accuracy",
    "heldout_perplexity",
    "prefix_count_rollup_from_documents",
    "read_text_corpus",
    "score_passages",
    "text_to_trigram_records",
    "top_continuations_from_documents",
    "trigram_counts_from_passages",
]

HELDOUT_MODULUS = 10  # passages with passage_id mod 10 = 0 are held out for evaluation


# ---------------------------------------------------------------- plain-text corpus


def read_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, line_no, value``: each line with one trailing carriage return removed."""
    return strip_lines(read_text_corpus_lines(spark, data_dir))


def text_corpus_records(spark: SparkSession, data_dir: str, alphabet: str = LATIN) -> DataFrame:
    """Valid records of the text corpus; repeated lines are separate records and all count."""
    return valid_trigram_records(read_text_corpus(spark, data_dir), alphabet, keep=("file", "line_no"))


def build_model_from_text_corpus(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The model of the plain-text corpus with a Latin alphabet, exported as sorted text.

    Case matters: ``Word`` and ``word`` are different words.
    """
    trigrams = trigram_counts_of(text_corpus_records(spark, data_dir))
    return build_model(spark, trigrams, export=True, folder=folder).model


def build_model_from_files(
    spark: SparkSession, containers: str, texts: str, alphabet: str = LATIN + HEBREW, folder: str | None = None
) -> DataFrame:
    """One model from SequenceFiles and text files together, exported as sorted text.

    Record keys and file names play no part, so equal records all count.
    """
    lines = read_ngram_sequencefile(spark, containers).unionByName(read_ngram_text(spark, texts))
    return trigram_model(spark, lines, alphabet, folder=folder).model


# ---------------------------------------------------------------- passages


def passage_windows(passages: DataFrame, alphabet: str | None = None) -> DataFrame:
    """``passage_id, position, w1, w2, w3`` for every window (every valid one, with ``alphabet``)."""
    return text_windows(passages, "passage_id", "body", alphabet=alphabet)


def passage_trigrams(passages: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """``w1, w2, w3, n3`` over valid windows, each window counting 1; copies count again."""
    valid = passage_windows(passages, alphabet)
    return trigram_counts_of(valid.withColumn("match_count", F.lit(1).cast("bigint")))


def text_to_trigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``passage_id, position, w1, w2, w3, year, match_count`` for every passage window."""
    return records_of_text(read_passages(spark, data_dir))


def trigram_counts_from_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, passages``: windows of each valid triple and the passages holding it."""
    valid = passage_windows(read_passages(spark, data_dir), HEBREW)
    per_passage = valid.groupBy("w1", "w2", "w3", "passage_id").agg(F.count(F.lit(1)).alias("windows"))
    return per_passage.groupBy("w1", "w2", "w3").agg(
        F.sum("windows").cast("bigint").alias("n3"),
        F.count(F.lit(1)).cast("bigint").alias("passages"),
    )


def build_model_from_passages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The model of running text, from a three-word window slid over every passage."""
    trigrams = passage_trigrams(read_passages(spark, data_dir))
    return build_model(spark, trigrams, export=False, folder=folder, save_features=False).model


def score_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``passage_id, windows, covered, log_prob`` under the corpus model.

    ``covered`` counts windows whose exact triple the model scores above 0, and
    ``log_prob`` sums their natural-log scores (0 when none is covered).
    """
    passages = read_passages(spark, data_dir)
    # Only Hebrew windows can be in the model.
    asked = passage_windows(passages, HEBREW).select("w1", "w2", "w3")
    model = corpus_model(spark, data_dir, save_features=False, asked=asked).model
    windows = passage_windows(passages).join(
        model.select("w1", "w2", "w3", "probability"), ["w1", "w2", "w3"], "left"
    )
    covered = F.col("probability") > 0
    per_passage = windows.groupBy("passage_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(covered).alias("covered"),
        F.sum(F.when(covered, F.log("probability")).otherwise(F.lit(0.0))).alias("log_prob"),
    )
    return passages.select("passage_id").join(per_passage, "passage_id", "left").select(
        "passage_id",
        F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
        F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
        F.coalesce("log_prob", F.lit(0.0)).alias("log_prob"),
    )


def _split(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    held_out = F.pmod(F.col("passage_id"), F.lit(HELDOUT_MODULUS)) == 0
    return passages.where(~held_out), passages.where(held_out)


def heldout_next_word_accuracy(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``windows, covered, correct, accuracy`` of the top prediction on held-out passages.

    The model is built from passages with ``passage_id mod 10 != 0`` and evaluated on
    the valid windows of the others: a window is covered when its context is in the
    model, and correct when the context's likeliest next word is its third word.
    """
    train, test = _split(read_passages(spark, data_dir))
    model = build_model(spark, passage_trigrams(train), export=False, folder=folder, save_features=False).model
    windows = passage_windows(test, HEBREW)
    judged = windows.join(best_continuation(model), ["w1", "w2"], "left")
    covered = F.col("next_word").isNotNull()
    row = judged.agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.count_if(covered).cast("bigint").alias("covered"),
        F.count_if(covered & (F.col("next_word") == F.col("w3"))).cast("bigint").alias("correct"),
    )
    return row.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("covered")))


def _heldout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts that the training passages give each valid window of the held-out ones."""
    train, test = _split(read_passages(spark, data_dir))
    windows = passage_windows(test, HEBREW).select("w1", "w2", "w3")
    return features_for_windows(windows, saved_counts(spark, passage_trigrams(train)))


def heldout_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of the held-out passages' valid windows under the trigram model.

    Every window is scored with the smoothed formula, unseen triples included (their
    pair and word evidence still counts). Windows the model gives 0 cannot enter a
    perplexity and are reported separately. Returns ``windows, scored, unscored,
    log_prob, perplexity`` with ``perplexity = exp(-log_prob / scored)``.
    """
    scored = _heldout_features(spark, data_dir).withColumn("p", interpolated_probability())
    positive = F.col("p") > 0
    row = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.count_if(positive).cast("bigint").alias("scored"),
        F.count_if(~positive).cast("bigint").alias("unscored"),
        F.coalesce(F.sum(F.when(positive, F.log("p"))), F.lit(0.0)).alias("log_prob"),
    )
    return row.withColumn("perplexity", F.exp(-F.try_divide(F.col("log_prob"), F.col("scored"))))


RATIOS = ("triple", "pair", "word")
FIT_TOLERANCE = 2e-5  # of the log-likelihood
MOST_PASSES = 500


def best_constant_weights(ratios: DataFrame) -> tuple[float, ...] | None:
    """The weights, summing to 1, under which the mixture of ``triple``, ``pair`` and ``word`` is likeliest.

    ``ratios`` has a row per distinct combination and its number of ``windows``, none with
    all three 0. Expectation-maximisation: each pass sums every part's share in the scores.
    The largest relative gain any part still promises bounds what is left to gain, and ends
    the search. None when there are no rows.
    """
    weights = [1 / 3] * 3
    for _ in range(MOST_PASSES):
        score = sum(F.lit(w) * F.col(r) for w, r in zip(weights, RATIOS))
        row = ratios.agg(
            F.sum("windows"), F.sum(F.col("windows") * F.log(score)), *[F.sum(F.col("windows") * F.col(r) / score) for r in RATIOS]
        ).first()
        if not row[0]:
            return None
        gains = [g / row[0] for g in row[2:]]
        if row[0] * math.log(max(gains)) <= FIT_TOLERANCE * abs(row[1]):
            break
        weights = [w * g for w, g in zip(weights, gains)]
    return tuple(w / sum(weights) for w in weights)


def fit_interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant weights that predict the held-out passages best, beside the model's own.

    One row ``windows, triple_weight, pair_weight, word_weight, log_prob, model_log_prob`` over
    the held-out windows with any evidence.
    """
    features = _heldout_features(spark, data_dir)
    parts = (safe_ratio("n3", "c2"), safe_ratio("n2", "c1"), safe_ratio("n1", "c0"))
    scored = features.select(*[p.alias(r) for p, r in zip(parts, RATIOS)], interpolated_probability().alias("p"))
    scored = scored.where("triple > 0 or pair > 0 or word > 0").groupBy(*RATIOS, "p").agg(F.count(F.lit(1)).alias("windows"))
    scored = materialize(scored, "heldout-ratios")
    weights = best_constant_weights(scored)
    mixture = sum(F.lit(w) * F.col(r) for w, r in zip(weights or (1 / 3,) * 3, RATIOS))
    total = lambda score: F.coalesce(F.sum(F.col("windows") * F.log(score)), F.lit(0.0))
    return scored.agg(
        F.coalesce(F.sum("windows"), F.lit(0)).cast("bigint").alias("windows"),
        *[F.lit(w).cast("double").alias(f"{r}_weight") for w, r in zip(weights or (None,) * 3, RATIOS)],
        total(mixture).alias("log_prob"),
        total(F.col("p")).alias("model_log_prob"),
    )


CENTURIES = (1800, 1900, 2000)


def likeliest_century(passages: DataFrame, trigrams: DataFrame, centuries: Sequence[int] = CENTURIES) -> DataFrame:
    """``passage_id, windows, century, log_prob``: the century whose counts make each passage likeliest.

    ``trigrams`` holds ``century, w1, w2, w3, n3``. Windows that any century gives 0 are left out
    for all; a passage without others has no century. The earliest wins a tie.
    """
    windows = materialize(passage_windows(passages, HEBREW).select("passage_id", "w1", "w2", "w3"), "undated-windows")
    triple = ["w1", "w2", "w3"]
    asked = windows.select(*triple).distinct().withColumn("century", F.explode(F.array(*[F.lit(c) for c in centuries])))
    scored = features_for_windows(asked, trigrams, by=("century",)).withColumn("p", interpolated_probability())
    logs = [F.max(F.when((F.col("century") == c) & (F.col("p") > 0), F.log("p"))).alias(f"in_{c}") for c in centuries]
    known = scored.groupBy(*triple).agg(*logs).dropna()
    sums = windows.join(known, triple).groupBy("passage_id").agg(
        F.count(F.lit(1)).alias("windows"), *[F.sum(f"in_{c}").alias(f"in_{c}") for c in centuries]
    )
    best = F.greatest(*[F.col(f"in_{c}") for c in centuries])
    century = F.coalesce(*[F.when(F.col(f"in_{c}") == best, F.lit(c)) for c in sorted(centuries)])
    return passages.select("passage_id").join(sums, "passage_id", "left").select(
        "passage_id", F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"), century.cast("int").alias("century"), best.alias("log_prob")
    )


def date_undated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages without a year, dated by the century whose language model fits them best."""
    undated = read_passages(spark, data_dir).where("year is null")
    return likeliest_century(undated, saved_counts(spark, century_trigrams(spark, data_dir)))


# ---------------------------------------------------------------- shared documents


def document_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3`` over the documents' valid windows; a window counts ``1 + doc_id mod 3``."""
    docs = read_documents(spark, data_dir)
    valid = text_windows(docs, "doc_id", "text", alphabet=UNICODE_LETTERS)
    weighted = valid.withColumn("match_count", (F.lit(1) + F.pmod(F.col("doc_id"), F.lit(3))).cast("bigint"))
    return trigram_counts_of(weighted)


def build_model_from_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The model of the shared documents, any-script letters."""
    return build_model(spark, document_trigrams(spark, data_dir), export=False, folder=folder, save_features=False).model


def top_continuations_from_documents(spark: SparkSession, data_dir: str, k: int = 5, folder: str | None = None) -> DataFrame:
    """``w1, w2, rank, w3, probability``: the five likeliest next words of every document pair."""
    folder = folder or new_run_folder(spark, "documents")
    model = build_model(spark, document_trigrams(spark, data_dir), export=False, folder=folder, save_features=False).model
    return top_continuations(model, k)


def prefix_count_rollup_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triple, leading-pair, leading-word and total counts of the documents in one table."""
    return rollup_of(document_trigrams(spark, data_dir))
