"""Jobs that build other models of the corpus: normalised, portable or smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.functions.scoring import interpolated_probability
from trigram_lm.operators.features import saved_prefix_counts
from trigram_lm.operators.kneser_ney import kneser_ney
from trigram_lm.operators.ranking import number_in_order
from trigram_lm.operators.scoring import trigram_probability
from trigram_lm.plans.corpus_jobs import corpus_model, saved_corpus_trigrams
from trigram_lm.session import new_run_folder
from trigram_lm.sources.arpa import read_arpa, write_arpa
from trigram_lm.sources.model_text import write_model_text
from trigram_lm.sources.stages import persist_stage

__all__ = ["build_kneser_ney_model", "build_pruned_model", "export_model_arpa"]


def build_kneser_ney_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``w1, w2, w3, probability`` with Kneser-Ney smoothing, also exported as sorted text.

    Over all words of the corpus, seen after a context or not, the scores sum to 1.
    """
    folder = folder or new_run_folder(spark, "kneser-ney")
    model = persist_stage(kneser_ney(saved_corpus_trigrams(spark, data_dir)).triples, f"{folder}/model")
    write_model_text(model, f"{folder}/model_text")
    return model


def export_model_arpa(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The Kneser-Ney model as an ARPA file, read back: ``ngram_order, words, probability, backoff``."""
    folder = folder or new_run_folder(spark, "arpa")
    write_arpa(kneser_ney(saved_corpus_trigrams(spark, data_dir)), f"{folder}/arpa")
    return read_arpa(spark, f"{folder}/arpa")


def most_costly_triples(features: DataFrame, share: float = 0.5) -> DataFrame:
    """The share of a count stage's triples (rounded up) whose loss would cost the corpus most.

    A triple that is gone is scored from its pair and word counts, as an unseen one. That
    costs its count times the logarithm of the score's fall. Equal costs are kept in the order
    of their words.
    """
    zero = F.lit(0)
    fallback = interpolated_probability(zero, zero, "n2", "c1", "n1", "c0")
    scored = trigram_probability(features).withColumn("_fallback", fallback)
    ratio = F.try_divide(F.col("probability"), F.col("_fallback"))
    cost = F.when(F.col("n3") == 0, F.lit(0.0)).when(F.col("_fallback") == 0, F.lit(float("inf"))).otherwise(F.col("n3") * F.log(ratio))
    ranked = number_in_order(scored.withColumn("_cost", cost), (F.col("_cost").desc(), F.col("w1"), F.col("w2"), F.col("w3")), "_place")
    keep = F.ceil(features.agg(F.count(F.lit(1))).scalar() * F.lit(share))
    return ranked.where(F.col("_place") < keep).select("w1", "w2", "w3", "probability")


def build_pruned_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Half of the corpus model's triples, those that its pair and word counts replace worst.

    Returns ``w1, w2, w3, probability`` with unchanged scores. The folder also gets the sorted
    text export and the pair and word counts that score the dropped triples.
    """
    folder = folder or new_run_folder(spark, "pruned")
    build = corpus_model(spark, data_dir, folder=f"{folder}/full")
    kept = persist_stage(most_costly_triples(build.features), f"{folder}/model")
    for counts, name in zip(saved_prefix_counts(build.features), ("pair_counts", "word_counts")):
        persist_stage(counts, f"{folder}/{name}")
    write_model_text(kept, f"{folder}/model_text")
    return kept
