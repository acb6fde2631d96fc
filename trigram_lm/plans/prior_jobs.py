"""Jobs over an earlier model's text export (the ``prior_model_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.operators.analysis import audit_model_export, model_comparison
from trigram_lm.plans.corpus_jobs import corpus_model
from trigram_lm.sources.model_text import parse_model_lines
from trigram_lm.plans.request_jobs import answer_requests, normalised_requests, ranked_continuations
from trigram_lm.sources.tables import read_context_requests, read_prior_model_lines

__all__ = [
    "audit_prior_model_export",
    "compare_with_prior_model",
    "parse_prior_model",
    "replay_requests_on_prior_model",
]


def parse_prior_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file, line_no, w1, w2, w3, probability``; words and score null on an unparsable line."""
    parsed = parse_model_lines(read_prior_model_lines(spark, data_dir))
    return parsed.select("file", "line_no", "w1", "w2", "w3", "probability")


def compare_with_prior_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus model compared triple by triple with the earlier export."""
    model = corpus_model(spark, data_dir, save_features=False).model
    return model_comparison(model, parse_prior_model(spark, data_dir))


def audit_prior_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """``metric, value``: lines, unparsable, nan, above_one, repeated_triples, order_breaks."""
    return audit_model_export(parse_prior_model(spark, data_dir))


def answer_changes(requests: DataFrame, new_model: DataFrame, old_model: DataFrame) -> DataFrame:
    """``request_id, new_answers, old_answers, shared, same_first`` for every request with ``k >= 1``.

    Both models have ``w1, w2, w3, probability``, one row per triple.
    """

    def answers(model: DataFrame, name: str) -> DataFrame:
        found = answer_requests(requests, ranked_continuations(model, requests))
        return found.select("request_id", "w3", F.col("rank").alias(name))

    both = answers(new_model, "new").join(answers(old_model, "old"), ["request_id", "w3"], "full")
    first = [F.max(F.when(F.col(name) == 1, F.col("w3"))) for name in ("new", "old")]
    counts = both.groupBy("request_id").agg(
        F.count("new").alias("new_answers"),
        F.count("old").alias("old_answers"),
        F.count_if(F.col("new").isNotNull() & F.col("old").isNotNull()).alias("shared"),
        (first[0] == first[1]).alias("same_first"),
    )
    counts = requests.where("k >= 1").select("request_id").join(counts, "request_id", "left")
    return counts.fillna(0, ["new_answers", "old_answers", "shared"])


def replay_requests_on_prior_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the answers to the request log change from the earlier export to the corpus model."""
    old = parse_prior_model(spark, data_dir).where("probability is not null and not isnan(probability)")
    old = old.groupBy("w1", "w2", "w3").agg(F.max("probability").alias("probability"))
    requests = normalised_requests(read_context_requests(spark, data_dir))
    new = corpus_model(spark, data_dir, asked=requests.select("w1", "w2")).model
    return answer_changes(requests, new, old)
