"""Jobs that answer next-word lookups (the ``context_requests`` table) with the corpus model.

A request's context is trimmed of surrounding whitespace and split on whitespace
runs; it is usable only when that gives exactly two words ``(w1, w2)``. Rows sharing
a ``request_id`` are copies of one request (retries) and count once. ``k`` null means
5, and ``k`` below 1 asks for nothing. Words match exactly, with no case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigram_lm.functions.scoring import interpolated_probability
from trigram_lm.functions.text import context_words
from trigram_lm.operators.counts import corpus_total
from trigram_lm.operators.features import saved_prefix_counts, trigram_features
from trigram_lm.operators.phrases import likeliest_phrases
from trigram_lm.operators.ranking import best_continuation, number_in_order, rank_within_context
from trigram_lm.operators.spelling import nearest_pairs
from trigram_lm.plans.corpus_jobs import corpus_model, saved_corpus_trigrams
from trigram_lm.plans.model import score
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_context_requests

__all__ = [
    "answer_context_requests",
    "answer_misspelled_context_requests",
    "request_coverage_by_day",
    "greedy_continuation_chains",
    "hot_context_requests",
    "suggest_phrases_for_requests",
]

DEFAULT_K = 5
CHAIN_STEPS = 10


def normalised_requests(requests: DataFrame) -> DataFrame:
    """Usable requests, one row per ``request_id``: ``request_id, requested_at, w1, w2, k``."""
    words = context_words("context")
    usable = (F.size(words) == 2) & (F.length(F.get(words, 0)) > 0) & (F.length(F.get(words, 1)) > 0)
    return (
        requests.dropDuplicates(["request_id"])
        .where(F.coalesce(usable, F.lit(False)))
        .select(
            "request_id",
            "requested_at",
            F.get(words, 0).alias("w1"),
            F.get(words, 1).alias("w2"),
            F.coalesce(F.col("k"), F.lit(DEFAULT_K)).alias("k"),
        )
    )


def ranked_continuations(model: DataFrame, requests: DataFrame) -> DataFrame:
    """All continuations of the requested contexts with their 1-based rank: ``w1, w2, rank, w3, probability``."""
    wanted = model.join(requests.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi")
    return rank_within_context(wanted.select("w1", "w2", "w3", "probability"), "rank")


def context_sizes(ranked: DataFrame) -> DataFrame:
    """``w1, w2, continuations``: how many ranks each context has."""
    return ranked.groupBy("w1", "w2").agg(F.max("rank").alias("continuations"))


def answer_requests(requests: DataFrame, ranked: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """``request_id, rank, w3, probability``: ranks 1..k of each request's context.

    Each request expands to one slot per rank it can receive (at most its context's
    number of continuations), and the slots equi-join the ranked continuations on
    ``(w1, w2, rank)``, so no request is paired with more rows than it returns.
    ``sizes`` may be passed in when it was saved before; Spark can split the join at a hot
    context only if it was.
    """
    sizes = materialize(context_sizes(ranked), "context-sizes") if sizes is None else sizes
    wanted = requests.where(F.col("k") >= 1)
    slots = wanted.join(sizes, ["w1", "w2"]).select(
        "request_id",
        "w1",
        "w2",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("k").cast("bigint"), F.col("continuations")))).alias("rank"),
    )
    return slots.join(ranked, ["w1", "w2", "rank"]).select(
        "request_id", F.col("rank").cast("bigint").alias("rank"), "w3", "probability"
    )


def answer_context_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup request answered with the k likeliest next words of its context."""
    requests = normalised_requests(read_context_requests(spark, data_dir))
    model = corpus_model(spark, data_dir, asked=requests.select("w1", "w2")).model
    return answer_requests(requests, ranked_continuations(model, requests))


def unseen_continuations(asked: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Next words for contexts without any: ``w2, rank, w3, probability`` per asked ``w2, k``.

    A word scores as the last of an unseen triple. Words that have followed ``w2`` are scored
    one by one. All others differ only in how often they start a triple, so of those the
    ``k`` commonest will do; they are among the first ``k`` + (followers of ``w2``) in the
    corpus's one list of words by count.
    """
    bigrams, unigrams = saved_prefix_counts(trigrams)
    followers = bigrams.where("n > 0").select(F.col("a").alias("w2"), F.col("b").alias("w3"), F.col("n").alias("n2"))
    followers = materialize(followers.join(asked.select("w2"), "w2", "left_semi"), "followers")
    common = unigrams.where("n > 0").select(F.col("a").alias("w3"), "n")
    common = materialize(number_in_order(common, (F.col("n").desc(), F.col("w3").asc()), "place"), "common-words")
    held = followers.groupBy("w2").agg(F.count(F.lit(1)).alias("held"))
    # No further than the list goes, however many words a request asks for.
    last = F.least(F.col("k") + F.coalesce("held", F.lit(0)), common.agg(F.count(F.lit(1))).scalar()) - 1
    wanted = asked.join(held, "w2", "left").withColumn("last", last).where("last >= 0")
    listed = wanted.select("w2", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"))).alias("place"))
    others = listed.join(common, "place").select("w2", "w3").join(followers, ["w2", "w3"], "left_anti")
    candidates = followers.unionByName(others.withColumn("n2", F.lit(0).cast("bigint")))
    counted = (
        candidates.join(unigrams.select(F.col("a").alias("w2"), F.col("n").alias("c1")), "w2", "left")
        .join(unigrams.select(F.col("a").alias("w3"), F.col("n").alias("n1")), "w3", "left")
        .fillna(0, ["c1", "n1"])
        .withColumn("c0", corpus_total(trigrams).scalar())
    )
    zero = F.lit(0)
    scored = counted.withColumn("probability", interpolated_probability(zero, zero, "n2", "c1", "n1", "c0"))
    ranked = scored.where("probability > 0").select(F.lit("").alias("w1"), "w2", "w3", "probability")
    return rank_within_context(ranked, "rank").drop("w1")


def answer_unseen_context_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose word pair the corpus lacks, answered from pair and word counts:
    ``request_id, rank, w3, probability``."""
    trigrams = saved_corpus_trigrams(spark, data_dir)
    requests = normalised_requests(read_context_requests(spark, data_dir)).where("k >= 1")
    unseen = materialize(requests.join(trigrams.select("w1", "w2"), ["w1", "w2"], "left_anti"), "unseen-requests")
    asked = materialize(unseen.groupBy("w2").agg(F.max("k").cast("bigint").alias("k")), "unseen-words")
    ranked = materialize(unseen_continuations(asked, trigrams).withColumn("w1", F.lit("")), "unseen-ranked")
    return answer_requests(unseen.withColumn("w1", F.lit("")), ranked)


def answer_misspelled_context_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose word pair the model lacks, answered from the nearest pair it knows:
    ``request_id, context, rank, w3, probability`` with the known pair as ``context``."""
    trigrams = saved_corpus_trigrams(spark, data_dir)
    pairs, words = saved_prefix_counts(trigrams)
    requests = normalised_requests(read_context_requests(spark, data_dir))
    known = pairs.select(F.col("a").alias("w1"), F.col("b").alias("w2"))
    unknown = materialize(requests.join(known, ["w1", "w2"], "left_anti"), "unknown-requests")
    nearest = materialize(nearest_pairs(materialize(unknown.select("w1", "w2").distinct(), "unknown-pairs"), pairs), "nearest-pairs")
    meant = unknown.join(nearest, ["w1", "w2"]).select("request_id", F.col("a").alias("w1"), F.col("b").alias("w2"), "k")
    meant = materialize(meant, "corrected-requests")
    features = trigram_features(trigrams, asked=meant.select("w1", "w2"), saved=(pairs, words))
    model = score(materialize(features, "asked-features"))
    answers = answer_requests(meant, ranked_continuations(model, meant))
    context = meant.select("request_id", F.concat_ws(" ", "w1", "w2").alias("context"))
    return answers.join(context, "request_id").select("request_id", "context", "rank", "w3", "probability")


def suggest_phrases_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest three-word phrases after every requested context:
    ``context, rank, phrase, probability``."""
    model = corpus_model(spark, data_dir).model
    phrases = likeliest_phrases(model, normalised_requests(read_context_requests(spark, data_dir)))
    return phrases.select(F.concat_ws(" ", "w1", "w2").alias("context"), "rank", "phrase", "probability")


def request_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of ``requested_at``: ``day, requests, usable, known``.

    ``requests`` counts distinct requests, ``usable`` those whose context is two words,
    and ``known`` those whose context the model has, so lookups that find nothing show
    up day by day.
    """
    requests = read_context_requests(spark, data_dir).dropDuplicates(["request_id"])
    words = context_words("context")
    usable = F.coalesce(
        (F.size(words) == 2) & (F.length(F.get(words, 0)) > 0) & (F.length(F.get(words, 1)) > 0), F.lit(False)
    )
    tagged = requests.select(
        F.to_date(F.col("requested_at")).alias("day"),
        usable.alias("usable"),
        F.when(usable, F.get(words, 0)).alias("w1"),
        F.when(usable, F.get(words, 1)).alias("w2"),
    )
    contexts = corpus_model(spark, data_dir, save_features=False).model.select("w1", "w2").distinct()
    known = tagged.join(contexts.withColumn("known", F.lit(True)), ["w1", "w2"], "left")
    return known.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(F.col("usable")).cast("bigint").alias("usable"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).cast("bigint").alias("known"),
    )


def hot_context_requests(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """``rank, context, requests``: the most requested contexts, ties by context."""
    requests = normalised_requests(read_context_requests(spark, data_dir))
    per_context = requests.groupBy(F.concat_ws(" ", "w1", "w2").alias("context")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests")
    )
    order = (F.col("requests").desc(), F.col("context").asc())
    leaders = per_context.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "context", "requests"
    )


def continuation_chains(contexts: DataFrame, model: DataFrame, steps: int = CHAIN_STEPS) -> DataFrame:
    """Greedy continuations: ``context, step, word`` for each ``(w1, w2)`` context.

    Each step appends the likeliest next word of the last two words and stops when
    they have no continuation. The best next word per context is an aggregate,
    saved once; each step is one equi-join of the chains with it.
    """
    best = materialize(
        best_continuation(model).select(F.col("w1").alias("a"), F.col("w2").alias("b"), "next_word"), "best_next"
    )
    chains = contexts.select(
        F.concat_ws(" ", "w1", "w2").alias("context"),
        F.col("w1").alias("a"),
        F.col("w2").alias("b"),
        F.array().cast("array<string>").alias("words"),
    ).distinct()
    for _ in range(steps):
        stepped = chains.join(best, ["a", "b"], "left")
        found = F.col("next_word").isNotNull()
        chains = stepped.select(
            "context",
            F.when(found, F.col("b")).otherwise(F.col("a")).alias("a"),
            F.when(found, F.col("next_word")).otherwise(F.col("b")).alias("b"),
            F.when(found, F.array_append("words", F.col("next_word"))).otherwise(F.col("words")).alias("words"),
        )
    emitted = chains.select("context", F.posexplode("words").alias("pos", "word"))
    return emitted.select("context", (F.col("pos") + 1).cast("bigint").alias("step"), "word")


def greedy_continuation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ten-word greedy continuation of every requested context."""
    model = corpus_model(spark, data_dir, save_features=False).model
    requests = normalised_requests(read_context_requests(spark, data_dir))
    return continuation_chains(requests.select("w1", "w2").distinct(), model)
