"""Reports over a built model: per-context mass and entropy, law checks, lookup
misses, approximate statistics, and comparison with an earlier export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trigram_lm.functions.text import HEBREW
from trigram_lm.operators.ranking import number_in_order
from trigram_lm.operators.records import classify_records
from trigram_lm.sources.stages import materialize

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _metrics(row: DataFrame, names: Sequence[str], metric: str = "metric", value: str = "value") -> DataFrame:
    """Turns a one-row table of named counts into ``metric, value`` rows."""
    return row.unpivot([], list(names), metric, value).select(metric, F.col(value).cast("bigint").alias(value))


def context_probability_mass(model: DataFrame) -> DataFrame:
    """Per context: number of continuations, their summed score and the largest score."""
    return model.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).cast("bigint").alias("continuations"),
        F.sum("probability").alias("mass"),
        F.max("probability").alias("top"),
    )


def context_entropy(model: DataFrame) -> DataFrame:
    """Per context, the entropy in nats of the scores normalised to sum to 1.

    With ``S = sum(p)`` the entropy is ``-sum((p/S) ln(p/S))`` over ``p > 0``, which
    one aggregate computes as ``ln S - sum(p ln p) / S``. Contexts with ``S = 0`` get null.
    """
    p = F.col("probability")
    agg = model.groupBy("w1", "w2").agg(
        F.sum(p).alias("s"), F.sum(F.when(p > 0, p * F.log(p)).otherwise(F.lit(0.0))).alias("plogp")
    )
    entropy = F.when(F.col("s") > 0, F.log(F.col("s")) - F.col("plogp") / F.col("s"))
    return agg.select("w1", "w2", entropy.alias("entropy"))


FUNNEL_METRICS = (
    "input_rows",
    "distinct_records",
    "arity_rejects",
    "alphabet_rejects",
    "bad_count_rejects",
    "valid_records",
    "distinct_triples",
    "distinct_pairs",
    "distinct_first_words",
)


def record_funnel(lines: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """``metric, value``: the record funnel of the counting job, from one pass over the records.

    Records are judged in the scan, and only the verdict and a valid record's words are
    shuffled. Copies collapse per ``(shard, offset)``, keeping how many there were; rejected
    records then group by their first failing check and valid ones by triple. Both
    aggregates combine partially in the map tasks. Every metric is read from that saved,
    trigram-sized table.
    """
    valid = F.col("reason").isNull()
    words = [F.when(valid, F.get("tokens", i)).alias(f"w{i + 1}") for i in range(3)]
    judged = classify_records(lines, alphabet, keep=("shard", "offset")).select("shard", "offset", "reason", *words)
    records = judged.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("copies"))
    grouped = records.groupBy("reason", "w1", "w2", "w3").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"))
    groups = materialize(grouped, "funnel")
    reason = F.col("reason")
    row = groups.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("distinct_records"),
        F.coalesce(F.sum(F.when(reason == "arity", F.col("records"))), F.lit(0)).alias("arity_rejects"),
        F.coalesce(F.sum(F.when(reason == "alphabet", F.col("records"))), F.lit(0)).alias("alphabet_rejects"),
        F.coalesce(F.sum(F.when(reason == "bad_count", F.col("records"))), F.lit(0)).alias("bad_count_rejects"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("records"))), F.lit(0)).alias("valid_records"),
        F.count_if(reason.isNull()).alias("distinct_triples"),
        F.count_distinct(F.when(reason.isNull(), F.struct("w1", "w2"))).alias("distinct_pairs"),
        F.count_distinct(F.when(reason.isNull(), F.col("w1"))).alias("distinct_first_words"),
    )
    return _metrics(row, FUNNEL_METRICS)


INVARIANTS = ("n3_le_c2", "n2_le_c1", "c2_le_c0", "probability_in_unit_interval")


def invariant_violations(scored_features: DataFrame) -> DataFrame:
    """``check, violations``: how many triples break each law of the count table and model."""
    def failing(cond):
        return F.count_if(~cond)

    row = scored_features.agg(
        failing(F.col("n3") <= F.col("c2")).alias("n3_le_c2"),
        failing(F.col("n2") <= F.col("c1")).alias("n2_le_c1"),
        failing(F.col("c2") <= F.col("c0")).alias("c2_le_c0"),
        failing((F.col("probability") >= 0) & (F.col("probability") <= 1)).alias("probability_in_unit_interval"),
    )
    return _metrics(row, INVARIANTS, "check", "violations")


def lookup_miss_counts(features_with_hits: DataFrame) -> DataFrame:
    """One row: triples, and how many miss each lookup or any of them."""
    miss_n2, miss_c1, miss_n1 = ~F.col("hit_n2"), ~F.col("hit_c1"), ~F.col("hit_n1")
    return features_with_hits.agg(
        F.count(F.lit(1)).cast("bigint").alias("triples"),
        F.count_if(miss_n2).cast("bigint").alias("missing_n2"),
        F.count_if(miss_c1).cast("bigint").alias("missing_c1"),
        F.count_if(miss_n1).cast("bigint").alias("missing_n1"),
        F.count_if(miss_n2 | miss_c1 | miss_n1).cast("bigint").alias("any_miss"),
    )


def approx_distinct_triples(trigram_records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct triples, in one pass."""
    key = F.struct("w1", "w2", "w3")
    return trigram_records.agg(F.approx_count_distinct(key, rsd).cast("double").alias("estimate"))


def approx_probability_quantiles(model: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """``q, value``: approximate quantiles of the scores, rank error about N/accuracy."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = model.agg(F.percentile_approx("probability", qs, accuracy).alias("v"))
    return values.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))


def model_comparison(new_model: DataFrame, old_model: DataFrame) -> DataFrame:
    """Triple-by-triple comparison of a new model with an earlier one.

    ``old_model`` may repeat a triple; it then takes its largest non-NaN score, NaN
    only if all are NaN. Returns ``w1, w2, w3, status, new_probability,
    old_probability, diff`` with status ``both``, ``new_only`` or ``old_only``.
    """
    p = F.col("probability")
    old = (
        old_model.where(F.col("w1").isNotNull())
        .groupBy("w1", "w2", "w3")
        .agg(F.max(F.when(~F.isnan(p), p)).alias("_best"), F.count_if(F.isnan(p)).alias("_nans"))
        .select(
            "w1", "w2", "w3",
            F.coalesce(F.col("_best"), F.when(F.col("_nans") > 0, F.lit(float("nan")))).alias("old_probability"),
            F.lit(True).alias("_old"),
        )
    )
    new = new_model.select("w1", "w2", "w3", F.col("probability").alias("new_probability"), F.lit(True).alias("_new"))
    joined = new.join(old, ["w1", "w2", "w3"], "full_outer")
    status = (
        F.when(F.col("_new") & F.col("_old"), F.lit("both"))
        .when(F.col("_new"), F.lit("new_only"))
        .otherwise(F.lit("old_only"))
    )
    old_p = F.col("old_probability")
    diff = F.when(F.col("_new") & F.col("_old") & ~F.isnan(old_p), F.col("new_probability") - old_p)
    return joined.select("w1", "w2", "w3", status.alias("status"), "new_probability", "old_probability", diff.alias("diff"))


AUDIT_METRICS = ("lines", "unparsable", "nan", "above_one", "repeated_triples", "order_breaks")


def audit_model_export(parsed: DataFrame) -> DataFrame:
    """``metric, value`` checks of an exported model that a correct run cannot fail.

    ``parsed`` holds ``file, line_no, w1, w2, w3, probability`` (null words when the
    line did not parse). A line breaks the order when its predecessor in the same file
    (the line with the next smaller ``line_no``) has a larger context ``(w1, w2)``, or
    the same context and a smaller probability (NaN ignored). Lines are numbered in
    one global ``(file, line_no)`` order, a range-partitioned sort, and each finds its
    predecessor by an equi-join on the number before it; no file is ever gathered
    into one task, and gaps in ``line_no`` do not matter.
    """
    p = F.col("probability")
    line_stats = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("w1").isNull()).alias("unparsable"),
        F.count_if(F.isnan(p)).alias("nan"),
        F.count_if((p > 1) & ~F.isnan(p)).alias("above_one"),
    )
    repeated = (
        parsed.where(F.col("w1").isNotNull())
        .groupBy("w1", "w2", "w3")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("repeated_triples"))
    )
    numbered = number_in_order(
        parsed.select("file", "line_no", "w1", "w2", "probability"), (F.col("file"), F.col("line_no")), "_seq"
    )
    prev = numbered.select(
        "file",
        (F.col("_seq") + 1).alias("_seq"),
        F.col("w1").alias("p_w1"),
        F.col("w2").alias("p_w2"),
        F.col("probability").alias("p_prob"),
    )
    pairs = numbered.join(prev, ["file", "_seq"])
    context_break = (F.col("p_w1") > F.col("w1")) | ((F.col("p_w1") == F.col("w1")) & (F.col("p_w2") > F.col("w2")))
    same_context = (F.col("p_w1") == F.col("w1")) & (F.col("p_w2") == F.col("w2"))
    falling_break = same_context & ~F.isnan(F.col("p_prob")) & ~F.isnan(p) & (F.col("p_prob") < p)
    breaks = pairs.agg(F.count_if(F.coalesce(context_break | falling_break, F.lit(False))).alias("order_breaks"))
    row = line_stats.select("*", repeated.scalar().alias("repeated_triples"), breaks.scalar().alias("order_breaks"))
    return _metrics(row, AUDIT_METRICS)


def top_share_words(first_word_counts: DataFrame, total: DataFrame, k: int = 20) -> DataFrame:
    """``rank, word, n, share``: the k words with the largest counts, ties by word."""
    ranked = first_word_counts.orderBy(F.col("n").desc(), F.col("a").asc()).limit(k)
    by_rank = Window.orderBy(F.col("n").desc(), F.col("a").asc())
    return ranked.select(
        F.row_number().over(by_rank).cast("bigint").alias("rank"),
        F.col("a").alias("word"),
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(F.col("n"), total.scalar()).alias("share"),
    )
