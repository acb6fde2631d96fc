"""Jobs over the raw 3-gram corpus records (the ``ngram_lines`` table of a data folder).

Each job takes the session and the data folder and returns a DataFrame. Jobs whose
work includes saved stages, exports or quarantine tables write them to a fresh folder
under the shared root (``spark.checkpoint.dir``), or to ``folder`` when given, before
returning what they read back.

Records are the table's rows, one per ``(shard, offset)``; re-delivered copies count
once. A record is valid when field 0 (trailing spaces removed) is three Hebrew words
separated by single spaces and field 2 is a whole number >= 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.functions.scoring import interpolated_probability
from trigram_lm.functions.text import HEBREW, ngram_tokens
from trigram_lm.operators import analysis
from trigram_lm.operators.counts import (
    bigram_prefix_counts,
    corpus_total as total_of,
    counts_by_year as counts_by_year_of,
    positional_counts as positional_counts_of,
    prefix_count_rollup as rollup_of,
    trigram_counts as trigram_counts_of,
    trigram_counts_by_decade as by_decade_of,
    unigram_prefix_counts,
    vocabulary_counts as vocabulary_of,
)
from trigram_lm.operators.features import (
    attach_context_count as context_count_of,
    attach_corpus_total as corpus_total_of,
    attach_counts_asof as counts_asof_of,
    attach_last_pair_count as last_pair_count_of,
    attach_last_word_count as last_word_count_of,
    attach_middle_word_count as middle_word_count_of,
    saved_prefix_counts,
    trigram_features as features_of,
)
from trigram_lm.operators.ranking import sort_by_context as sorted_by_context, top_continuations as top_of
from trigram_lm.operators.records import (
    classify_records,
    filter_alphabet as alphabet_filter,
    filter_trigram_arity as arity_filter,
    parse_ngram_records as parse_records,
    valid_trigram_records,
)
from trigram_lm.operators.scoring import interpolation_weights as weights_of
from trigram_lm.operators.scoring import trigram_probability as probability_of
from trigram_lm.plans.incremental import ShardMergedCounts, shard_names
from trigram_lm.plans.model import ModelBuild, build_model, corpus_records, corpus_trigram_counts, resume_from_pair_counts, resume_model, saved_counts, score
from trigram_lm.session import new_run_folder
from trigram_lm.sources.model_text import read_model_text
from trigram_lm.sources.sequence import dedupe_sequence_records as dedupe
from trigram_lm.sources.stages import materialize, persist_stage
from trigram_lm.sources.tables import read_ngram_lines

__all__ = [
    "approx_distinct_triples",
    "approx_heavy_first_words",
    "approx_probability_quantiles",
    "attach_context_count",
    "attach_corpus_total",
    "attach_counts_asof",
    "attach_last_pair_count",
    "attach_last_word_count",
    "attach_middle_word_count",
    "bigram_prefix_counts_job",
    "build_model_carry_mode",
    "build_model_from_sequence_records",
    "build_model_per_century",
    "century_trigrams",
    "century_word_shift",
    "build_model_positional_mode",
    "carry_vs_prefix_diff",
    "context_entropy",
    "context_probability_mass",
    "corpus_funnel_counts",
    "corpus_total",
    "counts_by_year",
    "dedupe_sequence_records",
    "export_model_text",
    "filter_alphabet",
    "filter_trigram_arity",
    "first_word_load_share",
    "interpolation_weights",
    "lookup_miss_counts",
    "merge_shards_into_trigram_counts",
    "model_invariant_check",
    "parse_ngram_records",
    "persist_and_reload_counts",
    "positional_counts",
    "prefix_count_rollup",
    "quarantine_rejected_records",
    "resume_model_from_intermediate_stage",
    "resume_model_from_saved_stage",
    "sort_by_context",
    "top_continuations",
    "trigram_counts",
    "trigram_counts_by_decade",
    "trigram_features",
    "trigram_probability",
    "unigram_prefix_counts_job",
    "validate_counts_strict",
    "vocabulary_counts",
]


# ---------------------------------------------------------------- shared steps


def valid_records(spark: SparkSession, data_dir: str, alphabet: str = HEBREW) -> DataFrame:
    """Valid records ``shard, offset, w1, w2, w3, year, match_count``, each counted once."""
    return corpus_records(read_ngram_lines(spark, data_dir), alphabet)


def corpus_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3`` over the valid records."""
    return corpus_trigram_counts(read_ngram_lines(spark, data_dir))


def saved_corpus_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus trigram counts saved as a table, for plans that read them several times."""
    return saved_counts(spark, corpus_trigrams(spark, data_dir))


def corpus_model(
    spark: SparkSession,
    data_dir: str,
    mode: str = "prefix",
    export: bool = False,
    folder: str | None = None,
    save_features: bool = True,
    asked: DataFrame | None = None,
) -> ModelBuild:
    """Builds the corpus model, or its part that matches ``asked``, through saved count stages
    (and its text export with ``export``)."""
    trigrams = corpus_trigrams(spark, data_dir)
    return build_model(spark, trigrams, mode=mode, export=export, folder=folder, save_features=save_features, asked=asked)


# ---------------------------------------------------------------- whole builds


def build_model_from_sequence_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The smoothed next-word model of the corpus, staged and exported as sorted text.

    Reads the records, drops re-delivered copies, rejects records by arity, alphabet
    and bad count, saves the per-triple count stage and writes the sorted export.
    Returns ``w1, w2, w3, probability``, one row per distinct valid triple.
    """
    return corpus_model(spark, data_dir, export=True, folder=folder).model


def build_model_carry_mode(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The model with the carry rule: a missing lookup takes the count of the nearest
    preceding key, for reconciling with outputs made that way. Scores may exceed 1."""
    return corpus_model(spark, data_dir, mode="carry", export=True, folder=folder).model


def build_model_positional_mode(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The model with pair and word counts by middle and last position."""
    return corpus_model(spark, data_dir, mode="positional", export=True, folder=folder).model


def resume_model_from_saved_stage(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A build stopped after its counting steps, then resumed from the saved stage.

    The first run saves the per-triple count stage and stops before scoring; the
    second reads only that stage, scores it and writes the sorted export.
    """
    folder = folder or new_run_folder(spark, "resume")
    stopped = build_model(spark, corpus_trigrams(spark, data_dir), export=False, folder=f"{folder}/first_run")
    return resume_model(spark, stopped.stage_path, folder=f"{folder}/second_run").model


def resume_model_from_intermediate_stage(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A build stopped after its second counting step, then resumed from that step's output.

    The first run saves each triple's own, context, last-pair and middle-word counts. The
    second reads only that stage, adds what is missing, scores it and writes the sorted export.
    """
    folder = folder or new_run_folder(spark, "resume")
    trigrams, bigrams, unigrams = _counts_with(saved_corpus_trigrams(spark, data_dir))
    counted = last_pair_count_of(context_count_of(trigrams, bigrams), bigrams)
    stage = f"{folder}/first_run/pair_counts"
    persist_stage(middle_word_count_of(counted, unigrams), stage)
    return resume_from_pair_counts(spark, stage, folder=f"{folder}/second_run").model


def persist_and_reload_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The per-triple count stage saved as a table and read back unchanged."""
    folder = folder or new_run_folder(spark, "counts")
    return persist_stage(features_of(saved_corpus_trigrams(spark, data_dir)), f"{folder}/features")


def export_model_text(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The sorted text export read back: ``position, line`` with the 0-based place of
    each line in the files taken in name order."""
    build = corpus_model(spark, data_dir, export=True, folder=folder)
    return read_model_text(spark, build.export_path).select("position", "line")


def century_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """``century, w1, w2, w3, n3`` over the valid records with a year."""
    dated = valid_records(spark, data_dir).where(F.col("year").isNotNull())
    return trigram_counts_of(dated.withColumn("century", (F.floor(F.col("year") / 100) * 100).cast("int")), by=("century",))


def build_model_per_century(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Separate models per century of publication: ``century, w1, w2, w3, probability``.

    Records without a year are left out. One plan builds all centuries: every count
    is grouped by century as well.
    """
    build = build_model(spark, century_trigrams(spark, data_dir), by=("century",), export=False, folder=folder)
    return build.model


def century_word_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How first-word use shifts between centuries: ``century, word, n, share, change``.

    ``n`` sums the counts of valid records with a year that start with ``word`` in that
    century (year rounded down to 100), ``share`` is ``n`` over the century's total, and
    ``change`` is ``share`` minus the word's share in the century before (0 when the
    word did not occur there), null when the corpus has no records from that century.
    Only words occurring in a century get a row for it.
    """
    dated = valid_records(spark, data_dir).where(F.col("year").isNotNull())
    dated = dated.withColumn("century", (F.floor(F.col("year") / 100) * 100).cast("int"))
    words = materialize(
        dated.groupBy("century", F.col("w1").alias("word")).agg(F.sum("match_count").cast("bigint").alias("n")),
        "century_words",
    )
    totals = F.broadcast(words.groupBy("century").agg(F.sum("n").alias("total")))  # a row per century
    shares = words.join(totals, "century").select(
        "century", "word", "n", F.try_divide(F.col("n"), F.col("total")).alias("share")
    )
    before = shares.select(
        (F.col("century") + 100).alias("century"), "word", F.col("share").alias("share_before")
    )
    had_century = F.broadcast(totals).select((F.col("century") + 100).alias("century"), F.lit(True).alias("_earlier"))
    joined = shares.join(before, ["century", "word"], "left").join(had_century, "century", "left")
    change = F.when(
        F.col("_earlier"), F.col("share") - F.coalesce(F.col("share_before"), F.lit(0.0))
    )
    return joined.select("century", "word", "n", "share", change.alias("change"))


def merge_shards_into_trigram_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A count table kept current by merging corpus shards as they arrive, each once.

    A merge adds each shard's counts to the triples it touches and logs the shard.
    The shards are offered a second time, as a re-run after a partial failure would
    offer them; every one is skipped. Returns ``w1, w2, w3, n3, shards``, equal to a
    single pass over all shards.
    """
    folder = folder or new_run_folder(spark, "merged")
    lines = read_ngram_lines(spark, data_dir)
    counts = ShardMergedCounts(spark, folder)
    names = shard_names(lines)
    counts.merge_all(lines, names)
    counts.merge_all(lines, names)
    return counts.current()


# ---------------------------------------------------------------- records


def dedupe_sequence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shard, offset, value``: one row per record, values kept byte for byte."""
    return dedupe(read_ngram_lines(spark, data_dir))


def parse_ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shard, offset, tokens, year, match_count`` for every record, valid or not."""
    return parse_records(dedupe(read_ngram_lines(spark, data_dir)))


def _words(tokens: Column) -> list[Column]:
    return [F.get(tokens, i).alias(f"w{i + 1}") for i in range(3)]


def filter_trigram_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with exactly three tokens: ``shard, offset, w1, w2, w3, value``."""
    lines = read_ngram_lines(spark, data_dir)
    kept = arity_filter(lines.select("shard", "offset", "value", ngram_tokens("value").alias("tokens")))
    # Records are judged in the scan, so only those kept are shuffled for their copies to collapse.
    kept = dedupe(kept.select("shard", "offset", "value"))
    return kept.select("shard", "offset", *_words(ngram_tokens("value")), "value")


def filter_alphabet(spark: SparkSession, data_dir: str, alphabet: str = HEBREW) -> DataFrame:
    """Three-token records whose every character is in the alphabet: ``shard, offset, w1, w2, w3``.

    The count field is not examined.
    """
    tokens = read_ngram_lines(spark, data_dir).select("shard", "offset", ngram_tokens("value").alias("tokens"))
    kept = alphabet_filter(arity_filter(tokens), alphabet)
    return kept.select("shard", "offset", *_words(F.col("tokens"))).distinct()


def quarantine_rejected_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every rejected record with the first check it failed, written as a quarantine table.

    Returns ``shard, offset, value, reason`` read back from the table.
    """
    folder = folder or new_run_folder(spark, "quarantine")
    classified = classify_records(read_ngram_lines(spark, data_dir))
    rejected = classified.where(F.col("reason").isNotNull()).select("shard", "offset", "value", "reason")
    return persist_stage(rejected.distinct(), f"{folder}/rejected")


def validate_counts_strict(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Triple counts that fail the job on any valid record with a bad count.

    A record that passes arity and alphabet but has a missing, non-numeric or negative
    count stops the job with an error naming the record and the count; the count
    table is written only when every count is good. Returns ``w1, w2, w3, n3``.
    """
    folder = folder or new_run_folder(spark, "strict")
    counts = corpus_trigram_counts(read_ngram_lines(spark, data_dir), on_bad_count="error")
    return persist_stage(counts, f"{folder}/trigram_counts")


def corpus_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``metric, value``: the record funnel of the counting job.

    input_rows, distinct_records, arity_rejects, alphabet_rejects, bad_count_rejects,
    valid_records, distinct_triples, distinct_pairs, distinct_first_words; each
    rejected record counts at its first failing check.
    """
    return analysis.record_funnel(read_ngram_lines(spark, data_dir))


# ---------------------------------------------------------------- counts


def _as_counts(records: DataFrame) -> DataFrame:
    """Single records in the shape of a count table, for sums that need no triple totals first."""
    return records.select("w1", "w2", "w3", F.col("match_count").alias("n3"))


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3``: each valid triple's counts summed across years, shards and records."""
    return corpus_trigrams(spark, data_dir)


def bigram_prefix_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, b, n``: how often each pair starts a valid triple."""
    return bigram_prefix_counts(_as_counts(valid_records(spark, data_dir)))


def unigram_prefix_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, n``: how often each word starts a valid triple."""
    return unigram_prefix_counts(_as_counts(valid_records(spark, data_dir)))


def corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c0``: the total count of valid triple occurrences, one row."""
    return total_of(_as_counts(valid_records(spark, data_dir)))


def prefix_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triple, leading-pair, leading-word and total counts in one table (levels 0, 1, 3, 7)."""
    return rollup_of(corpus_trigrams(spark, data_dir))


def positional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by middle pair, middle word and last word (levels 0, 1, 2)."""
    return positional_counts_of(corpus_trigrams(spark, data_dir))


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, first, second, third``: each word's counts by triple position."""
    return vocabulary_of(corpus_trigrams(spark, data_dir))


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, records, total, triples`` over valid records, null year included."""
    return counts_by_year_of(valid_records(spark, data_dir))


def trigram_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """``decade, w1, w2, w3, n3`` for records with a year."""
    return by_decade_of(valid_records(spark, data_dir))


def first_word_load_share(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``rank, word, n, share``: the 20 first words with the largest occurrence counts."""
    trigrams = saved_corpus_trigrams(spark, data_dir)
    return analysis.top_share_words(unigram_prefix_counts(trigrams), total_of(trigrams), k)


def lookup_miss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: triples, and how many miss the n2, c1 and n1 lookups or any of them."""
    return analysis.lookup_miss_counts(features_of(saved_corpus_trigrams(spark, data_dir), hits=True))


# ---------------------------------------------------------------- features and scores


def _counts_with(trigrams: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return trigrams, *saved_prefix_counts(trigrams)


def attach_context_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, c2``."""
    trigrams, bigrams, _ = _counts_with(saved_corpus_trigrams(spark, data_dir))
    return context_count_of(trigrams, bigrams)


def attach_last_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, n2``."""
    trigrams, bigrams, _ = _counts_with(saved_corpus_trigrams(spark, data_dir))
    return last_pair_count_of(trigrams, bigrams)


def attach_middle_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, c1``."""
    trigrams, _, unigrams = _counts_with(saved_corpus_trigrams(spark, data_dir))
    return middle_word_count_of(trigrams, unigrams)


def attach_last_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, n1``."""
    trigrams, _, unigrams = _counts_with(saved_corpus_trigrams(spark, data_dir))
    return last_word_count_of(trigrams, unigrams)


def attach_corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, c0``."""
    trigrams = saved_corpus_trigrams(spark, data_dir)
    return corpus_total_of(trigrams, total_of(trigrams))


def attach_counts_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, n2, c1, n1`` with the carry rule on a missed lookup."""
    trigrams, bigrams, unigrams = _counts_with(saved_corpus_trigrams(spark, data_dir))
    return counts_asof_of(trigrams, bigrams, unigrams)


def trigram_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, c2, n2, c1, n1, c0``: the count table the model scores."""
    return features_of(saved_corpus_trigrams(spark, data_dir))


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, n3, n2, k2, k3``."""
    return weights_of(features_of(saved_corpus_trigrams(spark, data_dir))).select("w1", "w2", "w3", "n3", "n2", "k2", "k3")


def trigram_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six counts and the smoothed probability of every valid triple."""
    return probability_of(corpus_model(spark, data_dir).features)


def carry_vs_prefix_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples with a missed lookup, scored with both miss rules.

    ``w1, w2, w3, prefix_probability, carry_probability``. Triples without a miss
    score the same either way and are left out.
    """
    counts = features_of(saved_corpus_trigrams(spark, data_dir), mode="carry", hits=True)
    missed = counts.where(~(F.col("hit_n2") & F.col("hit_c1") & F.col("hit_n1")))
    # Without the carry rule, a missed count is 0.
    plain = {c: F.when(F.col(f"hit_{c}"), F.col(c)).otherwise(F.lit(0)) for c in ("n2", "c1", "n1")}
    return missed.select(
        "w1", "w2", "w3", interpolated_probability(**plain).alias("prefix_probability"), interpolated_probability().alias("carry_probability")
    )


def model_invariant_check(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``check, violations`` for n3 <= c2, n2 <= c1, c2 <= c0 and 0 <= probability <= 1.

    The run fails when any law is broken.
    """
    build = corpus_model(spark, data_dir, folder=folder)
    report = analysis.invariant_violations(probability_of(build.features))
    broken = {r["check"]: r["violations"] for r in report.collect() if r["violations"]}
    if broken:
        raise ValueError(f"model laws broken: {broken}")
    return report


# ---------------------------------------------------------------- model reports


def sort_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, w3, probability, position``: the model in context order, each triple with its
    1-based place in its context."""
    return sorted_by_context(corpus_model(spark, data_dir).model)


def top_continuations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``w1, w2, rank, w3, probability``: the five likeliest next words of every context."""
    return top_of(corpus_model(spark, data_dir, save_features=False).model, k)


def context_probability_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, continuations, mass, top`` per context."""
    return analysis.context_probability_mass(corpus_model(spark, data_dir, save_features=False).model)


def context_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``w1, w2, entropy`` of each context's normalised scores."""
    return analysis.context_entropy(corpus_model(spark, data_dir, save_features=False).model)


def approx_distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``estimate``: HyperLogLog++ count of distinct valid triples in one pass.

    Copies of a record do not change the distinct set, so no de-duplication is needed.
    """
    valid = valid_trigram_records(read_ngram_lines(spark, data_dir), keep=())
    return analysis.approx_distinct_triples(valid)


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, value``: approximate quantiles of the model's scores."""
    return analysis.approx_probability_quantiles(corpus_model(spark, data_dir, save_features=False).model)


def approx_heavy_first_words(spark: SparkSession, data_dir: str, report_share: float = 0.015) -> DataFrame:
    """``word, estimated_share``: first words with at least ``report_share`` of all occurrences.

    The sums are exact. They combine in the map tasks, so a heavy word costs one row per task.
    """
    words = materialize(unigram_prefix_counts(_as_counts(valid_records(spark, data_dir))), "first-words")
    total = words.agg(F.sum("n").alias("n"))
    share = F.try_divide(F.col("n"), total.scalar())
    return words.select(F.col("a").alias("word"), share.alias("estimated_share")).where(F.col("estimated_share") >= report_share)
