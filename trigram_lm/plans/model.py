"""The whole pipeline: valid records to a saved count stage, a scored model and a
sorted text export, or the same model resumed from a saved stage.

The count stage (``w1, w2, w3, n3, c2, n2, c1, n1, c0``) is written to shared
storage and read back before scoring. That cuts the lineage, so the raw corpus is
scanned once, a lost executor recomputes from the stage, and a stopped build can be
resumed from it without rescanning any record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.functions.text import HEBREW
from trigram_lm.operators.counts import corpus_total, ngram_counts, trigram_counts, unigram_prefix_counts
from trigram_lm.operators.features import attach_corpus_total, attach_last_word_count, trigram_features
from trigram_lm.operators.records import valid_trigram_records
from trigram_lm.operators.scoring import trigram_probability
from trigram_lm.session import new_run_folder
from trigram_lm.sources.model_text import write_model_text
from trigram_lm.sources.stages import load_stage, persist_stage

MODEL_COLUMNS = ("w1", "w2", "w3", "probability")
BLOCK_BITS = 8  # 256 offsets of a shard go to one task together


@dataclass
class ModelBuild:
    """Where a build put its outputs, and the DataFrames read back from them."""

    folder: str
    stage_path: str | None
    features: DataFrame
    model: DataFrame
    export_path: str | None = None


def corpus_records(lines: DataFrame, alphabet: str = HEBREW, on_bad_count: str = "drop") -> DataFrame:
    """Valid records of a raw corpus, each record counted once.

    ``lines`` holds ``value`` and, where records may be delivered twice, their ``shard`` and
    ``offset``; records read from files without such a key all count. Records are parsed
    and rejected in the scan, and only the typed columns of valid ones are shuffled for
    the copies to collapse. Neighbouring records stay together on the way: shards list a
    triple's years one after another, so they compress well, and their counts are
    summed before the next shuffle.
    """
    key = tuple(c for c in ("shard", "offset") if c in lines.columns)
    valid = valid_trigram_records(lines, alphabet, keep=key, on_bad_count=on_bad_count)
    if len(key) < 2:
        return valid
    placed = valid.withColumn("_block", F.shiftright("offset", BLOCK_BITS)).repartition("shard", "_block")
    return placed.distinct().drop("_block")


def corpus_trigram_counts(lines: DataFrame, alphabet: str = HEBREW, on_bad_count: str = "drop") -> DataFrame:
    """``w1, w2, w3, n3`` of a raw corpus, each record counted once; see :func:`corpus_records` for ``lines``.

    Copies of a record hold the same n-gram, so one shuffle by n-gram serves both to drop
    them and to sum the counts. An n-gram has a record per year and shard, never a large group.
    """
    key = tuple(c for c in ("shard", "offset") if c in lines.columns)
    valid = valid_trigram_records(lines, alphabet, keep=key, on_bad_count=on_bad_count)
    if len(key) < 2:
        return trigram_counts(valid)
    records = valid.select(*key, F.concat_ws(" ", "w1", "w2", "w3").alias("ngram"), "match_count")
    return ngram_counts(records.repartition("ngram").distinct())


def score(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The model ``*by, w1, w2, w3, probability`` from a count stage."""
    return trigram_probability(features).select(*by, *MODEL_COLUMNS)


def build_model(
    spark: SparkSession,
    trigrams: DataFrame,
    mode: str = "prefix",
    folder: str | None = None,
    export: bool = True,
    by: Sequence[str] = (),
    save_features: bool = True,
    asked: DataFrame | None = None,
) -> ModelBuild:
    """Counts to saved stages, then the scored model and, with ``export``, its sorted text.

    ``trigrams`` holds ``*by, w1, w2, w3, n3``. The per-triple counts are saved first:
    the pair, word and total counts and all four lookups read that table, so the
    corpus is scanned once. The full count table is saved next (the stage a build
    resumes from), and the model is scored from it. A caller that reads the model
    only once may pass ``save_features=False`` to score straight from the lookups;
    an export always saves it, since sorting reads its input twice. ``asked`` limits the
    model to some triples, see :func:`trigram_features`; their scores stay the same. Outputs go to
    ``folder``, a fresh folder under the shared root when not given.
    """
    folder = folder or new_run_folder(spark, "model")
    counts = persist_stage(trigrams, f"{folder}/trigram_counts")
    features = trigram_features(counts, mode=mode, by=by, asked=asked)
    stage_path = None
    if save_features or export:
        stage_path = f"{folder}/features"
        features = persist_stage(features, stage_path)
    model = score(features, by)
    export_path = None
    if export:
        export_path = f"{folder}/model_text"
        write_model_text(model, export_path)
    return ModelBuild(folder, stage_path, features, model, export_path)


def resume_from_pair_counts(spark: SparkSession, stage_path: str, folder: str | None = None, export: bool = True) -> ModelBuild:
    """Finishes a build stopped after the pair and middle-word counts, reading nothing else.

    The stage holds ``w1, w2, w3, n3, c2, n2, c1`` per triple. The last word's count and the
    corpus total are summed from it.
    """
    folder = folder or new_run_folder(spark, "resume")
    stage = load_stage(spark, stage_path)
    counted = attach_last_word_count(stage, persist_stage(unigram_prefix_counts(stage), f"{folder}/word_counts"))
    features = persist_stage(attach_corpus_total(counted, corpus_total(stage)), f"{folder}/features")
    model = score(features)
    export_path = None
    if export:
        export_path = f"{folder}/model_text"
        write_model_text(model, export_path)
    return ModelBuild(folder, stage_path, features, model, export_path)


def resume_model(spark: SparkSession, stage_path: str, folder: str | None = None, export: bool = True) -> ModelBuild:
    """Finishes a stopped build from its saved count stage, reading nothing else."""
    folder = folder or new_run_folder(spark, "resume")
    features = load_stage(spark, stage_path)
    model = score(features)
    export_path = None
    if export:
        export_path = f"{folder}/model_text"
        write_model_text(model, export_path)
    return ModelBuild(folder, stage_path, features, model, export_path)


def trigram_model(
    spark: SparkSession,
    lines: DataFrame,
    alphabet: str = HEBREW,
    mode: str = "prefix",
    folder: str | None = None,
    export: bool = True,
) -> ModelBuild:
    """Raw corpus records to the sorted model in one call; see :func:`corpus_records` for ``lines``."""
    return build_model(spark, corpus_trigram_counts(lines, alphabet), mode=mode, folder=folder, export=export)


def saved_counts(spark: SparkSession, trigrams: DataFrame, folder: str | None = None) -> DataFrame:
    """``trigrams`` written as a table and read back, for plans that read it several times."""
    folder = folder or new_run_folder(spark, "counts")
    return persist_stage(trigrams, f"{folder}/trigram_counts")
