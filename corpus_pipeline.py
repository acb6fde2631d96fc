"""From a raw document table to packed training sequences.

Every stage is a function of (spark, docs, data_dir) that works on all that its
predecessor kept. Each result is saved before the next stage reads it, so a run that
stops can go on from the last one.

Rows are judged by their texts: ids may be missing or repeated. A null text counts as empty,
is no duplicate and no leak, and packs as one end token. Further columns pass through up to
packing, which returns its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from trigram_lm.llm.text_ids import tokenizer_file
from trigram_lm.sources.stages import materialize
from trigram_lm.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by a classifier learned from the ``labels`` table."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no item of the ``benchmark`` table was found."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret; ``n_chars`` follows the new text."""
    masked = secret_scan.mask_secrets(secret_scan.find_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the stages in turn to the ``documents`` table of ``data_dir``."""
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = materialize(stage(spark, rows, data_dir), f"stage-{name.replace(' ', '-')}")
    return rows
