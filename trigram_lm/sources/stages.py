"""Saved stages: a count table written to shared storage and read back.

A saved stage is the hand-off between the counting and scoring steps. It cuts the
lineage, so a lost executor recomputes from the stage rather than from the raw
corpus, and a stopped build resumes from it without rescanning any record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigram_lm.session import new_run_folder


def persist_stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` (which must not exist yet) and reads it back.

    Stages are mostly words, which Zstandard packs about a quarter smaller than the default does.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    """A stage saved earlier by :func:`persist_stage`."""
    return spark.read.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written to a fresh folder under the shared root, and read back.

    Used where a plan reads an intermediate result twice and both reads must see the
    same rows (for instance row ids or range buckets), and to cut long lineages.
    """
    return persist_stage(df, f"{new_run_folder(df.sparkSession, label)}/data")
