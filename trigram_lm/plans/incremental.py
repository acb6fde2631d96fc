"""Keeping a trigram count table current as corpus shards arrive, one shard at a time.

A merge saves the new shards' own counts as a batch and then logs each shard with it. Only
logged shards are ever counted, so a merge that stops before its log entries leaves
nothing behind in the counts and can simply be run again. A shard already in the log is
skipped. Nothing is overwritten, and no merge reads what others wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.functions.text import HEBREW
from trigram_lm.operators.counts import trigram_counts
from trigram_lm.plans.model import corpus_records

TRIPLE = ("w1", "w2", "w3")
LOG = "shard string, batch string"
COUNTS = "shard string, w1 string, w2 string, w3 string, n3 bigint, batch string"


class ShardMergedCounts:
    """A count table under ``folder`` that shards are merged into."""

    def __init__(self, spark: SparkSession, folder: str, alphabet: str = HEBREW):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log_path = f"{self.folder}/merged_shards"
        self.counts_path = f"{self.folder}/counts"
        self.alphabet = alphabet

    def log(self) -> DataFrame:
        """``shard, batch``: the batch that holds each merged shard's counts."""
        try:
            entries = self.spark.read.schema(LOG).parquet(self.log_path)
        except AnalysisException:
            entries = self.spark.createDataFrame([], LOG)  # no shard merged yet: the log does not exist
        return entries.groupBy("shard").agg(F.min("batch").alias("batch"))

    def merged(self) -> set[str]:
        """The names of the merged shards (one small row per shard)."""
        return {r["shard"] for r in self.log().collect()}

    def current(self) -> DataFrame:
        """The current counts ``w1, w2, w3, n3, shards``."""
        try:
            rows = self.spark.read.schema(COUNTS).parquet(self.counts_path)
        except AnalysisException:
            rows = self.spark.createDataFrame([], COUNTS)
        return rows.join(self.log(), ["shard", "batch"], "left_semi").groupBy(*TRIPLE).agg(
            F.sum("n3").cast("bigint").alias("n3"), F.count(F.lit(1)).cast("bigint").alias("shards")
        )

    def save_counts(self, records: DataFrame) -> str:
        """Saves the counts of each shard in ``records`` as a new batch; :meth:`enter` makes them count."""
        batch = f"batch-{uuid.uuid4().hex}"
        trigram_counts(records, by=("shard",)).write.mode("errorifexists").parquet(f"{self.counts_path}/batch={batch}")
        return batch

    def enter(self, shards: Iterable[str], batch: str) -> None:
        """Logs the shards of a saved batch, which makes their counts part of the table."""
        entries = self.spark.createDataFrame([(s, batch) for s in shards], LOG)
        entries.coalesce(1).write.mode("append").parquet(self.log_path)

    def merge_all(self, lines: DataFrame, shards: Iterable[str]) -> list[str]:
        """Merges the given shards of ``lines``; returns those merged now, in name order.

        The lines are read once, however many shards they hold.
        """
        done = self.merged()
        new = [s for s in sorted(shards) if s not in done]
        if new:
            self.enter(new, self.save_counts(corpus_records(lines.where(F.col("shard").isin(new)), self.alphabet)))
        return new


def shard_names(lines: DataFrame) -> list[str]:
    """The distinct shard names of a raw record table (one small row per shard)."""
    return [r["shard"] for r in lines.select("shard").distinct().collect()]
