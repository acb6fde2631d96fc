"""The model's text format: ``w1 w2 w3<TAB>probability`` lines, no header.

Lines are written in global context order: by ``w1``, then ``w2`` (code points),
then falling probability, then ``w3``. Spark range-partitions the sort, and each
partition becomes one part file, so reading the files in name order gives the lines
in order. Probabilities are written in Java's shortest round-trip form (``0.25``,
``9.5E-4``), which parses back to the same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def model_order() -> tuple[Column, ...]:
    """The export order: context, then falling probability, then ``w3``."""
    return (F.col("w1").asc(), F.col("w2").asc(), F.col("probability").desc(), F.col("w3").asc())


def model_line(w1="w1", w2="w2", w3="w3", probability="probability") -> Column:
    """One export line for a model row."""
    words = F.concat_ws(" ", F.col(w1), F.col(w2), F.col(w3))
    return F.concat_ws("\t", words, F.col(probability).cast("string"))


def write_model_text(model: DataFrame, path: str) -> None:
    """Writes the model as sorted text part files at ``path``."""
    model.orderBy(*model_order()).select(model_line().alias("value")).write.mode("errorifexists").text(path)


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an exported model with their 0-based place in the files' name order.

    Columns: ``file, position, line``. A file may be read in several splits; the
    split start orders them within the file, and a row's number within its read
    task orders the lines within a split. Only the per-split line counts, one small
    row per split, pass through a single-partition running sum.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "block", "first_rid", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return raw.join(F.broadcast(offsets), ["file", "block"]).select(
        "file",
        (F.col("offset") + F.col("rid") - F.col("first_rid")).alias("position"),
        "line",
    )


def parse_model_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed model rows from export lines: the part before the first tab holds three
    words separated by single spaces, the part after it the probability.

    Adds ``w1, w2, w3, probability``; all four are null when the line lacks a tab,
    three non-empty words or a number. ``NaN`` parses as NaN, and values above 1 are kept.
    """
    parts = F.split(F.col(line), "\t", 2)
    words = F.split(F.get(parts, 0), " ", -1)
    probability = F.get(parts, 1).try_cast("double")
    ok = (
        (F.size(parts) == 2)
        & (F.size(words) == 3)
        & ~F.array_contains(words, "")
        & probability.isNotNull()
    )
    return lines.select(
        "*",
        F.when(ok, F.get(words, 0)).alias("w1"),
        F.when(ok, F.get(words, 1)).alias("w2"),
        F.when(ok, F.get(words, 2)).alias("w3"),
        F.when(ok, probability).alias("probability"),
    )
