"""Plain-text corpus input with LF or CRLF line ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.functions.text import strip_carriage_return


def read_ngram_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files at ``path`` as ``value``, one row per line.

    Spark's line reader ends a line at LF, CR or CRLF, so CRLF files give the same
    values as LF files.
    """
    return spark.read.text(path).select(F.col("value"))


def read_text_corpus(corpus_lines: DataFrame) -> DataFrame:
    """``file, line_no, value`` with one trailing carriage return removed from each line.

    Nothing else changes: no trimming, case kept, repeated lines stay separate rows.
    """
    return corpus_lines.select("file", "line_no", strip_carriage_return("line").alias("value"))
