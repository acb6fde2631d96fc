"""Key/value container (Hadoop SequenceFile) corpus input.

N-gram corpora often ship as ``SequenceFile<LongWritable, Text>`` files whose key is
a record position and whose value is one tab-separated n-gram record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_ngram_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Record values of the SequenceFiles at ``path`` (file, folder or glob); the key is dropped.

    SequenceFiles are only reachable through the RDD API, so this is the one RDD step:
    the key/value pairs become a DataFrame at once and only the value is kept. Any
    Writable key class is accepted.
    """
    pairs = spark.sparkContext.sequenceFile(path, valueClass="org.apache.hadoop.io.Text")
    return pairs.toDF("key bigint, value string").select(F.col("value"))


def dedupe_sequence_records(lines: DataFrame) -> DataFrame:
    """One row per ``(shard, offset)``: re-delivered copies of a record collapse to one.

    Copies are equal in every column, so which copy survives does not matter. The
    values are kept byte for byte.
    """
    return lines.dropDuplicates(["shard", "offset"])
