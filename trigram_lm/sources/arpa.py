"""The ARPA back-off format: one text file with a section per order.

An entry's line holds the base-10 logarithm of its probability, its words and, below the
highest order, that of its back-off weight, separated by tabs. -99 stands for 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigram_lm.operators.kneser_ney import BackoffModel
from trigram_lm.sources.stages import materialize

ZERO = -99.0
MARKERS = ("<s>", "</s>", "<unk>")  # entries that readers expect among the words


def _log(value: str) -> Column:
    return F.when(F.col(value) > 0, F.log10(value)).otherwise(F.when(F.col(value) == 0, F.lit(ZERO)))


def model_entries(model: BackoffModel) -> DataFrame:
    """``ngram_order, words, probability, backoff`` of all orders and the markers; triples have no ``backoff``."""
    spark = model.words.sparkSession
    markers = spark.createDataFrame([(m, 0.0, 1.0) for m in MARKERS], "word string, probability double, backoff double")
    orders = [
        (1, model.words.unionByName(markers), ["word"]),
        (2, model.pairs, ["a", "b"]),
        (3, model.triples.withColumn("backoff", F.lit(None).cast("double")), ["w1", "w2", "w3"]),
    ]
    parts = [df.select(F.lit(n).alias("ngram_order"), F.concat_ws(" ", *words).alias("words"), "probability", "backoff") for n, df, words in orders]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def arpa_lines(entries: DataFrame) -> DataFrame:
    """The file's lines in order, as the only partition of ``value``; ``entries`` is a saved table.

    One task sorts all entries, so it is sent the numbers and makes the lines after the sort. As
    text, with the words beside it to sort by, they would take nearly twice the room.
    """
    sizes = dict(entries.groupBy("ngram_order").count().collect())
    head = ["\\data\\", *(f"ngram {n}={sizes.get(n, 0)}" for n in (1, 2, 3))]
    headings = ["\n".join(head), *(f"\n\\{n}-grams:" for n in (1, 2, 3)), "\n\\end\\"]
    logs = entries.select("ngram_order", "words", _log("probability").alias("probability"), _log("backoff").alias("backoff"))
    # A row without words stands for the heading of its order.
    frame = entries.sparkSession.createDataFrame([(n, None, None, None) for n in range(len(headings))], "ngram_order int, words string, probability double, backoff double")
    ordered = frame.unionByName(logs).repartition(1).sortWithinPartitions("ngram_order", F.col("words").asc_nulls_first())
    heading = F.get(F.array(*[F.lit(h) for h in headings]), F.col("ngram_order"))
    line = F.when(F.col("words").isNull(), heading).otherwise(F.concat_ws("\t", "probability", "words", "backoff"))
    return ordered.select(line.alias("value"))


def write_arpa(model: BackoffModel, path: str) -> None:
    """Writes the model as the only part file of ``path``, entries in code-point order.

    The format is one file, so one task sorts and writes the entries; the scores are computed
    before, by all.
    """
    entries = materialize(model_entries(model), "arpa-entries")
    arpa_lines(entries).write.mode("errorifexists").text(path)


def read_arpa(spark: SparkSession, path: str) -> DataFrame:
    """The entries of an ARPA file: ``ngram_order, words, probability, backoff``."""
    fields = F.split("value", "\t", -1)
    number = lambda i: F.get(fields, i).cast("double")
    value = lambda log: F.when(log <= ZERO, F.lit(0.0)).otherwise(F.pow(F.lit(10.0), log))
    entries = spark.read.text(path).where(F.size(fields) >= 2)  # only entries have tabs
    words = F.get(fields, 1)
    return entries.select(F.size(F.split(words, " ")).alias("ngram_order"), words.alias("words"), value(number(0)).alias("probability"), value(number(2)).alias("backoff"))
