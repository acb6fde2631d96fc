"""Token files: a corpus's token ids as Parquet list columns, readable in part.

``write_token_files`` encodes documents and writes one row each, in ascending document
order across the files. Ids are dictionary-encoded; positions and document ids, which
rise steadily, are delta-encoded. Row groups and pages are kept small enough that, with
the page indexes the writer adds, a reader of a few documents or of the metadata alone
touches only their pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigram_lm.llm.text_ids import text_slices, tokenizer_file, word_encoder
from trigram_lm.session import new_run_folder
from trigram_lm.sources.tables import read_table

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
MAX_WORDS = 500_000  # remembered by each worker, about 90 MB
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of every document's whole text, then ``end_id``, to ``path``.

    ``tokenizer`` is the text of a byte-level tokenizer file. Rows are in ascending
    ``doc_id`` order, null ids first; rows that share a ``doc_id`` follow the order of their
    texts. A null text counts as empty and holds the end id alone. No documents give
    files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(tokenizer, True, MAX_WORDS), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b, texts in text_slices(batch.column(1)):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids.astype(np.int32), np.cumsum(sizes), end_id)
                sizes = sizes + 1
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(np.full(b - a, part, np.int32)),
                        pa.array(start + ends - sizes),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids)),
                    ],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        # The start of the text keeps rows that share an id, or lack one, out of a single task.
        .repartitionByRange("doc_id", F.substring("text", 1, 32))
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_metadata(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, start, n_tokens`` of every document, without reading any ids.

    ``start`` counts the ids of all documents before it.
    """
    rows = spark.read.schema(SCHEMA).parquet(path).select("doc_id", "part", "part_start", "n_tokens")
    return _with_start(rows, rows)


def _with_start(rows: DataFrame, every_row: DataFrame) -> DataFrame:
    parts = every_row.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # a row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before", "part_start")


def read_token_ids(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``doc_id, ids`` of the documents from ``first`` to ``last``, both included; null means no bound.

    The bounds reach the files' page indexes, so other documents' ids are not read.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    if first is not None:
        rows = rows.filter(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.filter(F.col("doc_id") <= last)
    return rows.select("doc_id", "ids")


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files' own ids.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(SCHEMA).parquet(path)
    rows = files.select("doc_id", "part", "part_start", "ids").mapInArrow(
        digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long"
    )
    return _with_start(rows, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ``documents`` table as token files in the shared folder and digests them back."""
    path = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return token_file_digest(spark, path)
