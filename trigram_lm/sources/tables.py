"""Readers for the Parquet tables a corpus folder holds, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NGRAM_LINES = "ngram_lines"
TEXT_CORPUS_LINES = "text_corpus_lines"
PASSAGES = "passages"
DOCUMENTS = "documents"
CONTEXT_REQUESTS = "context_requests"
PRIOR_MODEL_LINES = "prior_model_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ngram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw corpus records: ``shard string, offset bigint, value string``."""
    return read_table(spark, data_dir, NGRAM_LINES).select("shard", "offset", "value")


def read_text_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text corpus lines: ``file string, line_no bigint, line string``."""
    return read_table(spark, data_dir, TEXT_CORPUS_LINES).select("file", "line_no", "line")


def read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running text: ``passage_id, source, year, body``."""
    return read_table(spark, data_dir, PASSAGES)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared documents: ``doc_id, text, ...``."""
    return read_table(spark, data_dir, DOCUMENTS)


def read_context_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-word lookups: ``request_id, requested_at, context, k``."""
    return read_table(spark, data_dir, CONTEXT_REQUESTS)


def read_prior_model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """An earlier model's text export: ``file, line_no, line``."""
    return read_table(spark, data_dir, PRIOR_MODEL_LINES).select("file", "line_no", "line")
