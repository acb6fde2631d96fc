"""Shared helpers for the tests: DuckDB over the tables and row comparison."""

from __future__ import annotations

import math

import duckdb

TABLES = ("ngram_lines", "text_corpus_lines", "passages", "documents", "context_requests", "prior_model_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(got, expected, rel=1e-9):
    a, b = normalised(got), normalised(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= rel * max(1.0, abs(x), abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)


def lines_frame(spark, values, shard="s"):
    """A raw ``shard, offset, value`` table with one record per value."""
    return spark.createDataFrame(
        [(shard, i, v) for i, v in enumerate(values)], "shard string, offset bigint, value string"
    )
