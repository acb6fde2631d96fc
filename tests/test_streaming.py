"""Streams give the batch answer, across a stop and restart, with re-delivered records."""

import datetime as dt

import pytest

from trigram_lm.operators.counts import trigram_counts
from trigram_lm.plans.model import corpus_records
from trigram_lm.session import new_run_folder
from trigram_lm.streaming.requests import read_answers, read_hourly_volume, read_trending_contexts
from trigram_lm.streaming.requests import start_hourly_volume, start_serving, start_trending_contexts

A, B, C, D = "א", "ב", "ג", "ד"

WAVE_ONE = [
    ("s1", 0, f"{A} {B} {C}\t1900\t2"),
    ("s1", 1, f"{A} {B} {C}\t1901\t1"),
    ("s1", 2, f"{B} {C} {D}\t1900\t5"),
    ("s1", 3, "x y z\t1900\t1"),
]
WAVE_TWO = [
    ("s1", 1, f"{A} {B} {C}\t1901\t1"),  # re-delivered copy, far from the original
    ("s2", 0, f"{A} {B} {C}\t1900\t4"),
    ("s2", 1, f"{C} {D} {A}\t1900\tbad"),
    ("s2", 2, f"{A} {B} {D}\t1900\t3"),
]
SCHEMA = "shard string, offset bigint, value string"


def land(spark, rows, landing, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def batch_counts(spark):
    lines = spark.createDataFrame(WAVE_ONE + WAVE_TWO, SCHEMA)
    return {(r.w1, r.w2, r.w3): r.n3 for r in trigram_counts(corpus_records(lines)).collect()}


REQUESTS = "request_id bigint, requested_at timestamp, context string, k int"
NOON = dt.datetime(2026, 1, 10, 12, 30)


def test_hourly_volume_counts_late_and_retried_requests_once(spark):
    folder = new_run_folder(spark, "test-volume")
    late = NOON - dt.timedelta(days=90)
    # Made-up requests: the second file repeats one of the first and holds one 90 days older.
    waves = [[(1, NOON, "א ב", 5), (1, NOON, "א ב", 5), (2, NOON, "x", None)], [(1, NOON, "א ב", 5), (3, late, "א ב", 1)]]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, REQUESTS).coalesce(1).write.parquet(f"{folder}/stage/{i}")
        start_hourly_volume(spark, f"{folder}/stage/*", f"{folder}/hourly", f"{folder}/ck").awaitTermination()
    got = sorted((r.window_start, r.requests, r.usable) for r in read_hourly_volume(spark, f"{folder}/hourly").collect())
    assert got == [(late.replace(minute=0), 1, 1), (NOON.replace(minute=0), 2, 1)]


def test_late_and_retried_requests_are_answered_once(spark):
    folder = new_run_folder(spark, "test-serve")
    ranked = spark.createDataFrame([(A, B, 1, C, 0.5), (A, B, 2, D, 0.25)], "w1 string, w2 string, rank bigint, w3 string, probability double")
    late = NOON - dt.timedelta(days=90)
    waves = [[(1, NOON, f"{A} {B}", None), (2, NOON, f" {A}\t{B}", 1)], [(1, NOON, f"{A} {B}", None), (3, late, f"{A} {B}", 1), (4, late, "x y", 1)]]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, REQUESTS).coalesce(1).write.parquet(f"{folder}/stage/{i}")
        start_serving(spark, f"{folder}/stage/*", ranked, f"{folder}/answers", f"{folder}/ck").awaitTermination()
    got = sorted(tuple(r) for r in read_answers(spark, f"{folder}/answers").collect())
    assert got == [(1, 1, C, 0.5), (1, 2, D, 0.25), (2, 1, C, 0.5), (3, 1, C, 0.5)]


def test_trending_contexts_fade_by_their_own_time(spark, tmp_path):
    """Made-up requests: late ones, retries and restarts change nothing."""
    schema = "request_id bigint, requested_at timestamp, context string, k int"
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    old = [(i, at(1, 12), "a b", 5) for i in range(4)]
    new = [(10, at(3, 12), " c  d ", 5), (11, at(3, 0), "c d", None), (12, at(4, 12), "one", 5), (13, None, "a b", 1)]
    waves = [[*old[:2], new[0]], [old[0], *new[1:3]], [*old[1:], new[0]]]
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(f"{tmp_path}/landing")
        start_trending_contexts(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    found = read_trending_contexts(spark, f"{tmp_path}/table").collect()
    # Ages in days at noon of the fourth, the time of the latest request, though that one is unusable.
    assert [(r["rank"], r.context) for r in found] == [(1, "c d"), (2, "a b")]
    assert [r.demand for r in found] == pytest.approx([2**-1 + 2**-1.5, 4 * 2**-3])
