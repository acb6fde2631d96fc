"""Streaming lookups against a built model, and hourly request volume.

Requests arrive as Parquet files of ``request_id, requested_at, context, k``; some arrive
late and some are retried (exact copies, same ``request_id``). Both streams write to
upsert tables keyed by the request, where a retry or a replayed micro-batch writes the
same rows again. So no request is ever too late, and no state is kept about those seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trigram_lm.functions.text import context_words
from trigram_lm.plans.request_jobs import answer_requests, context_sizes, normalised_requests
from trigram_lm.sources.stages import materialize
from trigram_lm.streaming.upsert import UpsertTable, start_stream

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, context string, k int"
ANSWER_KEYS = ("request_id", "rank")
FILES_PER_BATCH = 1000
COMPACT_EVERY = 20  # batches between snapshots of the tables


def request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lookup requests arriving as Parquet files in ``source_dir``, oldest first."""
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _usable(context: str = "context") -> Column:
    words = context_words(context)
    ok = (F.size(words) == 2) & (F.length(F.get(words, 0)) > 0) & (F.length(F.get(words, 1)) > 0)
    return F.coalesce(ok, F.lit(False))


def _start(requests: DataFrame, sink, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = requests.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_stream(writer, requests.sparkSession, rocksdb=False)


def start_serving(
    spark: SparkSession,
    source_dir: str,
    ranked: DataFrame,
    answers_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Starts answering requests from ``ranked`` (``w1, w2, rank, w3, probability``).

    Each micro-batch is joined as a batch, so Spark splits contexts that many requests
    ask for. The number of continuations of every context is saved once at the start.
    """
    table = UpsertTable(answers_dir, ANSWER_KEYS)
    sizes = materialize(context_sizes(ranked), "context-sizes")
    upsert = table.sink(COMPACT_EVERY)

    def answer(batch: DataFrame, batch_id: int) -> None:
        upsert(answer_requests(normalised_requests(batch), ranked, sizes), batch_id)

    return _start(request_stream(spark, source_dir, files_per_batch), answer, checkpoint_dir, available_now)


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    """All answers so far: ``request_id, rank, w3, probability``, each once."""
    return UpsertTable(answers_dir, ANSWER_KEYS).read(spark).select(*ANSWER_KEYS, "w3", "probability")


def start_hourly_volume(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Starts keeping one small row per request, from which the hours are counted."""
    requests = request_stream(spark, source_dir, files_per_batch)
    rows = requests.select("request_id", "requested_at", _usable().alias("usable"))
    return _start(rows, UpsertTable(table_dir, ["request_id"]).sink(COMPACT_EVERY), checkpoint_dir, available_now)


def read_hourly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current hourly counts ``window_start, requests, usable``, each request once."""
    once = UpsertTable(table_dir, ["request_id"]).read(spark)
    return once.groupBy(F.date_trunc("hour", "requested_at").alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"), F.count_if("usable").cast("bigint").alias("usable")
    )


DAY_SECONDS = 86_400
HALF_LIFE_DAYS = 1.0


def running_demand(requests: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Streaming ``context, day, weight, latest``: each request counted once, by its own time.

    A request's weight is 1 at the start of its day and doubles with every half-life, so
    weights add up in any order and nothing has to decay while it is stored. Unusable
    requests are kept under a null context for their time alone.
    """
    once = requests.dropDuplicates(["request_id"])
    seconds = F.unix_micros("requested_at") / F.lit(1e6)
    day = F.floor(seconds / DAY_SECONDS)
    context = F.when(_usable(), F.concat_ws(" ", context_words("context")))
    weight = F.pow(F.lit(2.0), (seconds / DAY_SECONDS - day) / half_life_days)
    return once.groupBy(context.alias("context"), day.alias("day")).agg(F.sum(weight).alias("weight"), F.max("requested_at").alias("latest"))


def start_trending_contexts(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Starts keeping the demand for every context, one row per context and day."""
    demand = running_demand(request_stream(spark, source_dir, files_per_batch))
    sink = UpsertTable(table_dir, ("context", "day")).sink(COMPACT_EVERY)
    writer = demand.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_stream(writer, spark, state_partitions)


def read_trending_contexts(spark: SparkSession, table_dir: str, top: int = 20, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """``rank, context, demand``: the contexts most wanted at the time of the latest request.

    A request counts half as much after every half-life; ties go by context.
    """
    days = UpsertTable(table_dir, ("context", "day")).read(spark).where("day is not null")  # undated requests weigh nothing
    now = days.agg(F.unix_micros(F.max("latest")) / F.lit(1e6 * DAY_SECONDS)).scalar()
    faded = F.col("weight") * F.pow(F.lit(2.0), (F.col("day") - now) / half_life_days)
    demand = days.where("context is not null").groupBy("context").agg(F.sum(faded).alias("demand"))
    order = (F.col("demand").desc(), F.col("context"))
    leaders = demand.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "context", "demand")
