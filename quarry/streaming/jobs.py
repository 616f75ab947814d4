"""Structured Streaming jobs: raw-log ingest, live article statistics and live replay.

Every job writes through ``foreachBatch`` into folders named by batch id,
overwriting on a retry, so a micro-batch that is replayed after a failure
writes the same files again instead of adding rows: with the checkpoint this
gives exactly-once tables.  A stopped job started again with the same output
folder resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.operators.learners import Catalogue, UCB1Learner, features_matrix, prepare
from quarry.operators.replay import replay_events, segment_of
from quarry.plans.common import catalogue
from quarry.session import scratch_path, ship_package
from quarry.sources.click_log import parse_log_lines, valid_click_events
from quarry.sources.tables import CLICK_EVENTS, LOG_LINES

EVENT_COLUMNS = ["log_file", "line_no", "ts", "features", "action", "clicked", "candidates"]


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks instead of in their memory.

    A stream that goes on from a checkpoint keeps the store that it began with.
    """
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def _run(query_builder, checkpoint: str, available_now: bool = True, max_batches: int | None = None):
    """Start a stream and wait for it; ``max_batches`` stops it early (used to test restarts)."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now and max_batches is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(processingTime="0 seconds").start()
        while True:
            q.processAllAvailable() if max_batches is None else q.awaitTermination(0.2)
            progress = q.recentProgress
            done = [p for p in progress if p.get("numInputRows", 0) > 0]
            if max_batches is None or len(done) >= max_batches or not q.isActive:
                break
        q.stop()
    if q.exception():
        raise q.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The batches written so far; none when the first one has not made the folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---- ingest ------------------------------------------------------------------------

EVENTS_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("ts", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("action", T.IntegerType()), T.StructField("clicked", T.BooleanType()),
    T.StructField("candidates", T.ArrayType(T.IntegerType()))])

REJECTS_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def _file_stream(spark: SparkSession, schema: T.StructType, source_dir: str, file_glob: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_stream_ingest(spark: SparkSession, source_dir: str, out_path: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Ingest raw-line Parquet files (log_file, line_no, line) arriving in ``source_dir``.

    Valid events are appended to ``<out_path>/events`` and rejected lines to
    ``<out_path>/rejects``; progress lives in ``<out_path>/_checkpoint``.  No
    seq is assigned, because a later file may sort earlier.  Returns the
    event table so far.
    """
    lines = _file_stream(spark, LOG_LINES, source_dir, file_glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events, rejects = parse_log_lines(batch)
        _write_batch(events.select(*EVENT_COLUMNS), f"{out_path}/events", batch_id)
        _write_batch(rejects, f"{out_path}/rejects", batch_id)

    _run(lines.writeStream.foreachBatch(handle), f"{out_path}/_checkpoint", max_batches=max_batches)
    return _read_batches(spark, f"{out_path}/events", EVENTS_SCHEMA).select(*EVENT_COLUMNS)


def stream_click_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines ingested as a stream into an event table, rejects quarantined."""
    return run_stream_ingest(spark, data_dir, scratch_path(spark, "stream-ingest"), "log_lines.parquet")


# ---- live article statistics ----------------------------------------------------------

STATS_SCHEMA = T.StructType([
    T.StructField("article_id", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("clicks", T.LongType())])


def _valid_unique_events(spark: SparkSession, source_dir: str, file_glob: str,
                         max_files_per_trigger: int | None) -> DataFrame:
    events = _file_stream(spark, CLICK_EVENTS, source_dir, file_glob, max_files_per_trigger)
    # A line delivered twice counts once whenever the copies arrive: the
    # de-duplication state is keyed by line and spread over the state store.
    return events.where(valid_click_events(events)).dropDuplicates(["log_file", "line_no"])


def run_stream_arm_stats(spark: SparkSession, source_dir: str, out_path: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Keep (article_id, n, clicks, mean) current as click-event files arrive.

    Each micro-batch appends the articles whose counts changed, tagged with
    the batch id; the current table is the latest row per article.
    """
    events = _valid_unique_events(spark, source_dir, file_glob, max_files_per_trigger)
    counts = events.groupBy(F.col("shown_article").alias("article_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("clicked").alias("clicks"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_path}/changes", batch_id)

    with _state_on_disk(spark):
        _run(counts.writeStream.outputMode("update").foreachBatch(handle), f"{out_path}/_checkpoint", max_batches=max_batches)
    return current_arm_stats(spark, f"{out_path}/changes")


def current_arm_stats(spark: SparkSession, changes_path: str) -> DataFrame:
    changes = _read_batches(spark, changes_path, T.StructType(STATS_SCHEMA.fields + [T.StructField("batch", T.IntegerType())]))
    latest = changes.groupBy("article_id").agg(F.max_by(F.struct("n", "clicks"), "batch").alias("s"))
    return latest.select("article_id", F.col("s.n").alias("n"), F.col("s.clicks").alias("clicks"),
                         (F.col("s.clicks") / F.col("s.n")).alias("mean"))


def stream_arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article shows and clicks kept current as click events stream in."""
    return run_stream_arm_stats(spark, data_dir, scratch_path(spark, "stream-arm-stats"), "click_events.parquet")


# ---- live per-segment replay --------------------------------------------------------------

REPLAY_OUT = T.StructType([
    T.StructField("segment", T.IntegerType()), T.StructField("lines", T.LongType()),
    T.StructField("evaluations", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("late", T.LongType())])

REPLAY_STATE = T.StructType([
    T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("n", T.ArrayType(T.DoubleType())),
    T.StructField("hits", T.ArrayType(T.DoubleType())), T.StructField("lines", T.LongType()),
    T.StructField("evaluations", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("late", T.LongType()), T.StructField("last_file", T.StringType()),
    T.StructField("last_line", T.LongType())])


def _replay_fn(bc):
    def fn(key, batches, state):
        cat: Catalogue = bc.value
        learner = UCB1Learner(cat)
        lines, evals, clicks, late, last = 0, 0, 0, 0, None
        if state.exists:
            ids, n, hits, lines, evals, clicks, late, *last = state.get
            # Map stored statistics onto the current catalogue order by article id.
            idx = cat.lookup(np.asarray(ids, dtype=np.int64))
            ok = idx >= 0
            learner.n[idx[ok]] = np.asarray(n)[ok]
            learner.clicks[idx[ok]] = np.asarray(hits)[ok]
            learner.total = float(learner.n.sum())
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["log_file", "line_no"], kind="mergesort")
        if last is not None:
            past = (pdf["log_file"] < last[0]) | ((pdf["log_file"] == last[0]) & (pdf["line_no"] <= last[1]))
            late += int(past.sum())
            pdf = pdf[~past]
        if len(pdf):
            lens = pdf["candidates"].map(len).to_numpy()
            values = np.concatenate(pdf["candidates"].to_list()).astype(np.int64)
            p = prepare(np.concatenate([[0], np.cumsum(lens)]), values, np.ones(len(values), dtype=bool), cat)
            clicked = pdf["clicked"].to_numpy(dtype=bool)
            hits = replay_events(learner, p, features_matrix(pdf["features"]), pdf["action"].to_numpy(dtype=np.int64), clicked, cat)
            lines, evals, clicks = lines + len(pdf), evals + int(hits.sum()), clicks + int((hits & clicked).sum())
            last = pdf["log_file"].iloc[-1], int(pdf["line_no"].iloc[-1])
        state.update((cat.ids.tolist(), learner.n.tolist(), learner.clicks.tolist(), lines, evals, clicks, late, *last))
        yield pd.DataFrame([(int(key[0]), lines, evals, clicks, late)],
                           columns=["segment", "lines", "evaluations", "clicks", "late"])
    return fn


def run_stream_replay(spark: SparkSession, source_dir: str, cat: Catalogue, out_path: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Per-segment UCB1 replay on arriving click-event files, with running counters.

    Within a segment, events are processed in (log_file, line_no) order; a
    row at or before the segment's last processed line when it arrives is
    counted as late and dropped; repeated deliveries are dropped before that
    without counting.  The learner and counters of each segment live in the
    streaming state, so a restart continues with the same learners.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(cat)
    events = _valid_unique_events(spark, source_dir, file_glob, max_files_per_trigger)
    seg = events.select(segment_of(F.col("user_features")).alias("segment"), "log_file", "line_no",
                        F.col("user_features").alias("features"), F.col("shown_article").alias("action"),
                        "clicked", "candidates")
    counters = seg.groupBy("segment").applyInPandasWithState(
        _replay_fn(bc), REPLAY_OUT, REPLAY_STATE, "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_path}/counters", batch_id)

    with _state_on_disk(spark):
        _run(counters.writeStream.outputMode("update").foreachBatch(handle), f"{out_path}/_checkpoint", max_batches=max_batches)
    return current_replay_counters(spark, f"{out_path}/counters")


def current_replay_counters(spark: SparkSession, path: str) -> DataFrame:
    rows = _read_batches(spark, path, T.StructType(REPLAY_OUT.fields + [T.StructField("batch", T.IntegerType())]))
    latest = rows.groupBy("segment").agg(F.max_by(F.struct("lines", "evaluations", "clicks", "late"), "batch").alias("s"))
    return latest.select("segment", "s.lines", "s.evaluations", "s.clicks",
                         F.when(F.col("s.evaluations") > 0, F.col("s.clicks") / F.col("s.evaluations")).alias("ctr"),
                         "s.late")


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment UCB1 replay on streamed click events, with running counters and late rows."""
    return run_stream_replay(spark, data_dir, catalogue(spark, data_dir), scratch_path(spark, "stream-replay"),
                             "click_events.parquet")
