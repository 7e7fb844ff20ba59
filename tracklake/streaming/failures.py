"""Failure events as a stream: alerts and hourly failure counts.

Both jobs read landed failure events with ``readStream`` and keep their
progress (source offsets and operator state) in a checkpoint folder, so a
stopped job resumes where it stopped.  Events can land days late and be
delivered again at any time, so there is no watermark: the ids of all events
seen stay in the de-duplication state, which RocksDB keeps on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.config import prepare_session
from tracklake.functions.times import utc_hour
from tracklake.operators import failures as FL
from tracklake.schemas import TASK_FAILURES
from tracklake.sinks.staging import exists

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_events(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Failure events landed under ``source`` (a folder or file of parquet) as a stream."""
    reader = spark.readStream.schema(TASK_FAILURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        # A table landed as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once, within and across micro-batches and restarts."""
    events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    return events.dropDuplicates(["event_id"])


def start_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start rendering alerts from ``source`` into the parquet folder ``sink``.

    The file sink commits each micro-batch in its own log, so a batch
    replayed after a failure is written once; with the de-duplication
    state in ``checkpoint`` the sink holds one row per event.
    """
    prepare_session(spark)
    events = distinct_events(read_events(spark, source, max_files_per_trigger))
    writer = (
        FL.alerts(events)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Committed alerts of a sink written by :func:`start_alerts`."""
    return spark.read.parquet(sink)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Failures per job, UTC hour of execution time and task."""
    return (
        events.where(F.col("execution_date").isNotNull())
        .groupBy("dag_id", utc_hour(F.col("execution_date")).alias("window_start"), "task_id")
        .agg(F.count("*").alias("failures"))
    )


def _add_counts(sink: str):
    """foreachBatch writer: add a batch's counts in a folder of their own, then commit them by a marker.

    A replayed batch adds a second folder and marker, of which readers take
    one, so nothing is deleted or counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        hourly_counts(batch).write.parquet(f"{sink}/counts/attempt=a{attempt}")
        marker = batch.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(f"a{attempt}").alias("attempt"))
        marker.write.mode("append").parquet(f"{sink}/commits")

    return write


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start adding the hourly failure counts of ``source`` to ``sink``.

    Every micro-batch adds the counts of its own new events, whatever hours
    they belong to; :func:`read_hourly_counts` adds them up.
    """
    prepare_session(spark)
    writer = (
        distinct_events(read_events(spark, source, max_files_per_trigger))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_add_counts(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Failures and distinct tasks per job and hour, from a sink of :func:`start_hourly_counts`."""
    if exists(spark, f"{sink}/commits"):
        live = spark.read.parquet(f"{sink}/commits").groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        counts = spark.read.parquet(f"{sink}/counts").join(live, "attempt")
    else:
        counts = spark.createDataFrame([], "dag_id string, window_start timestamp, task_id string, failures bigint")
    tasks = counts.groupBy("dag_id", "window_start", "task_id").agg(F.sum("failures").alias("failures"))
    return (
        tasks.groupBy("dag_id", "window_start")
        .agg(F.sum("failures").alias("failures"), F.count("task_id").alias("tasks"))
        .select("dag_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "failures", "tasks")
    )
