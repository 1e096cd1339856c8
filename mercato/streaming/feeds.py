"""Building blocks of the streaming jobs: feed sources, run-to-completion and an
upsert log for aggregates.

Feeds are folders of Parquet files named ``<table>*.parquet`` (a data folder holding
``<table>.parquet`` is a feed of one file). Each job keeps its checkpoint beside its
output, so rerunning it with the same output folder resumes where the last run stopped
and reads only files that arrived since.

Aggregates are stateful streaming aggregations in update mode. ``UpsertLog`` appends
each micro-batch's changed rows, tagged with the batch id, to a table partitioned by
batch. A batch that is replayed after a crash is written again, whatever part of it had
landed before: the current value of every key is its row from the latest batch
(``latest_rows``), and a replay gives the same rows, so repeats change nothing.
``compact_log`` writes those rows to a snapshot so that later reads skip old batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mercato.sources.tables import SCHEMAS

BATCH = "_batch_id"


def read_feed(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The files of one source table in ``folder`` as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", f"{table}*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def checkpoint_of(out_folder: str, name: str) -> str:
    return f"{out_folder.rstrip('/')}/_checkpoints/{name}"


def run_stream(writer: DataStreamWriter, out_folder: str, name: str,
               interval: str | None = None) -> StreamingQuery | None:
    """Without ``interval``: process every file available now, in as many micro-batches
    as the source allows, then stop. With ``interval`` (e.g. ``"1 minute"``): start the
    query on a processing-time trigger and return it, running until stopped. Either way
    progress is kept in the checkpoint, so the next start resumes where this one ended."""
    named = (
        writer.option("checkpointLocation", checkpoint_of(out_folder, name))
        .queryName(f"{name}_{os.path.basename(out_folder.rstrip('/'))}".replace("-", "_"))
    )
    if interval:
        return named.trigger(processingTime=interval).start()
    named.trigger(availableNow=True).start().awaitTermination()
    return None


def append_files(stream: DataFrame, out_folder: str, name: str, interval: str | None = None) -> str:
    """Append a stream to a Parquet table with Spark's file sink, whose commit log makes
    every micro-batch land exactly once. Returns the table's path."""
    path = f"{out_folder.rstrip('/')}/{name}"
    _make_readable(stream, path)
    run_stream(stream.writeStream.format("parquet").option("path", path).outputMode("append"),
               out_folder, name, interval)
    return path


def _make_readable(stream: DataFrame, path: str) -> None:
    """Leave a file without rows in a new folder, so that the table can be read before the
    first batch has arrived."""
    stream.sparkSession.createDataFrame([], stream.schema).write.mode("ignore").parquet(path)


class UpsertLog:
    """``foreachBatch`` sink appending each batch's changed rows, or what ``prepare`` makes of
    them, with their batch id."""

    def __init__(self, path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.path, self.prepare = path, prepare or (lambda batch: batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.prepare(batch).withColumn(BATCH, F.lit(batch_id)).write.mode("append").partitionBy(BATCH).parquet(self.path)


def upsert_stream(stream: DataFrame, out_folder: str, name: str, interval: str | None = None,
                  prepare: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Run an aggregating stream in update mode into an upsert log; returns its path.
    ``prepare`` turns each batch into the rows to log."""
    path = f"{out_folder.rstrip('/')}/{name}"
    _make_readable(prepare(stream) if prepare else stream, f"{path}/{BATCH}=-1")
    run_stream(stream.writeStream.outputMode("update").foreachBatch(UpsertLog(path, prepare)), out_folder, name, interval)
    return path


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + [BATCH]])


def latest_rows(spark: SparkSession, path: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """The current row of every key (nulls are keys too): its row from the latest batch.
    With a ``snapshot`` written by :func:`compact_log`, only the log's batches after the
    snapshot are read (the batch partitions prune the rest)."""
    log = spark.read.parquet(path)
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        upto = snap.select(F.max(BATCH)).scalar()
        log = snap.unionByName(log.where(F.col(BATCH) > upto))
    return _latest(log, keys).drop(BATCH)


def compact_log(spark: SparkSession, path: str, keys: list[str], snapshot: str,
                previous: str | None = None) -> str:
    """Write the latest row of every key, with its batch id, to a new ``snapshot``
    folder, starting from an earlier snapshot when given. Later reads start from it
    instead of the whole log; nothing is deleted."""
    log = spark.read.parquet(path)
    if previous is not None:
        snap = spark.read.parquet(previous)
        upto = snap.select(F.max(BATCH)).scalar()
        log = snap.unionByName(log.where(F.col(BATCH) > upto))
    _latest(log, keys).write.parquet(snapshot)
    return snapshot
