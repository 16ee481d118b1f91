"""Replay-safe streaming sinks.

* Append streams use the Parquet file sink with a checkpoint: a restart never
  repeats or loses a row.  Its readers follow a log of its own files, so batch jobs
  must not write to the same folder.
* Streams that share the review table with batch jobs append every micro-batch once.
* Complete-mode aggregates write each trigger's whole table to its own
  ``batch_id=N`` folder (overwritten if the batch is replayed); the current
  snapshot is the highest finished batch, also when it has no rows.  Of its own
  snapshots a running query keeps the last two, so a reader can finish.
* Update-mode aggregates write each trigger's changed rows to ``batch_id=N``;
  the current table is the newest row of each key.

Every sink folder and checkpoint lives under one run folder.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bombsight.session import file_system
from bombsight.sources.review_table import append_once

BATCH_COLUMN = "batch_id"
KEPT_SNAPSHOTS = 2


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def foreach_batch(stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append",
                  available_now: bool = True, processing_time: str | None = "3 seconds") -> StreamingQuery:
    """Call ``update`` with every micro-batch and its number; after a failure it may get the same batch again."""
    return _start(stream.writeStream.outputMode(mode).foreachBatch(update), checkpoint, available_now, processing_time)


def append_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 available_now: bool = True, processing_time: str | None = "3 seconds") -> StreamingQuery:
    """Exactly-once append of a stream to a Parquet folder."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, available_now, processing_time)


def publish(stream: DataFrame, checkpoint: str, fmt: str = "kafka", options: dict[str, str] | None = None,
            available_now: bool = True, processing_time: str | None = "3 seconds") -> StreamingQuery:
    """Append ``key`` and ``value`` to a topic named by ``fmt`` and its ``options``.

    For Kafka the options are ``kafka.bootstrap.servers`` and ``topic``; it may receive a
    message twice after a restart, so readers keep one message per key.
    """
    writer = stream.select("key", "value").writeStream.format(fmt).outputMode("append").options(**(options or {}))
    return _start(writer, checkpoint, available_now, processing_time)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def append_to_table(stream: DataFrame, table: str, staging: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = "3 seconds") -> StreamingQuery:
    """Exactly-once append of a stream to a catalog table that batch jobs may append to as well.

    ``staging`` and ``checkpoint`` belong together: a batch that runs again after a failure
    finds what it has staged before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_once(batch, table, _batch_folder(staging, batch_id))

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def snapshot_batches(stream: DataFrame, path: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None,
                     available_now: bool = True, processing_time: str | None = "3 seconds") -> StreamingQuery:
    """Complete mode: every trigger writes the whole (finished) aggregate."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        out.write.mode("overwrite").parquet(_batch_folder(path, batch_id))
        written.append(batch_id)
        while len(written) > KEPT_SNAPSHOTS:
            files, old = file_system(batch.sparkSession, _batch_folder(path, written.pop(0)))
            files.delete(old, True)

    writer = stream.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


def update_batches(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = "3 seconds") -> StreamingQuery:
    """Update mode: every trigger writes only the rows it changed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(path, batch_id))

    writer = stream.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, processing_time)


def latest_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The snapshot of the highest finished batch (empty when none was written)."""
    files, root = file_system(spark, path)
    folders = [f.getPath() for f in files.listStatus(root)] if files.exists(root) else []
    names = [f.getName() for f in folders if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
    finished = [int(n.partition("=")[2]) for n in names if n.startswith(f"{BATCH_COLUMN}=")]
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_batch_folder(path, max(finished)))


def latest_rows(spark: SparkSession, path: str, schema, key: list[str]) -> DataFrame:
    """Newest version of each key over all update batches."""
    names = [f.name for f in schema.fields]
    batches = spark.read.schema(_with_batch(schema)).parquet(path)
    rest = [c for c in names if c not in key]
    return (
        batches.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.col(BATCH_COLUMN)).alias("_row"))
        .select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])
        .select(*names)
    )
