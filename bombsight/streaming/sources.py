"""Streaming sources: the review topic and streams of stored reviews.

Deployed, the topic is Kafka (``format="kafka"`` with ``subscribe`` and
``startingOffsets=earliest``; the message value is cast to text and the key is
ignored).  A folder of Parquet files with the topic's columns is read the same
way, which is how tests replay a topic.

Each micro-batch saves its state and may rewrite a whole result, so what already
lies in a folder is taken in a few large micro-batches, however many files it fills.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bombsight.session import file_system
from bombsight.sources.tables import MESSAGE_SCHEMA, REVIEW_SCHEMA

BACKLOG_BATCHES = 4
ALL_FILES = 2**31 - 1  # files_per_trigger that takes everything found in one micro-batch


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """Kafka review topic from its earliest offset as ``msg_offset, msg_ts, value``."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**(options or {}))
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"), F.col("value").cast("string").alias("value")
    )


def backlog_share(spark: SparkSession, path: str) -> int:
    """Files for each micro-batch, so that those now at ``path`` make fewer than twice ``BACKLOG_BATCHES``."""
    files, place = file_system(spark, path)
    return max(1, files.getContentSummary(place).getFileCount() // BACKLOG_BATCHES)


def read_table_stream(spark: SparkSession, folder: str, table: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` found in ``folder``.

    ``folder`` may hold ``<table>.parquet`` (one file or a folder of parts)
    among other tables; only the files of ``table`` are read.  Without
    ``files_per_trigger`` the files found now are shared among a few micro-batches.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    files_per_trigger = files_per_trigger or backlog_share(spark, path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        # A single file: stream its folder, keeping only that file.
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.option("pathGlobFilter", "*.parquet").parquet(path)


def read_review_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Review messages as a stream: ``msg_offset, msg_ts, value``, nothing parsed."""
    return read_table_stream(spark, folder, "review_messages", MESSAGE_SCHEMA, files_per_trigger).select(
        "msg_offset", "msg_ts", "value"
    )


def read_text_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The topic as plain text lines (one column ``value``)."""
    return read_review_stream(spark, folder, files_per_trigger).select(F.col("value").cast("string").alias("value"))


def read_review_table_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stored enriched reviews as a stream, in any order and in several batches."""
    return read_table_stream(spark, folder, "review_index", REVIEW_SCHEMA, files_per_trigger)
