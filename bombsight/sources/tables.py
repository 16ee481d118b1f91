"""Table loading and the record schemas of the review workload.

Every table lives as ``<name>.parquet`` under one data folder.  Readers only
name the columns a job needs, so Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bombsight.functions.plan import spread

# Enriched review as stored in the review table.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("game", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("language", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("validity", T.StringType()),
        T.StructField("review", T.StringType()),
        T.StructField("compound", T.DoubleType()),
    ]
)
REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

# Raw message of the review topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Stored web page (review pages and details pages).
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("game", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "platforms",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
        ),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def review_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_index").select(*REVIEW_COLUMNS)


def review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's messages, spread over the cores for JSON parsing."""
    return spread(read_table(spark, data_dir, "review_messages").select("msg_offset", "msg_ts", "value"))


def game_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages, spread over the cores for HTML parsing."""
    return spread(read_table(spark, data_dir, "game_pages").select(*[f.name for f in PAGE_SCHEMA.fields]))


def catalog_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_games").select("id", "name", "platforms")
