"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept.  ``run`` writes every stage's result to the
shared folder of the session and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bombsight.llm import mixing, near_duplicates, packing, quality, toxicity
from bombsight.llm.labelled import held_out
from bombsight.session import new_run_dir
from bombsight.sources.tables import read_table

LEAST_QUALITY = 0.3
MOST_TOXICITY = 0.5
#: Share of common word shingles, in a hundred, from which texts are near copies.
NEAR_COPY_PERCENT = 80
#: Sequences that a packing task may begin only to keep repeats of a document apart, of some 8,000.
SPARE_SEQUENCES = 64


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out())


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose passages score as good text."""
    model = quality.fit_quality(read_table(spark, data_dir, "documents"), _labels(spark, data_dir))
    return quality.score_quality(docs, model, "quality_score").where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), _labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model, "toxic_score").where(F.col("toxic_score") < MOST_TOXICITY).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id.

    Ids may repeat, so rows are told apart by a key of their own.  Of texts without words,
    which are copies of nothing, one row for each id and text stays.
    """
    folder = new_run_dir(spark, "near-duplicates")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(f"{folder}-rows")
    rows = spark.read.parquet(f"{folder}-rows")
    found = near_duplicates.find_near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), folder, NEAR_COPY_PERCENT)
    group = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    blank = F.when(~F.col("text").rlike(r"[^ \t-\r]"), F.col("text"))
    placed = found.select(F.col("doc_id").alias("row_key"), group.alias("group")).join(
        rows.select("row_key", "doc_id", blank.alias("blank")), "row_key"
    )
    own_id = F.when(F.col("group").isNull(), F.col("doc_id")).alias("own_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    chosen = placed.groupBy("group", own_id, "blank").agg(first).select("first.row_key")
    return rows.join(chosen, "row_key", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to smoothed source weights, in random order."""
    return mixing.mix_sources(docs, new_run_dir(spark, "mix-rates")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences, in random order.

    Repeats of a document go to different sequences.
    """
    return packing.shuffle_sequences(packing.pack(packing.tokenize(docs), apart=SPARE_SEQUENCES))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
