"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """(text, label) of at most ``per_class`` documents for each of the labels 0 and 1, and all labels' counts.

    The rows with the smallest hashes of their ids are taken, so the sample spreads over the
    whole table and is the same in every run.  Null labels and ids are ignored.  An id counts
    once, however often it repeats: with its smallest label and its first text in order.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label")).where(
        "labelled is not null and label in (0, 1)"
    ).groupBy("labelled").agg(F.min("label").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("labelled")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order, "labelled").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("labelled"), F.col("text").cast("string").alias("text"))
    found = texts.join(F.broadcast(chosen), "labelled").groupBy("labelled", "label").agg(F.min("text").alias("text"))
    return found.select("labelled", "text", "label"), counts
