"""Exact top-k per group that survives a hot group.

A plain ``row_number`` window sends every candidate of a group to one task.
When one game holds a third of all terms, that task holds a third of the
vocabulary.  Here candidates are first ranked inside ``(group, bucket)`` where
the bucket is a hash of the candidate's key, and only the best ``k`` of each
bucket reach the final per-group window.  The result is exact: the global
top-k is contained in the union of the per-bucket top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    bucket_key: list[str],
    buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (ties must be broken
    by ``order`` itself for a deterministic result)."""
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*bucket_key), F.lit(buckets)))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
