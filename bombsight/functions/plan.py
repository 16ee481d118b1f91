"""Plan helpers that keep parsed columns from being recomputed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, label: str) -> DataFrame:
    """Fence computed columns off from predicate pushdown with a row-count metric.

    A later filter on a computed column would otherwise be pushed below the
    projection that computes it, evaluating the parse again inside the
    filter (and, for array lambdas, once per reference).  The observed count
    also reports how many rows each stage produced.
    """
    return df.observe(f"{label}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Narrow ``rows``, marked for broadcasting when a count finds at most ``max_rows``.

    The other side of the join then stays where it is.  Beyond the bound the join is
    left to the optimizer.  The rows are counted, so pass a stored table.
    """
    return F.broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before CPU-heavy per-row parsing.

    Large inputs already come in many file splits and are returned as they
    are.  A small input stored as one unsplittable row group would otherwise
    be parsed by a single task; it is repartitioned round-robin (no key, so
    no skew) to the default parallelism.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
