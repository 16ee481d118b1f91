"""Mix sources to target weights by repeating documents a random number of times.

Each source has a repetition rate: its target share of the mix over its share of the
corpus.  A document appears as often as a Poisson variable with that mean says, read off
the inverted distribution at a hash of the document, so a rerun gives the same mix without
coordination between tasks.  The copies are then shuffled over the whole data set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMOOTHING = 0.7


def poisson_steps(rate: float) -> tuple[int, np.ndarray]:
    """The Poisson distribution function where it rises from 0 to 1 in double precision, and its first place there.

    Its length grows with the square root of the rate.
    """
    spread = 12 * math.sqrt(rate) + 40
    first = max(0, int(rate - spread))
    k = np.arange(first, int(rate + spread))
    factorials = math.lgamma(first + 1) + np.append(0.0, np.cumsum(np.log(k[1:])))
    logs = k * np.log(rate) - rate - factorials if rate else np.where(k == 0, 0.0, -np.inf)
    return first, np.minimum(np.cumsum(np.exp(logs)), 1.0)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """``mix_source``, ``rate`` and the steps of its Poisson distribution from ``first`` on, for every source.

    Sizes are characters over all documents.  Without ``weights`` a source's target weight
    is its size to the power 0.7, which lifts small sources; with them, sources that are not
    named get none.  The mix has ``epochs`` times as many characters as the corpus.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    sizes = docs.groupBy(source.alias("mix_source")).agg(
        F.sum(F.greatest(F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(1))).cast("double").alias("size")
    )
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(SMOOTHING)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "mix_source string, weight double")
        weighed = sizes.join(given, "mix_source", "left").fillna(0.0, ["weight"])
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    sums = totals.first()
    rate = F.col("weight") / F.lit(sums["all_weight"] or 1.0) * F.lit((sums["all_size"] or 0.0) * epochs) / F.col("size")

    def add_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            firsts, steps = zip(*map(poisson_steps, frame["rate"])) if len(frame) else ([], [])
            yield frame.assign(first=firsts, steps=steps)

    schema = "mix_source string, rate double, first bigint, steps array<double>"
    return weighed.select("mix_source", rate.alias("rate")).mapInPandas(add_steps, schema)


def mix_sources(
    docs: DataFrame, folder: str, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 11
) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled globally, with ``copy`` counting from 1.

    Needs doc_id, text and source; other columns are carried, one named ``copy`` is replaced.
    However small a source is, it is repeated as often as its weight asks for.  A null source counts as the source ''.  Rows that repeat in the input share their number
    of copies.  The rates, one row per source, are written to ``folder``, a new shared one, so
    that their size is known when they are joined: few sources are broadcast, many are not.
    """
    spark = docs.sparkSession
    repetition_rates(docs, weights, epochs).write.parquet(folder)
    rates = spark.read.parquet(folder)
    docs = docs.drop("copy")
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("row"), source.alias("mix_source"), draw.alias("draw")).join(rates, "mix_source")
    times = F.col("first") + F.size(F.filter("steps", lambda step: step <= F.col("draw")))
    copies = rows.select("row", times.alias("times")).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))
    keyed = copies.withColumn("key", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy", F.length("row.text")))
    return keyed.repartition("key").sortWithinPartitions("key").select("row.*", "copy")
