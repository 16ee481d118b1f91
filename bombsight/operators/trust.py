"""How far accounts and adjusted ratings can be relied on."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bombsight.functions.plan import broadcast_if_small
from bombsight.operators.enrich import TROLL
from bombsight.operators.timeline import DEFAULT_RULE, BombRule, bomb_rows, rating_reliability
from bombsight.session import stored

# Tasks get the code of this module itself, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_ROUNDS = 50
#: Rounds end when no game's score moves further.
SMALL_CHANGE = 0.01


def reviewer_trust(reviews: DataFrame) -> DataFrame:
    """kind ('account' or 'game'), id, n_reviews and value: the trust of accounts and the scores they give games.

    An account whose ratings lie close to the scores of its games is trusted more, and trusted
    accounts weigh more in the scores.  Both are computed in turn until no score changes by more
    than ``SMALL_CHANGE``, for ``MOST_ROUNDS`` rounds at most.  Stored repeats of a review count once.

    Ratings are summed per account and game once; the rounds run on these sums, kept dealt by
    account so that only a row per game and task is shuffled in a round.
    """
    once = reviews.select("review_id", "game", "name", "rating").where("rating is not null").distinct()
    sums = once.groupBy("name", "game").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")
    )
    dealt = stored(sums, "rating-sums").repartition("name").persist()
    scores = stored(dealt.groupBy("game").agg(F.sum("n").alias("n_reviews"), (F.sum("total") / F.sum("n")).alias("score")), "scores")
    by_account = Window.partitionBy("name")
    for _ in range(MOST_ROUNDS):
        apart = F.col("squares") - 2 * F.col("score") * F.col("total") + F.col("n") * F.col("score") * F.col("score")
        mean = F.greatest(F.sum(apart).over(by_account) / F.sum("n").over(by_account), F.lit(0.0))
        known = broadcast_if_small(scores.select("game", "score"))
        trusted = dealt.join(known, "game").select("name", "game", "n", "total", (1 / (1 + mean)).alias("trust"))
        weighted = trusted.groupBy("game").agg((F.sum(F.col("trust") * F.col("total")) / F.sum(F.col("trust") * F.col("n"))).alias("new"))
        moved = stored(scores.join(weighted, "game").select("game", "n_reviews", F.col("new").alias("score"), F.abs(F.col("new") - F.col("score")).alias("change")), "scores")
        scores = moved.drop("change")
        if moved.where(F.col("change") > SMALL_CHANGE).isEmpty():
            break
    accounts = stored(trusted.groupBy("name").agg(F.sum("n").alias("n_reviews"), F.first("trust").alias("value")), "trust")
    dealt.unpersist()
    games = scores.select(F.lit("game").alias("kind"), F.col("game").alias("id"), "n_reviews", F.col("score").alias("value"))
    return accounts.select(F.lit("account").alias("kind"), F.col("name").alias("id"), "n_reviews", "value").unionByName(games)


REDRAWS = 1000
LOW_QUANTILE, HIGH_QUANTILE = 0.025, 0.975
#: Chances that a Poisson draw with mean 1 is at most 0, 1, 2, ...
POISSON_STEPS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def account_weights(accounts: np.ndarray) -> np.ndarray:
    """A Poisson weight with mean 1 for every account hash and redraw, the same in every run."""
    turns = np.arange(1, REDRAWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = accounts.view(np.uint64)[:, None] + turns
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(POISSON_STEPS, ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


def _redraw_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted rating sums and counts of all redraws for the games of a task, once per game if it has few."""
    found: dict[str | None, np.ndarray] = {}

    def emptied() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([sums.ravel() for sums in found.values()], pa.list_(pa.int64()))], names=["game", "sums"]
        )
        found.clear()
        return rows

    for batch in batches:
        games = np.array(batch["game"].to_pylist(), object)
        numbers = [batch[name].to_numpy() for name in ("account", "total", "n")]
        for game in set(games):
            mine = np.flatnonzero(games == game)
            for start in range(0, len(mine), 1000):
                account, total, n = (column[mine[start : start + 1000]] for column in numbers)
                weights = account_weights(account)
                found[game] = found.get(game, 0) + np.stack([total @ weights, n @ weights])
            if len(found) >= 100:
                yield emptied()
    yield emptied()


def _interval(parts: pd.DataFrame) -> pd.DataFrame:
    """The quantiles of one game's redraws; redraws without any weight do not count."""
    totals, counts = np.sum(parts["sums"].tolist(), axis=0).reshape(2, REDRAWS)
    low, high = np.quantile(totals[counts > 0] / counts[counts > 0], [LOW_QUANTILE, HIGH_QUANTILE])
    return pd.DataFrame({"same": parts["game"][:1], "rating_low": [low], "rating_high": [high]})


def rating_intervals(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Each game's adjusted rating with the 95% interval of its redraws.

    A redraw weighs every account anew, so an account with many reviews moves a rating as a whole.
    All redraws are summed in one pass over the rows per account and game; weights come from
    hashes, so the intervals depend on the rows only.  Null where no rating is kept.
    """
    kept = bomb_rows(reviews, rule).where(~F.col("is_bomb") & ~F.coalesce(F.col("validity") == TROLL, F.lit(False)) & F.col("rating").isNotNull())
    by_account = kept.groupBy("game", F.xxhash64("name").alias("account")).agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    drawn = by_account.repartitionByRange("game", "account").mapInArrow(_redraw_sums, "game string, sums array<bigint>")
    ends = drawn.groupBy("game").applyInPandas(_interval, "same string, rating_low double, rating_high double")
    ratings = rating_reliability(reviews, rule).select("game", "adjusted_rating")
    matched = ratings.join(ends, F.col("game").eqNullSafe(F.col("same")), "left")
    return matched.select("game", "adjusted_rating", "rating_low", "rating_high")
