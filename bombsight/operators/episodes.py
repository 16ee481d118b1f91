"""Whole review-bomb attacks with start, end and strength.

Each day with reviews speaks for or against an attack: by how much likelier its low ratings are
if an attack were on than by the game's usual share of low ratings.  The attacks of a game are the
runs of days that together gain most, after a cost for each run that keeps chance days out.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bombsight.operators.enrich import LOW_RATING_BELOW

# Tasks get the code of this module itself, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Share of low ratings during an attack.
ATTACK_SHARE = 0.6
#: What a run must gain to count as an attack.
RUN_COST = 5.0
#: Days without reviews that a run may span, plus one.
LONGEST_STEP = 7

EPISODE_SCHEMA = "game string, start_date date, end_date date, n_days bigint, n_reviews bigint, n_low bigint, strength double"


def best_runs(days: list[int], weights: list[float]) -> list[tuple[int, int]]:
    """First and last places of the disjoint runs with the greatest total weight after their costs.

    ``days`` are ascending day numbers; a run never steps over more than ``LONGEST_STEP`` days.
    Each place keeps the best total with a run that ends there (``open_total``) and the best total
    so far (``total``), so time grows with the number of days.
    """
    total, open_total, open_start, ended = [0.0], -math.inf, 0, []
    for place, weight in enumerate(weights):
        if place and days[place] - days[place - 1] > LONGEST_STEP:
            open_total = -math.inf
        if open_total < total[-1] - RUN_COST:
            open_total, open_start = total[-1] - RUN_COST, place
        open_total += weight
        ended.append(open_start if open_total > total[-1] else None)
        total.append(max(total[-1], open_total))
    runs, place = [], len(weights) - 1
    while place >= 0:
        if ended[place] is None:
            place -= 1
        else:
            runs.append((ended[place], place))
            place = ended[place] - 1
    return runs[::-1]


def _episodes_of_game(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date", ignore_index=True)
    runs = best_runs([day.toordinal() for day in days["date"]], days["weight"].tolist())
    rows = []
    for first, last in runs:
        part = days.iloc[first : last + 1]
        rows.append((days["game"][0], part["date"].iloc[0], part["date"].iloc[-1], len(part), part["n"].sum(), part["low"].sum(), part["weight"].sum()))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in EPISODE_SCHEMA.split(", ")])


def bomb_episodes(reviews: DataFrame) -> DataFrame:
    """One row per attack: its dates, reviews, low ratings and strength, the summed weight of its days.

    Games whose usual share of low ratings is 0, or at least that of an attack, have none.  Reviews
    are counted per game and day first, so even a hot game is a few thousand rows to its task, and
    games whose best days cannot pay for one run are left out before.
    """
    low = F.count_if(F.col("rating") < LOW_RATING_BELOW)
    days = reviews.where("date is not null").groupBy("game", "date").agg(F.count(F.lit(1)).alias("n"), low.alias("low"))
    usual = days.groupBy("game").agg((F.sum("low") / F.sum("n")).alias("share")).where((F.col("share") > 0) & (F.col("share") < ATTACK_SHARE))
    high = F.col("n") - F.col("low")
    weight = F.col("low") * F.log(ATTACK_SHARE / F.col("share")) + high * F.log((1 - ATTACK_SHARE) / (1 - F.col("share")))
    weighted = days.join(usual, "game").select("game", "date", "n", "low", weight.alias("weight"))
    gains = weighted.groupBy("game").agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("gain")).where(F.col("gain") > RUN_COST)
    return weighted.join(gains.select("game"), "game").groupBy("game").applyInPandas(_episodes_of_game, EPISODE_SCHEMA)
