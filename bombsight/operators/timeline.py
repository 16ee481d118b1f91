"""Review-bomb detection on the per-game daily timeline.

The review table is reduced once to one row per game and day, with partial
aggregation before the shuffle, so a hot game costs one row per day, not one
task holding a third of the table.  Everything after that (the previous-week
window, the flag rule, the adjusted score) runs on the small daily table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bombsight.functions.plan import broadcast_if_small
from bombsight.operators.enrich import LOW_RATING_BELOW, TROLL
from bombsight.session import stored

TIMELINE_COLUMNS = ["game", "date", "n_reviews", "n_low", "n_troll", "avg_rating"]
BOMB_COLUMNS = TIMELINE_COLUMNS + ["n_prior"]


@dataclass(frozen=True)
class BombRule:
    """A game-day is a review bomb when all three integer tests hold.

    ``n_reviews >= min_reviews``; ``low_den * n_low >= low_num * n_reviews``;
    ``window_days * n_reviews >= surge_factor * n_prior`` where ``n_prior`` is
    the volume of the ``window_days`` calendar days before (missing days 0).
    """

    min_reviews: int = 20
    low_num: int = 6
    low_den: int = 10
    surge_factor: int = 3
    window_days: int = 7


DEFAULT_RULE = BombRule()


def _is_low(rating="rating"):
    return F.col(rating) < LOW_RATING_BELOW


def daily_stats(reviews: DataFrame, with_null_dates: bool = False) -> DataFrame:
    """One row per (game, date): volumes and rating sums for later ratios.

    Besides the timeline columns it keeps ``sum_rating`` and the troll and
    low-rating splits that the adjusted score needs.
    """
    rows = reviews if with_null_dates else reviews.where(F.col("date").isNotNull())
    troll = F.col("validity") == TROLL
    low_not_troll = _is_low() & ~F.coalesce(troll, F.lit(False))
    return rows.groupBy("game", "date").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(_is_low()).alias("n_low"),
        F.count_if(troll).alias("n_troll"),
        F.sum("rating").alias("sum_rating"),
        F.count("rating").alias("n_rated"),
        F.count_if(troll & F.col("rating").isNotNull()).alias("n_troll_rated"),
        F.sum(F.when(troll, F.col("rating"))).alias("sum_troll_rating"),
        F.count_if(low_not_troll).alias("n_low_not_troll"),
        F.sum(F.when(low_not_troll, F.col("rating"))).alias("sum_low_not_troll"),
        F.count_if(F.col("validity") != "NIE").alias("n_labelled"),
    )


def _timeline_from_stats(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("date").isNotNull()).select(
        "game", "date", "n_reviews", "n_low", "n_troll",
        (F.col("sum_rating") / F.col("n_rated")).alias("avg_rating"),
    )


def daily_timeline(reviews: DataFrame) -> DataFrame:
    """Per game and day: reviews, low ratings (< 3), trolls and mean rating."""
    return _timeline_from_stats(daily_stats(reviews))


def _prior(rule: BombRule) -> Column:
    """Reviews of the game in the ``window_days`` days before."""
    before = Window.partitionBy("game").orderBy(F.unix_date("date")).rangeBetween(-rule.window_days, -1)
    return F.coalesce(F.sum("n_reviews").over(before), F.lit(0)).cast("bigint")


def _is_bomb_day(n_reviews: Column, n_low: Column, n_prior: Column, rule: BombRule) -> Column:
    return (
        F.col("date").isNotNull()
        & (n_reviews >= rule.min_reviews)
        & (F.lit(rule.low_den) * n_low >= F.lit(rule.low_num) * n_reviews)
        & (F.lit(rule.window_days) * n_reviews >= F.lit(rule.surge_factor) * n_prior)
    )


def flag_days(timeline: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Add ``n_prior`` and ``flagged`` to daily rows; a row without a date is never flagged."""
    with_prior = timeline.withColumn("n_prior", _prior(rule))
    return with_prior.withColumn("flagged", _is_bomb_day(F.col("n_reviews"), F.col("n_low"), F.col("n_prior"), rule))


def detect_review_bombs(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """The flagged game-days with their timeline figures and ``n_prior``."""
    return bombs_from_timeline(daily_timeline(reviews), rule)


def bombs_from_timeline(timeline: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    return flag_days(timeline, rule).where("flagged").select(*BOMB_COLUMNS)


def game_scores(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Per game: rating sums with and without suspicious rows, and its flagged days."""
    s = flag_days(daily_stats(reviews, with_null_dates=True), rule)
    drop_n = F.col("n_troll_rated") + F.when(F.col("flagged"), F.col("n_low_not_troll")).otherwise(0)
    drop_sum = F.coalesce(F.col("sum_troll_rating"), F.lit(0)) + F.when(
        F.col("flagged"), F.coalesce(F.col("sum_low_not_troll"), F.lit(0))
    ).otherwise(0)
    g = s.groupBy("game").agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("n_troll").alias("n_troll"),
        F.sum("n_labelled").alias("n_labelled"),
        F.sum("sum_rating").alias("sum_rating"),
        F.sum("n_rated").alias("n_rated"),
        F.sum(drop_n).alias("drop_n"),
        F.sum(drop_sum).alias("drop_sum"),
        F.count_if("flagged").alias("n_flagged_days"),
        F.min(F.when(F.col("flagged"), F.col("date"))).alias("first_flagged"),
        F.min(F.when(F.col("flagged"), F.struct((-F.col("n_low")).alias("neg_low"), "date"))).alias("worst"),
        F.sum(F.when(F.col("flagged"), F.col("n_low"))).alias("bomb_low_reviews"),
    )
    kept_n = F.col("n_rated") - F.col("drop_n")
    return g.select(
        "*",
        F.try_divide(F.col("n_troll").cast("double"), F.col("n_labelled")).alias("troll_share"),
        F.try_divide(F.col("sum_rating").cast("double"), F.col("n_rated")).alias("avg_rating"),
        F.when(kept_n > 0, (F.col("sum_rating") - F.col("drop_sum")).cast("double") / kept_n).alias("adjusted_rating"),
    )


def rating_reliability(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Per game: troll share and mean rating with and without suspicious rows.

    ``adjusted_rating`` leaves out trolls and the low ratings of flagged days.
    """
    return game_scores(reviews, rule).select("game", "n_reviews", "troll_share", "avg_rating", "adjusted_rating")


def bomb_report(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Per bombed game: how many flagged days, the first and worst, and scores."""
    return game_scores(reviews, rule).where(F.col("n_flagged_days") > 0).select(
        "game", "n_flagged_days", "first_flagged",
        F.col("worst.date").alias("worst_day"),
        (-F.col("worst.neg_low")).alias("worst_n_low"),
        "bomb_low_reviews", "avg_rating", "adjusted_rating",
    )


def platform_bomb_split(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Each flagged game-day split by platform, with the platform's share of low ratings."""
    per_platform = (
        reviews.where(F.col("date").isNotNull())
        .groupBy("game", "date", "platform")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(_is_low()).alias("n_low"))
    )
    day = Window.partitionBy("game", "date")
    days = per_platform.select(
        "*", F.sum("n_reviews").over(day).alias("_day_reviews"), F.sum("n_low").over(day).alias("_day_low"), _prior(rule).alias("_prior")
    )
    return days.where(_is_bomb_day(F.col("_day_reviews"), F.col("_day_low"), F.col("_prior"), rule)).select(
        "game", "date", "platform", "n_reviews", "n_low",
        F.when(F.col("_day_low") > 0, F.col("n_low") / F.col("_day_low")).alias("share_low"),
    )


def flagged_days(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """``(game, date)`` of the flagged days, stored so that they are detected once."""
    return stored(detect_review_bombs(reviews, rule).select("game", "date"), "flagged-days")


def bomb_rows(reviews: DataFrame, rule: BombRule = DEFAULT_RULE, days: DataFrame | None = None) -> DataFrame:
    """Review rows with ``is_bomb``: rated below 3 on a flagged game-day.

    The stored flagged days (a few rows per bombed game) are counted and broadcast while
    they are few, so the reviews are not shuffled.
    """
    days = days if days is not None else flagged_days(reviews, rule)
    flagged = broadcast_if_small(days).select("game", "date", F.lit(True).alias("_on_flagged_day"))
    tagged = reviews.join(flagged, ["game", "date"], "left")
    return tagged.withColumn("is_bomb", F.coalesce(F.col("_on_flagged_day"), F.lit(False)) & F.coalesce(_is_low(), F.lit(False))).drop("_on_flagged_day")


def bomb_spread(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Per flagged game-day: its low ratings, and those of accounts first seen that day.

    Many new accounts point to a brigade, few to players who were there before.  An
    account is new on the earliest date of its reviews of any game.
    """
    low = bomb_rows(reviews, rule).where("is_bomb").groupBy("name", "game", "date").agg(F.count(F.lit(1)).alias("n"))
    first_seen = reviews.where("date is not null").groupBy("name").agg(F.min("date").alias("first"))
    is_new = F.col("first") == F.col("date")
    per_day = low.join(first_seen, "name").groupBy("game", "date").agg(
        F.sum("n").alias("n_low"), F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("n_low_new")
    )
    return per_day.withColumn("share_new", F.col("n_low_new") / F.col("n_low"))


def verdict_changes(before: DataFrame, after: DataFrame, games: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """What a change of the stored reviews did to the verdict on each of ``games``.

    ``before`` and ``after`` are the reviews on either side of the change.  One row per
    distinct game: its number of reviews and adjusted rating in both, and how many of its
    days became flagged or are flagged no more.  A game without reviews counts 0 and has no
    rating.
    """
    touched = games.select("game").distinct()
    sides = []
    for reviews, side in ((before, "before"), (after, "after")):
        scores = flag_days(daily_stats(reviews.join(touched, "game", "left_semi"), with_null_dates=True), rule)
        sides.append(scores.where("flagged").select("game", "date", F.lit(side).alias("side")))
        touched = touched.join(
            game_scores(reviews, rule).select(
                "game", F.col("n_reviews").alias(f"n_{side}"), F.col("adjusted_rating").alias(f"adjusted_{side}")
            ), "game", "left",
        )
    days = sides[0].unionByName(sides[1]).groupBy("game", "date").agg(F.min("side").alias("one"), F.max("side").alias("other"))
    changed = days.where("one = other").groupBy("game").agg(
        F.count_if(F.col("one") == "after").alias("n_flags_new"), F.count_if(F.col("one") == "before").alias("n_flags_gone")
    )
    counts = ["n_before", "n_after", "n_flags_new", "n_flags_gone"]
    return touched.join(changed, "game", "left").fillna(0, counts).select(
        "game", "n_before", "n_after", "adjusted_before", "adjusted_after", "n_flags_new", "n_flags_gone"
    )


def launch_slice(reviews: DataFrame, days: int = 1) -> DataFrame:
    """Each game's rows dated within ``days`` of its first review date."""
    first = reviews.where(F.col("date").isNotNull()).groupBy("game").agg(F.min("date").alias("_first"))
    first = broadcast_if_small(stored(first, "first-dates"))
    kept = reviews.join(first, "game").where(
        (F.col("date") >= F.col("_first")) & (F.col("date") <= F.date_add(F.col("_first"), days - 1))
    )
    return kept.select(*reviews.columns)


DAILY_TIMELINE_SQL = """
SELECT game, date, count(*)::BIGINT AS n_reviews,
       count_if(rating < 3)::BIGINT AS n_low,
       count_if(validity = 'troll')::BIGINT AS n_troll,
       avg(rating)::DOUBLE AS avg_rating
FROM review_index WHERE date IS NOT NULL GROUP BY game, date
"""

DETECT_REVIEW_BOMBS_SQL = """
WITH t AS (""" + DAILY_TIMELINE_SQL + """),
p AS (
  SELECT t.*, coalesce((SELECT sum(u.n_reviews) FROM t u WHERE u.game = t.game
         AND u.date >= t.date - 7 AND u.date <= t.date - 1), 0)::BIGINT AS n_prior FROM t)
SELECT game, date, n_reviews, n_low, n_troll, avg_rating, n_prior FROM p
WHERE n_reviews >= 20 AND 10 * n_low >= 6 * n_reviews AND 7 * n_reviews >= 3 * n_prior
"""

PLATFORM_BOMB_SPLIT_SQL = """
WITH b AS (""" + DETECT_REVIEW_BOMBS_SQL + """),
p AS (SELECT game, date, platform, count(*)::BIGINT AS n_reviews, count_if(rating < 3)::BIGINT AS n_low
      FROM review_index WHERE date IS NOT NULL GROUP BY ALL)
SELECT p.game, p.date, p.platform, p.n_reviews, p.n_low,
       CASE WHEN b.n_low > 0 THEN (p.n_low / b.n_low)::DOUBLE END AS share_low
FROM p JOIN b USING (game, date)
"""

RATING_RELIABILITY_SQL = """
WITH b AS (""" + DETECT_REVIEW_BOMBS_SQL + """),
r AS (SELECT r.*, (b.game IS NOT NULL AND r.rating < 3) AS bomb_low
      FROM review_index r LEFT JOIN b ON r.game = b.game AND r.date = b.date)
SELECT game, count(*)::BIGINT AS n_reviews,
       CASE WHEN count_if(validity <> 'NIE') > 0
            THEN (count_if(validity = 'troll') / count_if(validity <> 'NIE'))::DOUBLE END AS troll_share,
       avg(rating)::DOUBLE AS avg_rating,
       avg(rating) FILTER (WHERE validity IS DISTINCT FROM 'troll' AND NOT bomb_low)::DOUBLE AS adjusted_rating
FROM r GROUP BY game
"""

BOMB_REPORT_SQL = """
WITH b AS (""" + DETECT_REVIEW_BOMBS_SQL + """),
rr AS (""" + RATING_RELIABILITY_SQL + """),
g AS (SELECT game, count(*)::BIGINT AS n_flagged_days, min(date) AS first_flagged,
             arg_min(date, (-n_low, date)) AS worst_day, max(n_low)::BIGINT AS worst_n_low,
             sum(n_low)::BIGINT AS bomb_low_reviews FROM b GROUP BY game)
SELECT g.*, rr.avg_rating, rr.adjusted_rating FROM g JOIN rr USING (game)
"""

LAUNCH_SLICE_SQL = """
WITH f AS (SELECT game, min(date) AS first FROM review_index GROUP BY game)
SELECT r.* FROM review_index r JOIN f USING (game) WHERE r.date >= f.first AND r.date <= f.first
"""

BOMB_SPREAD_SQL = """
WITH b AS (""" + DETECT_REVIEW_BOMBS_SQL + """),
f AS (SELECT name, min(date) AS first FROM review_index GROUP BY name)
SELECT b.game, b.date, b.n_low, count_if(f.first = b.date)::BIGINT AS n_low_new,
       (count_if(f.first = b.date) / b.n_low)::DOUBLE AS share_new
FROM b JOIN review_index r ON r.game = b.game AND r.date = b.date AND r.rating < 3 JOIN f USING (name)
GROUP BY b.game, b.date, b.n_low
"""
