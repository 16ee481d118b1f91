"""Reviewer brigades: accounts behind review bombs and the groups they form.

A bomb review is a rating below 3 on a flagged game-day.  Accounts are linked
when they bombed the same game-day.  Instead of emitting every pair of
reviewers of a day (quadratic in a hot day), each is linked to the day's first
reviewer, and the groups are the connected components of these links.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bombsight.functions.components import connected_components
from bombsight.functions.plan import broadcast_if_small
from bombsight.operators.timeline import DEFAULT_RULE, BombRule, bomb_rows
from bombsight.session import new_run_dir, stored


def brigade_accounts(reviews: DataFrame, min_reviews: int = 2, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Names with at least ``min_reviews`` bomb reviews, their spread and volume."""
    tagged = bomb_rows(reviews, rule)
    day = F.when(F.col("is_bomb"), F.struct("game", "date"))
    per_name = tagged.groupBy("name").agg(
        F.count_if("is_bomb").alias("n_bomb_reviews"),
        F.countDistinct(F.when(F.col("is_bomb"), F.col("game"))).alias("n_games"),
        F.countDistinct(day).alias("n_days"),
        F.count(F.lit(1)).alias("n_reviews"),
    )
    return per_name.where(F.col("n_bomb_reviews") >= min_reviews).select(
        "name", "n_bomb_reviews", "n_games", "n_days", "n_reviews"
    )


def bomb_edges(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Distinct (name, day) edges of bomb reviews, where the day has 2+ names."""
    edges = (
        bomb_rows(reviews, rule)
        .where("is_bomb")
        .select("name", F.concat_ws("\u0000", "game", F.col("date").cast("string")).alias("day"))
        .distinct()
    )
    linked_days = edges.groupBy("day").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("day")
    return edges.join(linked_days, "day", "left_semi")


def connected_names(edges: DataFrame) -> DataFrame:
    """``name, component`` with the smallest name of each connected component.

    Every name is linked to the smallest name of each of its days, one link per edge.
    """
    first = edges.groupBy("day").agg(F.min("name").alias("b"))
    links = edges.join(first, "day").select(F.col("name").alias("a"), "b")
    found = connected_components(links, new_run_dir(edges.sparkSession, "brigades"))
    return found.withColumnRenamed("node", "name")


def brigade_components(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Every linked name with its component (smallest name) and component size."""
    labels = connected_names(bomb_edges(reviews, rule).checkpoint())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("name", "component", "component_size")


#: Members with up to this many times the fewest hits leave together.
PEEL_FACTOR = 1.1
LEAST_DENSITY = 2.0


def _with_degrees(hits: DataFrame) -> DataFrame:
    """``hits`` with the number of hits of their account and of their day, stored."""
    for member in ("name", "day"):
        degrees = stored(hits.groupBy(member).agg(F.count(F.lit(1)).alias(f"{member}_hits")), f"{member}-hits")
        hits = hits.join(broadcast_if_small(degrees), member)
    return stored(hits.select("name", "day", "name_hits", "day_hits"), "brigade-hits")


def densest_group(hits: DataFrame) -> tuple[DataFrame | None, float]:
    """The hits of a group of accounts and days whose density is at least 0.4 of the greatest, and its density.

    In every round the members with the fewest hits leave, and all with no more hits than the present
    density, which only thin the group out.  The densest state on the way is the answer: the fewest
    hits are never more than twice the density, so when the first member of the very best group
    leaves, the density is at least 1 / (2 * ``PEEL_FACTOR``) of that group's.
    """
    best, best_density, left = None, 0.0, hits
    while True:
        left = _with_degrees(left.select("name", "day"))
        share = (1 / F.col("name_hits") + 1 / F.col("day_hits"))
        n_hits, members, fewest = left.agg(F.count(F.lit(1)), F.sum(share), F.min(F.least("name_hits", "day_hits"))).first()
        if not n_hits:
            return best, best_density
        density = n_hits / round(members)
        if density > best_density:
            best, best_density = left, density
        leaving = max(PEEL_FACTOR * fewest, density)
        left = left.where(F.least("name_hits", "day_hits") > leaving)


def dense_brigades(reviews: DataFrame, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """brigade, name, game, date and density: tight groups of accounts that hit the same flagged days.

    The density of a group is its hits divided by its accounts and days.  The densest group is
    brigade 1; its accounts leave, and the next is sought among the others with all days open
    again, until a group has fewer than ``LEAST_DENSITY`` hits per member.
    """
    rows = bomb_rows(reviews, rule).where("is_bomb").select("name", F.struct("game", "date").alias("day")).distinct()
    hits, found = stored(rows, "bomb-hits"), None
    for number in count(1):
        group, density = densest_group(hits)
        if density < LEAST_DENSITY:
            break
        part = group.select(F.lit(number).alias("brigade"), "name", "day.game", "day.date", F.lit(density).alias("density"))
        found = part if found is None else found.unionByName(part)
        hits = stored(hits.join(broadcast_if_small(stored(group.select("name").distinct(), "brigade-names")), "name", "left_anti"), "bomb-hits")
    if found is None:
        return hits.limit(0).select(F.lit(0).alias("brigade"), "name", "day.game", "day.date", F.lit(0.0).alias("density"))
    return found


BRIGADE_ACCOUNTS_SQL = """
WITH t AS (
  SELECT game, date, count(*) AS n, count_if(rating < 3) AS n_low FROM review_index
  WHERE date IS NOT NULL GROUP BY game, date),
p AS (SELECT t.*, coalesce((SELECT sum(u.n) FROM t u WHERE u.game = t.game
        AND u.date BETWEEN t.date - 7 AND t.date - 1), 0) AS n_prior FROM t),
b AS (SELECT game, date FROM p WHERE n >= 20 AND 10 * n_low >= 6 * n AND 7 * n >= 3 * n_prior),
r AS (SELECT r.name, r.game, r.date, (b.game IS NOT NULL AND r.rating < 3) AS is_bomb
      FROM review_index r LEFT JOIN b ON r.game = b.game AND r.date = b.date)
SELECT name, count_if(is_bomb)::BIGINT AS n_bomb_reviews,
       count(DISTINCT CASE WHEN is_bomb THEN game END)::BIGINT AS n_games,
       count(DISTINCT CASE WHEN is_bomb THEN game || chr(0) || date::VARCHAR END)::BIGINT AS n_days,
       count(*)::BIGINT AS n_reviews
FROM r GROUP BY name HAVING count_if(is_bomb) >= 2
"""
