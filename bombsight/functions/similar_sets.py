"""Groups of similar sets, found by an exact prefix-filtered set join.

Two sets are linked when their common items are at least ``percent`` of the items of both
together.  Items are ordered from rare to frequent over all sets.  Linked sets must share an item
among the first few of each, so only these prefixes are joined; the lengths and the places of a
common item rule out most of what is left, and the rest is verified on the whole sets.

Equal sets are joined once.  Where many alike sets share their prefix items, each is first
compared with one set drawn for the item.  What that joins is one group from then on, and only
sets of different groups are still compared, so a large family of copies does not cost all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.components import connected_components
from bombsight.functions.plan import broadcast_if_small
from bombsight.session import new_run_dir, stored

#: Groups that share a prefix item from which on it is worthwhile to join them by drawn sets first.
CROWD = 30
DRAWS = 2


def _alike(one: str, other: str, percent: int) -> Column:
    """Whether two sizes, and the places of a common item if the rows have them, allow a link."""
    small, large = F.least(f"{one}.size", f"{other}.size"), F.greatest(f"{one}.size", f"{other}.size")
    most = F.least(f"{one}.place", f"{other}.place") + F.least(
        F.col(f"{one}.size") - F.col(f"{one}.place"), F.col(f"{other}.size") - F.col(f"{other}.place")
    )
    return (100 * small >= percent * large) & ((100 + percent) * most >= percent * (small + large))


def prefix_items(sets: DataFrame, percent: int) -> DataFrame:
    """item, set_id, size and place (from 1) of the items by which linked sets must meet.

    Items of one set only are rarest and can link nothing: they fill up the prefix unseen.
    """
    items = sets.select("set_id", "size", F.explode("items").alias("item"))
    shared = stored(items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-items")
    ordered = items.join(shared, "item").groupBy("set_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("shared"))
    own = F.col("size") - F.size("shared")
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100).cast("int") + 1 - own
    first = ordered.where(prefix > 0).select("set_id", "size", own.alias("own"), F.posexplode(F.slice("shared", 1, prefix)).alias("at", "entry"))
    return first.select("entry.item", "set_id", "size", (F.col("own") + F.col("at") + 1).alias("place"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose whole sets are similar enough."""
    first = sets.select(F.col("set_id").alias("a"), F.col("items").alias("a_items"))
    second = sets.select(F.col("set_id").alias("b"), F.col("items").alias("b_items"))
    common = F.size(F.array_intersect("a_items", "b_items"))
    linked = (100 + percent) * common >= percent * (F.size("a_items") + F.size("b_items"))
    return pairs.distinct().join(first, "a").join(second, "b").where(linked).select("a", "b")


def _placed(prefixes: DataFrame, links: DataFrame | None) -> DataFrame:
    """The prefix items as ``item`` and ``entry``, with the group that a set belongs to so far."""
    if links is None:
        grouped = prefixes.withColumn("group", F.col("set_id"))
    else:
        groups = connected_components(links, new_run_dir(prefixes.sparkSession, "set-groups"))
        groups = groups.select(F.col("node").alias("set_id"), F.col("component").alias("group"))
        grouped = prefixes.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    return stored(grouped.select("item", "group", F.struct("set_id", "size", "place").alias("entry")), "placed-items")


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """set_id and group, the smallest set_id that links lead to, for every set with a link.

    ``sets`` has unique ``set_id``s and ``items``, arrays of distinct hashes.  Empty sets are
    linked with nothing.
    """
    sets = stored(sets.where(F.size("items") > 0).select("set_id", F.sort_array("items").alias("items"), F.size("items").alias("size")), "sets")
    digest = [F.xxhash64("items").alias("one"), F.xxhash64(F.lit(1), "items").alias("other"), F.col("size").alias("same_size")]
    leaders = stored(sets.groupBy(*digest).agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("n")), "leaders")
    copied = broadcast_if_small(leaders.where("n > 1"))
    copies = sets.select("set_id", *digest).join(copied, ["one", "other", "same_size"]).where("set_id != leader")
    copies = stored(copies.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), "equal-sets")
    different = sets.join(leaders.select(F.col("leader").alias("set_id")), "set_id", "left_semi")

    prefixes = stored(prefix_items(different, percent), "prefix-items")
    links, placed = None, _placed(prefixes, None)
    for draw in range(DRAWS):
        crowded = placed.select("item", "group").distinct().groupBy("item").count().where(F.col("count") > CROWD).select("item")
        there = placed.join(crowded, "item", "left_semi")
        drawn = there.groupBy("item").agg(F.min_by(F.struct("group", "entry"), F.xxhash64(F.lit(draw), "entry.set_id")).alias("drawn"))
        drawn = drawn.select("item", F.col("drawn.group").alias("other_group"), F.col("drawn.entry").alias("other"))
        met = there.join(drawn, "item").where((F.col("group") != F.col("other_group")) & _alike("entry", "other", percent))
        pairs = met.select(F.col("entry.set_id").alias("a"), F.col("other.set_id").alias("b"))
        found = stored(_verified(pairs, different, percent), "drawn-links")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        placed = _placed(prefixes, links)

    there = placed.select("item", "group").distinct()
    meeting = there.join(there.withColumnRenamed("group", "other_group"), "item").where("group < other_group")
    others = placed.select("item", F.col("group").alias("other_group"), F.col("entry").alias("other"))
    met = meeting.join(placed, ["item", "group"]).join(others, ["item", "other_group"]).where(_alike("entry", "other", percent))
    rest = _verified(met.select(F.col("entry.set_id").alias("a"), F.col("other.set_id").alias("b")), different, percent)
    links = copies.unionByName(rest) if links is None else copies.unionByName(rest).unionByName(links)
    joined = connected_components(links, new_run_dir(sets.sparkSession, "similar-sets"))
    return joined.select(F.col("node").alias("set_id"), F.col("component").alias("group"))
