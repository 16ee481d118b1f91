"""Filter page addresses by rules and, where none fits, by what is known of similar addresses.

The addresses of a host form a tree of path segments.  A segment keeps a branch of its own
where its labels clearly differ from those of its siblings, whatever it looks like.  All
other siblings, such as numbers and dates, are alike and merge into one wildcard.  What
remains are templates such as ``example.org/news/*``.  A template is rejected when most of
its labelled addresses are bad, after smoothing towards the branch that it split off from,
so that a handful of labels decides nothing.  Where nothing splits off, the share is carried
down unchanged, as the same labels must not count again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import broadcast_if_small

PRIOR_LABELS = 5.0
#: A segment with fewer labels says too little to be told apart from its siblings.
LEAST_LABELS = 3
WORST_SHARE = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for null and without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return urls.withColumns(
        {"host": F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), "path": F.regexp_extract(url, parts, 2)}
    )


def rule_for(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule of an address and its verdict, null without one.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains where the path
    starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for pattern, outcome in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # the longest is asked first
        host, slash, path = pattern.partition("/")
        at_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits = at_host & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def _shape() -> Column:
    """The path without empty segments; a literal ``*`` is escaped, as it stands for a wildcard in templates."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    return F.replace(F.array_join(parts, "/"), F.lit("*"), F.lit("%2A"))


def _smoothed(n: str, b: str, above: Column) -> Column:
    return (F.col(b) + PRIOR_LABELS * above) / (F.col(n) + PRIOR_LABELS)


def template_shares(addresses: DataFrame, folder: str) -> DataFrame:
    """The template and smoothed share of bad labels for every combination of host and shape.

    ``addresses`` has those columns and ``bad`` (1, 0 or null without a label).  They are
    counted first, so all later steps see one row per combination, however often an address
    repeats.  The tree is followed level by level while labels can still tell branches
    apart, and each level is written to ``folder``.
    """
    spark = addresses.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = addresses.groupBy("host", "shape").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("b"))
    leaves = stored(counted, "leaves")
    total = leaves.agg(F.sum("n").alias("n"), F.sum("b").alias("b")).first()
    overall = ((total["b"] or 0) + 1) / ((total["n"] or 0) + 2)
    hosts = leaves.groupBy("host").agg(F.sum("n").alias("all_n"), F.sum("b").alias("all_b"))
    tree = leaves.join(hosts.select("host", _smoothed("all_n", "all_b", F.lit(overall)).alias("share")), "host")
    tree = stored(tree.withColumns({"branch": F.col("host"), "open": F.lit(True)}), "level-0")
    levels = 1
    while not tree.where("open").isEmpty():
        tree = stored(_next_level(tree.where("open"), levels - 1, stored), f"level-{levels}")
        levels += 1
    done = spark.read.parquet(*[f"{folder}/level-{k}" for k in range(levels)]).where("not open")
    return done.select("host", "shape", F.col("branch").alias("template"), "share")


def _next_level(tree: DataFrame, depth: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``tree`` with branches one segment longer; those that labels cannot divide are completed.

    A branch can be divided while it has good and bad labels on different shapes.  The end of
    a path counts as a segment of its own.  What the labels decide is stored and, while it is
    small, broadcast, so the addresses of a large host stay where they are.
    """
    parts = F.split("shape", "/")
    rows = tree.withColumn("segment", F.coalesce(F.get(parts, F.lit(depth)), F.lit("")))
    children = rows.where("n > 0").groupBy("branch", "segment").agg(
        F.sum("n").alias("own_n"), F.sum("b").alias("own_b"), F.count("*").alias("shapes")
    )
    above = children.groupBy("branch").agg(
        F.sum("own_n").alias("all_n"), F.sum("own_b").alias("all_b"), F.sum("shapes").alias("all_shapes")
    ).where("all_b > 0 and all_b < all_n and all_shapes > 1")

    rest_n, rest_b = F.col("all_n") - F.col("own_n"), F.col("all_b") - F.col("own_b")
    pooled = F.col("all_b") / F.col("all_n")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("own_n") + 1 / F.greatest(rest_n, F.lit(1))))
    gap = F.abs(F.col("own_b") / F.col("own_n") - rest_b / F.greatest(rest_n, F.lit(1)))
    apart = children.join(above, "branch").where(
        (rest_n > 0) & (F.col("own_n") >= LEAST_LABELS) & (gap > 2 * error)
    ).select("branch", "segment", "own_n", "own_b")
    gone = apart.groupBy("branch").agg(F.sum("own_n").alias("gone_n"), F.sum("own_b").alias("gone_b"))
    pools = above.join(gone, "branch", "left").select(
        "branch",
        (F.col("all_n") - F.coalesce("gone_n", F.lit(0))).alias("pool_n"),
        (F.col("all_b") - F.coalesce("gone_b", F.lit(0))).alias("pool_b"),
        F.col("gone_n").isNotNull().alias("splits"),
    )
    pools = broadcast_if_small(stored(pools, f"pools-{depth}"))
    apart = broadcast_if_small(stored(apart, f"apart-{depth}"))

    divided, alone, ended = F.col("pool_n").isNotNull(), F.col("own_n").isNotNull(), F.col("segment") == ""
    left = F.when(F.col("shape") == "", 0).otherwise(F.size(parts) - depth)
    longer = F.concat("branch", F.lit("/"), F.when(alone, F.col("segment")).otherwise("*"))
    share = F.when(alone, _smoothed("own_n", "own_b", F.col("share"))).when(
        F.col("splits"), _smoothed("pool_n", "pool_b", F.col("share"))
    )
    return rows.join(pools, "branch", "left").join(apart, ["branch", "segment"], "left").select(
        "host", "shape", "n", "b",
        share.otherwise(F.col("share")).alias("share"),
        F.when(ended, F.col("branch")).when(divided, longer).otherwise(
            F.concat("branch", F.repeat(F.lit("/*"), left))
        ).alias("branch"),
        (divided & ~ended).alias("open"),
    )


def filter_urls(urls: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]], folder: str) -> DataFrame:
    """``urls`` with host, path, rule, verdict (allow or block), template and share.

    ``labelled`` has url and bad (1 or 0); null labels are ignored.  Columns of the input
    with these names are replaced.  Null and unparsable addresses share the empty host and
    are judged like any other; repeated rows all stay.  ``folder`` is a new shared one.
    """
    made = ["host", "path", "rule", "verdict", "template", "share", "bad", "shape"]
    rows = with_host_and_path(urls.drop(*made)).withColumn("shape", _shape())
    known = with_host_and_path(labelled.select("url", F.col("bad").cast("int").alias("bad"))).withColumn("shape", _shape())
    keys = ["host", "shape"]
    seen = rows.select(*keys, F.lit(None).cast("int").alias("bad")).union(known.select(*keys, "bad"))
    rule, verdict = rule_for(rules)
    learned = F.when(F.col("share") >= WORST_SHARE, "block").otherwise("allow")
    judged = rows.join(template_shares(seen, folder), keys, "left").withColumns({"rule": rule, "verdict": F.coalesce(verdict, learned)})
    return judged.drop("shape")
