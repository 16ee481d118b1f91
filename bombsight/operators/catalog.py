"""Catalog planning: search, platforms, slugs and URLs, review coverage.

The platform dictionary is a fixed dimension table (a few dozen names); its
joins are left to adaptive execution, which broadcasts it from its measured
size.  Substring search joins on a short prefix key of the query instead of
comparing every query with every game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bombsight.functions.text import is_blank, strip

SITE_BASE = "https://reviews.example.test/game"
PREFIX_LEN = 3


def game_platforms(catalog: DataFrame) -> DataFrame:
    """Each catalog game's platform names in catalog order (0-based ``pos``)."""
    return catalog.select("id", "name", F.posexplode("platforms").alias("pos", "_p")).select(
        "id", "name", F.col("pos").cast("int").alias("pos"), F.col("_p.name").alias("platform_name")
    )


def supported_platforms(catalog: DataFrame, platform_names: DataFrame) -> DataFrame:
    """Platform entries whose display name matches the dictionary exactly."""
    dim = platform_names.select("platform_name", "platform")
    return game_platforms(catalog).join(dim, "platform_name").select("id", "name", "pos", "platform_name", "platform")


def unsupported_platforms(catalog: DataFrame, platform_names: DataFrame) -> DataFrame:
    """Platform entries the dictionary does not know (null names included)."""
    dim = platform_names.select("platform_name")
    gp = game_platforms(catalog)
    return gp.join(dim, gp["platform_name"] == dim["platform_name"], "left_anti").select("id", "pos", "platform_name")


def _slug_base(name) -> F.Column:
    return F.lower(strip(name))


def review_slug(name) -> F.Column:
    """Review-page slug: "'s" -> "s", ": " -> "-", " " -> "-"."""
    n = _slug_base(name)
    return F.replace(F.replace(F.replace(n, F.lit("'s"), F.lit("s")), F.lit(": "), F.lit("-")), F.lit(" "), F.lit("-"))


def details_slug(name) -> F.Column:
    """Details-page slug: like the review slug but keeps "'s"."""
    n = _slug_base(name)
    return F.replace(F.replace(n, F.lit(": "), F.lit("-")), F.lit(" "), F.lit("-"))


def game_urls(supported: DataFrame, base: str = SITE_BASE) -> DataFrame:
    """Review and details page URLs and the search key of supported entries."""
    slug = review_slug(F.col("name"))
    reviews_url = F.concat_ws("/", F.lit(base), F.col("platform"), slug, F.lit("user-reviews"))
    details_url = F.concat_ws("/", F.lit(base), F.col("platform"), details_slug(F.col("name")), F.lit("details"))
    search_key = F.replace(_slug_base(F.col("name")), F.lit(" "), F.lit("%20"))
    return supported.select(
        "id", "pos", "platform", slug.alias("slug"), reviews_url.alias("reviews_url"),
        details_url.alias("details_url"), search_key.alias("search_key"),
    )


def search_catalog(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog games whose lower-cased name contains each non-blank query.

    Every substring of a name of length 1..3 is a join key; a query joins on
    its first (up to) three characters, then the full containment is
    checked.  A match always shares that key, so the result is exact, and no
    query is compared with games lacking its prefix.
    """
    q = queries.where(~is_blank("query")).select("query_id", F.lower(strip("query")).alias("_q"))
    q = q.withColumn("_key", F.substring("_q", 1, PREFIX_LEN))
    g = catalog.select("id", "name", "platforms", F.lower("name").alias("_lname"))
    n = F.length("_lname")
    keys = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.sequence(F.lit(1), F.lit(PREFIX_LEN)), lambda k: F.substring("_lname", i, k)),
    )))
    g = g.select("*", F.explode(keys).alias("_key"))
    matched = q.join(g, "_key").where(F.col("_lname").contains(F.col("_q")))
    return matched.select("query_id", "id", "name", F.col("platforms.name").alias("platform_names"))


MOST_ERRORS = 2


def _name_parts(length: Column, errors: int) -> Column:
    """Number, start (from 1) and length of ``errors`` + 1 nearly equal parts of a name of ``length``."""
    parts = errors + 1
    size = F.floor(length / parts).cast("int")
    return F.array(*[
        F.struct(
            F.lit(part).alias("part"),
            (part * size + F.greatest(F.lit(0), part - (parts - length % parts)) + 1).cast("int").alias("start"),
            (size + F.when(length % parts >= parts - part, 1).otherwise(0)).alias("size"),
        )
        for part in range(parts)
    ])


def resolve_game_names(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog games whose whole name is nearest to a typed one, with at most two typing errors.

    An error is one inserted, deleted or replaced character; there must be fewer than half as many
    as the query has characters.  A name cut into one part more than the errors allowed keeps at
    least one part whole, moved by no more than the errors.  So names are indexed by their
    parts and a query looks up its own pieces: no pair without a common part is compared.
    """
    typed = queries.where(~is_blank("query")).select("query_id", F.lower(strip("query")).alias("typed"))
    typed = typed.withColumn("length", F.char_length("typed"))
    names = catalog.select("id", "name", F.lower(strip("name")).alias("known")).withColumn("known_length", F.char_length("known"))
    found = None
    for errors in range(MOST_ERRORS + 1):
        allowed = F.least(F.lit(MOST_ERRORS), F.floor((F.col("length") - 1) / 2)) == errors
        lengths = F.explode(F.sequence(F.col("length") - errors, F.col("length") + errors))
        sought = typed.where(allowed).select("query_id", "typed", lengths.alias("known_length"))
        sought = sought.select("*", F.inline(_name_parts(F.col("known_length"), errors)))
        moved = sought.select("*", F.explode(F.sequence(F.lit(-errors), F.lit(errors))).alias("by")).where(F.col("start") + F.col("by") >= 1)
        pieces = moved.select("query_id", "typed", "known_length", "part", F.substring("typed", F.col("start") + F.col("by"), F.col("size")).alias("piece"))
        index = names.where(F.col("known_length") > errors).select("*", F.inline(_name_parts(F.col("known_length"), errors)))
        index = index.select("id", "name", "known", "known_length", "part", F.substring("known", F.col("start"), F.col("size")).alias("piece"))
        met = pieces.join(index, ["known_length", "part", "piece"]).select("query_id", "typed", "id", "name", "known").distinct()
        part = met.withColumn("n_errors", F.levenshtein("typed", "known")).where(F.col("n_errors") <= errors)
        found = part if found is None else found.unionByName(part)
    fewest = F.min("n_errors").over(Window.partitionBy("query_id"))
    return found.withColumn("fewest", fewest).where("n_errors = fewest").select("query_id", "id", "name", "n_errors")


def catalog_review_coverage(catalog: DataFrame, platform_names: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored review counts for every supported (game, platform), zeros included."""
    pairs = supported_platforms(catalog, platform_names).select(strip("name").alias("game"), "platform").distinct()
    counts = reviews.groupBy("game", "platform").agg(F.count(F.lit(1)).alias("n_reviews"))
    return pairs.join(counts, ["game", "platform"], "left").select(
        "game", "platform", F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews")
    )


GAME_PLATFORMS_SQL = """
SELECT id, name, (u.pos - 1)::INTEGER AS pos, u.p.name AS platform_name
FROM catalog_games, LATERAL (SELECT unnest(platforms) AS p, generate_subscripts(platforms, 1) AS pos) u
"""

SUPPORTED_PLATFORMS_SQL = """
WITH gp AS (""" + GAME_PLATFORMS_SQL + """)
SELECT gp.id, gp.name, gp.pos, gp.platform_name, d.platform FROM gp JOIN platform_names d USING (platform_name)
"""

UNSUPPORTED_PLATFORMS_SQL = """
WITH gp AS (""" + GAME_PLATFORMS_SQL + """)
SELECT id, pos, platform_name FROM gp
WHERE platform_name IS NULL OR platform_name NOT IN (SELECT platform_name FROM platform_names)
"""

CATALOG_REVIEW_COVERAGE_SQL = """
WITH s AS (""" + SUPPORTED_PLATFORMS_SQL + """),
p AS (SELECT DISTINCT trim(name) AS game, platform FROM s),
c AS (SELECT game, platform, count(*) AS n FROM review_index GROUP BY ALL)
SELECT p.game, p.platform, coalesce(c.n, 0)::BIGINT AS n_reviews FROM p LEFT JOIN c USING (game, platform)
"""
