"""Stored details pages: scores, attribute table, genres, nested record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions import html as H
from bombsight.functions.text import strip
from bombsight.operators.pages import DETAILS, INTEGER_TEXT, latest_pages

TO_BE_DETERMINED = "To be determined"
NO_ONLINE_MULTIPLAYER = "No Online Multiplayer"
# The attribute labels pivoted out of the details table and their defaults.
ATTRIBUTES = {
    "rating": ("Rating:", ""),
    "developer": ("Developer:", ""),
    "number_of_online_players": ("Number of Online Players:", NO_ONLINE_MULTIPLAYER),
}
GENRE_LABEL = "Genre(s):"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _staged(pages: DataFrame) -> DataFrame:
    d = pages.where(F.col("kind") == DETAILS).select("page_id", "game", "platform", "html")
    return H.with_elements(d, "html", ("div", "span", "a", "li", "th", "td", H.ROW))


def _text(e: Column) -> Column:
    return H.text_of(H.inner_of(F.col("html"), e))


def _score_columns(d: DataFrame) -> DataFrame:
    found = F.col("_found")
    link = H.first(H.inside(found, H.first(found, "div", ("metascore_wrap", "feature_metascore"))), "a")
    d = d.withColumn("_critic", H.first(H.inside(found, link), "div"))
    d = d.withColumn("_user", H.first(found, "div", ("metascore_w", "user", "large", "game")))
    user = _text(F.col("_user"))
    d = d.withColumn("critic", F.coalesce(_text(F.col("_critic")), F.lit(TO_BE_DETERMINED))).withColumn(
        "user", F.when(user.isNull() | (user == "tbd"), F.lit(TO_BE_DETERMINED)).otherwise(user)
    )
    return H.settle(d, "details_scores")


def _pair_columns(d: DataFrame) -> DataFrame:
    """``_pairs``: (label, value) of every th and the next td of its row, in order."""
    found = F.col("_found")

    def pair(th):
        last = th["index"] + th["n_inside"]
        row = F.get(found, F.when(th["table_row"] >= 0, th["table_row"]))
        row_end = F.coalesce(row["index"] + row["n_inside"], F.size(found) - 1)
        after = F.slice(found, last + 2, F.greatest(row_end - last, F.lit(0)))
        td = F.get(F.filter(after, lambda e: (e["tag"] == "td") & (e["table_row"] == th["table_row"])), 0)
        return F.struct(_text(th).alias("label"), _text(td).alias("value"))

    return H.settle(d.withColumn("_pairs", F.transform(H.matching(found, "th"), pair)), "details_pairs")


def _attribute(label: str, default: str) -> Column:
    hits = F.filter(F.col("_pairs"), lambda p: (p["label"] == label) & p["value"].isNotNull())
    return F.coalesce(F.get(hits, F.size(hits) - 1)["value"], F.lit(default))


def _genres() -> Column:
    cells = F.filter(F.col("_pairs"), lambda p: (p["label"] == GENRE_LABEL) & p["value"].isNotNull())
    parts = F.transform(cells, lambda p: F.transform(F.split(p["value"], ",", -1), lambda x: strip(x)))
    return F.flatten(parts)


def extract_scores(pages: DataFrame) -> DataFrame:
    return _score_columns(_staged(pages)).select("page_id", "game", "platform", "critic", "user")


def extract_attributes(pages: DataFrame) -> DataFrame:
    d = _pair_columns(_staged(pages))
    return d.select("page_id", *[_attribute(lbl, dflt).alias(k) for k, (lbl, dflt) in ATTRIBUTES.items()])


def extract_genres(pages: DataFrame) -> DataFrame:
    return _pair_columns(_staged(pages)).select("page_id", _genres().alias("genres"))


def game_details(pages: DataFrame) -> DataFrame:
    """One nested details record per details page."""
    d = _pair_columns(_score_columns(_staged(pages)))
    found = F.col("_found")
    release = H.first(found, "li", ("release_data",))
    d = d.withColumn("_release_data", H.first(H.inside(found, release), "span", ("data",)))
    attrs = {k: _attribute(lbl, dflt) for k, (lbl, dflt) in ATTRIBUTES.items()}
    return d.select(
        "page_id",
        F.col("game").alias("name"),
        "platform",
        strip(_text(F.col("_release_data"))).alias("release_date"),
        F.struct("critic", "user").alias("vote"),
        F.struct(
            attrs["rating"].alias("rating"),
            attrs["developer"].alias("developer"),
            _genres().alias("genres"),
            attrs["number_of_online_players"].alias("number_of_online_players"),
        ).alias("product_details"),
    )


def critic_user_gap(pages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Critic score of the latest details page against the users' mean rating."""
    scores = extract_scores(latest_pages(pages.where(F.col("kind") == DETAILS)))
    scores = scores.where(F.col("critic").rlike(INTEGER_TEXT)).select(
        "game", "platform",
        F.col("critic").try_cast("int").alias("critic"),
        F.when(F.col("user").rlike(NUMBER_TEXT), F.col("user").try_cast("double")).alias("user_score"),
    ).where(F.col("critic").isNotNull())
    users = reviews.groupBy("game", "platform").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating")
    )
    joined = scores.join(users, ["game", "platform"], "left")
    return joined.select(
        "game", "platform", "critic", "user_score",
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        "avg_rating",
        (F.col("critic") / 10 - F.col("avg_rating")).alias("gap"),
    )
