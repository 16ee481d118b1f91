"""Reviews that several accounts posted on one game with few or no changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import fence
from bombsight.functions.similar_sets import similar_groups
from bombsight.functions.text import letter_tokens

PHRASE_WORDS = 3
#: Shorter reviews agree by chance.
LEAST_WORDS = 10
#: Share of common phrases, in a hundred of the phrases of both reviews, that makes a copy.
COPY_PERCENT = 80


def phrase_hashes(words: str, game: str) -> Column:
    """Hashes of all phrases, different for every game."""
    places = F.sequence(F.lit(1), F.size(words) - PHRASE_WORDS + 1)
    return F.array_distinct(F.transform(places, lambda at: F.xxhash64(F.col(game), F.slice(words, at, PHRASE_WORDS))))


def copied_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that are copies of each other, with their group, its reviews and its accounts.

    Two reviews of a game are linked when at least ``COPY_PERCENT`` of their phrases are common;
    a group is what links join, named by its smallest ``review_id``.  Only groups of at least two
    accounts count.  Stored repeats of a review are one review.
    """
    once = reviews.select("review_id", "game", "name", "review").dropDuplicates(["review_id"])
    words = fence(once.select("review_id", "game", letter_tokens("review").alias("words")), "review_words")
    phrases = words.where(F.size("words") >= LEAST_WORDS).select(F.col("review_id").alias("set_id"), phrase_hashes("words", "game").alias("items"))
    groups = similar_groups(phrases, COPY_PERCENT).select(F.col("set_id").alias("review_id"), F.col("group").alias("copy_group"))
    members = groups.join(reviews.select("review_id", "game", "name").distinct(), "review_id")
    sizes = members.groupBy("copy_group").agg(F.count(F.lit(1)).alias("n_reviews"), F.countDistinct("name").alias("n_names"))
    return members.join(sizes.where("n_names > 1"), "copy_group").select("review_id", "game", "name", "copy_group", "n_reviews", "n_names")
