"""Ratings that contradict their text, learned from the ratings themselves.

The lexicon judges English only.  Here every language has its own word model: how often a
word stands in low-rated and in high-rated reviews.  A review whose words speak for the
other side is flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import broadcast_if_small, fence
from bombsight.functions.text import letter_tokens
from bombsight.operators.enrich import HIGH_RATING_ABOVE, LOW_RATING_BELOW, NORMAL, TROLL
from bombsight.session import stored

# A low review is suspicious below the first share, a high one above the second.
SUSPICIOUS_LOW, SUSPICIOUS_HIGH = 0.1, 0.9


def word_weights(rated: DataFrame) -> DataFrame:
    """``language, word, weight``: the logarithm of P(word | low) / P(word | high), add-one smoothed.

    ``rated`` has language, is_low and words.  A language without low or without high
    reviews has no weights.
    """
    words = rated.select("language", "is_low", F.explode("words").alias("word"))
    counts = words.groupBy("language", "word").agg(F.count_if("is_low").alias("low"), F.count_if(~F.col("is_low")).alias("high"))
    counts = stored(counts, "word-counts")
    sizes = counts.groupBy("language").agg(F.sum("low").alias("all_low"), F.sum("high").alias("all_high"), F.count(F.lit(1)).alias("words"))
    both = sizes.where("all_low > 0 and all_high > 0")

    def log_share(kind: str):
        return F.log((F.col(kind) + 1) / (F.col(f"all_{kind}") + F.col("words")))

    return counts.join(both, "language").select("language", "word", (log_share("low") - log_share("high")).alias("weight"))


def learned_validity(reviews: DataFrame) -> DataFrame:
    """Every low or high review with words: the chance that its words are a low review's, and a flag.

    Copies of a review count once.  The chance is summed in logarithms, so long reviews
    do not underflow.
    """
    extreme = reviews.where((F.col("rating") < LOW_RATING_BELOW) | (F.col("rating") > HIGH_RATING_ABOVE))
    once = extreme.select("review_id", "language", "rating", "review").dropDuplicates(["review_id"])
    rated = once.select(
        "review_id", "language", "rating", (F.col("rating") < LOW_RATING_BELOW).alias("is_low"), letter_tokens("review").alias("words")
    )
    rated = stored(fence(rated, "rated").where(F.size("words") > 0), "rated-reviews")
    weights = broadcast_if_small(stored(word_weights(rated), "word-weights"))
    words = rated.select("review_id", "language", "rating", F.explode("words").alias("word"))
    sums = words.join(weights, ["language", "word"]).groupBy("review_id", "language", "rating").agg(F.sum("weight").alias("s"))
    p_low = F.round(1 / (1 + F.exp(-F.col("s"))), 6)
    contradicts = F.when(F.col("rating") < LOW_RATING_BELOW, F.col("p_low") < SUSPICIOUS_LOW).otherwise(F.col("p_low") > SUSPICIOUS_HIGH)
    return sums.withColumn("p_low", p_low).select(
        "review_id", "language", "rating", "p_low", F.when(contradicts, F.lit(TROLL)).otherwise(F.lit(NORMAL)).alias("validity")
    )


LEARNED_VALIDITY_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, language, rating, rating < 3 AS is_low,
                  regexp_extract_all(lower(review), '\\p{L}+') AS words
           FROM review_index WHERE rating < 3 OR rating > 7),
w AS (SELECT review_id, language, rating, is_low, unnest(words) AS word FROM r),
c AS (SELECT language, word, count_if(is_low) AS low, count_if(NOT is_low) AS high FROM w GROUP BY ALL),
n AS (SELECT language, sum(low) AS all_low, sum(high) AS all_high, count(*) AS v FROM c GROUP BY language
      HAVING sum(low) > 0 AND sum(high) > 0),
s AS (SELECT review_id, w.language, rating, is_low,
             sum(ln((low + 1) / (all_low + v)) - ln((high + 1) / (all_high + v))) AS s
      FROM w JOIN c USING (language, word) JOIN n USING (language) GROUP BY ALL),
p AS (SELECT *, round(1 / (1 + exp(-s)), 6) AS p_low FROM s)
SELECT review_id, language, rating, p_low,
       CASE WHEN is_low AND p_low < 0.1 OR NOT is_low AND p_low > 0.9 THEN 'troll' ELSE 'normal' END AS validity
FROM p
"""
