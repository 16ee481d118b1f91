"""Character-trigram language profiles (Cavnar and Trenkle, 1994).

Training counts trigrams per language with Spark aggregations and keeps the
300 most frequent.  Detection ranks a review's own trigrams and sums rank
distances to each language profile; the profiles are a small bounded table
(300 rows per language) that is shipped to the tasks as a literal map.
"""

from __future__ import annotations

import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bombsight.functions.plan import broadcast_if_small
from bombsight.functions.wordlists import collect_small, small_or_none, word_set
from bombsight.operators.ranking import top_k_per_group
from bombsight.session import stored

# Tasks get the code of this module itself, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_SIZE = 300
UNDECIDED = "NC"


def profile_text(review: Column) -> Column:
    """Lower-case, every run of non-letters to one space, one space at both ends."""
    body = F.regexp_replace(F.lower(F.coalesce(review, F.lit(""))), r"[^\p{L}]+", " ")
    return F.concat(F.lit(" "), body, F.lit(" "))


def overlapping(text: Column, size: int) -> Column:
    """All substrings of ``size`` characters; each match consumes one character, so none begins within one."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def trigrams(text: Column) -> Column:
    """All overlapping 3-character substrings of ``text``, found in one pass over it."""
    return overlapping(text, 3)


def train_language_profiles(reviews: DataFrame, language_markers: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, rank, ngram, n``: the most frequent trigrams per labelled language."""
    codes = word_set(language_markers, "lang")
    rows = reviews.where(F.col("language").isin(codes) & F.col("review").rlike(r"\p{L}")).select(
        "language", profile_text(F.col("review")).alias("_t")
    )
    grams = rows.select(F.col("language").alias("lang"), F.explode_outer(trigrams(F.col("_t"))).alias("ngram")).where(
        F.col("ngram").isNotNull()
    )
    counts = grams.groupBy("lang", "ngram").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["lang"], [F.col("n").desc(), F.col("ngram")], size, ["ngram"])
    return ranked.select("lang", F.col("rank").cast("int").alias("rank"), "ngram", "n")


def _profile_maps(profiles: DataFrame) -> dict[str, dict[str, int]]:
    rows = collect_small(profiles.select("lang", "ngram", "rank"))
    out: dict[str, dict[str, int]] = {}
    for lang, ngram, rank in rows:
        out.setdefault(lang, {})[ngram] = int(rank)
    return out


def own_profile(text: str, size: int) -> list[str]:
    """The trigrams of a text from frequent to rare, ties by code point."""
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    return [gram for gram, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:size]]


def _nearest_by_join(reviews: DataFrame, profiles: DataFrame, size: int, review_col: str) -> DataFrame:
    """``language`` and ``distance`` by joining the reviews' trigrams to the profiles.

    Every trigram that a language has lowers its distance, so a language without any can only be
    the nearest when all are; then the first code counts.
    """
    @F.pandas_udf("array<string>")
    def ranked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: own_profile(text, size) if text.strip(" ") else [])

    rows = reviews.withColumn("_row", F.monotonically_increasing_id()).withColumn("_own", ranked(profile_text(F.col(review_col))))
    rows = stored(rows, "review-trigrams")
    grams = rows.select("_row", F.posexplode("_own").alias("_at", "ngram")).join(profiles.select("lang", "ngram", "rank"), "ngram")
    saved = grams.groupBy("_row", "lang").agg(F.sum(size - F.abs(F.col("_at") + 1 - F.col("rank"))).alias("saved"))
    best = saved.groupBy("_row").agg(F.min(F.struct((-F.col("saved")).alias("gain"), "lang")).alias("_best"))
    first = profiles.agg(F.min("lang")).first()[0]
    language = F.when(F.size("_own") > 0, F.coalesce("_best.lang", F.lit(first))).otherwise(UNDECIDED)
    distance = F.when(F.size("_own") > 0, size * F.size("_own") + F.coalesce("_best.gain", F.lit(0)))
    found = rows.join(best, "_row", "left").withColumn("language", language).withColumn("distance", distance.cast("bigint"))
    return found.drop("_row", "_own", "_best")


def detect_language_profiles(reviews: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE,
                             review_col: str = "review") -> DataFrame:
    """Add ``language`` (nearest profile) and ``distance`` (its rank distance).

    A review's own profile is its trigrams ranked by count, ties by code point,
    at most ``size``.  Distance sums ``|own rank - language rank|`` over the
    review's trigrams, ``size`` when the language lacks one.  The per-review
    count runs in an Arrow-batched pandas function: a review's trigram counts
    are a per-row dictionary that array functions can only build in quadratic
    time.  Profiles of many languages, too large for the tasks, are joined instead.
    """
    maps = small_or_none(_profile_maps, profiles)
    if maps is None:
        return _nearest_by_join(reviews, profiles, size, review_col)
    langs = sorted(maps)

    @F.pandas_udf(T.StructType([T.StructField("language", T.StringType()), T.StructField("distance", T.LongType())]))
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out_lang, out_dist = [], []
        for t in texts:
            if not t.strip(" "):
                out_lang.append(UNDECIDED)
                out_dist.append(None)
                continue
            own = own_profile(t, size)
            best = None
            for lang in langs:
                ref = maps[lang]
                d = sum(abs(r - ref[g]) if g in ref else size for r, g in enumerate(own, start=1))
                if best is None or d < best[0]:
                    best = (d, lang)
            out_lang.append(best[1] if best else UNDECIDED)
            out_dist.append(best[0] if best else None)
        return pd.DataFrame({"language": out_lang, "distance": out_dist})

    scored = reviews.withColumn("_nearest", nearest(profile_text(F.col(review_col))))
    return scored.withColumn("language", F.col("_nearest.language")).withColumn(
        "distance", F.col("_nearest.distance")
    ).drop("_nearest")


# Share given to an n-gram that a language's profile lacks.
UNSEEN_SHARE = 0.5 / 10_000


def detect_by_ngrams(reviews: DataFrame, ngrams: DataFrame, key: str, review_col: str = "review") -> DataFrame:
    """``key, language, probability`` of each review by trained n-gram shares (naive Bayes).

    ``ngrams`` has ``lang, ngram, prob`` for one to three letters, with a space where a word
    begins or ends.  Ties go to the smallest code; a text without a known n-gram is NC.
    Of repeated entries the largest share counts.  An n-gram that a language lacks adds nothing, as all languages share that term.
    """
    parts = F.concat(*[overlapping(profile_text(F.col(review_col)), n) for n in (1, 2, 3)])
    shares = ngrams.groupBy("lang", "ngram").agg(F.max("prob").alias("prob"))
    weights = broadcast_if_small(shares.select("lang", "ngram", F.log1p(F.col("prob") / UNSEEN_SHARE).alias("weight")))
    sums = reviews.select(key, F.explode(parts).alias("ngram")).join(weights, "ngram").groupBy(key, "lang").agg(F.sum("weight").alias("s"))
    best = sums.groupBy(key).agg(
        F.min(F.struct(-F.round("s", 9), "lang"))["lang"].alias("language"), F.max("s").alias("top"), F.collect_list("s").alias("all")
    )
    share = 1 / F.aggregate("all", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("top")))
    return reviews.select(key).join(best, key, "left").select(
        key, F.coalesce("language", F.lit(UNDECIDED)).alias("language"), F.when(F.col("top").isNotNull(), share).alias("probability")
    )
