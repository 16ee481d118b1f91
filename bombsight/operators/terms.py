"""Analysed terms of stored reviews: term lists, rankings, search and contrasts.

Terms are the maximal letter runs of the lower-cased review, minus stop words
compared exactly.  The stop list is a small word table embedded as a literal
set, so term extraction is a narrow projection.  Rankings explode only the
distinct terms of each review and aggregate with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import broadcast_if_small
from bombsight.functions.text import letter_tokens, space_split
from bombsight.functions.wordlists import small_or_none, with_word_values, word_set
from bombsight.operators.ranking import top_k_per_group
from bombsight.operators.timeline import DEFAULT_RULE, BombRule, bomb_rows, flagged_days


def terms_expr(review: Column | str, stop_words: list[str]) -> Column:
    """Analysed terms of a review, in text order with repeats."""
    tokens = letter_tokens(review)
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stop_words))


def stop_list(stop_words: DataFrame) -> list[str]:
    return word_set(stop_words, "word")


def with_terms(reviews: DataFrame, stop_words: DataFrame, out: str = "terms") -> DataFrame:
    """Add the analysed terms; a stop list too large for a literal is joined."""
    stops = small_or_none(stop_list, stop_words)
    if stops is not None:
        return reviews.withColumn(out, terms_expr(F.col("review"), stops))
    table = stop_words.select("word", F.lit(True).alias("value")).distinct()
    joined = with_word_values(reviews.withColumn(out, letter_tokens("review")), out, table, "_stops")
    kept = F.filter(out, lambda t: F.try_element_at("_stops", t).isNull())
    return joined.withColumn(out, kept).drop("_stops")


def explode_terms(df: DataFrame, keep: list[str], distinct: bool, source: str = "terms") -> DataFrame:
    """One row per term (per distinct term with ``distinct``) of ``source``.

    Uses an outer explode and drops the null row of empty lists afterwards, so
    the optimizer does not push a size filter that re-evaluates the term
    expression below the projection.
    """
    arr = F.array_distinct(source) if distinct else F.col(source)
    return df.select(*keep, F.explode_outer(arr).alias("term")).where(F.col("term").isNotNull())


def analyze_terms(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    return with_terms(reviews, stop_words).select("review_id", "terms")


def top_terms(reviews: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Per game, the k terms found in the most reviews (ties by term)."""
    per_review = explode_terms(with_terms(reviews.select("game", "review"), stop_words), ["game"], distinct=True)
    counts = per_review.groupBy("game", "term").agg(F.count(F.lit(1)).alias("n_reviews"))
    ranked = top_k_per_group(counts, ["game"], [F.col("n_reviews").desc(), F.col("term")], k, ["term"])
    return ranked.select("game", "term", "n_reviews", F.col("rank").cast("int").alias("rank"))


def search_reviews(
    reviews: DataFrame,
    stop_words: DataFrame,
    terms: list[str],
    mode: str = "any",
    fields: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Reviews whose analysed terms contain any (or all) query terms and whose
    fields equal one of the given values exactly; no ranking."""
    filtered = reviews
    for column, values in (fields or {}).items():
        filtered = filtered.where(F.col(column).isin(values))
    found = F.col("_terms")
    wanted = F.array(*[F.lit(t) for t in terms])
    if mode == "all":
        hit = F.forall(wanted, lambda t: F.array_contains(found, t))
    elif mode == "any":
        hit = F.arrays_overlap(found, wanted)
    else:
        raise ValueError("mode must be 'any' or 'all'")
    return with_terms(filtered, stop_words, "_terms").where(F.coalesce(hit, F.lit(False))).drop("_terms")


def word_count(texts: DataFrame, column: str = "review") -> DataFrame:
    """Occurrences of space-separated tokens; case, punctuation and '' kept."""
    words = texts.select(F.explode(space_split(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_counts(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Occurrences of every analysed term over all rows."""
    terms = explode_terms(with_terms(reviews.select("review"), stop_words), [], distinct=False)
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_occurrences"))


def approx_top_terms(reviews: DataFrame, stop_words: DataFrame, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The k most frequent terms, estimated by a frequent-items sketch.

    Each task keeps at most ``tracked`` terms, however large the vocabulary, and a count is
    off by about 3.5 / ``tracked`` of all occurrences at most.
    """
    terms = explode_terms(with_terms(reviews.select("review"), stop_words), [], distinct=False)
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("n_occurrences")
    )


def _contrast(flagged: DataFrame, group_cols: list[str], in_col: str, out_col: str, k: int,
              names: tuple[str, str, str]) -> DataFrame:
    """Rank terms by share among ``in_col`` rows minus share among ``out_col`` rows."""
    n_in, n_out, gap = names
    sizes = flagged.groupBy(*group_cols).agg(
        F.count_if(F.col(in_col)).alias("_size_in"), F.count_if(F.col(out_col)).alias("_size_out")
    )
    exploded = explode_terms(flagged.where(F.col(in_col) | F.col(out_col)), [*group_cols, in_col, out_col], distinct=True)
    counts = exploded.groupBy(*group_cols, "term").agg(
        F.count_if(F.col(in_col)).alias(n_in), F.count_if(F.col(out_col)).alias(n_out)
    ).where(F.col(n_in) > 0)
    share_out = F.when(F.col("_size_out") > 0, F.col(n_out) / F.col("_size_out")).otherwise(F.lit(0.0))
    scored = counts.join(sizes, group_cols).withColumn(gap, F.col(n_in) / F.col("_size_in") - share_out)
    ranked = top_k_per_group(scored, group_cols, [F.col(gap).desc(), F.col("term")], k, ["term"])
    return ranked.select(*group_cols, "term", n_in, n_out, gap, F.col("rank").cast("int").alias("rank"))


def term_sentiment_contrast(reviews: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Per game, terms most typical of negative versus positive reviews."""
    rows = with_terms(reviews.select("game", "sentiment", "review"), stop_words).select(
        "game", (F.col("sentiment") == "negative").alias("_neg"), (F.col("sentiment") == "positive").alias("_pos"), "terms"
    )
    rows = rows.select("game", F.coalesce("_neg", F.lit(False)).alias("_neg"), F.coalesce("_pos", F.lit(False)).alias("_pos"), "terms")
    return _contrast(rows, ["game"], "_neg", "_pos", k, ("n_neg", "n_pos", "gap"))


def bomb_cause_terms(reviews: DataFrame, stop_words: DataFrame, k: int = 10, rule: BombRule = DEFAULT_RULE) -> DataFrame:
    """Per bombed game, terms over-represented in its bomb-day low ratings."""
    days = flagged_days(reviews, rule)
    tagged = bomb_rows(reviews, rule, days)
    rows = with_terms(tagged.join(broadcast_if_small(days.select("game").distinct()), "game", "left_semi"), stop_words).select(
        "game", F.col("is_bomb").alias("_bomb"), (~F.col("is_bomb")).alias("_other"), "terms"
    )
    return _contrast(rows, ["game"], "_bomb", "_other", k, ("n_bomb", "n_other", "share_gap"))


STOPS_SQL = "(SELECT coalesce(list(DISTINCT word), []) AS stops FROM stop_words)"
TERMS_SQL = "list_filter(regexp_extract_all(lower(coalesce(review, '')), '\\p{L}+'), lambda t: NOT list_contains(stops, t))"

ANALYZE_TERMS_SQL = f"SELECT review_id, {TERMS_SQL} AS terms FROM review_index, {STOPS_SQL} s"

TOP_TERMS_SQL = f"""
WITH t AS (SELECT game, unnest(list_distinct({TERMS_SQL})) AS term FROM review_index, {STOPS_SQL} s),
c AS (SELECT game, term, count(*)::BIGINT AS n_reviews FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY game ORDER BY n_reviews DESC, term) AS rank FROM c)
SELECT game, term, n_reviews, rank::INTEGER AS rank FROM r WHERE rank <= 10
"""

SEARCH_REVIEWS_SQL = f"""
SELECT review_id, game, name, platform, rating, date, language, sentiment, validity, review, compound
FROM review_index, {STOPS_SQL} s
WHERE platform IN ('pc') AND validity IN ('normal', 'troll')
  AND list_has_any({TERMS_SQL}, ['crash', 'refund'])
"""

WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(coalesce(review, ''), ' ')) AS word FROM review_index) GROUP BY word
"""
