"""Review enrichment: language, sentiment score and label, validity, date, text.

All rules are column expressions over array functions, so enrichment is one
narrow projection: no shuffle, no Python worker, and the same code serves
batch tables and streaming micro-batches.  The word tables (language markers,
lexicon) are small dimension tables embedded as literals behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.dates import parse_site_date
from bombsight.functions.text import clean_text, is_blank, letter_tokens, score_tokens
from bombsight.functions.wordlists import (
    small_or_none,
    COMPOUND_ALPHA,
    NEGATION_FACTOR,
    NEGATORS,
    grouped_words,
    weight_map,
    with_word_values,
)

UNDECIDED = "NC"
NOT_ENGLISH = "NIE"
POSITIVE, NEGATIVE, MIXED = "positive", "negative", "mixed"
TROLL, NORMAL = "troll", "normal"
# Label thresholds on the compound score (inclusive) and the rating cut-offs.
POSITIVE_AT, NEGATIVE_AT = 0.05, -0.05
LOW_RATING_BELOW, HIGH_RATING_ABOVE = 3, 7

ENRICHED_COLUMNS = [
    "msg_offset", "review_id", "game", "name", "platform", "rating", "date",
    "language", "sentiment", "validity", "review", "compound",
]


# --- language -------------------------------------------------------------

def language_vote(tokens: Column, markers: dict[str, list[str]]) -> Column:
    """Marker-word vote over ``letter_tokens``: most hits wins, ties to the smallest code.

    Hits count every token (repeats included) equal to one of the code's
    marker words.  No hit at all gives ``NC``.
    """
    if not markers:
        return F.lit(UNDECIDED)

    def hits(words: list[str]) -> Column:
        return F.size(F.filter(tokens, lambda t: t.isin(words)))

    votes = [
        F.struct((-hits(words)).alias("neg_hits"), F.lit(code).alias("lang"))
        for code, words in sorted(markers.items())
    ]
    best = F.array_min(F.filter(F.array(*votes), lambda vote: vote["neg_hits"] < 0))
    return F.coalesce(best["lang"], F.lit(UNDECIDED))


def marker_table(language_markers: DataFrame) -> dict[str, list[str]]:
    return grouped_words(language_markers, "lang", "word")


def with_language(reviews: DataFrame, language_markers: DataFrame, markers: dict[str, list[str]] | None) -> DataFrame:
    """Add ``language`` from ``_letter_tokens``; the table is joined when ``markers`` is None."""
    tokens = F.col("_letter_tokens")
    if markers is not None:
        # Most words mark no language; without them each language only counts among a few.
        marking = F.filter(tokens, lambda t: t.isin(sorted({w for words in markers.values() for w in words})))
        return reviews.withColumn("_letter_tokens", marking).withColumn("language", language_vote(tokens, markers))
    codes = language_markers.where("lang is not null").groupBy("word").agg(F.collect_set("lang").alias("value"))
    joined = with_word_values(reviews, "_letter_tokens", codes, "_codes")
    hits = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at("_codes", t)), lambda c: c.isNotNull()))
    joined = joined.withColumn("_hits", hits)
    votes = F.transform(F.array_distinct("_hits"), lambda c: F.struct(-F.size(F.filter("_hits", lambda h: h == c)), c.alias("lang")))
    return joined.withColumn("language", F.coalesce(F.array_min(votes)["lang"], F.lit(UNDECIDED))).drop("_codes", "_hits")


def detect_language(reviews: DataFrame, language_markers: DataFrame, review_col: str = "review") -> DataFrame:
    """Add ``language`` from the marker-word vote over ``review_col``."""
    staged = reviews.withColumn("_letter_tokens", letter_tokens(F.col(review_col)))
    return with_language(staged, language_markers, small_or_none(marker_table, language_markers)).drop("_letter_tokens")


# --- lexicon --------------------------------------------------------------

def merge_lexicon(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert domain weights into the base lexicon; the override wins.

    Terms compare exactly (case-sensitive) and weights are not rescaled.
    """
    kept = base.select("term", "valence").join(overrides.select("term"), "term", "left_anti")
    return kept.unionByName(overrides.select("term", "valence"))


# --- sentiment score ------------------------------------------------------

def _is_negator(t: Column) -> Column:
    return t.isNotNull() & (t.isin(NEGATORS) | t.endswith("n't"))


def compound_score(tokens: Column, lexicon: dict[str, float] | Column) -> Column:
    """Lexicon polarity with negation, normalised to [-1, 1] and rounded to 4 places.

    ``tokens`` must be a staged column of ``score_tokens`` (the look-back
    inside the lambda reads it per token).  Each token found in the lexicon
    adds its weight, times the negation factor when one of the three tokens
    before it negates.  ``s / sqrt(s*s + 15)``.  A large lexicon comes as a map column
    with the weights of the row's own tokens.
    """
    terms = None if isinstance(lexicon, Column) else sorted(lexicon)
    if terms is None:
        weights = lexicon
    elif terms:
        weights = F.map_from_arrays(
            F.array(*[F.lit(t) for t in terms]),
            F.array(*[F.lit(float(lexicon[t])) for t in terms]),
        )
    else:
        weights = F.create_map().cast("map<string,double>")

    def contribution(t: Column, i: Column) -> Column:
        w = F.try_element_at(weights, t)
        if terms is not None:
            w = F.when(t.isin(terms), w)  # a hash lookup spares most tokens the map's linear scan
        negated = _is_negator(F.get(tokens, i - 1)) | _is_negator(F.get(tokens, i - 2)) | _is_negator(F.get(tokens, i - 3))
        return w * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))

    def normalised(s: Column) -> Column:
        return F.round(s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA)), 4)

    # Normalising inside the aggregate adds up the tokens once, not once for each use of the sum.
    found = F.array_compact(F.transform(tokens, contribution))
    return F.aggregate(found, F.lit(0.0), lambda acc, x: acc + x, normalised)


def sentiment_compound(review: Column, language: Column, tokens: Column, lexicon: dict[str, float] | Column) -> Column:
    """Compound score for English, non-blank reviews; null otherwise."""
    scorable = language.eqNullSafe(F.lit("en")) & ~is_blank(review)
    return F.when(scorable, compound_score(tokens, lexicon))


def with_compound(reviews: DataFrame, lexicon: DataFrame, weights: dict[str, float] | None, review_col: str, language_col: str) -> DataFrame:
    """Add ``compound`` from ``_score_tokens``; the lexicon is joined when ``weights`` is None."""
    if weights is None:
        table = lexicon.groupBy(F.col("term").alias("word")).agg(F.max("valence").alias("value"))
        reviews = with_word_values(reviews, "_score_tokens", table, "_weights")
    found = F.col("_weights") if weights is None else weights
    compound = sentiment_compound(F.col(review_col), F.col(language_col), F.col("_score_tokens"), found)
    return reviews.withColumn("compound", compound).drop("_weights")


def score_sentiment(reviews: DataFrame, lexicon: DataFrame, review_col: str = "review", language_col: str = "language") -> DataFrame:
    """Add ``compound`` using a merged lexicon table (see ``merge_lexicon``)."""
    staged = reviews.withColumn("_score_tokens", score_tokens(F.col(review_col)))
    return with_compound(staged, lexicon, small_or_none(weight_map, lexicon), review_col, language_col).drop("_score_tokens")


# --- labels ---------------------------------------------------------------

def sentiment_label(language: Column, review: Column, compound: Column) -> Column:
    """NIE unless English; NC when blank; then the compound thresholds."""
    return (
        F.when(~language.eqNullSafe(F.lit("en")), F.lit(NOT_ENGLISH))
        .when(is_blank(review), F.lit(UNDECIDED))
        .when(compound >= POSITIVE_AT, F.lit(POSITIVE))
        .when(compound <= NEGATIVE_AT, F.lit(NEGATIVE))
        .when(compound.isNotNull(), F.lit(MIXED))
    )


def validity_flag(sentiment: Column, rating: Column) -> Column:
    """troll when the rating contradicts the sentiment; NIE stays NIE."""
    return (
        F.when(sentiment == NOT_ENGLISH, F.lit(NOT_ENGLISH))
        .when((sentiment == POSITIVE) & (rating < LOW_RATING_BELOW), F.lit(TROLL))
        .when((sentiment == NEGATIVE) & (rating > HIGH_RATING_ABOVE), F.lit(TROLL))
        .otherwise(F.lit(NORMAL))
    )


def label_sentiment(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("sentiment", sentiment_label(F.col("language"), F.col("review"), F.col("compound")))


def flag_validity(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("validity", validity_flag(F.col("sentiment"), F.col("rating")))


# --- the whole enrichment -------------------------------------------------

class Enricher:
    """Enrichment rules bound to one set of word tables.

    Small tables are collected once, so the same instance can enrich every micro-batch
    of a stream.  A table too large for that is joined, which batch tables only allow.
    """

    def __init__(self, language_markers: DataFrame, lexicon_base: DataFrame, lexicon_overrides: DataFrame):
        self.marker_words, self.lexicon = language_markers, merge_lexicon(lexicon_base, lexicon_overrides)
        self.markers = small_or_none(marker_table, language_markers)
        self.weights = small_or_none(weight_map, self.lexicon)

    def enrich(self, raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Raw reviews (``date`` as text) to enriched reviews.

        Language and score read the review before cleaning.  ``keep`` lists
        the pass-through columns, by default the topic's identifiers.
        """
        keep = keep if keep is not None else ["msg_offset", "review_id", "game", "name", "platform", "rating"]
        # Name the intermediate labels once so they are not recomputed per use.
        staged = raw.select(
            *keep,
            F.col("date").alias("_date_text"),
            F.col("review").alias("_raw_review"),
            letter_tokens(F.col("review")).alias("_letter_tokens"),
            score_tokens(F.col("review")).alias("_score_tokens"),
        )
        staged = with_language(staged, self.marker_words, self.markers)
        staged = with_compound(staged, self.lexicon, self.weights, "_raw_review", "language")
        staged = staged.withColumn("sentiment", sentiment_label(F.col("language"), F.col("_raw_review"), F.col("compound")))
        out = staged.select(
            *keep,
            parse_site_date(F.col("_date_text")).alias("date"),
            "language",
            "sentiment",
            validity_flag(F.col("sentiment"), F.col("rating")).alias("validity"),
            clean_text(F.col("_raw_review")).alias("review"),
            "compound",
        )
        return out


def enrich_reviews(raw: DataFrame, language_markers: DataFrame, lexicon_base: DataFrame, lexicon_overrides: DataFrame) -> DataFrame:
    """Decoded raw reviews to enriched reviews in the stored column order."""
    out = Enricher(language_markers, lexicon_base, lexicon_overrides).enrich(raw)
    return out.select(*ENRICHED_COLUMNS)


MERGE_LEXICON_SQL = """
SELECT term, valence FROM lexicon_base WHERE term NOT IN (SELECT term FROM lexicon_overrides)
UNION ALL SELECT term, valence FROM lexicon_overrides
"""
