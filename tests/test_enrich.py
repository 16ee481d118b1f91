import datetime

import pytest
from pyspark.sql import functions as F
from bombsight.functions.text import clean_text, letter_tokens
from bombsight.operators import enrich as E

MARKERS = {"en": ["the", "is", "and"], "es": ["el", "es", "y"], "it": ["non", "tutto", "per"]}


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first().y


def test_clean_text_only_touches_carriage_returns(spark):
    assert _one(spark, clean_text, "a\r\nb\t ") == "a \nb\t "
    assert _one(spark, clean_text, None) == ""


def test_letter_tokens_example(spark):
    assert _one(spark, letter_tokens, "Don't buy: P2W, pay-to-win 10/10 café") == [
        "don", "t", "buy", "p", "w", "pay", "to", "win", "café"]


@pytest.mark.parametrize(
    "text,expected",
    [("this is the game and it is", "en"), ("el juego es", "es"), ("non per tutto", "it"), ("the el", "en"),
     ("", "NC"), (None, "NC"), ("xyz qq", "NC")],
)
def test_language_vote(spark, text, expected):
    assert _one(spark, lambda c: E.language_vote(letter_tokens(c), MARKERS), text) == expected


def test_language_vote_over_a_marker_table(spark):
    """A word may mark several languages, and repeats count."""
    markers = spark.createDataFrame([(k, w) for k, ws in MARKERS.items() for w in ws] + [(None, "xyz")], "lang string, word string")
    texts = ["the IS is el", "el is the y y", "is", "xyz", "", None]
    reviews = spark.createDataFrame(list(enumerate(texts)), "i int, review string")
    found = {r.i: r.language for r in E.detect_language(reviews, markers).collect()}
    assert found == {0: "en", 1: "es", 2: "en", 3: "NC", 4: "NC", 5: "NC"}


def _score(spark, text, lexicon):
    df = spark.createDataFrame([(text,)], "x string")
    df = df.withColumn("t", E.score_tokens(F.col("x")))
    return df.select(E.compound_score(F.col("t"), lexicon).alias("c")).first().c


def test_compound_negation_and_rounding(spark):
    lex = {"good": 1.9, "fun": 0.6, "garbage": -1.0}
    assert _score(spark, "good", lex) == round(1.9 / (1.9 ** 2 + 15) ** 0.5, 4)
    s = 1.9 * -0.74
    assert _score(spark, "not really so good", lex) == round(s / (s * s + 15) ** 0.5, 4)
    s = 1.9
    assert _score(spark, "not very very much good", lex) == round(s / (s * s + 15) ** 0.5, 4)
    s = 0.6 * -0.74
    assert _score(spark, "don't fun", lex) == round(s / (s * s + 15) ** 0.5, 4)
    assert _score(spark, "nothing here", lex) == 0.0
    assert _score(spark, "GARBAGE garbage", lex) == round(-2 / (4 + 15) ** 0.5, 4)


@pytest.mark.parametrize(
    "language,review,compound,rating,sentiment,validity",
    [
        ("en", "x", 0.05, 2, "positive", "troll"), ("en", "x", 0.05, 3, "positive", "normal"),
        ("en", "x", -0.05, 8, "negative", "troll"), ("en", "x", -0.05, 7, "negative", "normal"),
        ("en", "x", 0.0499, 0, "mixed", "normal"), ("en", "x", -0.0499, 10, "mixed", "normal"),
        ("en", "  ", 0.9, 0, "NC", "normal"), ("de", "x", 0.9, 0, "NIE", "NIE"), (None, "x", 0.9, 0, "NIE", "NIE"),
        ("NC", "", None, 0, "NIE", "NIE"),
    ],
)
def test_label_rules(spark, language, review, compound, rating, sentiment, validity):
    df = spark.createDataFrame([(language, review, compound, rating)], "language string, review string, compound double, rating long")
    s = E.sentiment_label(F.col("language"), F.col("review"), F.col("compound"))
    row = df.select(s.alias("s"), E.validity_flag(s, F.col("rating")).alias("v")).first()
    assert (row.s, row.v) == (sentiment, validity)


def test_merge_lexicon_override_wins_and_keeps_case(spark):
    base = spark.createDataFrame([("bug", -2.0), ("good", 1.9), ("zero", -0.5)], "term string, valence double")
    over = spark.createDataFrame([("bug", -0.6), ("ZERO", -0.5)], "term string, valence double")
    merged = {r.term: r.valence for r in E.merge_lexicon(base, over).collect()}
    assert merged == {"bug": -0.6, "good": 1.9, "zero": -0.5, "ZERO": -0.5}


def test_enrich_reviews_end_to_end(spark):
    markers = spark.createDataFrame([(k, w) for k, ws in MARKERS.items() for w in ws], "lang string, word string")
    base = spark.createDataFrame([("good", 1.9), ("awful", -2.0)], "term string, valence double")
    over = spark.createDataFrame([("garbage", -1.0)], "term string, valence double")
    raw = spark.createDataFrame(
        [(1, 11, "G", "ann", "Jun 9, 2020", 1, "the game is good", "pc"),
         (2, 12, "G", "bo", "bad date", 9, "the game is awful\r", "pc"),
         (3, 13, "G", "cy", "Jun 9, 2020", 5, "el juego es", "pc"),
         (4, 14, "G", "di", "Jun 9, 2020", 5, None, "pc")],
        "msg_offset long, review_id long, game string, name string, date string, rating long, review string, platform string",
    )
    rows = {r.msg_offset: r for r in E.enrich_reviews(raw, markers, base, over).collect()}
    assert (rows[1].sentiment, rows[1].validity, rows[1].date) == ("positive", "troll", datetime.date(2020, 6, 9))
    assert (rows[2].sentiment, rows[2].validity, rows[2].date, rows[2].review) == ("negative", "troll", None, "the game is awful ")
    assert (rows[3].language, rows[3].sentiment, rows[3].compound) == ("es", "NIE", None)
    assert (rows[4].language, rows[4].sentiment, rows[4].review) == ("NC", "NIE", "")


def test_each_text_is_scored_and_voted_on_once(spark):
    """Spark repeats an expression for each use of its value inside a condition."""
    markers = spark.createDataFrame([("en", "the"), ("es", "el")], "lang string, word string")
    lexicon = spark.createDataFrame([("good", 1.9), ("awful", -2.0)], "term string, valence double")
    raw = spark.createDataFrame([], "msg_offset long, review_id long, game string, name string, date string, rating long, review string, platform string")
    plan = E.enrich_reviews(raw, markers, lexicon, lexicon.limit(0))._jdf.queryExecution().analyzed().toString()
    assert (plan.count("aggregate("), plan.count("array_min("), plan.count("try_to_date(")) == (1, 1, 1)
