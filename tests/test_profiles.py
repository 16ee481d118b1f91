"""Trigram language profiles against a plain count."""

from collections import Counter

from bombsight.functions.wordlists import TableTooLarge
from bombsight.operators import profiles as LP


def test_profiles_match_a_plain_count(spark, monkeypatch):
    """Made-up reviews in two languages, with digits, accents and texts without letters."""
    texts = [("en", "The game, the GAME!"), ("en", "a 12 b"), ("de", "Ärger² über das Spiel"), ("en", "123"), ("xx", "other"), ("de", None)]
    reviews = spark.createDataFrame(texts, "language string, review string")
    markers = spark.createDataFrame([("en", "the"), ("de", "das")], "lang string, word string")
    expected = {"en": Counter(), "de": Counter()}
    for lang, text in (("en", " the game the game  "), ("en", " a b "), ("de", " ärger über das spiel ")):
        expected[lang].update(text[i : i + 3] for i in range(len(text) - 2))
    profiles = LP.train_language_profiles(reviews, markers)
    found = {(r["lang"], r["rank"]): (r["ngram"], r["n"]) for r in profiles.collect()}
    for lang, counts in expected.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        assert [found[lang, k] for k in range(1, len(ranked) + 1)] == ranked
    detected = LP.detect_language_profiles(reviews.select("review"), profiles).collect()
    assert [r["language"] for r in detected] == ["en", "en", "de", "NC", detected[4]["language"], "NC"]

    def too_large(profiles):
        raise TableTooLarge

    monkeypatch.setattr(LP, "_profile_maps", too_large)
    assert sorted(LP.detect_language_profiles(reviews.select("review"), profiles).collect(), key=repr) == sorted(detected, key=repr)


def test_letters_beyond_two_bytes_are_whole(spark):
    text = spark.createDataFrame([("a\U00010400b\U00010401",)], "text string")
    assert text.select(LP.trigrams(text["text"])).first()[0] == ["a\U00010400b", "\U00010400b\U00010401"]
