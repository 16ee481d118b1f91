"""Rule-based polarity on hand-computed rows, and n-gram languages against a plain count."""

import math
import re

from bombsight.operators import profiles as LP
from bombsight.operators import scorer as SC
from bombsight.sources.tables import read_table, review_index


def test_rules_on_hand_computed_totals(spark):
    entries = spark.createDataFrame(
        [("good", "word", 2.0), ("bad", "word", -2.5), ("very", "booster", 0.3), ("not", "negator", -0.74), ("never", "negator", -0.74),
         ("waste of time", "word", -3.0), ("kind of", "booster", -0.3), (":)", "word", 1.5)],
        "term string, kind string, value double")
    totals = {  # made-up reviews and their sums before scaling
        "good": 2.0, "Very good.": 2.3, "very much good": 2 + 0.3 * 0.95, "very bad": -2.8, "not good": -1.48, "not very good": 2.3 * -0.74,
        "a GOOD game": 2.733, "GOOD": 2.0, "good!!": 2 + 2 * 0.292, "bad!!!!!!": -2.5 - 4 * 0.292, "good but bad": 1 - 2.5 * 1.5,
        "a Waste of time": -3.0, "kind of good": 1.7, "never so good": 2 * 1.25, "fun :)": 1.5, "table": 0.0, "": 0.0, "good good": 4.0,
    }
    rows = spark.createDataFrame([(t,) for t in [*totals, None]], "review string")
    found = {r.review: r.compound for r in SC.rule_polarity(rows, entries).collect()}
    assert found.pop(None) is None
    assert found == {t: round(s / math.sqrt(s * s + 15), 4) for t, s in totals.items()}


def test_languages_equal_a_plain_count(spark, odd):
    reviews = review_index(spark, odd).dropDuplicates(["review_id"]).limit(300).select("review_id", "review").collect()
    ngrams = read_table(spark, odd, "language_ngrams")
    shares = {}
    for r in ngrams.collect():
        own = shares.setdefault(r.lang, {})
        own[r.ngram] = max(r.prob, own.get(r.ngram, 0))
    expected = {}
    for r in reviews:
        text = " " + re.sub(r"[\W\d_]+", " ", (r.review or "").lower()) + " "
        parts = [text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]
        sums = {lang: sum(math.log1p(own.get(p, 0) / LP.UNSEEN_SHARE) for p in parts) for lang, own in shares.items()}
        expected[r.review_id] = min((-round(s, 9), lang) for lang, s in sums.items())[1] if any(sums.values()) else "NC"
    table = spark.createDataFrame(reviews, "review_id long, review string")
    found = LP.detect_by_ngrams(table, ngrams, "review_id").collect()
    assert {r.review_id: r.language for r in found} == expected
    assert all(r.probability is None or 0 < r.probability <= 1 for r in found)
