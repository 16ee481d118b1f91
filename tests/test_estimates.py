"""Estimates against exact answers over the stored reviews."""

import math
from bombsight.operators import terms as TM
from bombsight.sources.tables import read_table, review_index


def test_frequent_terms_are_found_with_near_counts(spark, sf001):
    reviews, stops = review_index(spark, sf001), read_table(spark, sf001, "stop_words")
    exact = {r["term"]: r["n_occurrences"] for r in TM.term_counts(reviews, stops).collect()}
    total, found = sum(exact.values()), {r["term"]: r["n_occurrences"] for r in TM.approx_top_terms(reviews, stops, 20).collect()}
    assert len(found) == 20 and all(abs(n - exact[t]) <= 0.001 * total for t, n in found.items())
    least = sorted(exact.values())[-20] + 0.002 * total
    assert {t for t, n in exact.items() if n > least} <= found.keys()
    assert TM.approx_top_terms(reviews.limit(0), stops, 20).count() == 0
