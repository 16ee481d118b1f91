"""Word tables above the literal bound are joined and give the same labels."""

import pytest
from pyspark.sql import functions as F

from bombsight.functions import wordlists as W
from bombsight.operators import enrich as E
from bombsight.operators import terms as TM
from bombsight.sources import messages as M
from bombsight.sources.tables import read_table, review_index


def _padded(spark, table, columns):
    """``table`` with 60,000 more words that no review holds."""
    return table.select(*columns).union(spark.range(60_000).select(
        *[F.concat(F.lit("zzqx"), F.col("id")) if c in ("term", "word") else F.lit("en" if c == "lang" else 1.0) for c in columns]))


def test_the_same_labels_from_a_large_table(spark, odd):
    markers, base, over, stops = (read_table(spark, odd, n) for n in ("language_markers", "lexicon_base", "lexicon_overrides", "stop_words"))
    large_base, large_markers = _padded(spark, base, ["term", "valence"]), _padded(spark, markers, ["lang", "word"])
    with pytest.raises(W.TableTooLarge):
        W.weight_map(large_base)
    raw = M.decode_reviews(read_table(spark, odd, "review_messages"))
    expected = E.enrich_reviews(raw, markers, base, over).collect()
    found = E.enrich_reviews(raw, large_markers, large_base, over).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    reviews = review_index(spark, odd)
    terms = TM.analyze_terms(reviews, _padded(spark, stops, ["word"])).collect()
    assert sorted(map(repr, terms)) == sorted(map(repr, TM.analyze_terms(reviews, stops).collect()))
