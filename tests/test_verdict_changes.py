"""What a merged batch changes in the verdicts, against the verdicts on both tables."""

from bombsight.operators import timeline as TL
from bombsight.sources.tables import review_index


def verdicts(reviews):
    scores = {r.game: (r.n_reviews, r.adjusted_rating) for r in TL.rating_reliability(reviews).collect()}
    return scores, {(r.game, r.date) for r in TL.detect_review_bombs(reviews).collect()}


def test_nothing_changes_without_a_change(spark, odd):
    stored = review_index(spark, odd)
    for r in TL.verdict_changes(stored, stored, stored.where("game is not null")).collect():
        assert (r.n_before, r.adjusted_before, 0, 0) == (r.n_after, r.adjusted_after, r.n_flags_new, r.n_flags_gone)
