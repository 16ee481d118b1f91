"""Term rankings against a brute-force pandas version on the stored reviews."""

import regex

from bombsight.operators import terms as TM
from bombsight.operators import timeline as TL
from bombsight.sources.tables import read_table, review_index

LETTERS = regex.compile(r"\p{L}+")


def _terms(text, stops):
    return [t for t in LETTERS.findall((text or "").lower()) if t not in stops]


def _ranked(scores, k):
    # scores: {term: (a, b, gap)} -> top k by gap desc, term asc
    order = sorted(scores.items(), key=lambda kv: (-kv[1][2], kv[0]))[:k]
    return [(term, a, b, round(gap, 9), i + 1) for i, (term, (a, b, gap)) in enumerate(order)]


def test_bomb_cause_terms_brute_force(spark, sf001):
    reviews = review_index(spark, sf001)
    stops = {r.word for r in read_table(spark, sf001, "stop_words").collect()}
    flagged = {(r.game, r.date) for r in TL.detect_review_bombs(reviews).collect()}
    assert flagged, "the table promises at least one bombed day at this scale"
    rows = reviews.select("game", "date", "rating", "review").collect()
    expected = []
    for game in sorted({g for g, _ in flagged}):
        mine = [r for r in rows if r.game == game]
        bomb = [r for r in mine if (r.game, r.date) in flagged and r.rating < 3]
        other = [r for r in mine if not ((r.game, r.date) in flagged and r.rating < 3)]
        b_sets = [set(_terms(r.review, stops)) for r in bomb]
        o_sets = [set(_terms(r.review, stops)) for r in other]
        scores = {}
        for term in set().union(*b_sets):
            nb = sum(term in s for s in b_sets)
            no = sum(term in s for s in o_sets)
            scores[term] = (nb, no, nb / len(bomb) - (no / len(other) if other else 0.0))
        expected += [(game, *row) for row in _ranked(scores, 10)]
    got = [(r.game, r.term, r.n_bomb, r.n_other, round(r.share_gap, 9), r.rank)
           for r in TM.bomb_cause_terms(reviews, read_table(spark, sf001, "stop_words")).collect()]
    assert sorted(got) == sorted(expected)


def test_term_sentiment_contrast_brute_force(spark, sf0001):
    reviews = review_index(spark, sf0001)
    stops = {r.word for r in read_table(spark, sf0001, "stop_words").collect()}
    rows = reviews.select("game", "sentiment", "review").collect()
    expected = []
    for game in sorted({r.game for r in rows}):
        neg = [set(_terms(r.review, stops)) for r in rows if r.game == game and r.sentiment == "negative"]
        pos = [set(_terms(r.review, stops)) for r in rows if r.game == game and r.sentiment == "positive"]
        if not neg:
            continue
        scores = {}
        for term in set().union(*neg):
            nn = sum(term in s for s in neg)
            np_ = sum(term in s for s in pos)
            scores[term] = (nn, np_, nn / len(neg) - (np_ / len(pos) if pos else 0.0))
        expected += [(game, *row) for row in _ranked(scores, 10)]
    got = [(r.game, r.term, r.n_neg, r.n_pos, round(r.gap, 9), r.rank)
           for r in TM.term_sentiment_contrast(reviews, read_table(spark, sf0001, "stop_words")).collect()]
    assert sorted(got) == sorted(expected)
