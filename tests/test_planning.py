"""Addresses, planned pages and review counts from small made-up pages."""

import datetime as dt

from bombsight.operators import catalog as CA
from bombsight.operators import details as DT
from bombsight.operators import pages as PG

COLUMNS = "page_id long, kind string, game string, platform string, page int, url string, html string, fetched_at timestamp"


def _reviews(*grades, last_page=None):
    blocks = "".join(
        f'<div class="review_content"><div class="name"><span>n{i}</span></div><div class="date">Jun 9, 2020</div>'
        f'<div class="review_grade"><div>{g}</div></div></div>' for i, g in enumerate(grades)
    )
    return blocks + (f'<li class="last_page"><a>{last_page}</a></li>' if last_page else "")


def _stored(spark):
    rows = [
        (1, "reviews", "G", "pc", 0, "u?page=0", _reviews(1, 2, 3), dt.datetime(2024, 1, 1)),
        (2, "reviews", "G", "pc", 0, "u?page=0", _reviews(4, 5, last_page="… 4"), dt.datetime(2024, 1, 2)),
        (3, "reviews", "G", "pc", 2, "u?page=2", _reviews(6), dt.datetime(2024, 1, 1)),
        (4, "reviews", "H", "pc", 0, "v?page=0", _reviews(7), dt.datetime(2024, 1, 1)),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_plan_follows_the_latest_fetch(spark):
    pages = _stored(spark)
    plan = {(r["game"], r["page"], r["url"]) for r in PG.page_plan(pages).collect()}
    assert plan == {*(("G", k, f"u?page={k}") for k in range(4)), ("H", 0, "v?page=0")}
    assert {(r["game"], r["page"]) for r in PG.missing_pages(pages).collect()} == {("G", 1), ("G", 3)}


def test_superseded_fetches_are_not_counted(spark):
    assert {(r["game"], r["n_reviews"]) for r in PG.review_counts(_stored(spark)).collect()} == {("G", 3), ("H", 1)}


def test_collected_reviews_come_from_planned_pages(spark):
    targets = spark.createDataFrame([("G", "pc", "u"), ("missing", "pc", "w")], "game string, platform string, reviews_url string")
    found = PG.collect_reviews(targets, _stored(spark)).collect()
    assert {(r["game"], r["page"], r["rating"]) for r in found} == {("G", 0, 4), ("G", 0, 5), ("G", 2, 6)}


def test_game_addresses(spark):
    games = spark.createDataFrame([(1, 0, " Warden's Hollow: A - B ", "pc")], "id long, pos int, name string, platform string")
    row = CA.game_urls(games, "base").first()
    assert row["slug"] == "wardens-hollow-a---b" and row["search_key"] == "warden's%20hollow:%20a%20-%20b"
    assert row["reviews_url"] == "base/pc/wardens-hollow-a---b/user-reviews"
    assert row["details_url"] == "base/pc/warden's-hollow-a---b/details"


def test_critic_and_users(spark):
    html = '<div class="metascore_wrap feature_metascore"><a><div>80</div></a></div>'
    pages = spark.createDataFrame([(1, "details", g, "pc", None, g, html, None) for g in "GH"], COLUMNS)
    reviews = spark.createDataFrame([("G", "pc", 4), ("G", "pc", 8)], "game string, platform string, rating long")
    found = {r["game"]: (r["critic"], r["user_score"], r["n_reviews"], r["gap"]) for r in DT.critic_user_gap(pages, reviews).collect()}
    assert found == {"G": (80, None, 2, 2.0), "H": (80, None, 0, None)}
