import html
import time
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from bombsight.functions import html as H
from bombsight.operators import details as DT
from bombsight.operators import pages as PG

# A review page reconstructed for the test, with a fake block in a comment and in a script.
REVIEW_PAGE = """<html><head><script>var tpl='<div class="review_content"><div class="name">x</div></div>';</script></head>
<body><!-- <div class="review_content"><div class="name">old</div></div> -->
<div class="review_content"><div class="name"><a href="/u/ann">ann</a></div>
  <div class="date">Jun 19, 2020</div><div class="review_grade"><div>0</div></div>
  <div class="review_body"><span class="blurb blurb_collapsed">Lag<br</span>
    <span class="blurb blurb_expanded">Lag &amp; <b>bugs</b></span></div></div>
<div class="review_content"><div class="name"><span>bo</span></div>
  <div class="date">Jun 9, 2020</div><div class="review_grade"><div>10</div></div>
  <div class="review_body"><span>It is fun</span></div></div>
<div class="review_content"><div class="name"><span>cy</span></div>
  <div class="date">Jun 9, 2020</div><div class="review_grade"><div>5</div></div></div>
<div class="review_content"><div class="name"><span>dee &#233;&#x1F621;</span></div>
  <div class="review_grade"><div>tbd</div></div></div>
<div class="review_content"><div class="name"><span>eve</span></div><div class="review_grade">9</div>
  <div class="date"></div></div>
<div class="review_content"><div class="source">No name here</div></div>
<div class="review_content"><div class="name"><span>never reached</span></div></div>
<ul><li class="page last_page"><span>…</span><a>12</a></li></ul></body></html>"""

# A details page reconstructed for the test.
DETAILS_PAGE = """<div class="metascore_wrap feature_metascore"><a><div>93</div></a></div>
<div class="metascore_w user large game">tbd</div>
<li class="release_data"> <span>Release Date:</span> <span class="data"> Jun 19, 2020 </span></li>
<table><tr><th>Rating:</th><td>M</td></tr><tr><th>Developer:</th><td>Blue Bolt</td></tr>
<tr><th>Developer:</th><td>Red &amp; Bolt</td></tr>
<tr><th>Genre(s):</th><td>Action,  Survival , Action</td></tr><tr><th>Genre(s):</th><td>Puzzle</td></tr></table>"""

BARE_DETAILS = "<div class='metascore_w user large game'>7.1</div><table><tr><th>Rating:</th><td>T</td></tr></table>"


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i + 1, kind, "G", "pc", page, f"u{i}", html, None) for i, (kind, page, html) in enumerate(rows)],
        "page_id long, kind string, game string, platform string, page int, url string, html string, fetched_at timestamp",
    )


def test_blocks_stop_at_first_nameless_and_skip_inert_markup(spark):
    blocks = PG.review_blocks(_pages(spark, [("reviews", 0, REVIEW_PAGE)])).orderBy("pos").collect()
    assert [b.pos for b in blocks] == [0, 1, 2, 3, 4]
    assert blocks[0].block.startswith('<div class="review_content"><div class="name"><a href="/u/ann">')
    assert blocks[1].block.endswith("<span>It is fun</span></div></div>")


def test_extract_reviews_fields(spark):
    pages = _pages(spark, [("reviews", 0, REVIEW_PAGE)])
    rows = {r.pos: r for r in PG.extract_reviews(PG.review_blocks(pages)).collect()}
    assert (rows[0].name, rows[0].date, rows[0].rating, rows[0].review) == ("ann", "Jun 19, 2020", 0, "Lag & bugs")
    assert (rows[1].name, rows[1].rating, rows[1].review) == ("bo", 10, "It is fun")
    assert (rows[2].name, rows[2].rating, rows[2].review) == ("cy", 5, "")
    assert (rows[3].name, rows[3].date, rows[3].rating) == ("dee é\U0001F621", None, None)
    assert (rows[4].date, rows[4].rating) == ("", None)
    rejects = {r.pos: r.reason for r in PG.extract_rejects(PG.review_blocks(pages)).collect()}
    assert rejects == {3: "bad_grade", 4: "no_grade"}


def test_page_counts(spark):
    pages = _pages(spark, [
        ("reviews", 0, REVIEW_PAGE), ("reviews", 0, "<p>no pager</p>"),
        ("reviews", 0, '<li class="last_page">7</li>'), ("reviews", 0, '<li class="last_page">x</li>'),
        ("reviews", 0, '<!-- <li class="last_page">5</li> -->'), ("reviews", 1, REVIEW_PAGE),
    ])
    counts = {r.page_id: r.last_page for r in PG.page_counts(pages).collect()}
    assert counts == {1: 12, 2: 1, 3: 7, 4: None, 5: 1}


def test_details_record(spark):
    pages = _pages(spark, [("details", None, DETAILS_PAGE), ("details", None, BARE_DETAILS), ("reviews", 0, REVIEW_PAGE)])
    rows = {r.page_id: r for r in DT.game_details(pages).collect()}
    assert set(rows) == {1, 2}
    full = rows[1]
    assert (full.vote.critic, full.vote.user, full.release_date) == ("93", "To be determined", "Jun 19, 2020")
    assert full.product_details.rating == "M" and full.product_details.developer == "Red & Bolt"
    assert full.product_details.genres == ["Action", "Survival", "Action", "Puzzle"]
    assert full.product_details.number_of_online_players == "No Online Multiplayer"
    bare = rows[2]
    assert (bare.vote.critic, bare.vote.user, bare.release_date) == ("To be determined", "7.1", None)
    assert bare.product_details.genres == [] and bare.product_details.developer == ""


def test_latest_pages_keeps_newest_fetch(spark):
    df = spark.createDataFrame(
        [(1, "reviews", "G", "pc", 0, "u", "a", "2024-01-01 00:00:00"), (2, "reviews", "G", "pc", 0, "u", "b", "2024-02-01 00:00:00"),
         (3, "reviews", "G", "pc", 0, "u", "c", "2024-02-01 00:00:00"), (4, "reviews", "G", "pc", 1, "v", "d", "2024-01-01 00:00:00")],
        "page_id long, kind string, game string, platform string, page int, url string, html string, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    assert sorted(r.page_id for r in PG.latest_pages(df).collect()) == [3, 4]


def test_values_come_from_the_same_row(spark):
    """Made-up tables: two labels before one value, a label without a value, a table in a cell."""
    rows = [
        "<table><tr><th>Rating:</th><th>x</th><td>M</td></tr></table>",
        "<table><tr><th>Rating:</th></tr><tr><td>other row</td></tr></table>",
        "<table><tr><th>Rating:</th><td>E<table><tr><td>inner</td></tr></table></td></tr></table>",
    ]
    found = DT.extract_attributes(_pages(spark, [("details", None, html) for html in rows])).collect()
    assert [r["rating"] for r in sorted(found, key=lambda r: r["page_id"])] == ["M", "", "Einner"]


def test_elements_of_damaged_and_nested_markup(spark):
    """Made-up markup: unclosed and self-closing tags, quoted '>', a stray end tag, a missing page."""
    html = '</div><div class="a  b"><div class=c/><DIV title="x > y" class=\'d\'>é</div><br</div><div>'
    rows = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    found, missing, empty = (r[0] for r in rows.select(H.elements("html", ("div",), alone=True)).collect())
    assert missing is None and empty == []
    assert [(e.classes, html[e.inner_start : e.inner_end], e.n_inside) for e in found] == [
        (["a", "b"], html[html.index("<div class=c") : html.index("</div><div>")], 2), (["c/"], "", 0), (["d"], "é", 0), ([], "", 0),
    ]


def test_long_pages_take_time_in_proportion():
    block = '<div class="review_content"><div class="name">a</div></div>'
    pattern = H.tag_pattern(("div",), alone=True)

    def seconds(n):
        start = time.perf_counter()
        assert len(H.find_elements(block * n, ("div",), pattern)) == 2 * n
        return time.perf_counter() - start

    seconds(1_000)
    assert min(seconds(40_000) for _ in range(3)) < 20 * min(seconds(5_000) for _ in range(3))


def test_entities_decode_as_in_browsers(spark):
    refs = ["&amp;lt;", "a&nbsp;b", "&check;&CounterClockwiseContourIntegral;", "&#146;&#x80;&#129;", "&copy 2024 &notit; &ampx", "&unknown; & &;", "&#8364;&#x1F600", "&NotEqualTilde;", "&#0;&#xD800;&#99999999;"]
    table = spark.createDataFrame(list(enumerate(refs)), "n int, text string")
    found = [row[0] for row in table.orderBy("n").select(H.decode_entities(table["text"])).collect()]
    assert found == [html.unescape(ref) if "129" not in ref else "\u2019\u20ac\x81" for ref in refs]


def test_memory_for_elements_does_not_grow_with_the_number_of_pages():
    def peak(n_pages):
        pages = pa.array([REVIEW_PAGE] * n_pages)
        tracemalloc.start()
        found = H.list_elements(pages, ("div",), H.tag_pattern(("div",), True))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(found) == n_pages and found[0] == found[n_pages - 1]
        return most

    assert peak(2_000) < 2 * peak(100)
