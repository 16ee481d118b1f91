"""Stored review pages: latest fetches, review blocks, review fields, pagers.

Every page is parsed inside its own row (narrow, no shuffle): one pass lists the
page's elements, blocks are cut out by offset, and each block is read again for
its fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bombsight.functions import html as H
from bombsight.functions.text import strip

REVIEWS, DETAILS = "reviews", "details"
BLOCK_COLUMNS = ["page_id", "game", "platform", "page", "pos", "block"]
EXTRACTED_COLUMNS = ["page_id", "pos", "game", "platform", "name", "date", "rating", "review"]
INTEGER_TEXT = r"^-?[0-9]+\z"

NO_GRADE, BAD_GRADE, NO_DATE = "no_grade", "bad_grade", "no_date"


def latest_page_choice(pages: DataFrame) -> DataFrame:
    """``(url, page_id)`` of the latest fetch of each url (ties: larger id).

    Only small columns are aggregated, so the choice never moves page HTML.
    """
    pick = F.max(F.struct("fetched_at", "page_id"))
    return pages.groupBy("url").agg(pick["page_id"].alias("page_id"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per url: the latest fetch, all columns unchanged."""
    return only_latest(pages, pages)


def only_latest(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep rows (with ``page_id``) that come from the latest fetch of their url."""
    return rows.join(latest_page_choice(pages.select("url", "fetched_at", "page_id")).select("page_id"), "page_id", "left_semi")


def review_blocks(pages: DataFrame) -> DataFrame:
    """Review blocks of review pages, in page order, up to the first nameless one."""
    p = pages.where(F.col("kind") == REVIEWS).select("page_id", "game", "platform", "page", "html")
    p = H.with_elements(p, "html", ("div",), alone=True)
    p = p.withColumn("_blocks", H.matching(F.col("_found"), "div", ("review_content",)))

    def named(block):
        return F.exists(H.inside(F.col("_found"), block), lambda e: H.has_class(e, "name"))

    p = p.withColumn("_stop", F.array_position(F.transform("_blocks", named), False))
    p = p.withColumn("_kept", F.when(F.col("_stop") > 0, F.slice("_blocks", 1, F.col("_stop") - 1)).otherwise(F.col("_blocks")))
    # An outer explode plus a null filter: a plain explode lets the optimizer
    # infer a size filter on ``_kept`` and push it below the staged columns,
    # inlining the element lookups into every lambda that reads them.
    out = p.select("page_id", "game", "platform", "page", "html", F.posexplode_outer("_kept").alias("pos", "_b"))
    out = out.where(F.col("_b").isNotNull())
    blocks = out.select("page_id", "game", "platform", "page", F.col("pos").cast("int").alias("pos"),
                        H.outer_of(F.col("html"), F.col("_b")).alias("block"))
    return H.settle(blocks, "review_blocks")


def _block_fields(blocks: DataFrame) -> DataFrame:
    """Field elements of each block, plus the grade flags used for rejects."""
    b = H.with_elements(blocks, "block", ("div", "span", "a"))
    found = F.col("_found")
    b = b.select(
        "*",
        H.inside(found, H.first(found, "div", ("name",))).alias("_in_name"),
        H.first(found, "div", ("date",)).alias("_date_div"),
        H.first(H.inside(found, H.first(found, "div", ("review_grade",))), "div").alias("_grade"),
        H.first(found, "span", ("blurb", "blurb_expanded")).alias("_blurb"),
        H.first(H.inside(found, H.first(found, "div", ("review_body",))), "span").alias("_body_span"),
    )
    b = b.select("*", H.first(F.col("_in_name"), "a").alias("_name_a"), H.first(F.col("_in_name"), "span").alias("_name_span"))
    blk = F.col("block")

    def text(e):
        return H.text_of(H.inner_of(blk, F.col(e)))

    grade_text = text("_grade")
    fields = b.select(
        *[c for c in blocks.columns if c != "block"],
        F.coalesce(text("_name_a"), text("_name_span")).alias("name"),
        text("_date_div").alias("date"),
        F.when(grade_text.rlike(INTEGER_TEXT), grade_text.try_cast("bigint")).alias("rating"),
        F.coalesce(text("_blurb"), text("_body_span"), F.lit("")).alias("review"),
        F.col("_grade").isNotNull().alias("_has_grade"),
    )
    return H.settle(fields, "review_fields")


def extract_reviews(blocks: DataFrame) -> DataFrame:
    """Reviewer, date text, rating and review text of each kept block."""
    return _block_fields(blocks).select(*EXTRACTED_COLUMNS)


def extract_rejects(blocks: DataFrame) -> DataFrame:
    """Blocks that cannot become a message, with the first failing reason."""
    f = _block_fields(blocks)
    reason = (
        F.when(~F.col("_has_grade"), F.lit(NO_GRADE))
        .when(F.col("rating").isNull(), F.lit(BAD_GRADE))
        .otherwise(F.lit(NO_DATE))
    )
    return f.where(F.col("rating").isNull() | F.col("date").isNull()).select(
        "page_id", "pos", "game", "platform", reason.alias("reason")
    )


def page_counts(pages: DataFrame) -> DataFrame:
    """Number of review pages read from the pager of every stored page 0."""
    p = pages.where((F.col("kind") == REVIEWS) & (F.col("page") == 0)).select("page_id", "game", "platform", "html")
    p = H.with_elements(p, "html", ("li",), alone=True).withColumn("_pager", H.first(F.col("_found"), "li", ("last_page",)))
    text = strip(F.replace(H.text_of(H.inner_of(F.col("html"), F.col("_pager"))), F.lit("…"), F.lit("")))
    last = F.when(F.col("_pager").isNull(), F.lit(1)).when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    return H.settle(p.select("page_id", "game", "platform", last.alias("last_page")), "page_counts")


def page_plan(pages: DataFrame) -> DataFrame:
    """One planned url per page number for each game-platform with a page 0."""
    first = only_latest(pages.where((F.col("kind") == REVIEWS) & (F.col("page") == 0)), pages)
    counts = page_counts(first).select("page_id", "last_page")
    plan = first.select("page_id", "game", "platform", "url").join(counts, "page_id").where(F.col("last_page") >= 1)
    plan = plan.select("game", "platform", "url", F.explode(F.sequence(F.lit(0), F.col("last_page") - 1)).alias("page"))
    url = F.regexp_replace("url", r"page=0$", F.concat(F.lit("page="), F.col("page").cast("string")))
    return plan.select("game", "platform", F.col("page").cast("int").alias("page"), url.alias("url"))


def missing_pages(pages: DataFrame) -> DataFrame:
    """Planned review pages whose url was never stored."""
    stored = pages.select("url")
    return page_plan(pages).join(stored, "url", "left_anti").select("game", "platform", "page", "url")


def review_counts(pages: DataFrame) -> DataFrame:
    """Reviews extracted from the latest fetch of each page, per game and platform."""
    reviews = extract_reviews(review_blocks(only_latest(pages, pages)))
    return reviews.groupBy("game", "platform").agg(F.count(F.lit(1)).alias("n_reviews"))


def collect_reviews(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Reviews of every target (``game, platform, reviews_url``), as the collector reads them.

    Page 0 (latest fetch) gives the page count; pages ``0 .. last_page - 1``
    are read from their latest fetch, skipping any that were never stored.
    Only blocks with a rating become reviews.
    """
    latest = only_latest(pages.where(F.col("kind") == REVIEWS).select("page_id", "kind", "page", "url", "html", "fetched_at"), pages)
    first_urls = targets.select("game", "platform", F.concat("reviews_url", F.lit("?page=0")).alias("url"), "reviews_url")
    firsts = latest.join(first_urls.select("url"), "url", "left_semi")
    counts = page_counts(firsts.withColumn("game", F.lit(None).cast("string")).withColumn("platform", F.lit(None).cast("string")))
    count_by_url = counts.join(firsts.select("page_id", "url"), "page_id").select("url", "last_page")
    plan = first_urls.join(count_by_url, "url").where(F.col("last_page") >= 1).select(
        "game", "platform", "reviews_url", F.explode(F.sequence(F.lit(0), F.col("last_page") - 1)).alias("page")
    ).select("game", "platform", F.col("page").cast("int").alias("page"),
             F.concat("reviews_url", F.lit("?page="), F.col("page").cast("string")).alias("url"))
    planned_pages = latest.select("page_id", "url", "html").join(plan, "url")
    blocks = review_blocks(planned_pages.select(
        "page_id", F.lit(REVIEWS).alias("kind"), "game", "platform", "page", "html"))
    return _block_fields(blocks).where(F.col("rating").isNotNull()).select(
        "game", "platform", "page", "pos", "name", "date", "rating", "review"
    )
