"""Jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (``<name>.parquet``),
composes operators, and returns the result.  Jobs whose purpose includes a
side effect (a written table, a quarantine) perform it under a fresh folder of
the checkpoint root and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bombsight.functions.dates import parse_site_date
from bombsight.functions.text import clean_text as clean_text_expr
from bombsight.functions.plan import spread
from bombsight.functions.text import is_blank
from bombsight.functions.text import strip as strip_name
from bombsight.operators import breakdown as BD
from bombsight.operators import brigades as BR
from bombsight.operators import profiles as LP
from bombsight.operators import catalog as CA
from bombsight.operators import copies as CP
from bombsight.operators import details as DT
from bombsight.operators import enrich as E
from bombsight.operators import episodes as EP
from bombsight.operators import learned as LV
from bombsight.operators import pages as PG
from bombsight.operators import scorer as SC
from bombsight.operators import terms as TM
from bombsight.operators import timeline as TL
from bombsight.operators import trust as TR
from bombsight.session import checkpoint_root, new_run_dir
from bombsight.sources import messages as M
from bombsight.sources import review_table as RT
from bombsight.sources.tables import (
    REVIEW_COLUMNS,
    REVIEW_SCHEMA,
    catalog_games,
    game_pages,
    read_table,
    review_index,
    review_messages,
)


def _word_tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "language_markers"),
        read_table(spark, data_dir, "lexicon_base"),
        read_table(spark, data_dir, "lexicon_overrides"),
    )


def _enricher(spark: SparkSession, data_dir: str) -> E.Enricher:
    return E.Enricher(*_word_tables(spark, data_dir))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_reviews(review_messages(spark, data_dir))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` appended to the table at ``path``, and the table read back."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


ENRICHED_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType())] + list(REVIEW_SCHEMA.fields)
)


# --- topic decoding -------------------------------------------------------

def decode_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir).select(*M.RAW_COLUMNS)


def quarantine_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages, written to their own table."""
    path = new_run_dir(spark, "quarantine-messages") + "/quarantine"
    return _stored(M.quarantine_messages(review_messages(spark, data_dir)), path)


# --- enrichment, one rule at a time -----------------------------------------

def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir).select("msg_offset", clean_text_expr("review").alias("review"))


def parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir).select(
        "msg_offset", F.col("date").alias("date_text"), parse_site_date("date").alias("date")
    )


def detect_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    markers = read_table(spark, data_dir, "language_markers")
    return E.detect_language(_decoded(spark, data_dir), markers).select("msg_offset", "language")


def library_language_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every decoded review by trained n-gram profiles."""
    return LP.detect_by_ngrams(_decoded(spark, data_dir), read_table(spark, data_dir, "language_ngrams"), "msg_offset")


def library_sentiment_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and label of English reviews by the full rule set; domain weights replace its entries."""
    markers, _, overrides = _word_tables(spark, data_dir)
    rules = read_table(spark, data_dir, "scorer_terms").select("term", "kind", "value")
    domain = overrides.select("term", F.lit("word").alias("kind"), F.col("valence").alias("value"))
    entries = rules.join(domain.select("term"), "term", "left_anti").unionByName(domain)
    reviews = E.detect_language(_decoded(spark, data_dir), markers)
    scored = SC.rule_polarity(reviews, entries)
    compound = F.when((F.col("language") == "en") & ~is_blank("review"), F.col("compound"))
    return E.label_sentiment(scored.withColumn("compound", compound)).select("msg_offset", "language", "compound", "sentiment")


def merge_lexicon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.merge_lexicon(read_table(spark, data_dir, "lexicon_base"), read_table(spark, data_dir, "lexicon_overrides"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enricher(spark, data_dir).enrich(_decoded(spark, data_dir))


def score_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select("msg_offset", "compound")


def label_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select("msg_offset", "sentiment")


def flag_validity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select("msg_offset", "validity")


def _enrich_and_store(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, str, str]:
    """Decode and enrich the topic, write the enriched table (partitioned by
    game) and the quarantine table, and return the enriched table read back."""
    run = new_run_dir(spark, label)
    messages = review_messages(spark, data_dir)
    enriched = E.enrich_reviews(M.decode_reviews(messages), *_word_tables(spark, data_dir))
    enriched_path, quarantine_path = f"{run}/reviews", f"{run}/quarantine"
    RT.write_reviews(enriched, enriched_path)
    M.quarantine_messages(messages).write.mode("append").parquet(quarantine_path)
    back = RT.read_reviews(spark, enriched_path, ENRICHED_SCHEMA).select(*E.ENRICHED_COLUMNS)
    return back, enriched_path, quarantine_path


def enrich_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich_and_store(spark, data_dir, "enrich-reviews")[0]


def bomb_days_from_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline job: topic messages to flagged review-bomb days."""
    enriched = _enrich_and_store(spark, data_dir, "bomb-days")[0]
    return TL.detect_review_bombs(enriched)


def bomb_timeline_from_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game-day of the topic with its previous-week volume and bomb flag.

    The whole timeline behind the headline answer: flagged rows are exactly
    the rows of ``bomb_days_from_messages``.
    """
    enriched = _enrich_and_store(spark, data_dir, "bomb-timeline")[0]
    return TL.flag_days(TL.daily_timeline(enriched))


# --- timeline and bombs -----------------------------------------------------

def daily_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.daily_timeline(review_index(spark, data_dir))


def detect_review_bombs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.detect_review_bombs(review_index(spark, data_dir))


def rating_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.rating_reliability(review_index(spark, data_dir))


def bomb_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.bomb_report(review_index(spark, data_dir))


def platform_bomb_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.platform_bomb_split(review_index(spark, data_dir))


def bomb_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.bomb_spread(review_index(spark, data_dir))


def copied_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CP.copied_reviews(review_index(spark, data_dir))


def bomb_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EP.bomb_episodes(review_index(spark, data_dir))


def reviewer_trust_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.reviewer_trust(review_index(spark, data_dir))


def rating_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.rating_intervals(review_index(spark, data_dir))


def learned_validity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return LV.learned_validity(review_index(spark, data_dir))


def launch_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.launch_slice(review_index(spark, data_dir), days=1)


# --- breakdowns of the stored reviews ---------------------------------------

def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.rating_summary(review_index(spark, data_dir))


def label_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.label_breakdown(review_index(spark, data_dir))


def sentiment_rating_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.sentiment_rating_matrix(review_index(spark, data_dir))


def reviewer_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.reviewer_activity(review_index(spark, data_dir))


def dedupe_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.dedupe_reviews(review_index(spark, data_dir))


def replay_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.replay_duplicates(review_index(spark, data_dir))


def label_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.label_audit(review_index(spark, data_dir))


def sample_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.sample_reviews(review_index(spark, data_dir), fraction=0.01, seed=20240601)


def approx_distinct_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.approx_distinct_reviewers(review_index(spark, data_dir))


def approx_daily_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.approx_daily_reviewers(review_index(spark, data_dir))


def approx_rating_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BD.approx_rating_quantiles(review_index(spark, data_dir))


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.encode_documents(review_index(spark, data_dir))


# --- terms ------------------------------------------------------------------

def analyze_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.analyze_terms(review_index(spark, data_dir), _stops(spark, data_dir))


def top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.top_terms(review_index(spark, data_dir), _stops(spark, data_dir), k=10)


def search_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.search_reviews(
        review_index(spark, data_dir), _stops(spark, data_dir), ["crash", "refund"], mode="any",
        fields={"platform": ["pc"], "validity": ["normal", "troll"]},
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.word_count(review_index(spark, data_dir).select("review"))


def approx_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.approx_top_terms(review_index(spark, data_dir), _stops(spark, data_dir), k=20)


def term_sentiment_contrast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.term_sentiment_contrast(review_index(spark, data_dir), _stops(spark, data_dir), k=10)


def bomb_cause_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.bomb_cause_terms(review_index(spark, data_dir), _stops(spark, data_dir), k=10)


# --- catalog ----------------------------------------------------------------

def _platform_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "platform_names")


def search_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.search_catalog(read_table(spark, data_dir, "catalog_queries"), catalog_games(spark, data_dir))


def resolve_game_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.resolve_game_names(read_table(spark, data_dir, "catalog_queries"), catalog_games(spark, data_dir))


def game_platforms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.game_platforms(catalog_games(spark, data_dir))


def supported_platforms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.supported_platforms(catalog_games(spark, data_dir), _platform_names(spark, data_dir))


def unsupported_platforms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.unsupported_platforms(catalog_games(spark, data_dir), _platform_names(spark, data_dir))


def game_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.game_urls(CA.supported_platforms(catalog_games(spark, data_dir), _platform_names(spark, data_dir)))


def catalog_review_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CA.catalog_review_coverage(
        catalog_games(spark, data_dir), _platform_names(spark, data_dir), review_index(spark, data_dir)
    )


# --- stored pages -----------------------------------------------------------

def latest_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.latest_pages(game_pages(spark, data_dir))


def review_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.review_blocks(game_pages(spark, data_dir))


def extract_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.extract_reviews(PG.review_blocks(game_pages(spark, data_dir)))


def extract_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks that cannot become a message, written to their own table."""
    path = new_run_dir(spark, "extract-rejects") + "/rejects"
    return _stored(PG.extract_rejects(PG.review_blocks(game_pages(spark, data_dir))), path)


def page_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_counts(game_pages(spark, data_dir))


def page_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_plan(game_pages(spark, data_dir))


def missing_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.missing_pages(game_pages(spark, data_dir))


def review_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.review_counts(game_pages(spark, data_dir))


def extract_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.extract_scores(game_pages(spark, data_dir))


def extract_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.extract_attributes(game_pages(spark, data_dir))


def extract_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.extract_genres(game_pages(spark, data_dir))


def game_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.game_details(game_pages(spark, data_dir))


def critic_user_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return DT.critic_user_gap(game_pages(spark, data_dir), review_index(spark, data_dir))


def publish_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review messages of every extracted review with a rating."""
    reviews = PG.extract_reviews(PG.review_blocks(game_pages(spark, data_dir))).where(F.col("rating").isNotNull())
    return M.publish_reviews(reviews).select("page_id", "pos", "value")


# --- the review table ---------------------------------------------------------

def _new_table(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    name = "reviews_" + run.rstrip("/").rsplit("-", 1)[-1]
    return name, f"{run}/table"


def write_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored reviews as one batch to a new table partitioned by game."""
    path = new_run_dir(spark, "write-reviews") + "/reviews"
    RT.write_reviews(review_index(spark, data_dir), path)
    return RT.read_reviews(spark, path)


def ensure_review_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table twice around one append: the second create is a no-op."""
    table, path = _new_table(spark, "ensure-review-table")
    RT.ensure_review_table(spark, table, path)
    RT.append_to_table(spark, review_index(spark, data_dir), table)
    RT.ensure_review_table(spark, table, path)
    return spark.table(table).select(*REVIEW_COLUMNS)


def purge_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a table, purge it, and read it back: no rows, same schema."""
    table, path = _new_table(spark, "purge-reviews")
    RT.ensure_review_table(spark, table, path)
    RT.append_to_table(spark, review_index(spark, data_dir), table)
    RT.purge_reviews(spark, table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*REVIEW_COLUMNS)


def merge_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched topic into the stored reviews; write the merged version."""
    fresh = E.enrich_reviews(_decoded(spark, data_dir), *_word_tables(spark, data_dir))
    merged = RT.merge_reviews(review_index(spark, data_dir), fresh)
    path = new_run_dir(spark, "merge-reviews") + "/reviews"
    RT.write_reviews(merged, path)
    return RT.read_reviews(spark, path)


def verdict_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the topic into the stored reviews changes in the verdict on each game it touches.

    Unusable messages are quarantined and the merged reviews are written as a table.
    """
    fresh = _enrich_and_store(spark, data_dir, "verdict-changes")[0]
    stored_reviews = review_index(spark, data_dir)
    path = new_run_dir(spark, "verdict-changes") + "/reviews"
    RT.write_reviews(RT.merge_reviews(stored_reviews, fresh), path)
    before = RT.merge_reviews(stored_reviews, fresh.where("false"))
    return TL.verdict_changes(before, RT.read_reviews(spark, path), fresh)


# --- pages to reviews ---------------------------------------------------------------

COLLECTED_COLUMNS = ["game", "platform", "page", "pos", "name", "date", "rating", "review"]


def _collect(spark: SparkSession, data_dir: str, games: DataFrame, run: str) -> DataFrame:
    """Reviews of the stored pages of ``games``, also published to the topic under ``run``."""
    supported = CA.supported_platforms(games, _platform_names(spark, data_dir))
    urls = CA.game_urls(supported).join(supported.select("id", "pos", "name"), ["id", "pos"])
    targets = urls.select(strip_name("name").alias("game"), "platform", "reviews_url").distinct()
    reviews = _stored(PG.collect_reviews(targets, game_pages(spark, data_dir)), f"{run}/collected")
    M.publish_reviews(reviews).select("value").write.mode("append").text(f"{run}/topic")
    return reviews


def collect_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector as one job: catalog -> URLs -> stored pages -> review messages."""
    run = new_run_dir(spark, "collect-reviews")
    return _collect(spark, data_dir, catalog_games(spark, data_dir), run).select(*COLLECTED_COLUMNS)


def game_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From typed game names to verdicts: was the game bombed, does its score hold, and why?

    The reviews of every game found are collected and published, labelled, and appended
    to a review table; the verdict of a game is the same for every query that finds it.
    """
    run = new_run_dir(spark, "game-verdicts")
    catalog = catalog_games(spark, data_dir)
    matches = _stored(CA.search_catalog(read_table(spark, data_dir, "catalog_queries"), catalog).select("query_id", "id", "name"), f"{run}/matches")
    reviews = _collect(spark, data_dir, catalog.join(matches.select("id").distinct(), "id", "left_semi"), run)
    identity = M.review_identity(*(F.col(c) for c in ("game", "name", "date", "rating", "review", "platform")))
    labelled = _enricher(spark, data_dir).enrich(
        reviews.withColumn("review_id", identity), keep=["review_id", "game", "name", "platform", "rating"])
    RT.write_reviews(labelled.select(*REVIEW_COLUMNS), f"{run}/reviews")
    table = RT.read_reviews(spark, f"{run}/reviews")
    causes = TM.bomb_cause_terms(table, _stops(spark, data_dir), k=1).select("game", F.col("term").alias("cause"))
    verdicts = TL.game_scores(table).join(causes, "game", "left")
    return matches.withColumn("game", strip_name("name")).join(verdicts, "game", "left").select(
        "query_id", "id", "name", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
        F.coalesce("n_flagged_days", F.lit(0)).alias("n_flagged_days"), "avg_rating", "troll_share", "adjusted_rating", "cause",
    )


def enriched_page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the latest stored pages, enriched, with the ids they would have as messages."""
    pages = game_pages(spark, data_dir)
    extracted = PG.extract_reviews(PG.review_blocks(PG.only_latest(pages, pages))).where(F.col("rating").isNotNull())
    extracted = extracted.withColumn(
        "review_id", M.review_identity(F.col("game"), F.col("name"), F.col("date"), F.col("rating"), F.col("review"), F.col("platform"))
    )
    return _enricher(spark, data_dir).enrich(extracted, keep=["page_id", "pos", "review_id", "game", "platform", "name", "rating"])


def enrich_page_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of the latest stored pages, enriched and appended to the review table."""
    enriched = enriched_page_reviews(spark, data_dir)
    run = new_run_dir(spark, "enrich-page-reviews")
    enriched.write.mode("append").parquet(f"{run}/page_reviews")
    back = spark.read.parquet(f"{run}/page_reviews")
    RT.write_reviews(back.select(*REVIEW_COLUMNS), f"{run}/reviews")
    return back.select("page_id", "pos", "game", "platform", "name", "rating", "date", "language", "sentiment",
                       "validity", "review", "compound")


# --- brigades and language profiles --------------------------------------------------

def brigade_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.brigade_accounts(review_index(spark, data_dir), min_reviews=2)


def brigade_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return BR.brigade_components(review_index(spark, data_dir))


def dense_brigades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.dense_brigades(review_index(spark, data_dir))


def train_language_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.train_language_profiles(spread(review_index(spark, data_dir)), read_table(spark, data_dir, "language_markers"))


def detect_language_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = LP.train_language_profiles(spread(review_index(spark, data_dir)), read_table(spark, data_dir, "language_markers"))
    return LP.detect_language_profiles(_decoded(spark, data_dir), profiles).select("msg_offset", "language", "distance")
