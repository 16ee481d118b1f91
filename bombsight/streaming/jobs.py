"""Streaming jobs over a data folder, each run until the input is consumed.

Every job builds a streaming query from the folder's tables, runs it with an
``availableNow`` trigger (deployed jobs use a processing-time trigger instead),
and returns its sink read back as a batch DataFrame.  Checkpoints and sinks go
to a fresh folder under the checkpoint root, so a rerun of the same query
object resumes where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bombsight.operators import breakdown as BD
from bombsight.operators import enrich as E
from bombsight.operators import terms as TM
from bombsight.operators import timeline as TL
from bombsight.plans import jobs as J
from bombsight.session import new_run_dir
from bombsight.sources import messages as M
from bombsight.sources import review_table as RT
from bombsight.sources.tables import MESSAGE_SCHEMA, REVIEW_COLUMNS, read_table, review_index, review_messages
from bombsight.streaming import arrivals as AR
from bombsight.streaming import sinks as SK
from bombsight.streaming import sources as SR

ENRICHED_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType())]
    + [
        T.StructField(n, t)
        for n, t in [
            ("review_id", T.LongType()), ("game", T.StringType()), ("name", T.StringType()),
            ("platform", T.StringType()), ("rating", T.LongType()), ("date", T.DateType()),
            ("language", T.StringType()), ("sentiment", T.StringType()), ("validity", T.StringType()),
            ("review", T.StringType()), ("compound", T.DoubleType()),
        ]
    ]
)
QUARANTINE_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
RAW_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("msg_offset", T.LongType()), ("review_id", T.LongType()), ("game", T.StringType()),
        ("name", T.StringType()), ("date", T.StringType()), ("rating", T.LongType()),
        ("review", T.StringType()), ("platform", T.StringType()),
    ]]
)


def _enricher(spark: SparkSession, data_dir: str) -> E.Enricher:
    return E.Enricher(*(read_table(spark, data_dir, n) for n in ("language_markers", "lexicon_base", "lexicon_overrides")))


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


# --- topic streams ------------------------------------------------------------

def read_review_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic copied to a table: every message, unparsed."""
    run = new_run_dir(spark, "read-review-stream")
    q = SK.append_files(SR.read_review_stream(spark, data_dir), f"{run}/messages", f"{run}/checkpoint")
    _await(q)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run}/messages")


def read_text_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "read-text-stream")
    q = SK.append_files(SR.read_text_stream(spark, data_dir), f"{run}/lines", f"{run}/checkpoint")
    _await(q)
    return spark.read.schema("value string").parquet(f"{run}/lines")


def stream_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages routed to their own sink."""
    run = new_run_dir(spark, "stream-quarantine")
    rejects = M.quarantine_messages(SR.read_review_stream(spark, data_dir))
    _await(SK.append_files(rejects, f"{run}/quarantine", f"{run}/checkpoint"))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{run}/quarantine")


def stream_table(run: str) -> str:
    """Catalog name of the review table that belongs to a run folder."""
    return "reviews_" + hashlib.sha256(run.encode()).hexdigest()[:16]


def start_enrichment(spark: SparkSession, messages: DataFrame, enricher: E.Enricher, run: str,
                     available_now: bool = True, table: str | None = None):
    """Start the two sinks of stream enrichment: the review table and the quarantine.

    ``table`` is a catalog table as ``ensure_review_table`` creates it; batch jobs may append to it
    too.  By default it is created when missing at ``<run>/reviews``, with message offsets.  Start
    again with the same ``run`` to go on where the stream stopped.
    """
    if table is None:
        table = stream_table(run)
        RT.ensure_review_table(spark, table, f"{run}/reviews", ENRICHED_SCHEMA)
    enriched = enricher.enrich(M.decode_reviews(messages)).select(*E.ENRICHED_COLUMNS)
    reviews = SK.append_to_table(enriched, table, f"{run}/staged-reviews", f"{run}/checkpoint-reviews", available_now)
    rejects = SK.append_files(M.quarantine_messages(messages), f"{run}/quarantine", f"{run}/checkpoint-quarantine",
                              None, available_now)
    return reviews, rejects


def stream_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and enrich the topic continuously into the review table."""
    run = new_run_dir(spark, "stream-enrich")
    _await(*start_enrichment(spark, SR.read_review_stream(spark, data_dir), _enricher(spark, data_dir), run))
    return RT.current_rows(spark, stream_table(run)).select(*E.ENRICHED_COLUMNS)


def shared_review_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review table filled by batch jobs and by a stream that is stopped and started again.

    Stored reviews are appended first.  The topic arrives in two parts: the stream takes the first
    and stops, the reviews of stored pages are appended meanwhile, and the stream goes on from its
    checkpoint.  Every append adds a file to each of its games, so the stream takes a whole part as
    one micro-batch.  Small files are gathered last.
    """
    run = new_run_dir(spark, "shared-review-table")
    table, topic, enricher = stream_table(run), f"{run}/topic/review_messages.parquet", _enricher(spark, data_dir)
    RT.ensure_review_table(spark, table, f"{run}/reviews")
    messages, pages = review_messages(spark, data_dir), J.enriched_page_reviews(spark, data_dir)
    middle = messages.agg(F.percentile_approx("msg_offset", 0.5)).first()[0] or 0
    arrivals = [(review_index(spark, data_dir), F.col("msg_offset") <= middle), (pages.select(*REVIEW_COLUMNS), F.col("msg_offset") > middle)]
    for batch, part in arrivals:
        RT.append_to_table(spark, batch, table)
        messages.where(part).write.mode("append").parquet(topic)
        arrived = SR.read_review_stream(spark, f"{run}/topic", SR.ALL_FILES)
        _await(*start_enrichment(spark, arrived, enricher, f"{run}/stream", table=table))
    RT.gather_small_files(spark, table, most_files=3)
    return RT.read_reviews(spark, f"{run}/reviews")


def arrival_surges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of arriving messages per game, with the late messages counted apart."""
    run = new_run_dir(spark, "arrival-surges")
    _await(AR.judge_arrivals(SR.read_review_stream(spark, data_dir), run))
    _await(AR.watch_bursts(spark, run))
    return AR.read_bursts(spark, run)


def account_rate_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on accounts that post many reviews within a day of arrival."""
    run = new_run_dir(spark, "account-alerts")
    _await(AR.judge_arrivals(SR.read_review_stream(spark, data_dir), run))
    _await(AR.watch_accounts(spark, run))
    return AR.read_alerts(spark, run)


def start_relay(messages: DataFrame, enricher: E.Enricher, run: str, fmt: str = "kafka",
                options: dict[str, str] | None = None, available_now: bool = True):
    """Enrich a stream of review messages and publish each as a JSON document.

    ``messages`` may come from ``read_topic`` or a folder; ``fmt`` and ``options`` name the
    output topic.  The message key is the offset.  Undecodable messages go to the
    quarantine under ``run``, which also holds the checkpoints.
    """
    enriched = enricher.enrich(M.decode_reviews(messages))
    documents = enriched.select(F.col("msg_offset").cast("string").alias("key"), M.document().alias("value"))
    return (
        SK.publish(documents, f"{run}/checkpoint-documents", fmt, options, available_now),
        SK.append_files(M.quarantine_messages(messages), f"{run}/quarantine", f"{run}/checkpoint-quarantine", None, available_now),
    )


def published_documents(topic: DataFrame) -> DataFrame:
    """One document per message offset of a topic read back; repeats are dropped."""
    return topic.groupBy(F.col("key").cast("bigint").alias("msg_offset")).agg(F.max(F.col("value").cast("string")).alias("value"))


def relay_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review topic relayed as search documents to a topic kept in files."""
    run = new_run_dir(spark, "relay-documents")
    enricher = _enricher(spark, data_dir)
    _await(*start_relay(SR.read_review_stream(spark, data_dir), enricher, run, "parquet", {"path": f"{run}/documents"}))
    return published_documents(spark.read.schema("key string, value string").parquet(f"{run}/documents"))


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running space-separated word count of the text topic, complete each trigger."""
    run = new_run_dir(spark, "stream-word-count")
    counts = TM.word_count(SR.read_text_stream(spark, data_dir), "value")
    _await(SK.snapshot_batches(counts, f"{run}/snapshots", f"{run}/checkpoint"))
    return SK.latest_snapshot(spark, f"{run}/snapshots", T.StructType([
        T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]))


def stream_dedupe_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every review id; seen ids are kept as streaming state."""
    run = new_run_dir(spark, "stream-dedupe")

    decoded = M.decode_reviews(SR.read_review_stream(spark, data_dir)).select(*M.RAW_COLUMNS)
    rest = [c for c in M.RAW_COLUMNS if c != "review_id"]
    firsts = decoded.groupBy("review_id").agg(F.min_by(F.struct(*rest), "msg_offset").alias("first")).select("review_id", "first.*")
    _await(SK.update_batches(firsts, f"{run}/updates", f"{run}/checkpoint"))
    return SK.latest_rows(spark, f"{run}/updates", RAW_SCHEMA, ["review_id"])


# --- streams of stored reviews ----------------------------------------------------

TIMELINE_SCHEMA = T.StructType([
    T.StructField("game", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("n_reviews", T.LongType()), T.StructField("n_low", T.LongType()),
    T.StructField("n_troll", T.LongType()), T.StructField("avg_rating", T.DoubleType()),
])
BOMB_SCHEMA = T.StructType(list(TIMELINE_SCHEMA.fields) + [T.StructField("n_prior", T.LongType())])


def stream_daily_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game-day timeline kept as state, emitted in update mode, no watermark."""
    run = new_run_dir(spark, "stream-timeline")
    timeline = TL.daily_timeline(SR.read_review_table_stream(spark, data_dir))
    _await(SK.update_batches(timeline, f"{run}/updates", f"{run}/checkpoint"))
    return SK.latest_rows(spark, f"{run}/updates", TIMELINE_SCHEMA, ["game", "date"])


def stream_bomb_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bomb alerts recomputed from the running timeline on every trigger."""
    run = new_run_dir(spark, "stream-bomb-alerts")
    timeline = TL.daily_timeline(SR.read_review_table_stream(spark, data_dir))
    q = SK.snapshot_batches(timeline, f"{run}/alerts", f"{run}/checkpoint", finish=TL.bombs_from_timeline)
    _await(q)
    return SK.latest_snapshot(spark, f"{run}/alerts", BOMB_SCHEMA)


def stream_review_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-review-counts")
    counts = SR.read_review_table_stream(spark, data_dir).groupBy("game", "platform").agg(
        F.count(F.lit(1)).alias("n_reviews"))
    _await(SK.update_batches(counts, f"{run}/updates", f"{run}/checkpoint"))
    schema = T.StructType([T.StructField("game", T.StringType()), T.StructField("platform", T.StringType()),
                           T.StructField("n_reviews", T.LongType())])
    return SK.latest_rows(spark, f"{run}/updates", schema, ["game", "platform"])


def write_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per game, the whole aggregate rewritten on every trigger."""
    run = new_run_dir(spark, "write-snapshot")
    counts = SR.read_review_table_stream(spark, data_dir).groupBy("game").agg(F.count(F.lit(1)).alias("n_reviews"))
    _await(SK.snapshot_batches(counts, f"{run}/snapshots", f"{run}/checkpoint"))
    schema = T.StructType([T.StructField("game", T.StringType()), T.StructField("n_reviews", T.LongType())])
    return SK.latest_snapshot(spark, f"{run}/snapshots", schema)


def _label_shares(counts: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    total = F.sum("n_reviews").over(Window.partitionBy("game", "dimension"))
    return counts.select("game", "dimension", "value", "n_reviews", (F.col("n_reviews") / total).alias("share"))


def stream_label_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-label-breakdown")
    reviews = SR.read_review_table_stream(spark, data_dir)
    long = reviews.select(
        "game",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in BD.LABEL_DIMENSIONS])).alias("kv"),
    ).select("game", "kv.dimension", "kv.value")
    counts = long.groupBy("game", "dimension", "value").agg(F.count(F.lit(1)).alias("n_reviews"))
    _await(SK.snapshot_batches(counts, f"{run}/snapshots", f"{run}/checkpoint", finish=_label_shares))
    schema = T.StructType([T.StructField("game", T.StringType()), T.StructField("dimension", T.StringType()),
                           T.StructField("value", T.StringType()), T.StructField("n_reviews", T.LongType()),
                           T.StructField("share", T.DoubleType())])
    return SK.latest_snapshot(spark, f"{run}/snapshots", schema)


def stream_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-term-counts")
    stops = read_table(spark, data_dir, "stop_words")
    counts = TM.term_counts(SR.read_review_table_stream(spark, data_dir), stops)
    _await(SK.snapshot_batches(counts, f"{run}/snapshots", f"{run}/checkpoint"))
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("n_occurrences", T.LongType())])
    return SK.latest_snapshot(spark, f"{run}/snapshots", schema)


def stream_top_terms_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Review counts per (game, term) as state; the top k re-ranked each trigger."""
    from bombsight.operators.ranking import top_k_per_group

    run = new_run_dir(spark, "stream-top-terms")
    stops = read_table(spark, data_dir, "stop_words")
    reviews = TM.with_terms(SR.read_review_table_stream(spark, data_dir).select("game", "review"), stops)
    counts = TM.explode_terms(reviews, ["game"], distinct=True).groupBy("game", "term").agg(
        F.count(F.lit(1)).alias("n_reviews"))

    def rank(snapshot: DataFrame) -> DataFrame:
        ranked = top_k_per_group(snapshot, ["game"], [F.col("n_reviews").desc(), F.col("term")], k, ["term"])
        return ranked.select("game", "term", "n_reviews", F.col("rank").cast("int").alias("rank"))

    _await(SK.snapshot_batches(counts, f"{run}/snapshots", f"{run}/checkpoint", finish=rank))
    schema = T.StructType([T.StructField("game", T.StringType()), T.StructField("term", T.StringType()),
                           T.StructField("n_reviews", T.LongType()), T.StructField("rank", T.IntegerType())])
    return SK.latest_snapshot(spark, f"{run}/snapshots", schema)
