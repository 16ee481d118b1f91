"""Streams replayed from several files must end equal to the batch jobs."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from bombsight.operators import enrich as E
from bombsight.operators import timeline as TL
from bombsight.sources import messages as M
from bombsight.sources.tables import read_table
from bombsight.streaming import jobs as SJ
from bombsight.streaming import sinks as SK
from bombsight.streaming import sources as SR


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_folder(spark, sf0001):
    """A copy of the tables where the stream inputs are split into several files."""
    folder = tempfile.mkdtemp(prefix="bombsight-split-")
    read_table(spark, sf0001, "review_index").repartition(4).write.parquet(os.path.join(folder, "review_index.parquet"))
    # The topic arrives in offset order: one file per offset range, written in that order.
    messages = read_table(spark, sf0001, "review_messages")
    cuts = messages.approxQuantile("msg_offset", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    for lo, hi in zip(bounds, bounds[1:]):
        part = messages.where((F.col("msg_offset") > lo) & (F.col("msg_offset") <= hi))
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "review_messages.parquet"))
        time.sleep(1.1)
    for name in ["language_markers", "lexicon_base", "lexicon_overrides", "stop_words"]:
        read_table(spark, sf0001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stream_timeline_and_alerts_equal_batch(spark, split_folder):
    reviews = read_table(spark, split_folder, "review_index")
    assert _rows(SJ.stream_daily_timeline_job(spark, split_folder)) == _rows(TL.daily_timeline(reviews))
    assert _rows(SJ.stream_bomb_alerts_job(spark, split_folder)) == _rows(TL.detect_review_bombs(reviews))


def test_stream_counts_equal_batch(spark, split_folder):
    reviews = read_table(spark, split_folder, "review_index")
    batch = reviews.groupBy("game", "platform").agg(F.count(F.lit(1)).alias("n_reviews"))
    assert _rows(SJ.stream_review_counts_job(spark, split_folder)) == _rows(batch)
    snap = SJ.write_snapshot_job(spark, split_folder)
    assert snap.agg(F.sum("n_reviews")).first()[0] == reviews.count()


def test_stream_enrich_restart_adds_nothing(spark, split_folder):
    markers, base, over = (read_table(spark, split_folder, n) for n in ["language_markers", "lexicon_base", "lexicon_overrides"])
    enricher = E.Enricher(markers, base, over)
    run = tempfile.mkdtemp(prefix="bombsight-stream-")
    for _ in range(2):  # the second run resumes from the checkpoints and finds no new input
        for q in SJ.start_enrichment(spark, SR.read_review_stream(spark, split_folder), enricher, run):
            q.awaitTermination()
    got = spark.read.schema(SJ.ENRICHED_SCHEMA).parquet(f"{run}/reviews").select(*E.ENRICHED_COLUMNS)
    messages = read_table(spark, split_folder, "review_messages")
    expected = E.enrich_reviews(M.decode_reviews(messages), markers, base, over)
    assert _rows(got) == _rows(expected)
    quarantine = spark.read.schema(SJ.QUARANTINE_SCHEMA).parquet(f"{run}/quarantine")
    assert quarantine.count() + got.count() == messages.count()


def test_stream_dedupe_keeps_first_arrival(spark, split_folder):
    decoded = M.decode_reviews(read_table(spark, split_folder, "review_messages"))
    firsts = decoded.groupBy("review_id").agg(F.min("msg_offset").alias("msg_offset"))
    expected = decoded.join(firsts, ["review_id", "msg_offset"]).select(*M.RAW_COLUMNS)
    assert _rows(SJ.stream_dedupe_reviews_job(spark, split_folder)) == _rows(expected)


def test_stream_word_count_law(spark, split_folder):
    counts = SJ.stream_word_count_job(spark, split_folder)
    messages = read_table(spark, split_folder, "review_messages")
    spaces = messages.select(F.sum(F.length("value") - F.length(F.regexp_replace("value", " ", "")))).first()[0]
    assert counts.agg(F.sum("count")).first()[0] == spaces + messages.count()


def test_snapshot_sink_reads_last_batch(spark):
    folder = tempfile.mkdtemp(prefix="bombsight-snap-")
    schema = "k string, n long"
    spark.createDataFrame([("a", 1)], schema).write.parquet(f"{folder}/batch_id=0")
    spark.createDataFrame([("a", 2), ("b", 1)], schema).write.parquet(f"{folder}/batch_id=1")
    from pyspark.sql import types as T

    st = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    assert sorted(SK.latest_snapshot(spark, folder, st).collect()) == [("a", 2), ("b", 1)]


def test_withdrawn_alerts_are_gone_and_old_snapshots_too(spark):
    """A day is flagged by its first 25 low ratings, then 100 high ones clear it."""
    source, out = tempfile.mkdtemp(prefix="bombsight-in-"), tempfile.mkdtemp(prefix="bombsight-out-")
    rows = spark.range(25).selectExpr("'g' as game", "date'2024-01-01' as date", "0L as rating", "'normal' as validity")
    stream = TL.daily_timeline(spark.readStream.schema(rows.schema).parquet(source))
    flagged = []
    for batch in (rows, rows.selectExpr("game", "date", "10L as rating", "validity"), rows.limit(0)):
        for _ in range(4 if flagged else 1):
            batch.write.mode("append").parquet(source)
        query = SK.snapshot_batches(stream, f"{out}/alerts", f"{out}/checkpoint", finish=TL.bombs_from_timeline)
        query.awaitTermination()
        flagged.append(SK.latest_snapshot(spark, f"{out}/alerts", SJ.BOMB_SCHEMA).count())
    assert flagged == [1, 0, 0]


def test_a_query_keeps_its_last_two_snapshots(spark):
    source, out = tempfile.mkdtemp(prefix="bombsight-in-"), tempfile.mkdtemp(prefix="bombsight-out-")
    for _ in range(4):
        spark.range(5).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source).groupBy("id").count()
    SK.snapshot_batches(stream, f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    assert len([f for f in os.listdir(f"{out}/counts") if f.startswith("batch_id=")]) == 2
    assert {tuple(r) for r in SK.latest_snapshot(spark, f"{out}/counts", stream.schema).collect()} == {(i, 4) for i in range(5)}


@pytest.fixture(scope="module")
def many_files(spark, sf0001):
    """A copy of the tables whose stream inputs lie in 40 files each."""
    folder = tempfile.mkdtemp(prefix="bombsight-many-")
    for name in ["review_index", "review_messages"]:
        read_table(spark, sf0001, name).repartition(40).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name in ["language_markers", "lexicon_base", "lexicon_overrides", "stop_words"]:
        read_table(spark, sf0001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [
    SJ.stream_top_terms_job,
    SJ.stream_enrich_job,
    SJ.stream_word_count_job,
    SJ.stream_review_counts_job,
    SJ.stream_term_counts_job,
    SJ.stream_bomb_alerts_job,
    SJ.stream_label_breakdown_job,
    SJ.write_snapshot_job,
    SJ.stream_dedupe_reviews_job,
    SJ.stream_daily_timeline_job,
    SJ.relay_documents_job,
])
def test_a_backlog_of_many_files_is_taken_in_few_batches(spark, many_files, monkeypatch, job):
    run = tempfile.mkdtemp(prefix="bombsight-run-")
    monkeypatch.setattr(SJ, "new_run_dir", lambda *_: run)
    job(spark, many_files)
    batches = [len([n for n in os.listdir(os.path.join(run, d, "commits")) if n.isdigit()])
               for d in os.listdir(run) if d.startswith("checkpoint")]
    assert batches and all(2 <= n < 8 for n in batches)
