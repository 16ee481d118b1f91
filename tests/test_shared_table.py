"""One review table for streams and batch jobs; no row is lost, hidden or repeated."""

import datetime as dt
import os

import pytest
from bombsight.plans import jobs as J
from bombsight.session import new_run_dir
from bombsight.sources.tables import REVIEW_COLUMNS
from bombsight.streaming import jobs as SJ


def _rows(df):
    return sorted(map(tuple, df.select(*REVIEW_COLUMNS).collect()), key=repr)


def test_stream_and_batch_rows_are_all_there(spark, sf0001, monkeypatch):
    parts = [J.review_index(spark, sf0001), J.enrich_reviews_job(spark, sf0001), J.enriched_page_reviews(spark, sf0001)]
    expected = parts[0].select(*REVIEW_COLUMNS)
    for part in parts[1:]:
        expected = expected.unionByName(part.select(*REVIEW_COLUMNS))
    run = new_run_dir(spark, "shared-run")
    monkeypatch.setattr(SJ, "new_run_dir", lambda *_: run)
    assert _rows(SJ.shared_review_table_job(spark, sf0001)) == _rows(expected)
    local = run.removeprefix("file:")
    commits = os.listdir(f"{local}/stream/checkpoint-reviews/commits")
    assert sorted(n for n in commits if n.isdigit()) == ["0", "1"]  # one append for each start of the stream
    files = [len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(f"{local}/reviews")]
    assert 1 <= max(files) <= 3
