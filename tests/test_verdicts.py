"""From a typed name to a verdict, and documents relayed from topic to topic."""

import json
import tempfile

from pyspark.sql import functions as F

from bombsight.operators import enrich as E
from bombsight.plans import jobs as J
from bombsight.sources import messages as M
from bombsight.sources.tables import read_table
from bombsight.streaming import jobs as SJ
from bombsight.streaming import sources as SR


def test_verdicts_cover_every_match_and_do_not_depend_on_the_query(spark, sf0001):
    rows = J.game_verdicts_job(spark, sf0001).collect()
    matches = J.search_catalog_job(spark, sf0001).select("query_id", "id").collect()
    assert sorted((r.query_id, r.id) for r in rows) == sorted(map(tuple, matches))
    by_game = {}
    for r in rows:
        assert by_game.setdefault(r.id, r[2:]) == r[2:]
    counts = {r.game: r["count"] for r in J.collect_reviews_job(spark, sf0001).groupBy("game").count().collect()}
    assert any(r.n_reviews for r in rows)
    assert all(r.n_reviews == counts.get(r.name.strip(), 0) and (r.avg_rating is None) == (r.n_reviews == 0) for r in rows)


def test_relayed_documents_hold_the_enriched_reviews_after_a_restart(spark, odd):
    words = [read_table(spark, odd, n) for n in ("language_markers", "lexicon_base", "lexicon_overrides")]
    run = tempfile.mkdtemp(prefix="bombsight-relay-")
    for _ in range(2):
        for query in SJ.start_relay(SR.read_review_stream(spark, odd), E.Enricher(*words), run, "parquet", {"path": f"{run}/documents"}):
            query.awaitTermination()
    found = {r.msg_offset: json.loads(r.value) for r in SJ.published_documents(spark.read.parquet(f"{run}/documents")).collect()}
    enriched = E.enrich_reviews(M.decode_reviews(read_table(spark, odd, "review_messages")), *words)
    expected = {r.msg_offset: r.asDict() for r in enriched.withColumn("date", F.col("date").cast("string")).collect()}
    assert found == {offset: {k: v for k, v in row.items() if k != "msg_offset"} for offset, row in expected.items()}
