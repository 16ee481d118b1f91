from pyspark.sql import functions as F

from bombsight.sources.messages import classify_messages
from bombsight.sources import messages as M


def _messages(spark, values):
    rows = [(i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, msg_ts timestamp, value string")


def test_decode_accepts_well_formed_and_ignores_extra_keys(spark):
    ok = '{"name":"ann","date":"Jun 19, 2020","rating":0,"review":"x","platform":"pc"}'
    extra = '{"name":"ann","date":"Jun 19, 2020","rating":12,"review":null,"platform":"pc","game":"G","source":"v2"}'
    rows = {r.msg_offset: r for r in M.decode_reviews(_messages(spark, [ok, extra])).collect()}
    assert rows[0].game == "unknown" and rows[0].rating == 0 and rows[0].review == "x"
    assert rows[1].game == "G" and rows[1].rating == 12 and rows[1].review is None


def test_quarantine_reasons_partition_the_input(spark):
    values = [
        "{bad", "", "[1]", "null", "{}", '{"rating":"7","date":"x"}', '{"rating":7.5,"date":"x"}',
        '{"rating":7.0,"date":"x"}', '{"rating":7,"date":1}', '{"rating":7}', '{"rating":7,"date":"x"}',
        '{"rating":7,"date":"x"} trailing',
    ]
    df = _messages(spark, values)
    reasons = {r.msg_offset: r.reason for r in M.quarantine_messages(df).collect()}
    assert reasons == {
        0: "not_json", 1: "not_json", 2: "not_object", 3: "not_object", 4: "bad_rating", 5: "bad_rating",
        6: "bad_rating", 7: "bad_rating", 8: "bad_date", 9: "bad_date", 11: "not_json",
    }
    accepted = {r.msg_offset for r in M.decode_reviews(df).collect()}
    assert accepted == {10}


def test_review_identity_separates_nulls_and_boundaries(spark):
    df = spark.createDataFrame(
        [("a", None, "d", 1, "r", "p"), (None, "a", "d", 1, "r", "p"), ("ab", "c", "d", 1, "r", "p"),
         ("a", "bc", "d", 1, "r", "p"), ("a", None, "d", 1, "r", "p")],
        "game string, name string, date string, rating long, review string, platform string",
    )
    ids = [r[0] for r in df.select(M.review_identity(*[F.col(c) for c in df.columns])).collect()]
    assert len(set(ids[:4])) == 4 and ids[0] == ids[4]


def test_publish_then_decode_round_trip(spark):
    reviews = spark.createDataFrame(
        [(1, "ann", "Jun 9, 2020", 3, 'say "hi"\r\nnow é', "pc", "G"), (2, "bo", "Jun 9, 2020", 10, None, None, "H")],
        "page_id long, name string, date string, rating long, review string, platform string, game string",
    )
    published = M.publish_reviews(reviews).select(F.col("page_id").alias("msg_offset"), F.lit(None).cast("timestamp").alias("msg_ts"), "value")
    back = {r.msg_offset: r for r in M.decode_reviews(published).collect()}
    assert back[1].review == 'say "hi"\r\nnow é' and back[2].review is None and back[2].platform is None
    assert back[2].rating == 10 and back[1].game == "G"


def test_encode_documents_round_trip(spark):
    from bombsight.sources.tables import REVIEW_SCHEMA
    import datetime
    import json

    row = (5, "G", "ann", "pc", 3, datetime.date(2020, 6, 9), "en", "positive", "troll", "ok", 0.1234)
    df = spark.createDataFrame([row, (6, "G", "bo", "pc", 1, None, "de", "NIE", "NIE", "", None)], REVIEW_SCHEMA)
    docs = {r.review_id: json.loads(r.value) for r in M.encode_documents(df).collect()}
    assert docs[5]["date"] == "2020-06-09" and docs[5]["compound"] == 0.1234
    assert docs[6]["date"] is None and "compound" in docs[6] and docs[6]["compound"] is None


def test_text_after_a_value_and_repeated_keys(spark):
    """Made-up broken messages: only one whole JSON value per message is accepted."""
    good = '{"rating": 7, "date": "x", "rating": 7}'
    values = [good, good + " {}", good + "}", "[1] x", "null x", "null", "[1]"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    found = classify_messages(rows.withColumn("msg_ts", F.current_timestamp())).collect()
    reasons = {r["msg_offset"]: r["reason"] for r in found}
    assert reasons == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_object", 6: "not_object"}


def test_a_value_that_closes_the_list_around_it_is_rejected(spark):
    review = '{"rating":7,"date":"x"}'
    messages = _messages(spark, [review + ending for ending in (',"#end"]', "]", ',"#0"]', ",1]", "")])
    assert [r.msg_offset for r in M.decode_reviews(messages).collect()] == [4]
