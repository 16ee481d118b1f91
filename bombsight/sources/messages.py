"""The review topic: decoding messages, quarantining the bad ones, encoding.

A message is a UTF-8 JSON object written by the collector:
``{"name", "date", "rating", "review", "platform", "game"}``.  Decoding parses
each message once into a VARIANT with a declared extraction (no schema
inference), classifies it, and either yields a typed raw review or a
quarantine row with the reason.  Both come from one expression tree, so they
partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bombsight.functions.plan import fence

RAW_COLUMNS = ["msg_offset", "review_id", "game", "name", "date", "rating", "review", "platform"]
QUARANTINE_COLUMNS = ["msg_offset", "msg_ts", "value", "reason"]
UNKNOWN_GAME = "unknown"

# Reasons a message cannot be decoded, in the order they are tested.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_RATING = "bad_rating"
BAD_DATE = "bad_date"


def review_identity(game: Column, name: Column, date: Column, rating: Column, review: Column, platform: Column) -> Column:
    """64-bit content id of a raw review.

    Each field is hashed with a null marker, so (null, 'a') and ('a', null)
    differ, and fields are chained, so ('ab', 'c') and ('a', 'bc') differ.
    """
    parts = []
    for c in (game, name, date, rating, review, platform):
        parts += [F.coalesce(c.cast("string"), F.lit("")), c.isNull()]
    return F.xxhash64(*parts)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the message decodes) and the decoded fields.

    The parser stops after the first complete value, so a message is parsed as the first
    of two list elements: text after it then makes the list invalid or longer.  The second is
    a hash of the message, which no message can hold itself.  Repeated
    keys are valid JSON; the session is set to accept them and the last one counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.concat(F.lit("#"), F.xxhash64("value"))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"'), end, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(end) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    value = F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))
    staged = messages.select("msg_offset", "msg_ts", "value", value.alias("_v"))
    v = F.col("_v")
    doc_type = F.schema_of_variant(v)
    rating_type = F.schema_of_variant(F.try_variant_get(v, "$.rating", "variant"))
    date_type = F.schema_of_variant(F.try_variant_get(v, "$.date", "variant"))
    reason = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~doc_type.startswith("OBJECT"), F.lit(NOT_OBJECT))
        .when(F.coalesce(rating_type, F.lit("")) != "BIGINT", F.lit(BAD_RATING))
        .when(F.coalesce(date_type, F.lit("")) != "STRING", F.lit(BAD_DATE))
    )

    def text(field: str) -> Column:
        return F.try_variant_get(v, f"$.{field}", "string")

    game = F.coalesce(text("game"), F.lit(UNKNOWN_GAME))
    classified = staged.select(
        "msg_offset",
        "msg_ts",
        "value",
        reason.alias("reason"),
        game.alias("game"),
        text("name").alias("name"),
        text("date").alias("date"),
        F.try_variant_get(v, "$.rating", "bigint").alias("rating"),
        text("review").alias("review"),
        text("platform").alias("platform"),
    )
    return fence(classified, "classified_messages")


def decode_reviews(messages: DataFrame) -> DataFrame:
    """Typed raw reviews of the well-formed messages, replays included."""
    c = classify_messages(messages).where(F.col("reason").isNull())
    rid = review_identity(F.col("game"), F.col("name"), F.col("date"), F.col("rating"), F.col("review"), F.col("platform"))
    return c.select(
        "msg_offset", rid.alias("review_id"), "game", "name", "date", "rating", "review", "platform"
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, unchanged, with the first failing reason."""
    return classify_messages(messages).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def publish_reviews(reviews: DataFrame) -> DataFrame:
    """One unkeyed JSON message per raw review.

    Keys in the collector's order: name, date, rating, review, platform, game.
    Null fields are written as JSON null so every message has the same keys.
    """
    payload = F.struct("name", "date", "rating", "review", "platform", "game")
    value = F.to_json(payload, {"ignoreNullFields": "false"})
    keep = [c for c in reviews.columns if c not in ("name", "date", "rating", "review", "platform", "game")]
    return reviews.select(*keep, value.alias("value"))


def document() -> Column:
    """An enriched review as a JSON document."""
    doc = F.struct(
        "review_id", "game", "name", "platform", "rating",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "language", "sentiment", "validity", "review", "compound",
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def encode_documents(reviews: DataFrame) -> DataFrame:
    """Enriched reviews as JSON documents with ISO dates and explicit nulls."""
    return reviews.select("review_id", document().alias("value"))
