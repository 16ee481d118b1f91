"""Live views of how messages arrive: bursts per game, and accounts that post too fast.

A message is late when it arrives more than a day behind the newest one before it in the topic.
``judge_arrivals`` settles this once, message by message, so neither the size of micro-batches nor
a restart changes it, and hands the accepted messages on.  The views keep small tables from batch
to batch: what can still change stays open, everything older is settled and written once.  Each
batch writes folders of its own and reads those of the batch before, so it can run again at any time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bombsight.session import file_system, stored
from bombsight.sources import messages as M
from bombsight.streaming.sinks import BATCH_COLUMN, foreach_batch, latest_snapshot

LATE_AFTER = timedelta(hours=24)
BURST_GAP = timedelta(minutes=30)
ALERT_WINDOW = timedelta(hours=24)
ALERT_REVIEWS = 5
OFFSETS_PER_BLOCK = 10_000

ARRIVAL_SCHEMA = "msg_offset bigint, msg_ts timestamp, game string, name string, review_id bigint, late boolean, reached timestamp"
MARK_SCHEMA = "last_offset bigint, reached timestamp"
BURST_SCHEMA = "game string, started_at timestamp, ended_at timestamp, n_reviews bigint"
EVENT_SCHEMA = "name string, msg_ts timestamp, n bigint"
ALERT_SCHEMA = "name string, alerted_at timestamp, n_reviews bigint"


def _folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def _before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before wrote to ``path``; nothing for the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_folder(path, batch_id - 1))


def _all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all batches have written to ``path``, nothing before the first."""
    files, place = file_system(spark, path)
    if not files.exists(place):
        return spark.createDataFrame([], schema)
    names = [field.name for field in T.StructType.fromDDL(schema).fields]
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path).select(*names)


def with_latest_before(messages: DataFrame, earlier: Column) -> DataFrame:
    """Add ``latest_before``, the greatest msg_ts at any lower offset, or ``earlier`` if that is greater.

    The running maximum is taken within blocks of offsets, and over the blocks' maxima.
    """
    blocks = messages.withColumn("_block", F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK))
    peaks = blocks.groupBy("_block").agg(F.max("msg_ts").alias("_peak"))
    lower = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row for 10,000 messages
    peaks = peaks.select("_block", F.max("_peak").over(lower).alias("_blocks_before"))
    within = Window.partitionBy("_block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("msg_ts").over(within), "_blocks_before", earlier)
    return blocks.join(peaks, "_block").withColumn("latest_before", latest).drop("_block", "_blocks_before")


def judge_arrivals(messages: DataFrame, run: str, available_now: bool = True) -> StreamingQuery:
    """Write the accepted messages of a stream, each with whether it is late, to ``<run>/arrivals``.

    ``reached`` is the newest msg_ts up to the message.  Rejected messages move it on as well.  A
    batch appears as a whole when it is finished, and never twice.
    """
    files, place = file_system(messages.sparkSession, f"{run}/arrivals")
    files.mkdirs(place)

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files, done = file_system(spark, _folder(f"{run}/arrivals", batch_id))
        if files.exists(done):
            return
        before = _before(spark, f"{run}/marks", batch_id, MARK_SCHEMA).first()
        earlier = F.lit(before["reached"] if before else None).cast("timestamp")
        judged = with_latest_before(M.classify_messages(batch), earlier).where("reason is null")
        identity = M.review_identity(*(F.col(c) for c in ("game", "name", "date", "rating", "review", "platform")))
        late = F.coalesce(F.col("msg_ts") < F.col("latest_before") - F.lit(LATE_AFTER), F.lit(False))
        rows = judged.select("msg_offset", "msg_ts", "game", "name", identity.alias("review_id"), late.alias("late"), F.greatest("msg_ts", "latest_before").alias("reached"))
        rows.write.mode("overwrite").parquet(_folder(f"{run}/judged", batch_id))
        mark = batch.agg(F.max("msg_offset").alias("last_offset"), F.greatest(F.max("msg_ts"), earlier).alias("reached"))
        mark.write.mode("overwrite").parquet(_folder(f"{run}/marks", batch_id))
        if not files.rename(file_system(spark, _folder(f"{run}/judged", batch_id))[1], done):
            raise OSError(f"cannot move batch {batch_id} to {run}/arrivals")

    return foreach_batch(messages, judge, f"{run}/checkpoint-arrivals", available_now=available_now)


def _arrivals(spark: SparkSession, run: str) -> DataFrame:
    return spark.readStream.schema(f"{ARRIVAL_SCHEMA}, {BATCH_COLUMN} bigint").parquet(f"{run}/arrivals").drop(BATCH_COLUMN)


def merged_bursts(bursts: DataFrame) -> DataFrame:
    """Bursts of a game that overlap or follow each other within ``BURST_GAP`` as one."""
    in_order = Window.partitionBy("game").orderBy("started_at", "ended_at")
    ended = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("started_at") >= ended + F.lit(BURST_GAP), F.lit(True))
    numbered = bursts.withColumn("_begins", begins.cast("int")).withColumn("_burst", F.sum("_begins").over(in_order))
    return numbered.groupBy("game", "_burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_reviews").alias("n_reviews")
    ).drop("_burst")


def watch_bursts(spark: SparkSession, run: str, available_now: bool = True) -> StreamingQuery:
    """Keep the bursts of arriving messages per game up to date under ``<run>/bursts``.

    Messages of the same half hour belong together, so a hot game is 48 rows a day when bursts are
    merged.  A burst is settled when even the oldest message that is not late could not join it.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        path, session = f"{run}/bursts", batch.sparkSession
        step = F.floor(F.unix_micros("msg_ts") / (BURST_GAP // timedelta(microseconds=1)))
        new = batch.where("not late").groupBy("game", step.alias("_step")).agg(
            F.min("msg_ts").alias("started_at"), F.max("msg_ts").alias("ended_at"), F.count(F.lit(1)).alias("n_reviews")
        ).drop("_step")
        bursts = stored(merged_bursts(_before(session, f"{path}/open", batch_id, BURST_SCHEMA).unionByName(new)), "bursts")
        reached = F.lit(batch.agg(F.max("reached")).first()[0]).cast("timestamp")
        settled = F.coalesce(F.col("ended_at") + F.lit(BURST_GAP) <= reached - F.lit(LATE_AFTER), F.lit(False))
        late = batch.where("late").groupBy("game").agg(F.count(F.lit(1)).alias("n_reviews"))
        late.write.mode("overwrite").parquet(_folder(f"{path}/late", batch_id))
        bursts.where(settled).write.mode("overwrite").parquet(_folder(f"{path}/settled", batch_id))
        bursts.where(~settled).write.mode("overwrite").parquet(_folder(f"{path}/open", batch_id))

    return foreach_batch(_arrivals(spark, run), update, f"{run}/checkpoint-bursts", available_now=available_now)


def read_bursts(spark: SparkSession, run: str) -> DataFrame:
    """All bursts so far, and for each game with late messages a row without times that counts them."""
    path = f"{run}/bursts"
    opened = latest_snapshot(spark, f"{path}/open", T.StructType.fromDDL(BURST_SCHEMA))
    late = _all(spark, f"{path}/late", "game string, n_reviews bigint").groupBy("game").agg(F.sum("n_reviews").alias("n_reviews"))
    never = F.lit(None).cast("timestamp")
    return _all(spark, f"{path}/settled", BURST_SCHEMA).unionByName(opened).unionByName(
        late.select("game", never.alias("started_at"), never.alias("ended_at"), "n_reviews")
    )


def rate_alerts(events: DataFrame) -> DataFrame:
    """Times at which an account's reviews of the last ``ALERT_WINDOW`` reach ``ALERT_REVIEWS``.

    ``events`` counts an account's reviews per msg_ts.  While the number stays that high from one
    review to the next, no new alert is raised.
    """
    window = ALERT_WINDOW // timedelta(microseconds=1)
    timed = events.groupBy("name", "msg_ts").agg(F.sum("n").alias("n")).withColumn("_at", F.unix_micros("msg_ts"))
    in_order = Window.partitionBy("name").orderBy("_at")
    counted = timed.withColumn("n_reviews", F.sum("n").over(in_order.rangeBetween(1 - window, 0)))
    still = (F.col("_at") - F.lag("_at").over(in_order) < window) & (F.lag("n_reviews").over(in_order) >= ALERT_REVIEWS)
    flagged = counted.withColumn("_still", F.coalesce(still, F.lit(False))).where((F.col("n_reviews") >= ALERT_REVIEWS) & ~F.col("_still"))
    return flagged.select("name", F.col("msg_ts").alias("alerted_at"), "n_reviews")


def watch_accounts(spark: SparkSession, run: str, available_now: bool = True) -> StreamingQuery:
    """Keep alerts on accounts with many reviews within a day up to date under ``<run>/accounts``.

    The stream's state holds the first arrival of every review, so replays do not count.  Alerts
    are settled when no message that is not late could come before them; of older reviews only
    those are kept that alerts to come depend on.
    """
    first = F.min_by(F.struct("msg_offset", "name", "msg_ts", "late"), "msg_offset").alias("first")
    arrived = _arrivals(spark, run).groupBy("review_id").agg(first, F.max("reached").alias("reached")).select("first.*", "reached")

    def update(batch: DataFrame, batch_id: int) -> None:
        path, session = f"{run}/accounts", batch.sparkSession
        batch = stored(batch, "first-arrivals")  # reading a stream's state twice would be wrong
        before = _before(session, f"{path}/marks", batch_id, MARK_SCHEMA).first()
        last_offset, reached = (before["last_offset"], before["reached"]) if before else (None, None)
        now = batch.agg(F.max("msg_offset"), F.max("reached")).first()
        marks = [max((mark for mark in pair if mark is not None), default=None) for pair in zip((last_offset, reached), now)]
        is_new = F.lit(True) if last_offset is None else F.col("msg_offset") > last_offset
        new = batch.where(is_new & ~F.col("late") & F.col("name").isNotNull()).groupBy("name", "msg_ts").agg(F.count(F.lit(1)).alias("n"))
        events = stored(_before(session, f"{path}/recent", batch_id, EVENT_SCHEMA).unionByName(new), "account-reviews")
        since, until = (F.lit(mark).cast("timestamp") - F.lit(LATE_AFTER) for mark in (reached, marks[1]))
        alerts = stored(rate_alerts(events).where(F.coalesce(F.col("alerted_at") >= since, F.lit(True))), "account-alerts")
        settled = F.coalesce(F.col("alerted_at") < until, F.lit(False))
        alerts.where(settled).write.mode("overwrite").parquet(_folder(f"{path}/settled", batch_id))
        alerts.where(~settled).write.mode("overwrite").parquet(_folder(f"{path}/open", batch_id))
        kept = F.coalesce(F.col("msg_ts") >= until - F.lit(2 * ALERT_WINDOW), F.lit(True))
        events.where(kept).write.mode("overwrite").parquet(_folder(f"{path}/recent", batch_id))
        session.createDataFrame([tuple(marks)], MARK_SCHEMA).write.mode("overwrite").parquet(_folder(f"{path}/marks", batch_id))

    return foreach_batch(arrived, update, f"{run}/checkpoint-accounts", "update", available_now)


def read_alerts(spark: SparkSession, run: str) -> DataFrame:
    """All alerts so far."""
    opened = latest_snapshot(spark, f"{run}/accounts/open", T.StructType.fromDDL(ALERT_SCHEMA))
    return _all(spark, f"{run}/accounts/settled", ALERT_SCHEMA).unionByName(opened)
