"""Live bursts and account alerts over several micro-batches and restarts, against plain versions."""

import datetime as dt
import json
import random

import pytest

from bombsight.session import new_run_dir
from bombsight.sources import messages as M
from bombsight.sources.tables import MESSAGE_SCHEMA
from bombsight.streaming import arrivals as AR
from bombsight.streaming import sources as SR

HOUR = dt.timedelta(hours=1)


def made_up_topic():
    """Messages of few accounts and games: replays, rejects, late ones, equal times and gaps of exactly half an hour."""
    draw, now, rows = random.Random(11), dt.datetime(2024, 3, 1), []
    for offset in range(900):
        now += draw.choice([dt.timedelta(0), dt.timedelta(minutes=7), HOUR / 2, 2 * HOUR])
        ts = now - draw.choice([0, 0, 0, 1, 20, 24, 30, 60]) * HOUR
        review = {"name": draw.choice(["ann", "bob", "cy", None]), "date": "Jun 9, 2020", "rating": offset, "review": "", "platform": "pc"}
        value = json.dumps(review | ({"game": draw.choice("AB")} if draw.random() < 0.9 else {}))
        if rows and draw.random() < 0.1:
            value = draw.choice(rows)[2]
        rows.append((offset, ts, "{bad" if draw.random() < 0.05 else value))
    return rows


def judged(rows):
    """(ts, value, late) of the accepted messages."""
    newest, kept = dt.datetime.min, []
    for _, ts, value in rows:
        if value != "{bad":
            kept.append((ts, value, newest - ts > 24 * HOUR if newest > dt.datetime.min else False))
        newest = max(newest, ts)
    return kept


def plain_bursts(rows):
    games, found = {}, []
    for ts, value, late in judged(rows):
        games.setdefault((json.loads(value).get("game", "unknown"), late), []).append(ts)
    for (game, late), times in games.items():
        if late:
            found.append((game, None, None, len(times)))
            continue
        burst = []
        for ts in [*sorted(times), dt.datetime.max]:
            if burst and ts - burst[-1] >= HOUR / 2:
                found.append((game, burst[0], burst[-1], len(burst)))
                burst = []
            burst.append(ts)
    return sorted(found, key=repr)


def plain_alerts(rows):
    seen, times, found = set(), {}, []
    for ts, value, late in judged(rows):
        name = json.loads(value)["name"]
        if value not in seen and name is not None and not late:
            times.setdefault(name, []).append(ts)
        seen.add(value)
    for name, mine in times.items():
        def number(t):
            return sum(t - 24 * HOUR < ts <= t for ts in mine)

        for t in sorted(set(mine)):
            earlier = max((ts for ts in mine if t - 24 * HOUR < ts < t), default=None)
            if number(t) >= 5 and not (earlier and number(earlier) >= 5):
                found.append((name, t, number(t)))
    return sorted(found)


@pytest.mark.parametrize("cuts", [[0, 900], [0, 120, 130, 500, 900]])
def test_views_do_not_depend_on_batches_and_restarts(spark, monkeypatch, cuts):
    monkeypatch.setattr(AR, "OFFSETS_PER_BLOCK", 50)
    rows, run = made_up_topic(), new_run_dir(spark, "arrivals")
    for start, end in zip(cuts, cuts[1:]):
        part = spark.createDataFrame(rows[start:end], MESSAGE_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{run}/topic/review_messages.parquet")
        AR.judge_arrivals(SR.read_review_stream(spark, f"{run}/topic"), run).awaitTermination()
        AR.watch_bursts(spark, run).awaitTermination()
        AR.watch_accounts(spark, run).awaitTermination()
    assert M.decode_reviews(spark.createDataFrame(rows, MESSAGE_SCHEMA)).count() == len(judged(rows))
    assert sorted(map(tuple, AR.read_bursts(spark, run).collect()), key=repr) == plain_bursts(rows)
    assert sorted(map(tuple, AR.read_alerts(spark, run).collect())) == plain_alerts(rows)
    assert plain_alerts(rows)
