"""Simulated logs, lapse scores and merged event tables against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from playerpulse import jobs
from playerpulse.operators import simulation
from playerpulse.plans import player_lapse, storage
from playerpulse.rules import CLEANED_COLUMNS

CLEANED = "event_id string, player_id string, event_timestamp timestamp_ntz, event_type string, event_details string, device_type string, location string"
CUT = dt.date(2023, 6, 1)


def test_simulated_log_keeps_its_layout(spark):
    names = ["", "p10", "p9", "É", "P9", *(f"q{n}" for n in range(200))]
    players = spark.createDataFrame([(name, "x") for name in [*names, "p9", None]], "player_id string, seed string").repartition(5)
    rows = sorted(simulation.simulate_event_log(players).collect(), key=lambda r: int(r["event_id"][1:]))
    assert [r["event_id"] for r in rows] == [f"E{n}" for n in range(len(rows))]
    order = [(r["player_id"].encode(), r["timestamp"]) for r in rows]
    assert order == sorted(order)
    histories: dict[str, list] = {}
    for r in rows:
        histories.setdefault(r["player_id"], []).append(r)
    assert set(histories) == set(names)
    for events in histories.values():
        assert 50 <= len(events) <= 200 and len({(r["device"], r["country"]) for r in events}) == 1
        types = [r["type"] for r in events]
        assert types[0] == "Login" and types[-1] == "Logout" and set(types[1:-1]) <= set(simulation.TYPES)
        assert "2023-01-01 00:00:00" <= events[0]["timestamp"] <= events[-1]["timestamp"] <= "2023-06-30 00:00:00"
    forms = {
        "Login": "", "Logout": "", "LevelComplete": r"Level:([1-9]\d?|100),Score:\d{4,5}",
        "InAppPurchase": r"Amount:\$(0|2|4|9|19|49|99)\.99", "SocialInteraction": "Action:(JoinGuild|SendMessage|AddFriend|ShareScore)",
    }
    assert all(re.fullmatch(forms[r["type"]], r["details"]) for r in rows)
    drawn = Counter(r["details"] for r in rows if r["type"] in ("InAppPurchase", "SocialInteraction"))
    for kind, options in (("Amount", 7), ("Action", 4)):
        counts = [n for details, n in drawn.items() if details.startswith(kind)]
        share, total = 1 / options, sum(counts)
        assert len(counts) == options and all(abs(n / total - share) < 5 * (share * (1 - share) / total) ** 0.5 for n in counts)


def test_simulated_log_depends_on_its_seed_only(spark):
    players = spark.createDataFrame([("a",), ("b",)], "player_id string")
    log = lambda seed, parts: sorted(map(tuple, simulation.simulate_event_log(players.repartition(parts), seed).collect()))
    assert log(1, 1) == log(1, 3) != log(2, 1)
    assert simulation.simulate_event_log(players.limit(0)).count() == 0


def test_simulated_log_is_made_by_many_tasks(spark):
    players = spark.range(400).select(F.col("id").cast("string").alias("player_id"))
    tasks = simulation.simulate_event_log(players).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 8 and max(r["count"] for r in tasks) < 0.25 * sum(r["count"] for r in tasks)


def share_in_order(rows, score):
    """Share of pairs of a lapsed and another player in which the lapsed one scores higher."""
    lapsed, others = ([score(r) for r in rows if r["lapsed"] == kind] for kind in (True, False))
    return sum((a > b) + (a == b) / 2 for a in lapsed for b in others) / (len(lapsed) * len(others))


@pytest.mark.parametrize("size", ["tiny", "sf001"])
def test_lapse_scores_beat_the_days_since_the_last_event(spark, scratch, request, size):
    events = jobs.clean_events(spark, request.getfixturevalue(size)).select("player_id", "event_date").cache()
    rows = player_lapse.player_lapse_scores(events, f"{scratch}/model").collect()
    dates: dict[str, set] = {}
    for r in events.collect():
        dates.setdefault(r["player_id"], set()).add(r["event_date"])
    last = {player: max(d for d in days if d < CUT) for player, days in dates.items() if min(days) < CUT}
    span = {CUT + dt.timedelta(days=n) for n in range(14)}
    assert {r["player_id"]: r["lapsed"] for r in rows} == {player: not dates[player] & span for player in last}
    assert len(rows) == len(last) and all(0 <= r["score"] <= 1 for r in rows)
    assert share_in_order(rows, lambda r: r["score"]) >= share_in_order(rows, lambda r: (CUT - last[r["player_id"]]).days)
    earlier = player_lapse.player_lapse_scores(events.where(F.col("event_date") < F.lit(CUT)), f"{scratch}/earlier").collect()
    assert {r["player_id"]: r["score"] for r in earlier} == {r["player_id"]: r["score"] for r in rows}


def test_lapse_scores_without_a_lesson_follow_silence(spark, scratch):
    rows = [("a", dt.date(2023, 5, 31)), ("b", dt.date(2023, 5, 30)), ("", dt.date(2023, 6, 2)), ("b", dt.date(2023, 6, 14))]
    events = spark.createDataFrame(rows, "player_id string, event_date date")
    scores = {r["player_id"]: r for r in player_lapse.player_lapse_scores(events, f"{scratch}/none").collect()}
    assert set(scores) == {"a", "b"} and scores["b"]["score"] > scores["a"]["score"]
    assert scores["a"]["lapsed"] and not scores["b"]["lapsed"]
    assert player_lapse.player_lapse_scores(events.limit(0), f"{scratch}/empty").count() == 0


def sent(spark, rows):
    """Cleaned events ``(id, day, hour)`` made up for the test."""
    table = spark.createDataFrame([(i, "p", dt.datetime(2023, 1, day, hour), "Login", None, "PC", None) for i, day, hour in rows], CLEANED)
    return table.withColumns({"event_date": F.to_date("event_timestamp"), "event_hour": F.hour("event_timestamp")}).select(*CLEANED_COLUMNS)


@pytest.mark.parametrize("job", [jobs.rolling_active_users, jobs.weekly_player_flow])
def test_only_player_dates_are_shuffled(spark, tiny, job):
    plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(player_id" in plan and "Exchange hashpartitioning(event_id" not in plan
