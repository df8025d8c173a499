"""Order-dependent steps against brute-force Python on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from playerpulse.operators import sequencing as S

SCHEMA = ("event_id string, player_id string, event_timestamp timestamp_ntz, event_type string, "
          "event_details string, device_type string, location string")


def _log(seed: int = 7):
    """Made-up events: one very busy player, ties in time, midnight crossings."""
    rng = random.Random(seed)
    base = dt.datetime(2023, 1, 1, 22, 0, 0)
    rows = []
    for i in range(600):
        player = "P1" if i % 3 == 0 else f"P{rng.randint(2, 12)}"
        t = base + dt.timedelta(minutes=rng.choice([0, 0, 5, 29, 30, 31, 45, 90, 600]) * rng.randint(0, 6))
        kind = rng.choice(["Login", "Logout", "LevelComplete", "SocialInteraction"])
        rows.append((f"E{i}", player, t, kind, rng.choice(["", "x", None]), "PC", rng.choice(["a", None])))
    return rows


def _key(row):
    def nf(v):
        return (v is not None, v if v is not None else "")
    return (row[2], nf(row[0]), nf(row[3]), nf(row[4]), nf(row[5]), nf(row[6]))


def _expected_seq(rows):
    by_player: dict = {}
    for r in rows:
        by_player.setdefault(r[1], []).append(r)
    out = {}
    for player, items in by_player.items():
        for n, r in enumerate(sorted(items, key=_key)):
            out[r[0]] = (player, n, len(items))
    return out


@pytest.fixture(params=[1, 7, 40])
def partitions(spark, request):
    """Different numbers of ranges, so that runs and players cross their edges."""
    keys = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield request.param
    for key, value in before.items():
        spark.conf.set(key, value)


def test_sequence_matches_brute_force(spark, partitions):
    rows = _log()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["event_id"]: r["event_seq"] for r in
           S.sequence_player_events(df).collect()}
    expected = _expected_seq(rows)
    assert got == {k: v[1] for k, v in expected.items()}


def test_labels_and_ids_match_brute_force(spark, partitions):
    rows = _log(11)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = _expected_seq(rows)
    labels = {r["event_id"]: r["event_type"] for r in S.label_player_boundaries(df).collect()}
    for r in rows:
        _, n, total = expected[r[0]]
        want = "Login" if n == 0 else ("Logout" if n == total - 1 else r[3])
        assert labels[r[0]] == want
    order = sorted(rows, key=lambda r: (r[1], expected[r[0]][1]))
    want_ids = {r[0]: f"E{i}" for i, r in enumerate(order)}
    got_ids = {r["source_event_id"]: r["new_event_id"] for r in S.assign_event_ids(df).collect()}
    assert got_ids == want_ids


def test_idle_gap_sessions_match_brute_force(spark, partitions):
    rows = _log(5)
    df = spark.createDataFrame(rows, SCHEMA)
    by_player: dict = {}
    for r in rows:
        by_player.setdefault(r[1], []).append(r)
    want = set()
    for player, items in by_player.items():
        items.sort(key=lambda r: (r[2], r[0]))
        sessions, current = [], [items[0]]
        for prev, r in zip(items, items[1:]):
            if (r[2] - prev[2]) > dt.timedelta(minutes=30):
                sessions.append(current)
                current = []
            current.append(r)
        sessions.append(current)
        for n, sess in enumerate(sessions, start=1):
            minutes = (sess[-1][2] - sess[0][2]).total_seconds() / 60
            want.add((player, n, sess[0][2], sess[-1][2], len(sess), round(minutes, 6), sess[0][3] == "Login"))
    got = {(r["player_id"], r["session_no"], r["session_start"], r["session_end"], r["events"],
            round(r["duration_minutes"], 6), r["opened_by_login"])
           for r in S.sessions_by_idle_gap(df, gap_minutes=30).collect()}
    assert got == want
