"""Daily series on small stored-event tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from playerpulse.operators import metrics as M

STORE_SCHEMA = ("event_id string, player_id string, event_timestamp string, event_type string, "
                "event_details string, device_type string, location string, purchase_amount double, "
                "event_date date, event_hour int")

# Made-up stored rows: a one-event day, a short session, midnight split,
# a social event of a player with no session, a purchase without an amount.
STORE_ROWS = [
    ("1", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "x", None, None, None),
    ("2", "P1", "2023-01-01 10:00:20", "SocialInteraction", "Action:Chat", "PC", "x", None, None, None),
    ("3", "P2", "2023-01-01 23:50:00", "Login", "", "PC", "x", None, None, None),
    ("4", "P2", "2023-01-01 23:59:00", "InAppPurchase", "Amount:$2.50", "PC", "x", 9.0, None, None),
    ("5", "P2", "2023-01-02 00:10:00", "Logout", "", "PC", "x", None, None, None),
    ("6", "P3", "2023-01-02 09:00:00", "SocialInteraction", "", "PC", "x", None, None, None),
    ("7", None, "2023-01-02 09:00:00", "InAppPurchase", "Amount:$", "PC", "x", None, None, None),
    ("8", "P4", "garbage", "InAppPurchase", "Amount:$5", "PC", "x", None, None, None),
    ("9", "P4", None, "Login", "", "PC", "x", None, None, None),
    ("10", "P5", "2023-01-03 08:00:00", "Login", "", "PC", "x", None, None, None),
    ("11", "P5", "2023-01-03 09:30:00", "Logout", "", "PC", "x", None, None, None),
]


@pytest.fixture
def store(spark):
    return spark.createDataFrame(STORE_ROWS, STORE_SCHEMA)


def test_sessions_never_exceed_dau(store):
    events = M.timestamped_events(store)
    sessions = {r["date"]: r["sessions"] for r in M.daily_session_count(
        M.session_durations(M.player_day_spans(events))).collect()}
    dau = {r["date"]: r["dau"] for r in M.daily_active_users(events).collect()}
    assert all(sessions[d] <= dau[d] for d in sessions)


def test_durations_in_range(store):
    events = M.timestamped_events(store)
    values = [r["duration_minutes"] for r in M.session_durations(M.player_day_spans(events)).collect()]
    assert values and all(1.0 <= v < 1440.0 for v in values)


def test_unparseable_times_keep_rows_with_null_date(store):
    rows = M.timestamped_events(store).where("event_id = '8'").collect()
    assert len(rows) == 1 and rows[0]["event_date"] is None
    assert M.timestamped_events(store).where("event_id = '9'").count() == 0


def test_analytics_view_defaults_for_absent_columns(spark, store):
    narrow = store.select("event_id", "player_id", "event_timestamp", "event_type")
    row = M.analytics_view(narrow).where("event_id = '1'").first()
    assert (row["event_details"], row["device_type"], row["location"], row["purchase_amount"]) == (
        "", "Unknown", "Unknown", 0.0)


def test_analytics_view_requires_key_columns(store):
    with pytest.raises(M.EventTableError):
        M.analytics_view(store.drop("event_type"))


def test_approx_quantiles_within_range(store):
    events = M.timestamped_events(store)
    durations = M.session_durations(M.player_day_spans(events))
    for r in M.approx_session_quantiles(durations).collect():
        assert r["p50_minutes"] <= r["p90_minutes"]


def test_daily_monetization_by_hand(spark):
    # Made-up extra rows: an anonymous purchase with an amount, and a day
    # holding only an anonymous event.
    rows = STORE_ROWS + [
        ("12", None, "2023-01-03 10:00:00", "InAppPurchase", "Amount:$4", "PC", "x", None, None, None),
        ("13", None, "2023-01-04 10:00:00", "Login", "", "PC", "x", None, None, None),
    ]
    events = M.timestamped_events(spark.createDataFrame(rows, STORE_SCHEMA))
    got = {r["date"]: r.asDict() for r in M.daily_monetization(M.player_day_summary(events)).collect()}
    d1, d2, d3, d4 = (dt.date(2023, 1, d) for d in (1, 2, 3, 4))
    assert set(got) == {d1, d2, d3, d4}
    cols = ("dau", "paying_users", "purchases", "revenue", "arpdau", "arppu", "conversion")
    expected = {
        d1: (2, 1, 1, 2.5, 1.25, 2.5, 0.5),
        d2: (2, 0, 1, 0.0, 0.0, None, 0.0),
        d3: (1, 0, 1, 4.0, 4.0, None, 0.0),
        d4: (0, 0, 0, 0.0, None, None, None),
    }
    for day, values in expected.items():
        assert tuple(got[day][c] for c in cols) == pytest.approx(values), day
