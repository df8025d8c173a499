"""Disabled rules, repairs, player summaries and amount texts on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from playerpulse import jobs
from playerpulse.functions.columns import cents_text
from playerpulse.operators.cleaning import clean_events
from playerpulse.operators.quality import event_store_drift_audit
from playerpulse.operators.rule_impact import cleaning_rule_impact
from playerpulse.plans import player_summaries, storage
from playerpulse.rules import EVENT_COLUMNS, rules_from_rows
from playerpulse.sources.events_io import write_event_table

RAW = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
RULES = "rule_id long, rule_kind string, rule_value string, canonical string, enabled boolean"
TIME = "2023-01-02 03:04:05"
ROWS = [
    ("e1", "p1", TIME, "Login", None, "PC", "-"), ("e1", "p1", TIME, "Login", None, "PC", None), ("E1", "p2", TIME, "Login", None, "PC", "-"),
    ("e2", "p1", "2023/01/02 03:04:05", "Login", "x", "PC", "A"), ("e3", "p1", "2023/1/2 3:4:5", "Login", "x", "PC", "A"),
    ("e4", "p1", "2023/02/30 03:04:05", "Login", "x", "PC", "A"), ("e5", "p1", TIME, "Quit", "x", "PC", "A"),
    ("e6", "p1", TIME, " Quit ", "x", "TV", "A"), ("e7", "p1", TIME, "Login", "x", "TV", "A"), ("e8", "-", TIME, "Login", "x", "PC", "A"),
    ("e9", "p1", TIME, "Login", "x", "-", "A"), (None, "p1", TIME, "Quit", "x", "PC", "A"), ("e5", "p1", TIME, "Quit", "x", "PC", "A"),
]
ENABLED = [(1, "event_type", "Login", None, True), (2, "device_type", "PC", None, True), (3, "null_token", "NULL", None, True)]
DISABLED = [
    (10, "event_type", "Quit", None, False), (11, "event_type", "Quit", None, False), (12, "device_type", "TV", None, False),
    (13, "null_token", "-", None, False), (14, "timestamp_format", "yyyy/MM/dd HH:mm:ss", None, False), (15, "id_dedup", "event_id", None, False),
    (16, "column_alias", "EventID", "event_id", False), (17, "event_type", "Login", None, False),
]


@pytest.mark.parametrize("more", [[], [(4, "id_dedup", "player_id", None, True)]], ids=["rows", "one row per player"])
def test_rule_impact_equals_separate_runs(spark, more):
    raw = spark.createDataFrame(ROWS, RAW)
    table = spark.createDataFrame([*ENABLED, *more, *DISABLED], RULES)
    enabled = table.where("enabled").collect()
    now = clean_events(raw, rules_from_rows(enabled)).count()
    expected = {r["rule_id"]: clean_events(raw, rules_from_rows([*enabled, r])).count() for r in table.where("not enabled").collect()}
    got = cleaning_rule_impact(raw, table).collect()
    assert {r["rule_id"]: r["rows_kept"] for r in got} == expected and len(got) == len(expected)
    assert all(r["rows_gained"] == r["rows_kept"] - now for r in got)
    if not more:
        assert expected[10] == expected[11] == expected[12] == expected[14] == now + 1 and expected[17] == now


def test_rule_impact_on_delivered_rules(spark, tiny):
    by_kind = {r["rule_value"]: r["rows_gained"] for r in jobs.cleaning_rule_impact(spark, tiny).collect()}
    assert by_kind["SessionStart"] > 0 and by_kind["yyyy/MM/dd HH:mm:ss"] > 0 and by_kind["event_id"] < 0


def stored_events(spark):
    date = dt.date(2023, 1, 2)
    rows = [(f"e{i}", TIME if i % 5 else None, "InAppPurchase", f"Amount:${i}", 0.5, [date, None, dt.date(2020, 1, 1)][i % 3], 7) for i in range(30)]
    columns = "event_id string, event_timestamp string, event_type string, event_details string, purchase_amount double, event_date date, event_hour int"
    others = {c: F.lit("PC") for c in ("player_id", "device_type", "location")}
    return spark.createDataFrame([*rows, rows[0]], columns).withColumns(others)


def test_repair_of_a_partitioned_table_keeps_the_old_one(spark):
    events = stored_events(spark)
    write_event_table(events, "repaired_twice")
    for _ in range(2):
        repaired = storage.repair_event_table(spark, "repaired_twice")
        assert repaired.count() == 31 and event_store_drift_audit(repaired).isEmpty()
    names = [t.name for t in spark.catalog.listTables() if t.name.startswith("repaired_twice_before")]
    assert len(names) == 2 and all(spark.table(name).count() == 31 for name in names)


def test_failed_repair_leaves_the_table(spark, monkeypatch):
    write_event_table(stored_events(spark), "not_repaired")
    checked = []

    def fail_second(spark, table, expected):
        checked.append(table)
        if len(checked) == 2:
            raise storage.RewriteError(table)

    monkeypatch.setattr(storage, "_same_count", fail_second)
    with pytest.raises(storage.RewriteError):
        storage.repair_event_table(spark, "not_repaired")
    assert spark.table("not_repaired").where("purchase_amount = 0.5").count() == 31


def test_player_summaries_take_later_events_and_repeats(spark):
    rows = [(dt.date(2023, 1 + i % 2, 1 + i % 9), ["PC", "iOS"][i % 3 == 0], f"p{i % 700}" if i % 50 else "") for i in range(4000)]
    events = spark.createDataFrame(rows, "event_date date, device_type string, player_id string")
    for part in (events.where("day(event_date) < 6"), events.where("day(event_date) > 3"), events.limit(100)):
        table = player_summaries.add_to_player_summaries(spark, part, "player_summaries_test")
    assert table.count() == events.select("event_date", "device_type").distinct().count()
    got = {(r["month"].month, r["device_type"]): r["players"] for r in player_summaries.monthly_active_players(table).collect()}
    exact = {}
    for date, device, player in rows:
        for name in (device, "all"):
            exact.setdefault((date.month, name), set()).add(player)
    assert got.keys() == exact.keys() and all(abs(got[k] - len(exact[k])) <= 0.05 * len(exact[k]) for k in exact)


def test_summary_counts_a_blank_player(spark):
    events = spark.createDataFrame([(dt.date(2023, 1, 1), "PC", "")], "event_date date, device_type string, player_id string")
    assert player_summaries.active_players(player_summaries.daily_player_summaries(events), []).first()["players"] == 1


def test_amounts_of_any_length_are_rounded_once(spark):
    texts = ["0", "0.005", "1.0049999999999999", "99.995", "007.1", "5.", "123456789012345678901.5", "9" * 60 + ".999", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "a string").select(cents_text(F.col("a"))).collect()]
    with localcontext(prec=200):
        assert got == [None if t is None else str(Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)) for t in texts]


def test_rule_impact_groups_rows_after_the_shuffle_only(spark):
    raw = spark.createDataFrame([("E1", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "Peru")] * 3, list(EVENT_COLUMNS))
    impact = cleaning_rule_impact(raw, spark.createDataFrame([*ENABLED, (99, "device_type", "Toaster", None, False)], RULES))
    scan = impact._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(event_id")
    assert len(scan) == 2 and "Aggregate" not in scan[1]
