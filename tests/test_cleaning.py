"""The cleaning steps on small raw inputs built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerpulse.operators import cleaning as C
from playerpulse.operators.quality import quarantine
from playerpulse.rules import EVENT_COLUMNS, CleaningRules, rules_from_table

RAW_SCHEMA = ("event_id string, player_id string, event_timestamp string, event_type string, "
              "event_details string, device_type string, location string")

# Made-up raw rows covering each rejection and normalization case.
RAW_ROWS = [
    ("e4", " p1 ", "2023-01-01 10:00:00", "Login", "", "PC", "Peru"),
    ("E4", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "Peru"),
    ("E4", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "Peru"),
    ("E5", "   ", "2023-01-01 11:00:00", " Logout\t", None, "　iOS", "NA"),
    ("E6", "P2", "2023-01-01 12:00:00", "login", "", "PC", "Chile"),
    ("E7", "P2", "2023-01-01 12:00:00", "Login", "", "Console", "Chile"),
    ("E8", "P2", "2023-02-30 12:00:00", "Login", "", "PC", "Chile"),
    ("NULL", "P2", "2023-01-01 12:00:00", "Login", "", "PC", "Chile"),
    ("E9", None, "2023-01-01 12:00:00", "Login", "", "PC", "Chile"),
    ("E10", "P3", "2023-01-02T23:59:59.5+01:00", "InAppPurchase", "Amount:$1.50", "Android", None),
    ("E11", "P3", "2023-01-02 08:00:00", "SessionStart", "", "Android", "Chile"),
    ("E12", "P3", "2023-01-02 08:00:00", "LevelComplete", "Level:1,Score:2", None, "Chile"),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(RAW_ROWS, RAW_SCHEMA)


def test_clean_events_rows(raw):
    got = sorted(tuple(r) for r in C.clean_events(raw).collect())
    assert got == sorted([
        ("E4", "P1", dt.datetime(2023, 1, 1, 10), "Login", None, "PC", "Peru", dt.date(2023, 1, 1), 10),
        ("E4", "P1", dt.datetime(2023, 1, 1, 10), "Login", None, "PC", "Peru", dt.date(2023, 1, 1), 10),
        ("E5", "", dt.datetime(2023, 1, 1, 11), "Logout", None, "iOS", None, dt.date(2023, 1, 1), 11),
        ("E10", "P3", dt.datetime(2023, 1, 2, 23, 59, 59, 500000), "InAppPurchase", "Amount:$1.50",
         "Android", None, dt.date(2023, 1, 2), 23),
    ])


def test_clean_events_schema(raw):
    schema = C.clean_events(raw).schema.simpleString()
    assert schema == ("struct<event_id:string,player_id:string,event_timestamp:timestamp_ntz,"
                      "event_type:string,event_details:string,device_type:string,location:string,"
                      "event_date:date,event_hour:int>")


def test_id_dedup_keeps_earliest_then_ties(spark):
    rows = [
        ("E1", "P1", "2023-01-01 10:00:05", "Login", "", "PC", "b"),
        ("E1", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "b"),
        ("E1", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "a"),
        ("E2", "P9", "2023-01-01 10:00:00", "Login", "", "PC", None),
        ("E2", "P9", "2023-01-01 10:00:00", "Login", "", "PC", "x"),
    ]
    cleaned = C.clean_events(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {r["event_id"]: r["location"] for r in C.dedup_event_ids(cleaned).collect()}
    assert got == {"E1": "a", "E2": None}


def test_standardize_aliases_and_canonical_wins(spark):
    df = spark.createDataFrame([("1", "2", "t", "x", "c")],
                               "EventID string, player_id string, timestamp string, PlayerID string, extra string")
    out = C.standardize_columns(df)
    assert out.columns == ["event_id", "player_id", "event_timestamp", "extra"]
    assert tuple(out.first()) == ("1", "2", "t", "c")


def test_require_columns_names_first_missing(raw):
    with pytest.raises(C.MissingColumnError, match="player_id"):
        C.require_columns(raw.drop("player_id", "event_type"))
    assert C.require_columns(raw) is raw


def test_fill_missing_columns_only_when_absent(raw):
    filled = C.fill_missing_columns(raw.drop("device_type"))
    assert filled.where(F.col("device_type") != "Unknown").count() == 0
    kept = C.fill_missing_columns(raw)
    assert kept.where(F.col("event_details").isNull()).count() == 1


def test_missing_device_column_drops_every_row(raw):
    assert C.clean_events(raw.drop("device_type")).count() == 0


def test_rules_from_table(spark, raw):
    rows = [(1, "event_type", "Login", None, True), (2, "event_type", "Logout", None, True),
            (3, "event_type", "InAppPurchase", None, True), (4, "event_type", "SessionStart", None, True),
            (5, "device_type", "Android", None, True), (6, "device_type", "iOS", None, True),
            (7, "device_type", "PC", None, True), (8, "null_token", "NULL", None, True),
            (9, "null_token", "NA", None, True), (10, "column_alias", "PlayerID", "player_id", True),
            (11, "timestamp_format", "yyyy-MM-dd HH:mm:ss", None, True),
            (12, "id_dedup", "event_id", None, False), (13, "event_type", "LevelComplete", None, False)]
    table = spark.createDataFrame(rows, "rule_id long, rule_kind string, rule_value string, "
                                        "canonical string, enabled boolean")
    rules = rules_from_table(table)
    assert rules.event_types == ("Login", "Logout", "InAppPurchase", "SessionStart")
    assert rules.timestamp_formats == () and rules.dedup_by == ()
    got = {r["event_id"] for r in C.clean_events(raw, rules).collect()}
    assert got == {"E4", "E5", "E10", "E11"}


def test_empty_allow_list_fails():
    with pytest.raises(ValueError):
        CleaningRules(event_types=())


def test_result_does_not_depend_on_partitioning(raw):
    base = sorted(tuple(r) for r in C.clean_events(raw).collect())
    for n in (1, 3, 7):
        again = sorted(tuple(r) for r in C.clean_events(raw.repartition(n)).collect())
        assert again == base


def test_repeats_are_looked_for_after_the_shuffle_only(spark):
    raw = spark.createDataFrame([("E1", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "Peru")] * 3, list(EVENT_COLUMNS))
    cleaned = C.clean_events(raw)
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert cleaned.count() == 1


def test_distinct_rows_are_looked_for_after_the_shuffle_only(spark):
    rows = spark.createDataFrame([("E1", None), ("E1", None), ("E1", "b")], "event_id string, `a.b` string")
    distinct = C.dedup_rows(rows)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert distinct.columns == rows.columns
    assert sorted(map(tuple, distinct.collect()), key=str) == [("E1", "b"), ("E1", None)]


def test_rejected_rows_cross_one_shuffle(spark):
    line = ("E1", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "Peru")
    raw = spark.createDataFrame([(*line, "b"), (*line, "a"), (*line, "a"), (None, *line[1:], "a")], [*EVENT_COLUMNS, "source_file"])
    rejected = quarantine(raw)
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert sorted((r["source_file"], r["reason"]) for r in rejected.collect()) == [("a", "duplicate"), ("a", "null_key"), ("b", "duplicate")]
