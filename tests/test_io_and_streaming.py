"""CSV sources and sinks, stored tables, merges and streaming on files built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playerpulse.operators import cleaning as C
from playerpulse.plans import storage
from playerpulse.sources import events_io

HEADER = "event_id,player_id,event_timestamp,event_type,event_details,device_type,location\n"
# Made-up delivered lines: quotes, commas, surrounding spaces, a multi-line
# chat text, Unicode, empty fields, a repeat and a null token.
FILE_A = HEADER + (
    'E1,P1,2023-01-01 10:00:00,Login,,PC,Peru\n'
    'E2,P1,2023-01-01 10:05:00,SocialInteraction,"Action:Chat, said ""hi""",PC," São Paulo "\n'
    'E3,p1 ,2023-01-01 10:06:00,InAppPurchase,"Amount:$4.99\nsecond line",PC,東京\n'
    'E1,P1,2023-01-01 10:00:00,Login,,PC,Peru\n'
    'E4,NULL,2023-01-01 10:07:00,Login,,PC,Peru\n'
)
FILE_B_REORDERED = (
    "player_id,event_id,event_type,event_timestamp,location,device_type,event_details\n"
    'P2,E9,Logout,2023-01-02 08:00:00,Chile,iOS,\n'
    'P1,E1,Login,2023-01-01 10:00:00,Peru,PC,\n'
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_read_events_csv_exact_and_by_name(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.csv", FILE_A)
    _write(src, "b.csv", FILE_B_REORDERED)
    rows = events_io.read_events_csv(spark, src, multi_line=True).collect()
    assert len(rows) == 7
    by_id = {(r["event_id"], r["player_id"]): r for r in rows}
    assert by_id[("E2", "P1")]["event_details"] == 'Action:Chat, said "hi"'
    assert by_id[("E2", "P1")]["location"] == " São Paulo "
    assert by_id[("E3", "p1 ")]["event_details"] == "Amount:$4.99\nsecond line"
    assert by_id[("E9", "P2")]["event_type"] == "Logout" and by_id[("E9", "P2")]["location"] == "Chile"
    assert by_id[("E1", "P1")]["event_details"] is None


def test_large_file_is_shared_by_tasks(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.csv", HEADER + "".join(f"E{i},P1,2023-01-01 10:00:00,Login,,PC,Peru\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = events_io.read_events_csv(spark, src)
        assert df.rdd.getNumPartitions() > 1
        assert df.select("event_id").distinct().count() == df.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_many_files_are_looked_up_in_few_tasks(spark, scratch):
    src = os.path.join(scratch, "in")
    for n in range(40):
        _write(src, f"{n}.csv", HEADER + f"E{n},P1,2023-01-01 10:00:00,Login,,PC,Peru\n")
    context, name = spark.sparkContext, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    context.setJobGroup("look-up", "reading 40 files")
    try:
        events = events_io.read_events_csv(spark, src)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("look-up") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= context.defaultParallelism * 4
    assert spark.conf.get(name) == before
    assert {r["event_id"] for r in events.collect()} == {f"E{n}" for n in range(40)}


def test_repair_keeps_rows_columns_and_the_old_table(spark):
    schema = ("event_id string, event_timestamp string, event_type string, event_details string, "
              "purchase_amount double, event_hour int, note string, event_date date")
    day = dt.date(2023, 1, 9)
    rows = [("E1", "2023-01-01 10:00:00", "InAppPurchase", "Amount:$2.50", 9.0, 3, "a", day),
            ("E2", "junk", "Login", None, 4.99, 3, "b", day)]
    spark.sql("DROP TABLE IF EXISTS drifted")
    spark.createDataFrame(rows, schema).write.saveAsTable("drifted")
    repaired = sorted(map(tuple, storage.repair_event_table(spark, "drifted").collect()))
    assert repaired == [("E1", *rows[0][1:4], 2.5, 10, "a", dt.date(2023, 1, 1)), ("E2", *rows[1][1:4], 4.99, None, "b", None)]
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("drifted_before")]
    assert sorted(map(tuple, spark.table(kept[0]).collect())) == rows


def test_missing_source_fails(spark, scratch):
    with pytest.raises(events_io.SourceMissingError):
        events_io.read_events_csv(spark, os.path.join(scratch, "absent"))


def test_write_events_csv_round_trip(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.csv", FILE_A)
    cleaned = C.clean_events(events_io.read_events_csv(spark, src, multi_line=True))
    out = os.path.join(scratch, "out")
    _write(out, "old-part.csv", "stale\n")
    events_io.write_events_csv(cleaned, out)
    assert not os.path.exists(os.path.join(out, "old-part.csv"))
    back = sorted(tuple(r) for r in events_io.read_cleaned_csv(spark, out, multi_line=True).collect())
    assert back == sorted(tuple(r) for r in cleaned.collect())
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in os.listdir(out) if f.endswith(".csv"))
    assert "2023-01-01 10:06:00," in text and "T10" not in text


def test_event_table_partition_pruning(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.csv", FILE_A + 'E8,P3,2023-01-03 09:00:00,Login,,PC,Peru\n')
    storage.store_cleaned_events(spark, events_io.read_events_csv(spark, src), "pruned_events")
    one_day = spark.table("pruned_events").where(F.col("event_date") == dt.date(2023, 1, 3))
    assert [r["event_id"] for r in one_day.collect()] == ["E8"]
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    schema = ("event_id string, player_id string, event_timestamp string, event_type string, "
              "event_details string, device_type string, location string")
    early = spark.createDataFrame([("E1", "P1", "2023-01-01 10:00:00", "Login", "", "PC", "a")], schema)
    late = spark.createDataFrame([("E1", "P1", "2023-01-01 10:00:09", "Login", "", "PC", "a"),
                                  ("E2", "P2", "2023-01-01 11:00:00", "Logout", "", "PC", "b")], schema)
    results = []
    for order in ((late, early), (early, late, late)):
        path = os.path.join(scratch, f"t{len(results)}")
        for part in order:
            out = storage.upsert_by_event_id(spark, path, C.clean_events(part))
        results.append(sorted((r["event_id"], r["event_timestamp"]) for r in out.collect()))
    assert results[0] == results[1] == [("E1", dt.datetime(2023, 1, 1, 10, 0)),
                                        ("E2", dt.datetime(2023, 1, 1, 11, 0))]


SHORT_HEADER = "country,timestamp,event_id,note,type,player_id,LOCATION\n"  # names of a game version, reordered, with two more columns
