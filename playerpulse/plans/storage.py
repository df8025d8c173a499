"""Jobs that keep the stored event tables: write, refresh, merge and repair.

The tables are ordinary Spark tables (Parquet, partitioned), so every job
here is a DataFrame plan plus one write.  A refresh rewrites only the
partitions it touches, a merge only adds rows, and a repair writes a second
table that takes the first one's name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.columns import event_date as date_of
from playerpulse.functions.columns import parse_event_time
from playerpulse.operators.cleaning import clean_events, dedup_event_ids, earliest_row_key
from playerpulse.operators.metrics import session_durations, player_day_spans
from playerpulse.operators.quality import quarantine, repair_event_store
from playerpulse.plans.dashboard import metrics_from_events
from playerpulse.rules import CLEANED_COLUMNS, EVENT_COLUMNS, CleaningRules
from playerpulse.sources.events_io import write_event_table

# Tie-breaking columns for keeping one cleaned row per event id.
ID_DEDUP_TIES = ("player_id", "event_type", "event_details", "device_type", "location")


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Within the block, an overwrite replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def store_cleaned_events(spark: SparkSession, raw: DataFrame, table: str,
                         rules: CleaningRules | None = None, path: str | None = None) -> DataFrame:
    """Clean raw rows, store them as ``table`` partitioned by date, read it back."""
    write_event_table(clean_events(raw, rules), table, path=path)
    return spark.table(table).select(*CLEANED_COLUMNS)


def raw_to_daily_metrics(spark: SparkSession, raw: DataFrame, table: str,
                         rules: CleaningRules | None = None) -> DataFrame:
    """End to end: clean, store as ``table``, then the four daily series from the table."""
    stored = store_cleaned_events(spark, raw, table, rules)
    return metrics_from_events(stored)


def write_session_table(spark: SparkSession, events: DataFrame, table: str) -> DataFrame:
    """Store per-player daily session lengths as ``table`` partitioned by ``date_only``.

    ``events`` are cleaned events; a session is a player's day with at least
    two rows, lasting at least a minute.
    """
    sessions = session_durations(player_day_spans(events))
    (
        sessions.hint("rebalance", "date_only")
        .write.mode("overwrite").format("parquet").partitionBy("date_only")
        .saveAsTable(table)
    )
    return spark.table(table).select("player_id", "date_only", "duration_minutes")


def clean_with_quarantine(spark: SparkSession, raw: DataFrame, clean_table: str,
                          quarantine_table: str, rules: CleaningRules | None = None) -> DataFrame:
    """Write clean rows and rejected rows (with their reason) to two tables.

    ``raw`` carries ``source_file``.  Returns the quarantine table.
    """
    write_event_table(clean_events(raw.drop("source_file"), rules), clean_table)
    (
        quarantine(raw, rules)
        .write.mode("overwrite").format("parquet").partitionBy("reason")
        .saveAsTable(quarantine_table)
    )
    return spark.table(quarantine_table).select(*EVENT_COLUMNS, "source_file", "reason")


def refresh_event_dates(spark: SparkSession, all_raw: DataFrame, new_raw: DataFrame,
                        table: str, rules: CleaningRules | None = None) -> list:
    """Replace the dates that newly delivered rows touch in a cleaned table.

    ``new_raw`` holds the rows of the new files; ``all_raw`` every raw row
    delivered so far, new ones included.  The touched dates are the event
    dates of the new rows that survive cleaning.  Raw rows of those dates
    are selected by their parsed time *before* cleaning, so the
    exact-repeat shuffle covers only the touched dates; repeats share their
    time text and hence their date, so this equals cleaning everything and
    keeping the touched dates.  Only those partitions of ``table`` are
    rewritten.  Returns the refreshed dates, a list bounded by the calendar.
    """
    rules = rules or CleaningRules()
    touched = clean_events(new_raw, rules).select("event_date").distinct()
    dates = [r["event_date"] for r in touched.collect()]
    if not dates:
        return []
    raw_date = date_of(parse_event_time(F.col("event_timestamp"), rules.timestamp_formats))
    scoped = all_raw.where(raw_date.isin(dates))
    fresh = clean_events(scoped, rules).select(*CLEANED_COLUMNS)
    if not spark.catalog.tableExists(table):
        write_event_table(fresh, table)
        return dates
    target_columns = spark.table(table).columns
    with dynamic_partition_overwrite(spark):
        fresh.select(*target_columns).hint("rebalance", "event_date").write.insertInto(
            table, overwrite=True)
    return dates


def upsert_by_event_id(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge cleaned ``updates`` into the Parquet table at ``path``, one row per event id.

    Only the updates' own rows are written, beside those already there; the
    table is read by :func:`read_by_event_id`, which settles which row an id
    keeps.  So applying a source twice, or sources in any order, gives the same
    table, and a failed write is mended by running it again.
    """
    dedup_event_ids(updates.select(*CLEANED_COLUMNS), tie_columns=ID_DEDUP_TIES).write.mode("append").parquet(path)
    return read_by_event_id(spark, path)


def read_by_event_id(spark: SparkSession, path: str) -> DataFrame:
    """The earliest row of each event id in a table kept by :func:`upsert_by_event_id`."""
    return dedup_event_ids(spark.read.parquet(path).select(*CLEANED_COLUMNS), tie_columns=ID_DEDUP_TIES)


def compact_by_event_id(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write such a table to the new folder ``target`` without the rows that no id keeps.

    Run it now and then and let later merges go on in ``target``.
    """
    read_by_event_id(spark, path).write.parquet(target)
    return read_by_event_id(spark, target)


class RewriteError(RuntimeError):
    """A rewritten table doesn't have the rows of the stored one."""


def _same_count(spark: SparkSession, table: str, expected: int) -> None:
    found = spark.table(table).count()
    if found != expected:
        raise RewriteError(f"{table} has {found} rows instead of {expected}")


def _location(spark: SparkSession, table: str) -> str:
    """The folder of a stored table."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return described.first()["data_type"].rstrip("/")


def _point_partitions_home(spark: SparkSession, table: str) -> None:
    """Register a table's partitions under its present folder.

    Some catalogs move the folder of a renamed table but not its partitions.
    """
    folder = _location(spark, table)
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        pairs = [pair.split("=", 1) for pair in row["partition"].split("/")]
        values = ", ".join(f"`{name}` = " + ("null" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{unquote(value)}'") for name, value in pairs)
        spark.sql(f"ALTER TABLE {table} PARTITION ({values}) SET LOCATION '{folder}/{row['partition']}'")


def repair_event_table(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite a stored event table with date, hour and amount recomputed.

    The repaired rows go to a new table with the same columns and partitioning
    in a folder beside the stored one.  Once they are counted it takes the name
    of the stored table, which costs no more than a change in the catalog: its
    partitions stay where they are.  The stored one stays, readable, as
    ``<table>_before_<id>`` until someone drops it.  If anything fails it gets
    its name back.
    """
    stored = spark.table(table)
    columns = stored.columns
    partitions = [column.name for column in spark.catalog.listColumns(table) if column.isPartition]
    run = uuid.uuid4().hex[:12]
    repaired, before = f"{table}_repaired_{run}", f"{table}_before_{run}"
    writer = repair_event_store(stored).write.format("parquet").option("path", f"{_location(spark, table)}_repaired_{run}")
    writer.partitionBy(*partitions).saveAsTable(repaired)
    n_rows = stored.count()
    _same_count(spark, repaired, n_rows)
    spark.sql(f"ALTER TABLE {table} RENAME TO {before}")
    try:
        spark.sql(f"ALTER TABLE {repaired} RENAME TO {table}")
        _same_count(spark, table, n_rows)
    except Exception:
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} RENAME TO {repaired}")
        spark.sql(f"ALTER TABLE {before} RENAME TO {table}")
        raise
    if partitions and spark.table(before).count() != n_rows:
        _point_partitions_home(spark, before)
    return spark.table(table).select(*columns)


def consolidate_event_history(spark: SparkSession, raw: DataFrame, store: DataFrame, table: str,
                              rules: CleaningRules | None = None) -> DataFrame:
    """Clean raw and older stored events as one input and store each event once.

    Of all rows of an event id the earliest stays, whichever source it came
    from.  ``in_store`` and ``in_raw`` tell which sources hold the event; they
    are gathered by the same aggregate that picks the row, so that both sources
    cross one shuffle together.  Exact repeats need no step of their own.  The
    history is written as ``table``, partitioned by date, and read back.
    """
    sources = [rows.select(*EVENT_COLUMNS, F.lit(stored).alias("_stored")) for rows, stored in ((raw, False), (store, True))]
    cleaned = clean_events(sources[0].unionByName(sources[1]), rules, keep=["_stored"], drop_repeats=False)
    payload = [c for c in CLEANED_COLUMNS if c != "event_id"]
    ties = [*ID_DEDUP_TIES, *(c for c in payload if c not in ID_DEDUP_TIES)]
    history = cleaned.groupBy("event_id").agg(
        F.min(earliest_row_key(F.col("event_timestamp"), ties)).alias("_first"),
        F.bool_or("_stored").alias("in_store"), F.bool_or(~F.col("_stored")).alias("in_raw"),
    ).select("event_id", *[F.col(f"_first.{c}").alias(c) for c in payload], "in_store", "in_raw")
    write_event_table(history, table)
    return spark.table(table).select(*CLEANED_COLUMNS, "in_store", "in_raw")
