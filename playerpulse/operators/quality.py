"""Data-quality reports: delivery checks, drift audits, rejected rows.

These explain what cleaning does and where stored data went wrong.  They
reuse the cleaning steps as column expressions so that a rejection reason is
computed in the same pass that would have filtered the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playerpulse.functions.columns import (
    MICROS_PER_MINUTE,
    micros_between,
    parse_event_time,
    purchase_amount,
    strip_whitespace,
)
from playerpulse.operators.cleaning import clean_events, dedup_event_ids, null_tokens
from playerpulse.operators.metrics import PURCHASE
from playerpulse.rules import EVENT_COLUMNS, REQUIRED_COLUMNS, CleaningRules

STORED_COLUMNS = (
    "event_id", "player_id", "event_timestamp", "event_type", "event_details",
    "device_type", "location", "purchase_amount", "event_date", "event_hour",
)


def dedup_stored_event_ids(store: DataFrame) -> DataFrame:
    """One stored row per event id: the earliest parsed time, then other columns.

    Unparseable or null times sort after every valid one; the stored text
    breaks any remaining tie so the choice is deterministic.
    """
    ties = ["player_id", "event_type", "event_details", "device_type", "location",
            "purchase_amount", "event_date", "event_hour", "event_timestamp"]
    return dedup_event_ids(store.select(*STORED_COLUMNS),
                           ts=parse_event_time(F.col("event_timestamp")), tie_columns=ties)


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def event_store_drift_audit(store: DataFrame) -> DataFrame:
    """Stored rows whose date, hour or purchase amount disagrees with the row.

    Date and hour are recomputed as the analytics view does; the amount is
    the payload amount for purchases.  Nulls agree only with nulls.
    """
    computed_amount = F.when(F.col("event_type") == PURCHASE, purchase_amount(F.col("event_details")))
    rows = store.select(
        "event_id", "event_type", "event_details", "event_timestamp",
        F.col("event_date").alias("stored_date"),
        F.col("event_hour").alias("stored_hour"),
        F.col("purchase_amount").alias("stored_amount"),
    )
    parsed = parse_event_time(F.col("event_timestamp"))
    audited = rows.select(
        "event_id", "stored_date",
        F.to_date(parsed).alias("computed_date"),
        "stored_hour",
        F.hour(parsed).cast("int").alias("computed_hour"),
        "stored_amount",
        computed_amount.alias("computed_amount"),
        (F.col("event_type") == PURCHASE).alias("_purchase"),
    )
    drift = (
        _differs(F.col("stored_date"), F.col("computed_date"))
        | _differs(F.col("stored_hour"), F.col("computed_hour"))
        | (F.col("_purchase") & _differs(F.col("stored_amount"), F.col("computed_amount")))
    )
    return audited.where(F.coalesce(drift, F.lit(False))).drop("_purchase")


def repair_event_store(store: DataFrame) -> DataFrame:
    """The stored table with date, hour and purchase amount recomputed per row.

    Dates and hours follow the analytics rule (null when the time does not
    parse); purchases take their payload amount and other events keep the
    stored amount.
    """
    parsed = parse_event_time(F.col("event_timestamp"))
    return store.withColumns({
        "purchase_amount": F.when(F.col("event_type") == PURCHASE,
                                  purchase_amount(F.col("event_details")))
        .otherwise(F.col("purchase_amount")),
        "event_date": F.to_date(parsed),
        "event_hour": F.hour(parsed).cast("int"),
    })


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids held by two or more cleaned rows, and how the copies differ.

    Copies agree on the payload when each of type, details, device and
    location has one distinct value, nulls counted as a value.
    """
    payload = ["event_type", "event_details", "device_type", "location"]
    per_id = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("player_id").alias("players"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        *[F.min(F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v"))).alias(f"_lo_{c}")
          for c in payload],
        *[F.max(F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v"))).alias(f"_hi_{c}")
          for c in payload],
    )
    same = F.lit(True)
    for c in payload:
        same = same & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))
    spread = micros_between(F.col("first_ts"), F.col("last_ts")).cast("double") / 1e6
    return per_id.where(F.col("copies") > 1).select(
        "event_id", "copies", "players", "first_ts", "last_ts",
        spread.alias("spread_seconds"), same.alias("same_payload"),
    )


def cleaning_stats_per_file(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Rows read and rows cleaning keeps, per source file, deduplicating within a file.

    Cleaning runs once over all rows with ``source_file`` carried through the
    exact-repeat removal, so repeats count once per file, as if each file
    were cleaned alone.
    """
    rules = rules or CleaningRules()
    total = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("total"))
    kept = (
        clean_events(raw, rules, keep=["source_file"])
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("kept"))
    )
    return total.join(kept, "source_file", "left").select(
        "source_file", "total",
        F.coalesce("kept", F.lit(0).cast("long")).alias("kept"),
        (F.coalesce("kept", F.lit(0)).cast("double") / F.col("total")).alias("kept_ratio"),
    )


def delivery_reconciliation(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Reported row counts per file against rows actually found.

    Both sides reduce to one row per file name before a full outer join.
    """
    reported = deliveries.groupBy(F.col("file_name")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.when(F.count(F.lit(1)) == F.count("row_count"), F.sum("row_count")).alias("reported_rows"),
    )
    found = raw.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows_found"))
    joined = reported.join(found, "file_name", "full_outer")
    return joined.select(
        "file_name",
        F.coalesce("deliveries", F.lit(0).cast("long")).alias("deliveries"),
        F.col("reported_rows").cast("long").alias("reported_rows"),
        F.coalesce("rows_found", F.lit(0).cast("long")).alias("rows_found"),
        (F.col("reported_rows") == F.coalesce("rows_found", F.lit(0))).alias("matches"),
    )


def late_arrival_profile(raw: DataFrame, deliveries: DataFrame,
                         late_after_hours: float = 24.0) -> DataFrame:
    """Per event date: rows with a valid time, late rows, and the worst lateness.

    A row arrives with the first delivery of its file.  Deliveries reduce to
    one row per file before the join, so the join side is one row per file.
    """
    first_arrival = deliveries.groupBy(F.col("file_name").alias("source_file")).agg(
        F.min("arrived_at").alias("arrived_at"))
    ts = parse_event_time(F.col("event_timestamp"))
    rows = raw.select("source_file", ts.alias("ts")).where(F.col("ts").isNotNull())
    lateness_hours = (
        micros_between(F.col("ts"), F.col("arrived_at")).cast("double") / (60.0 * MICROS_PER_MINUTE)
    )
    return (
        rows.join(first_arrival, "source_file")
        .select(F.to_date("ts").alias("event_date"), lateness_hours.alias("h"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("h") > late_after_hours, 1)).alias("late_rows"),
            F.max("h").alias("max_lateness_hours"),
        )
    )


def rejection_reason(rules: CleaningRules) -> Column:
    """The first cleaning step that removes a deduplicated row, or null if kept.

    Applies to token-replaced raw text; mirrors the filters of the cleaning
    job one for one.
    """
    missing_key = None
    for c in REQUIRED_COLUMNS:
        cond = F.col(c).isNull()
        missing_key = cond if missing_key is None else (missing_key | cond)
    event_type = strip_whitespace(F.col("event_type"))
    device = strip_whitespace(F.col("device_type"))
    return (
        F.when(missing_key, F.lit("null_key"))
        .when(~F.coalesce(event_type.isin(list(rules.event_types)), F.lit(False)), F.lit("event_type"))
        .when(~F.coalesce(device.isin(list(rules.devices)), F.lit(False)), F.lit("device_type"))
        .when(parse_event_time(F.col("event_timestamp"), rules.timestamp_formats).isNull(),
              F.lit("timestamp"))
    )


def classify_rows(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Each distinct token-replaced raw row with its copy count and rejection reason.

    One aggregate by all seven event columns both removes exact repeats and
    counts them; ``reason`` is null for rows cleaning keeps.
    """
    rules = rules or CleaningRules()
    text = null_tokens(raw.select(*EVENT_COLUMNS), rules.null_tokens)
    return (
        # Grouping before the shuffle as well would keep a whole scan split in memory.
        text.repartition(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("reason", rejection_reason(rules))
    )


def rejected_rows_by_reason(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Raw rows removed per cleaning step, each counted under its first step."""
    classified = classify_rows(raw, rules)
    dup = classified.select(F.lit("duplicate").alias("reason"),
                            (F.col("copies") - 1).alias("rows"))
    first = classified.where(F.col("reason").isNotNull()).select("reason", F.lit(1).cast("long").alias("rows"))
    return (
        dup.unionByName(first)
        .groupBy("reason").agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") > 0)
    )


def quarantine(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Every raw row cleaning rejects, with its reason, ``source_file`` kept.

    Among exact repeats (ignoring ``source_file``) one copy in the smallest
    source file takes the row's filter reason (or is kept) and every other
    copy is ``duplicate``.  Rows are first reduced to one row per distinct
    row and file with a count, so a row repeated many times is never ranked
    row by row; the counts are expanded back into rows at the end.
    """
    rules = rules or CleaningRules()
    text = null_tokens(raw.select(*EVENT_COLUMNS, "source_file"), rules.null_tokens)
    # Equal rows of all files meet once, for both the count per file and the choice of the first file.
    per_file = text.repartition(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("n"))
    same_row = Window.partitionBy(*[F.col(c) for c in EVENT_COLUMNS])
    first_file = F.min("source_file").over(same_row)
    marked = per_file.withColumns({
        "_first": F.col("source_file") == first_file,
        "_reason": rejection_reason(rules),
    })
    copy = F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy")
    expanded = marked.select(*EVENT_COLUMNS, "source_file", "_first", "_reason", copy)
    reason = F.when(F.col("_first") & (F.col("_copy") == 1), F.col("_reason")).otherwise(
        F.lit("duplicate"))
    return (
        expanded.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*EVENT_COLUMNS, "source_file", "reason")
    )
