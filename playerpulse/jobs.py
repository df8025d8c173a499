"""Runnable jobs over a data folder: each takes ``(spark, data_dir)``.

These are the entry points a scheduler calls.  Each reads the tables it
needs from ``data_dir`` (see :mod:`playerpulse.tables`) and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.columns import (
    event_date as date_of,
    event_hour as hour_of,
    parse_event_time,
    purchase_amount as amount_of,
    total_revenue,
)
from playerpulse.operators import cleaning as C
from playerpulse.operators import metrics as M
from playerpulse.operators import players as P
from playerpulse.operators import quality as Q
from playerpulse.operators import sequencing as S
from playerpulse.operators.rule_impact import cleaning_rule_impact as _rule_impact
from playerpulse.operators.simulation import simulate_event_log as _simulate
from playerpulse.plans.cleaning_job import cleaning_stats as _cleaning_stats
from playerpulse.plans.dashboard import daily_metrics as _daily_metrics
from playerpulse.plans.dashboard import metrics_from_events
from playerpulse.plans import storage
from playerpulse.plans.player_lapse import player_lapse_scores as _lapse_scores
from playerpulse.plans.player_summaries import add_to_player_summaries, monthly_active_players
from playerpulse.rules import rules_from_table
from playerpulse.sources.events_io import write_events_csv
from playerpulse.tables import CLEANING_RULES, EVENT_STORE, FILE_DELIVERIES, checkpoint_folder, load, raw_events


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, EVENT_STORE)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.timestamped_events(_store(spark, data_dir))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_events(raw_events(spark, data_dir))


def _cleaned_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events for jobs that take each player's day or week once, and with it exact repeats."""
    return C.clean_events(raw_events(spark, data_dir), drop_repeats=False)


# Cleaning -------------------------------------------------------------------

def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, normalized, typed events with date and hour from the raw rows."""
    return _cleaned(spark, data_dir)


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, rows kept by cleaning, and the kept ratio."""
    return _cleaning_stats(raw_events(spark, data_dir))


def clean_events_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events with one row per event id, its earliest sending."""
    return C.dedup_event_ids(_cleaned(spark, data_dir),
                             tie_columns=["player_id", "event_type", "event_details",
                                          "device_type", "location"])


def clean_events_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events under the rules held in the rule table."""
    rules = rules_from_table(load(spark, data_dir, CLEANING_RULES))
    return C.clean_events(raw_events(spark, data_dir), rules)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with whole-field missing-value markers as nulls."""
    return C.null_tokens(raw_events(spark, data_dir, with_source=True))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, after checking that every required column exists."""
    return C.require_columns(raw_events(spark, data_dir, with_source=True))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with all four key fields present (no token replacement)."""
    return C.drop_null_keys(raw_events(spark, data_dir, with_source=True))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows over the seven event columns."""
    return C.dedup_rows(raw_events(spark, data_dir))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with upper-cased, stripped event and player ids."""
    return C.normalize_ids(raw_events(spark, data_dir, with_source=True))


def trim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with stripped event and device types."""
    return C.trim_categories(raw_events(spark, data_dir, with_source=True))


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose event type is allowed, compared exactly."""
    return C.filter_event_types(raw_events(spark, data_dir, with_source=True))


def filter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose device is allowed, compared exactly."""
    return C.filter_devices(raw_events(spark, data_dir, with_source=True))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a valid event time, parsed."""
    return C.parse_timestamps(raw_events(spark, data_dir, with_source=True))


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event time text with its calendar date."""
    texts = raw_events(spark, data_dir).select(F.col("event_timestamp").alias("ts_text"))
    texts = texts.where(F.col("ts_text").isNotNull()).distinct()
    return texts.select("ts_text", date_of(parse_event_time(F.col("ts_text"))).alias("event_date"))


def event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event time text with its hour of day."""
    texts = raw_events(spark, data_dir).select(F.col("event_timestamp").alias("ts_text"))
    texts = texts.where(F.col("ts_text").isNotNull()).distinct()
    return texts.select("ts_text", hour_of(parse_event_time(F.col("ts_text"))).alias("event_hour"))


def purchase_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payload with the purchase amount it carries."""
    details = raw_events(spark, data_dir).select("event_details")
    details = details.where(F.col("event_details").isNotNull()).distinct()
    return details.select("event_details", amount_of(F.col("event_details")).alias("amount"))


# Analytics over the stored event table ---------------------------------------

def read_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event table as it is."""
    return _store(spark, data_dir)


def analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten analytics columns with date and hour recomputed."""
    return M.analytics_view(_store(spark, data_dir))


def timestamped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics rows with a stored time, parsed."""
    return _events(spark, data_dir)


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with the payload amount."""
    return M.purchase_events(_events(spark, data_dir))


def social_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social interaction rows."""
    return M.social_events(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct players per date."""
    return M.daily_active_users(_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct players per date, within 5% (rsd 1%)."""
    return M.approx_daily_active_users(_events(spark, data_dir))


def player_day_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time and event count per player and day."""
    return M.player_day_spans(_events(spark, data_dir))


def minutes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from first to last event per player and day."""
    return M.minutes_per_player_day(M.player_day_spans(_events(spark, data_dir)))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session minutes per player and day."""
    return M.session_durations(M.player_day_spans(_events(spark, data_dir)))


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session minutes per date."""
    return M.avg_session_duration(session_durations(spark, data_dir))


def daily_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per date."""
    return M.daily_session_count(session_durations(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload revenue per date."""
    return M.daily_revenue(_events(spark, data_dir))


def daily_social_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social events per date."""
    return M.daily_social_count(_events(spark, data_dir))


def social_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social events per session per date."""
    events = _events(spark, data_dir)
    sessions = M.daily_session_count(M.session_durations(M.player_day_spans(events)))
    return M.social_per_session(M.daily_social_count(events), sessions)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard series from the stored event table."""
    return _daily_metrics(_store(spark, data_dir))


def player_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and day: span, counts and revenue."""
    summary = M.player_day_summary(_events(spark, data_dir))
    return summary.select(
        "player_id", "event_date", "first_ts", "last_ts",
        F.col("rows").alias("events"), "purchases",
        total_revenue(F.col("revenue"), F.col("long_revenue")).alias("revenue"), "social",
    )


def daily_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying players, revenue per active and per paying player, and conversion per date."""
    return M.daily_monetization(M.player_day_summary(_events(spark, data_dir)))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile session minutes per date, within 1% rank error."""
    return M.approx_session_quantiles(session_durations(spark, data_dir))


def dedup_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with one row per event id."""
    return Q.dedup_stored_event_ids(_store(spark, data_dir))


def event_store_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose date, hour or amount disagrees with the row."""
    return Q.event_store_drift_audit(_store(spark, data_dir))


def repair_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with date, hour and amount recomputed."""
    return Q.repair_event_store(_store(spark, data_dir))


# Cleaned-event analytics -----------------------------------------------------

def raw_to_daily_metrics(spark: SparkSession, data_dir: str, table: str = "cleaned_events") -> DataFrame:
    """Clean raw events, store them as ``table`` by date, and compute the four series from it."""
    return storage.raw_to_daily_metrics(spark, raw_events(spark, data_dir), table)


def write_event_table(spark: SparkSession, data_dir: str,
                      table: str = "cleaned_events_store") -> DataFrame:
    """Clean raw events, store them as a date-partitioned table, and read it back."""
    return storage.store_cleaned_events(spark, raw_events(spark, data_dir), table)


def session_table(spark: SparkSession, data_dir: str, table: str = "player_sessions") -> DataFrame:
    """Write each player's daily session length from cleaned events as a table."""
    return storage.write_session_table(spark, _cleaned(spark, data_dir), table)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str,
                             clean_table: str = "cleaned_events_checked",
                             quarantine_table: str = "quarantined_events") -> DataFrame:
    """Write clean rows and every rejected raw row with its reason; return the rejected."""
    return storage.clean_with_quarantine(spark, raw_events(spark, data_dir, with_source=True),
                                         clean_table, quarantine_table)


def daily_metrics_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard series per device type."""
    return metrics_from_events(_cleaned(spark, data_dir), keys=["device_type"])


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and players per date, hour and type."""
    return P.hourly_event_counts(_cleaned(spark, data_dir))


def daily_active_users_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per date and device."""
    return P.daily_active_users_by_device(_cleaned(spark, data_dir))


def daily_revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue and count per date and location text."""
    return P.daily_revenue_by_location(_cleaned(spark, data_dir))


def top_players_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 players with the most cleaned events."""
    return P.top_players_by_events(_cleaned(spark, data_dir), k=20)


def player_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player over the whole history."""
    return P.player_lifetime_summary(_cleaned(spark, data_dir))


def retention_by_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 returns per first-seen cohort."""
    return P.retention_by_first_day(_cleaned(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per day, week and month up to each date, and stickiness."""
    return P.rolling_active_users(_cleaned_with_repeats(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per first-seen cohort by days since, purchases sent again counted once."""
    return P.cohort_revenue(clean_events_id_dedup(spark, data_dir))


def level_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game level, how many players completed it and how many stopped there."""
    return P.level_progression(clean_events_id_dedup(spark, data_dir))


def weekly_player_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, active players who are new, stayed or came back, and those lost."""
    return P.weekly_player_flow(_cleaned_with_repeats(spark, data_dir))


def revenue_by_level_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue by how far players had come when they bought."""
    return P.revenue_by_level_reached(clean_events_id_dedup(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shop items bought by the same players."""
    return P.items_bought_together(clean_events_id_dedup(spark, data_dir))


def active_players_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per month and device, from stored daily summaries only."""
    spark.sql("DROP TABLE IF EXISTS daily_player_summaries")
    return monthly_active_players(add_to_player_summaries(spark, _cleaned(spark, data_dir), "daily_player_summaries"))


def sessions_by_idle_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split at 30-minute idle gaps over id-deduplicated events."""
    return S.sessions_by_idle_gap(clean_events_id_dedup(spark, data_dir), gap_minutes=30)


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids held by several cleaned rows and how the copies differ."""
    return Q.duplicate_event_report(_cleaned(spark, data_dir))


def sequence_player_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events numbered per player in time order."""
    return S.sequence_player_events(_cleaned(spark, data_dir))


def label_player_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's first event as Login and last as Logout."""
    return S.label_player_boundaries(_cleaned(spark, data_dir))


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free new ids E0, E1, ... in player, then time order."""
    return S.assign_event_ids(_cleaned(spark, data_dir))


def relabel_and_renumber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log in the simulator's layout."""
    return S.relabel_and_renumber_events(_cleaned(spark, data_dir))


# Delivery and cleaning quality ------------------------------------------------

def cleaning_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and kept per delivered file."""
    return Q.cleaning_stats_per_file(raw_events(spark, data_dir, with_source=True))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported against found rows per file."""
    return Q.delivery_reconciliation(load(spark, data_dir, FILE_DELIVERIES),
                                     raw_events(spark, data_dir, with_source=True))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, rows that arrived late and how late."""
    return Q.late_arrival_profile(raw_events(spark, data_dir, with_source=True),
                                  load(spark, data_dir, FILE_DELIVERIES))


def rejected_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning step."""
    return Q.rejected_rows_by_reason(raw_events(spark, data_dir))


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each disabled cleaning rule would add or take."""
    return _rule_impact(raw_events(spark, data_dir), load(spark, data_dir, CLEANING_RULES))


def consolidate_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and older stored events as one table that holds each event once."""
    return storage.consolidate_event_history(spark, raw_events(spark, data_dir), _store(spark, data_dir), "event_history")


# Forecasts and load tests --------------------------------------------------------

def _new_folder(spark: SparkSession, label: str) -> str:
    return f"{checkpoint_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def player_lapse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each player is to stop playing, learned from earlier dates."""
    return _lapse_scores(_cleaned(spark, data_dir), _new_folder(spark, "player-lapse-model"))


def simulate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A simulated log for the players of the raw events, written as CSV as well."""
    log = _simulate(_cleaned(spark, data_dir).select("player_id"))
    write_events_csv(log, _new_folder(spark, "simulated-events"))
    return log
