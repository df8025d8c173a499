"""Each job over the sf0.01 tables against its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from playerpulse import jobs
from playerpulse.operators import players
from playerpulse.operators import reference_sql as R

PAIRS = [
    (jobs.clean_events, R.CLEAN_EVENTS_SQL),
    (jobs.cleaning_stats, R.CLEANING_STATS_SQL),
    (jobs.clean_events_id_dedup, R.CLEAN_EVENTS_ID_DEDUP_SQL),
    (jobs.clean_events_by_rule_table, R.CLEAN_EVENTS_BY_RULE_TABLE_SQL),
    (jobs.null_tokens, R.NULL_TOKENS_SQL),
    (jobs.drop_null_keys, R.DROP_NULL_KEYS_SQL),
    (jobs.dedup_rows, R.DEDUP_ROWS_SQL),
    (jobs.normalize_ids, R.NORMALIZE_IDS_SQL),
    (jobs.trim_categories, R.TRIM_CATEGORIES_SQL),
    (jobs.filter_event_types, R.FILTER_EVENT_TYPES_SQL),
    (jobs.filter_devices, R.FILTER_DEVICES_SQL),
    (jobs.parse_timestamps, R.PARSE_TIMESTAMPS_SQL),
    (jobs.event_date, R.EVENT_DATE_SQL),
    (jobs.event_hour, R.EVENT_HOUR_SQL),
    (jobs.purchase_amount, R.PURCHASE_AMOUNT_SQL),
    (jobs.read_event_table, R.READ_EVENT_TABLE_SQL),
    (jobs.analytics_view, R.ANALYTICS_VIEW_SQL),
    (jobs.timestamped_events, R.TIMESTAMPED_EVENTS_SQL),
    (jobs.purchase_events, R.PURCHASE_EVENTS_SQL),
    (jobs.social_events, R.SOCIAL_EVENTS_SQL),
    (jobs.daily_active_users, R.DAILY_ACTIVE_USERS_SQL),
    (jobs.player_day_spans, R.PLAYER_DAY_SPANS_SQL),
    (jobs.minutes_between, R.MINUTES_BETWEEN_SQL),
    (jobs.session_durations, R.SESSION_DURATIONS_SQL),
    (jobs.avg_session_duration, R.AVG_SESSION_DURATION_SQL),
    (jobs.daily_session_count, R.DAILY_SESSION_COUNT_SQL),
    (jobs.daily_revenue, R.DAILY_REVENUE_SQL),
    (jobs.daily_social_count, R.DAILY_SOCIAL_COUNT_SQL),
    (jobs.social_per_session, R.SOCIAL_PER_SESSION_SQL),
    (jobs.daily_metrics, R.DAILY_METRICS_SQL),
    (jobs.player_day_summary, R.PLAYER_DAY_SUMMARY_SQL),
    (jobs.daily_monetization, R.DAILY_MONETIZATION_SQL),
    (jobs.dedup_event_ids, R.DEDUP_EVENT_IDS_SQL),
    (jobs.event_store_drift_audit, R.EVENT_STORE_DRIFT_AUDIT_SQL),
    (jobs.repair_event_store, R.REPAIR_EVENT_STORE_SQL),
    (jobs.raw_to_daily_metrics, R.RAW_TO_DAILY_METRICS_SQL),
    (jobs.write_event_table, R.CLEAN_EVENTS_SQL),
    (jobs.session_table, R.SESSION_TABLE_SQL),
    (jobs.quarantine_rejected_rows, R.QUARANTINE_REJECTED_ROWS_SQL),
    (jobs.daily_metrics_by_device, R.DAILY_METRICS_BY_DEVICE_SQL),
    (jobs.hourly_event_counts, R.HOURLY_EVENT_COUNTS_SQL),
    (jobs.daily_active_users_by_device, R.DAILY_ACTIVE_USERS_BY_DEVICE_SQL),
    (jobs.daily_revenue_by_location, R.DAILY_REVENUE_BY_LOCATION_SQL),
    (jobs.top_players_by_events, R.TOP_PLAYERS_BY_EVENTS_SQL),
    (jobs.player_lifetime_summary, R.PLAYER_LIFETIME_SUMMARY_SQL),
    (jobs.retention_by_first_day, R.RETENTION_BY_FIRST_DAY_SQL),
    (jobs.duplicate_event_report, R.DUPLICATE_EVENT_REPORT_SQL),
    (jobs.sequence_player_events, R.SEQUENCE_PLAYER_EVENTS_SQL),
    (jobs.label_player_boundaries, R.LABEL_PLAYER_BOUNDARIES_SQL),
    (jobs.assign_event_ids, R.ASSIGN_EVENT_IDS_SQL),
    (jobs.relabel_and_renumber_events, R.RELABEL_AND_RENUMBER_EVENTS_SQL),
    (jobs.sessions_by_idle_gap, R.SESSIONS_BY_IDLE_GAP_SQL),
    (jobs.cleaning_stats_per_file, R.CLEANING_STATS_PER_FILE_SQL),
    (jobs.delivery_reconciliation, R.DELIVERY_RECONCILIATION_SQL),
    (jobs.late_arrival_profile, R.LATE_ARRIVAL_PROFILE_SQL),
    (jobs.rejected_rows_by_reason, R.REJECTED_ROWS_BY_REASON_SQL),
    (jobs.rolling_active_users, R.ROLLING_ACTIVE_USERS_SQL),
    (jobs.cohort_revenue, R.COHORT_REVENUE_SQL),
    (jobs.level_progression, R.LEVEL_PROGRESSION_SQL),
    (jobs.weekly_player_flow, R.WEEKLY_PLAYER_FLOW_SQL),
    (jobs.revenue_by_level_reached, R.REVENUE_BY_LEVEL_REACHED_SQL),
    (jobs.items_bought_together, R.ITEMS_BOUGHT_TOGETHER_SQL),
    (jobs.consolidate_event_history, R.CONSOLIDATE_EVENT_HISTORY_SQL),
]
ON_ODD_ROWS = [*PAIRS[:12], *PAIRS[-4:]]


@pytest.mark.parametrize("job, sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_player_reports_by_hand(spark):
    """Made-up events whose results are written out here."""
    day = lambda n: dt.date(2023, 1, n)
    rows = [("P1", day(1), "Login", None), ("P1", day(1), "InAppPurchase", "Amount:$2.50"), ("P1", day(9), "InAppPurchase", "Amount:$1"),
            ("P2", day(1), "LevelComplete", "Level:1,Score:10"), ("P2", day(3), "LevelComplete", "Level: 02,Score:x"),
            ("P3", day(9), "LevelComplete", "Level:1,Score:30")]
    events = spark.createDataFrame(rows, "player_id string, event_date date, event_type string, event_details string")
    result = lambda df: sorted(map(tuple, df.collect()))
    assert result(players.rolling_active_users(events)) == [
        (day(1), 2, 2, 2, 1.0), (day(3), 1, 2, 2, 0.5), (day(9), 2, 3, 3, 2 / 3)]
    assert result(players.cohort_revenue(events)) == [(day(1), 0, 2, 2.5, 2.5, 1.25), (day(1), 8, 2, 1.0, 3.5, 1.75)]
    assert result(players.level_progression(events)) == [(1, 2, 2, 1, 30, 20.0), (2, 1, 1, 1, None, None)]
    assert result(players.retention_by_first_day(events)) == [(day(1), 2, 0, 0), (day(9), 1, 0, 0)]
    assert result(players.daily_revenue_by_location(events.withColumn("location", F.lit("x")))) == [
        (day(1), "x", 2.5, 1), (day(9), "x", 1.0, 1)]


@pytest.mark.parametrize("job, sql", ON_ODD_ROWS, ids=[job.__name__ for job, _ in ON_ODD_ROWS])
def test_jobs_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root.rstrip('/')}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def test_approx_daily_active_users_within_error(spark, sf001):
    exact = {r["date"]: r["dau"] for r in jobs.daily_active_users(spark, sf001).collect()}
    approx = {r["date"]: r["dau_estimate"] for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_error(spark, sf001):
    sessions = jobs.session_durations(spark, sf001).collect()
    by_date: dict = {}
    for r in sessions:
        by_date.setdefault(r["date_only"], []).append(r["duration_minutes"])
    for r in jobs.approx_session_duration_quantiles(spark, sf001).collect():
        values = sorted(by_date[r["date"]])
        n = len(values)
        assert r["sessions"] == n
        slack = -(-n // 100)
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - max(target, 1)) for k in ranks) <= slack
