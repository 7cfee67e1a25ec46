"""Jobs over the shared tables compared with their reference SQL."""

from __future__ import annotations

import os

import pytest

from sessionlake import jobs, jobs_sql
from sessionlake.sources import csv_exports_sql
from tests.helpers import assert_matches_sql

CASES = [
    ("sessionize", jobs_sql.SESSIONIZE),
    ("sessionize_custom_gap", jobs_sql.SESSIONIZE_GAP_1800),
    ("event_gaps", jobs_sql.EVENT_GAPS),
    ("session_ordinals", jobs_sql.SESSION_ORDINALS),
    ("local_day_events", jobs_sql.LOCAL_DAY_EVENTS),
    ("local_day_other_zone", jobs_sql.LOCAL_DAY_NEW_YORK),
    ("event_weeks", jobs_sql.EVENT_WEEKS),
    ("day_events", jobs_sql.DAY_EVENTS_20261127),
    ("null_time_rejects", jobs_sql.NULL_TIME_REJECTS),
    ("session_summary", jobs_sql.SESSION_SUMMARY),
    ("sessions_crossing_midnight", jobs_sql.SESSIONS_CROSSING_MIDNIGHT),
    ("session_carryover_state", jobs_sql.SESSION_CARRYOVER_20261201),
    ("daily_active_users", jobs_sql.DAILY_ACTIVE_USERS),
    ("wau_by_iso_year", jobs_sql.WAU_BY_ISO_YEAR),
    ("wau_sessions_by_iso_year", jobs_sql.WAU_SESSIONS_BY_ISO_YEAR),
    ("wau_users_and_sessions", jobs_sql.WAU_USERS_AND_SESSIONS),
    ("wau_day_range", jobs_sql.WAU_DECEMBER_2026),
    ("monthly_active_users", jobs_sql.MONTHLY_ACTIVE_USERS),
    ("session_length_distribution", jobs_sql.SESSION_LENGTH_DISTRIBUTION),
    ("user_retention_by_week", jobs_sql.USER_RETENTION_BY_WEEK),
    ("export_file_counts", jobs_sql.EXPORT_FILE_COUNTS),
    ("out_of_period_rows", jobs_sql.OUT_OF_PERIOD_ROWS),
    ("csv_scan_declared", csv_exports_sql.CSV_SCAN_DECLARED),
    ("csv_header_check", csv_exports_sql.CSV_HEADER_CHECK),
    ("csv_rejected_lines", csv_exports_sql.CSV_REJECTED_LINES),
    ("csv_scan_period", csv_exports_sql.CSV_SCAN_2026_12),
    ("csv_sessionize", csv_exports_sql.CSV_SESSIONIZE),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    assert_matches_sql(getattr(jobs, name)(spark, d), sql, d)


ORDERED = [
    ("day_preview", jobs_sql.DAY_PREVIEW_20261127),
    ("session_preview", jobs_sql.SESSION_PREVIEW),
    ("wau_users_and_sessions", jobs_sql.WAU_USERS_AND_SESSIONS),
]


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_ordered_results(spark, data_root, name, sql):
    d = os.path.join(data_root, "odd")
    assert_matches_sql(getattr(jobs, name)(spark, d), sql, d, check_order=True)


def test_sessions_at_the_largest_scale(spark, data_root):
    """sf0.1 is the scale with gaps of exactly 300 seconds and a session across midnight."""
    d = os.path.join(data_root, "sf0.1")
    assert_matches_sql(jobs.wau_users_and_sessions(spark, d), jobs_sql.WAU_USERS_AND_SESSIONS, d)


@pytest.mark.parametrize(
    "name,exact",
    [("approx_wau_by_user", "wau_by_iso_year"), ("approx_wau_by_session", None), ("approx_daily_active_users", None)],
)
def test_approximate_counts_within_five_percent(spark, sf001, name, exact):
    got = getattr(jobs, name)(spark, sf001).collect()
    if name == "approx_daily_active_users":
        ref = {r.partition_date: r for r in jobs.daily_active_users(spark, sf001).collect()}
        for r in got:
            e = ref[r.partition_date]
            assert r.events == e.events
            assert abs(r.approx_users - e.users) <= 0.05 * e.users
            assert abs(r.approx_sessions - e.sessions) <= 0.05 * e.sessions
        return
    ref = {r.week_number: r for r in jobs.wau_users_and_sessions(spark, sf001).collect()}
    for r in got:
        e = ref[r.week_number]
        assert (r.start_date, r.end_date) == (e.start_date, e.end_date)
        if name == "approx_wau_by_user":
            assert abs(r.approx_users - e.wau_user_id) <= 0.05 * e.wau_user_id
        else:
            assert abs(r.approx_sessions - e.wau_session_id) <= 0.05 * e.wau_session_id


def test_export_counts_add_up_and_empty_exports_show_zeros(spark, sf001):
    from pyspark.sql import functions as F

    from sessionlake.operators.exports import export_period_counts

    ev = jobs.shop_events(spark, sf001).where(F.col("export_file") != "events-2026-12-resend.csv")
    got = {r.file_name: r for r in export_period_counts(ev, jobs.read_table(spark, sf001, "export_files")).collect()}
    assert len(got) == 4
    empty = got["events-2026-12-resend.csv"]
    assert (empty.rows, empty.null_time_rows, empty.before_period, empty.in_period, empty.after_period) == (0, 0, 0, 0, 0)
    for r in got.values():
        assert r.rows == r.null_time_rows + r.before_period + r.in_period + r.after_period
