"""Local time, day keys and ISO weeks do not depend on the session time zone."""

from __future__ import annotations


import pytest

from sessionlake.operators.activity import weekly_activity
from sessionlake.operators.calendar import with_iso_week, with_local_day
from tests.helpers import events, ts

DST_ROWS = [(1, ts("2024-03-09 17:30:00")), (1, ts("2024-03-10 02:30:00")), (1, ts("2024-03-10 03:30:00"))]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/New_York"])
def test_kst_day_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = with_local_day(events(spark, DST_ROWS)).orderBy("event_time").collect()
        assert [r.event_time_kst for r in rows] == [
            ts("2024-03-10 02:30:00"),
            ts("2024-03-10 11:30:00"),
            ts("2024-03-10 12:30:00"),
        ]
        assert [r.partition_date for r in rows] == ["20240310"] * 3
        ny = with_local_day(events(spark, DST_ROWS), "America/New_York", local_col="t").orderBy("event_time")
        assert [r.t for r in ny.collect()] == [
            ts("2024-03-09 12:30:00"),
            ts("2024-03-09 21:30:00"),
            ts("2024-03-09 22:30:00"),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_day_turns_at_15_utc(spark):
    rows = [(1, ts("2024-01-07 14:59:59.999999")), (1, ts("2024-01-07 15:00:00"))]
    got = [r.partition_date for r in with_local_day(events(spark, rows)).orderBy("event_time").collect()]
    assert got == ["20240107", "20240108"]


def test_null_time_gives_null_day(spark):
    r = with_local_day(events(spark, [(1, None)])).collect()[0]
    assert r.event_time_kst is None and r.partition_date is None


def test_iso_weeks_at_year_ends(spark):
    rows = [
        (1, ts("2019-01-01 00:00:00")),
        (1, ts("2019-12-29 14:59:59")),
        (2, ts("2019-12-29 15:00:00")),
        (3, ts("2020-01-01 00:00:00")),
        (3, ts("2021-01-01 00:00:00")),
        (4, ts("2027-01-01 00:00:00")),
    ]
    wk = with_iso_week(events(spark, rows)).orderBy("event_time").collect()
    assert [(r.iso_year, r.week_number) for r in wk] == [(2019, 1), (2019, 52), (2020, 1), (2020, 1), (2020, 53), (2026, 53)]
    located = with_local_day(events(spark, rows[:5]))
    merged = weekly_activity(located).collect()
    assert [(r.week_number, str(r.start_date), str(r.end_date), r.wau_user_id) for r in merged] == [
        (1, "2019-01-01", "2020-01-01", 3),
        (52, "2019-12-29", "2019-12-29", 1),
        (53, "2021-01-01", "2021-01-01", 1),
    ]
    by_year = weekly_activity(located, by_iso_year=True).collect()
    assert [(r.iso_year, r.week_number, r.wau_user_id) for r in by_year] == [
        (2019, 1, 1),
        (2019, 52, 1),
        (2020, 1, 2),
        (2020, 53, 1),
    ]


def test_new_york_fall_back_in_the_data_span(spark):
    rows = [(1, ts("2026-11-01 05:59:59")), (1, ts("2026-11-01 06:00:00")), (1, ts("2026-11-01 03:59:59"))]
    got = with_local_day(events(spark, rows), "America/New_York", local_col="t").orderBy("event_time").collect()
    assert [(r.t, r.partition_date) for r in got] == [
        (ts("2026-10-31 23:59:59"), "20261031"),
        (ts("2026-11-01 01:59:59"), "20261101"),
        (ts("2026-11-01 01:00:00"), "20261101"),
    ]


def test_weekly_retention_cohorts(spark):
    from sessionlake.operators.activity import weekly_retention

    rows = [
        (1, ts("2024-01-01 00:00:00")),
        (1, ts("2024-01-09 00:00:00")),
        (1, ts("2024-01-10 00:00:00")),
        (2, ts("2024-01-09 00:00:00")),
        (None, ts("2024-01-02 00:00:00")),
    ]
    got = weekly_retention(with_local_day(events(spark, rows))).collect()
    assert [tuple(r) for r in got] == [(2024, 1, 2024, 1, 1), (2024, 1, 2024, 2, 1), (2024, 2, 2024, 2, 1)]
