"""Weekly figures that later loads change, and those without automated accounts."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionlake import jobs, jobs_sql
from sessionlake.operators.automation import automated_accounts, without_automated_accounts
from sessionlake.plans.restatements import load_with_restatements
from tests.helpers import assert_matches_sql, events, ts


def test_late_rows_restate_past_weeks(spark, tmp_dir):
    row = lambda time, user, export: (ts(time), "view", 1, 2, None, None, 1.0, user, "s", export)
    rows = [
        row("2024-01-01 03:00:00", 1, "a"), row("2024-01-01 03:08:00", 1, "a"), row("2024-01-02 03:00:00", 2, "a"), row("2024-01-09 03:00:00", 2, "a"),
        row("2024-01-01 03:04:00", 1, "b"),  # joins two sessions
        row("2024-01-03 03:00:00", None, "c"), row("2024-01-16 03:00:00", 3, "c"),
        row("2024-01-16 03:00:00", 3, "d"),  # changes no figure
    ]
    manifest = spark.createDataFrame([(name, k) for k, name in enumerate("abcd")], "file_name string, exported_at int")
    got = [tuple(r) for r in load_with_restatements(spark, f"{tmp_dir}/store", events(spark, rows), manifest).collect()]
    assert got == [
        ("a", 2024, 1, None, 2, None, 3), ("a", 2024, 2, None, 1, None, 1),
        ("b", 2024, 1, 2, 2, 3, 2),
        ("c", 2024, 1, 2, 2, 2, 3), ("c", 2024, 3, None, 1, None, 1),
    ]
    assert load_with_restatements(spark, f"{tmp_dir}/none", events(spark, []), manifest).collect() == []


def test_automated_accounts_keep_up_their_pace(spark):
    start = ts("2024-01-01 00:00:00")
    paced = lambda user, minutes, each: [(user, start + dt.timedelta(minutes=m, seconds=k)) for m in range(minutes) for k in range(each)]
    # Account 1 is fast all the time, 2 for too short a time, 3 in too few of its minutes; 4 is slow.
    rows = events(spark, paced(1, 20, 5) + paced(2, 19, 9) + paced(3, 9, 9) + paced(3, 20, 1) + paced(4, 40, 4) + paced(None, 30, 9))
    assert [tuple(r) for r in automated_accounts(rows).collect()] == [(1, 100, 20, 20, 5)]
    left = without_automated_accounts(rows)
    assert left.columns == rows.columns and left.count() == rows.count() - 100
    assert automated_accounts(events(spark, [])).collect() == []


@pytest.mark.parametrize("job, sql", [
    (jobs.automated_accounts, jobs_sql.AUTOMATED_ACCOUNTS),
    (jobs.wau_without_automated_accounts, jobs_sql.WAU_WITHOUT_AUTOMATED_ACCOUNTS),
    (jobs.wau_restatements, jobs_sql.WAU_RESTATEMENTS),
])
def test_reports_match_their_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
