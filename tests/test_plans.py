"""Physical plans: no Python in the hot path, filters reach the scan."""

from __future__ import annotations

from sessionlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessionize_runs_without_python(spark, sf001):
    plan = _plan(jobs.sessionize(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" in plan


def test_sessionize_windows_are_bucketed(spark, sf001):
    plan = jobs.sessionize(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "__sl_bucket" in plan


def test_day_query_pushes_a_time_range_into_the_scan(spark, sf001):
    plan = _plan(jobs.day_events(spark, sf001, "20261127"))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line or "FileScan" in line]
    assert any("GreaterThanOrEqual(event_time" in s for s in scan)


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.wau_by_iso_year(spark, sf001))
    assert "ReadSchema: struct<event_time:timestamp_ntz,user_id:bigint>" in plan


def test_stored_day_filter_prunes_partitions(spark, sf001, tmp_dir):
    from sessionlake.operators.calendar import events_of_day
    from sessionlake.sources.store import read_store, stored_rows, write_days

    path = f"{tmp_dir}/store"
    write_days(stored_rows(jobs.shop_events(spark, sf001)), path)
    plan = _plan(events_of_day(read_store(spark, path), "20261127"))
    assert "PartitionFilters: [isnotnull(partition_date" in plan and "20261127" in plan


def test_carry_reads_session_state_not_history(spark, tmp_dir):
    from pyspark.sql import functions as F

    from sessionlake.plans import incremental
    from sessionlake.sources.store import carry_before
    from tests.helpers import events, ts

    a = (ts("2024-01-01 00:00:00"), "view", 1, 2, None, None, 1.0, 1, "s", "a")
    b = (ts("2024-01-09 00:00:00"), "view", 1, 2, None, None, 1.0, 1, "s", "b")
    path = f"{tmp_dir}/store"
    incremental.load_export(spark, path, events(spark, [a]), "a")
    incremental.load_export(spark, path, events(spark, [b]), "b")
    plan = _plan(carry_before(spark, path, "20240109"))
    assert "_session_state" in plan and "session_id" not in plan
    assert carry_before(spark, path, "20240109").where(F.col("user_id") == 1).first().sessions == 1


def test_broadcast_only_below_the_checked_size(spark):
    from sessionlake.operators.joins import broadcast_if_small

    big = spark.range(50)
    assert broadcast_if_small(big, max_rows=10) is big
    small = broadcast_if_small(spark.range(5), max_rows=10)
    plan = spark.range(1000).join(small, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "BROADCAST" in plan.upper()
