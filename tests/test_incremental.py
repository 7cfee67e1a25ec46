"""Further periods: exports loaded one at a time equal one full run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlake import jobs
from sessionlake.plans import incremental
from sessionlake.schema import DAY_KEY, STORED_SCHEMA
from sessionlake.sources import store
from sessionlake.sources.store import read_store, stored_rows
from tests.helpers import events, multiset, ts


def test_two_periods_continue_sessions(spark, tmp_dir):
    rows = [
        (ts("2019-10-30 00:00:00"), "view", 1, 2, None, None, 1.0, 1, "s", "oct"),
        (ts("2019-10-31 23:58:00"), "view", 1, 2, None, None, 1.0, 1, "s", "oct"),
        (ts("2019-11-01 00:01:00"), "view", 1, 2, None, None, 1.0, 1, "s", "nov"),
        (ts("2019-11-02 00:00:00"), "view", 1, 2, None, None, 1.0, 1, "s", "nov"),
        (ts("2019-11-02 00:00:00"), "view", 1, 2, None, None, 1.0, 2, "s", "nov"),
        (None, "view", 1, 2, None, None, 1.0, 2, "s", "nov"),
    ]
    ev = events(spark, rows)
    full = multiset(stored_rows(ev).collect())
    for order in (["oct", "nov"], ["nov", "oct"], ["nov", "oct", "nov"]):
        path = f"{tmp_dir}/{'-'.join(order)}"
        for name in order:
            incremental.load_export(spark, path, ev.where(F.col("export_file") == name), name, quarantine=f"{path}-q")
        assert multiset(read_store(spark, path).collect()) == full
    days = {r.partition_date for r in read_store(spark, f"{tmp_dir}/oct-nov").collect()}
    assert days == {"20191030", "20191101", "20191102"}


def test_exports_in_any_order_and_replay(spark, sf001, tmp_dir):
    ev = jobs.shop_events(spark, sf001)
    full = multiset(stored_rows(ev).collect())
    names = [r[0] for r in jobs.read_table(spark, sf001, "export_files").orderBy("exported_at").collect()]
    for k, order in enumerate([names, list(reversed(names)) + names[1:2]]):
        path = f"{tmp_dir}/s{k}"
        for n in order:
            incremental.load_export(spark, path, ev.where(F.col("export_file") == n), n)
        assert multiset(read_store(spark, path).collect()) == full


def test_interrupted_publish_is_completed_by_a_rerun(spark, sf001, tmp_dir):
    ev = jobs.shop_events(spark, sf001)
    names = [r[0] for r in jobs.read_table(spark, sf001, "export_files").orderBy("exported_at").collect()]
    path = f"{tmp_dir}/store"
    for n in names[:-1]:
        incremental.load_export(spark, path, ev.where(F.col("export_file") == n), n)
    last = ev.where(F.col("export_file") == names[-1])
    staged, _ = incremental.prepare_export_load(spark, path, last, names[-1])
    store.publish(spark, path, staged, days=staged.days[::2])
    incremental.load_export(spark, path, last, names[-1])
    assert multiset(read_store(spark, path).collect()) == multiset(stored_rows(ev).collect())


@pytest.mark.parametrize("stop", ["day deleted", "between days", "before state"])
def test_a_stopped_publish_is_completed_by_another_load(spark, tmp_dir, monkeypatch, stop):
    def row(time, export):
        return (ts(time), "view", 1, 2, None, None, 1.0, 1, "s", export)

    ev = events(
        spark,
        [row("2024-01-01 00:00:00", "a"), row("2024-01-02 00:00:00", "a"), row("2024-01-01 06:00:00", "b")]
        + [row("2024-01-02 06:00:00", "b"), row("2024-01-03 00:00:00", "c")],
    )
    path = f"{tmp_dir}/store"
    incremental.load_export(spark, path, ev.where("export_file = 'a'"), "a")
    b = ev.where("export_file = 'b'")
    if stop == "before state":

        write_state = store.write_state

        def stopped(state, where):
            if where == path:
                raise InterruptedError
            write_state(state, where)

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(store, "write_state", stopped)
            incremental.load_export(spark, path, b, "b")
    else:
        staged, _ = incremental.prepare_export_load(spark, path, b, "b")
        if stop == "between days":
            store.publish(spark, path, staged, days=["20240101"])
        else:
            nothing = spark.createDataFrame([], STORED_SCHEMA).drop(DAY_KEY)
            nothing.write.mode("overwrite").parquet(f"{path}/{DAY_KEY}=20240101")
    incremental.load_export(spark, path, ev.where("export_file = 'c'"), "c")
    assert multiset(read_store(spark, path).collect()) == multiset(stored_rows(ev).collect())


def test_a_day_emptied_by_a_reload_holds_no_rows(spark, tmp_dir):
    a = (ts("2024-01-01 00:00:00"), "view", 1, 2, None, None, 1.0, 1, "s", "a")
    b = (ts("2024-01-05 00:00:00"), "view", 1, 2, None, None, 1.0, 1, "s", "b")
    path = f"{tmp_dir}/store"
    incremental.load_export(spark, path, events(spark, [a]), "a")
    incremental.load_export(spark, path, events(spark, [b]), "b")
    moved = (ts("2024-01-06 00:00:00"),) + b[1:]
    incremental.load_export(spark, path, events(spark, [moved]), "b")
    days = sorted(r.partition_date for r in read_store(spark, path).collect())
    assert days == ["20240101", "20240106"]


def test_session_state_gives_the_same_carry_as_the_history(spark, sf001, tmp_dir):
    from sessionlake.operators.sessions import carryover_state
    from sessionlake.sources.store import carry_before, day_dirs, state_path

    ev = jobs.shop_events(spark, sf001)
    names = [r[0] for r in jobs.read_table(spark, sf001, "export_files").orderBy("exported_at").collect()]
    path = f"{tmp_dir}/store"
    for n in names:
        incremental.load_export(spark, path, ev.where(F.col("export_file") == n), n)
    assert day_dirs(spark, state_path(path)) == day_dirs(spark, path)
    stored = read_store(spark, path)
    for day in ["20261115", "20261201", "20270101", "20270120"]:
        via_state = carry_before(spark, path, day).select(
            "user_id", F.expr("timestampadd(SECOND, unix_timestamp(last_time), TIMESTAMP_NTZ'1970-01-01')"), "sessions"
        )
        via_rows = carryover_state(stored, day).select(
            "user_id", F.expr("timestampadd(SECOND, unix_timestamp(last_time), TIMESTAMP_NTZ'1970-01-01')"), "sessions"
        )
        assert multiset(via_state.collect()) == multiset(via_rows.collect())


def test_batch_store_continued_by_further_periods(spark, sf001, tmp_dir):
    """A store created by the whole-batch plan keeps session state, and later
    exports loaded on top of it give the same store as one full run."""
    import uuid

    from sessionlake.plans.batch import run_batch
    from sessionlake.sources.store import day_dirs, state_path

    ev = jobs.shop_events(spark, sf001)
    first = ["events-2026-11.csv", "events-2026-12.csv"]
    path = f"{tmp_dir}/store"
    run_batch(spark, ev.where(F.col("export_file").isin(first)), path, f"t_{uuid.uuid4().hex[:8]}")
    assert day_dirs(spark, state_path(path)) == day_dirs(spark, path)
    for n in ["events-2026-12-resend.csv", "events-2027-01.csv"]:
        incremental.load_export(spark, path, ev.where(F.col("export_file") == n), n)
    assert multiset(read_store(spark, path).collect()) == multiset(stored_rows(ev).collect())
