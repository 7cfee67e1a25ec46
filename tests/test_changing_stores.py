"""Stores that lose or gain an export, lose accounts, or are read while days are replaced."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from sessionlake.operators.exports import merge_resent
from sessionlake.plans import incremental
from sessionlake.plans.retention import erase_inactive_users
from sessionlake.sources import catalog, fs, journal, store
from sessionlake.sources.store import day_dirs, read_store, state_path, stored_rows
from tests.helpers import events, multiset, ts


def row(time, user, export, product=1):
    return (ts(time) if time else None, "view", product, 2, None, None, 1.0, user, "s", export)


# User 1 is in two exports, and the one of "b" joins two sessions of "a"; users 2 and 3 are in one export each.
ROWS = [
    row("2024-01-01 03:00:00", 1, "a"), row("2024-01-01 03:08:00", 1, "a"), row("2024-01-03 03:00:00", 1, "a"), row("2024-01-02 03:00:00", 2, "a"),
    row("2024-01-01 03:04:00", 1, "b"), row("2024-01-04 03:00:00", 3, "b"), row("2024-01-04 03:00:00", None, "b"), row(None, 3, "b"),
]


@pytest.fixture()
def loaded(spark, tmp_dir):
    """Both exports in a store with a table over it, and the rows."""
    ev, path, table = events(spark, ROWS), f"{tmp_dir}/store", f"t_{uuid.uuid4().hex[:8]}"
    for name in "ab":
        incremental.load_export(spark, path, ev.where(F.col("export_file") == name), name, quarantine=f"{tmp_dir}/rejected")
    catalog.create_external_table(spark, table, path)
    return ev, path, table, f"{tmp_dir}/rejected"


def files(spark, path, days):
    return {d: fs.list_files(spark, f"{path}/partition_date={d}") for d in days}


def days_of(spark, table):
    return [r[0].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def test_a_withdrawn_export_leaves_no_trace(spark, loaded):
    ev, path, table, rejected = loaded
    untouched = files(spark, path, ["20240102"])
    result = incremental.withdraw_export(spark, path, "b", quarantine=rejected, table=table)
    # The sessions of user 1 split again, which renumbers a later day; user 2's day keeps its files.
    assert result.changes == [("20240101", 0, 1), ("20240103", 0, 1), ("20240104", 0, 0)]
    assert files(spark, path, ["20240102"]) == untouched
    only_a = multiset(stored_rows(ev.where("export_file = 'a'")).collect())
    assert multiset(read_store(spark, path).collect()) == multiset(spark.table(table).collect()) == only_a
    assert days_of(spark, table) == ["20240101", "20240102", "20240103"]
    assert spark.read.parquet(rejected).count() == 0
    assert incremental.withdraw_export(spark, path, "b").changes == []
    incremental.load_export(spark, path, ev.where("export_file = 'b'"), "b")
    assert multiset(read_store(spark, path).collect()) == multiset(stored_rows(ev).collect())


def test_a_repeated_load_changes_no_file(spark, loaded):
    ev, path, *_ = loaded
    before = files(spark, path, day_dirs(spark, path))
    assert incremental.load_export(spark, path, ev.where("export_file = 'a'"), "a").changes == []
    assert files(spark, path, day_dirs(spark, path)) == before


def test_changes_are_reported_by_day(spark, loaded):
    ev, path, *_ = loaded
    late = events(spark, [row("2024-01-02 20:00:00", 1, "c")])
    result = incremental.load_export(spark, path, late, "c")
    report = [tuple(r) for r in incremental.change_report(spark, path, result).collect()]
    assert report == [("20240103", 1, 1, 2)]


def test_the_journal_shows_a_stopped_load_until_another_completes_it(spark, loaded):
    ev, path, *_ = loaded
    look = lambda: {r.file_name: (r.status, r.action, r.loaded_rows, r.rejected_rows) for r in journal.status_of_exports(spark, path).collect()}
    assert look() == {"a": ("complete", "load", 4, 0), "b": ("complete", "load", 3, 1)}
    c = events(spark, [row("2024-01-02 20:00:00", 1, "c"), row("2024-01-09 20:00:00", 1, "c"), row(None, 1, "c")])
    staged, _ = incremental.prepare_export_load(spark, path, c, "c")
    store.publish(spark, path, staged, days=staged.days[:1])
    assert look()["c"] == ("unfinished", "load", 2, 1)
    incremental.withdraw_export(spark, path, "b")
    assert look() == {"a": ("complete", "load", 4, 0), "b": ("complete", "withdraw", 0, 0), "c": ("complete", "load", 2, 1)}
    left = ev.where("export_file = 'a'").unionByName(c)
    assert multiset(read_store(spark, path).collect()) == multiset(stored_rows(left).collect())


def test_inactive_accounts_are_erased_everywhere(spark, loaded):
    ev, path, table, rejected = loaded
    incremental.write_quarantine(events(spark, [row(None, 2, "q"), row(None, None, "q")]), rejected, "q")
    expected = multiset(read_store(spark, path).where("user_id is null or user_id <> 2").collect())
    untouched = files(spark, path, ["20240101", "20240103", "20240104"])
    assert erase_inactive_users(spark, path, "20240103", rejected, table) == ["20240102"]
    assert multiset(spark.table(table).collect()) == expected
    assert files(spark, path, untouched) == untouched
    assert days_of(spark, table) == sorted(untouched)
    assert spark.read.parquet(state_path(path)).where("user_id = 2").count() == 0
    assert sorted((r.load, r.user_id) for r in spark.read.parquet(rejected).collect()) == [("b", 3), ("q", None)]
    assert erase_inactive_users(spark, path, "20240103", rejected, table) == []


def test_readers_of_the_table_see_whole_days_while_days_are_replaced(spark, loaded, monkeypatch):
    _, path, table, _ = loaded
    whole, seen, publish = multiset(spark.table(table).collect()), [], store.publish

    def watched(spark_, where, stage, days=None):
        # The day directories are gone for a moment; the table reads the new rows elsewhere.
        for day in stage.days:
            spark.createDataFrame([], "x int").write.mode("overwrite").parquet(f"{where}/partition_date={day}")
        seen.append(multiset(spark.table(table).collect()))
        return publish(spark_, where, stage, days)

    monkeypatch.setattr(store, "publish", watched)
    store.compact_days(spark, path, table=table)
    assert seen == [whole] and multiset(spark.table(table).collect()) == whole


def test_resent_events_are_kept_once(spark):
    one, two = row("2024-01-01 00:00:00", 1, "a"), row("2024-01-01 00:00:00", None, "a", product=None)
    again = lambda r, export: r[:-1] + (export,)
    first = [one, one, again(one, "b"), two, again(two, "c"), again(two, "b"), row(None, 1, "c")]
    want = multiset([one[:-1], one[:-1], two[:-1], row(None, 1, "c")[:-1]])
    for rows in (first, first[::-1], first + [again(one, "d"), again(one, "d")]):
        assert multiset(merge_resent(events(spark, rows)).collect()) == want


def test_resent_events_are_shuffled_once(spark):
    merged = merge_resent(events(spark, [row("2024-01-01 00:00:00", 1, "a")]))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
