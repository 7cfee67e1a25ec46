"""The day store: layout, resume, audit and repair, compaction, schema checks."""

from __future__ import annotations

import glob
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from sessionlake import jobs
from sessionlake.sources import store
from sessionlake.sources.store import read_store, stored_rows, write_days
from tests.helpers import multiset


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return stored_rows(jobs.shop_events(spark, sf001))


def _files(path, day):
    return [p for p in glob.glob(f"{path}/partition_date={day}/*") if os.path.basename(p).startswith("part-")]


def _empty_day(path, day):
    d = f"{path}/partition_date={day}"
    for f in os.listdir(d):
        os.remove(os.path.join(d, f))


def test_layout_round_trip_and_snappy(spark, rows, tmp_dir):
    path = f"{tmp_dir}/store"
    write_days(rows, path)
    days = sorted(d.split("=")[1] for d in os.listdir(path) if d.startswith("partition_date="))
    assert days == sorted(r[0] for r in rows.select("partition_date").distinct().collect())
    assert all(f.endswith(".snappy.parquet") for d in days for f in _files(path, d))
    back = read_store(spark, path)
    assert back.schema["partition_date"].dataType.simpleString() == "string"
    assert multiset(back.collect()) == multiset(rows.collect())
    wrong = back.where(F.col("partition_date") != F.date_format(F.to_date("event_time_kst"), "yyyyMMdd"))
    assert wrong.count() == 0


def test_absent_path_has_no_days(spark, tmp_dir):
    assert store.stored_days(spark, f"{tmp_dir}/nothing-here").count() == 0


def test_resume_writes_only_missing_days_and_rerun_writes_nothing(spark, rows, tmp_dir):
    path = f"{tmp_dir}/store"
    write_days(rows.where(F.col("partition_date") < "20261211"), path)
    _empty_day(path, "20261205")
    stored = {r[0] for r in store.stored_days(spark, path).collect()}
    assert "20261205" not in stored and "20261204" in stored
    kept = {f: os.path.getmtime(f) for f in _files(path, "20261204")}
    res = store.resumable_write(rows, spark, path)
    assert "20261205" in res.written_days and min(d for d in res.written_days if d != "20261205") >= "20261211"
    assert all(os.path.getmtime(f) == m for f, m in kept.items())
    assert store.nothing_to_write(rows, spark, path).collect()[0][0] is True
    assert store.resumable_write(rows, spark, path).nothing_to_write
    assert multiset(read_store(spark, path).collect()) == multiset(rows.collect())


def test_audit_and_repair(spark, rows, tmp_dir):
    path = f"{tmp_dir}/store"
    write_days(rows, path)
    shutil.rmtree(f"{path}/partition_date=20261205")
    st = read_store(spark, path)
    write_days(st.where((F.col("partition_date") == "20261210") & (F.hour("event_time_kst") < 12)), path)
    write_days(st.where(F.col("partition_date") == "20261215").withColumn("user_session", F.lit("x")), path)
    write_days(read_store(spark, path).where("partition_date = '20261201'").limit(1).withColumn("partition_date", F.lit("20300101")), path)
    audit = {r.partition_date: r.status for r in store.audit_days(rows, read_store(spark, path)).collect()}
    assert audit["20261205"] == "missing"
    assert audit["20261210"] == "mismatch" and audit["20261215"] == "mismatch"
    assert audit["20300101"] == "extra"
    assert sum(1 for s in audit.values() if s == "ok") == len(audit) - 4
    ok_files = {f: os.path.getmtime(f) for f in _files(path, "20261201")}
    store.repair_days(rows, spark, path)
    after = {r.partition_date: r.status for r in store.audit_days(rows, read_store(spark, path)).collect()}
    assert {s for d, s in after.items() if d != "20300101"} == {"ok"} and after["20300101"] == "extra"
    assert all(os.path.getmtime(f) == m for f, m in ok_files.items())


def test_fingerprint_ignores_layout_and_sees_changes(spark, rows):
    a = {r.partition_date: r.digest for r in store.day_fingerprints(rows).collect()}
    b = {r.partition_date: r.digest for r in store.day_fingerprints(rows.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    changed = rows.withColumn("price", F.when(F.col("partition_date") == "20261203", F.col("price") + 0.01).otherwise(F.col("price")))
    c = {r.partition_date: r.digest for r in store.day_fingerprints(changed).collect()}
    assert [d for d in a if a[d] != c[d]] == ["20261203"]
    nulls = rows.withColumn("brand", F.when(F.col("partition_date") == "20261204", F.lit(None)).otherwise(F.col("brand")))
    assert store.day_fingerprints(nulls).where("partition_date = '20261204'").collect()[0].digest != a["20261204"]


def test_compaction_leaves_one_file_per_small_day(spark, rows, tmp_dir):
    path = f"{tmp_dir}/store"
    rows.repartition(12).write.partitionBy("partition_date").parquet(path)
    assert max(len(_files(path, d)) for d in ["20261203", "20261210"]) > 1
    store.compact_days(spark, path)
    for d in os.listdir(path):
        if d.startswith("partition_date="):
            assert len(_files(path, d.split("=")[1])) == 1
    assert multiset(read_store(spark, path).collect()) == multiset(rows.collect())


def test_schema_check_refuses_renamed_column(spark, rows, tmp_dir):
    path = f"{tmp_dir}/store"
    write_days(rows, path)
    assert store.check_store_schema(spark, path).where(~F.col("matches")).count() == 0
    day = read_store(spark, path).where("partition_date = '20261205'").withColumnRenamed("user_id", "uid")
    write_days(day, path)
    bad = {r.column_name: r for r in store.check_store_schema(spark, path).collect()}
    assert bad["uid"].matches is False and bad["user_id"].matches is True
    assert bad["partition_date"].data_type == "string"
    with pytest.raises(ValueError):
        store.resumable_write(rows, spark, path)


def test_a_store_that_lacks_a_column_is_refused(spark, rows, tmp_dir):
    path = f"{tmp_dir}/store"
    write_days(rows.drop("user_session"), path)
    with pytest.raises(ValueError, match="user_session is missing"):
        store.require_store_schema(spark, path)


def test_compaction_splits_a_large_day_by_size(spark, rows, tmp_dir):
    path = f"{tmp_dir}/store"
    rows.repartition(12).write.partitionBy("partition_date").parquet(path)
    day_dir = f"{path}/partition_date=20261203"
    size = sum(os.path.getsize(os.path.join(day_dir, f)) for f in os.listdir(day_dir))
    target = size // 3
    store.compact_days(spark, path, days=["20261203"], target_bytes=target)
    assert 1 < len(_files(path, "20261203")) <= -(-size // target)
    assert multiset(read_store(spark, path).collect()) == multiset(rows.collect())


def test_write_events_keeps_session_state_for_every_day(spark, sf001, tmp_dir):
    from sessionlake.operators.sessions import carryover_state
    from sessionlake.sources.store import carry_before, day_dirs, state_path, write_events

    path = f"{tmp_dir}/store"
    write_events(jobs.shop_events(spark, sf001), path)
    assert day_dirs(spark, state_path(path)) == day_dirs(spark, path)
    sec = F.expr("timestampadd(SECOND, unix_timestamp(last_time), TIMESTAMP_NTZ'1970-01-01')")
    via_state = carry_before(spark, path, "20261215").select("user_id", sec, "sessions")
    via_rows = carryover_state(read_store(spark, path), "20261215").select("user_id", sec, "sessions")
    assert multiset(via_state.collect()) == multiset(via_rows.collect())


def test_rows_for_the_store_are_shuffled_once(spark, capsys, monkeypatch):
    monkeypatch.setattr(store, "SLICE_ROWS", 3)  # cuts the larger of the two days
    made = [(u, f"2026-12-0{d} 1{h}:00:0{s}.5", f"s{h}") for u in (1, 2, None) for d in (1, 2) for h in (1, 4, 7) for s in (0, 0, 4)] + [(1, None, "x")]
    events = spark.createDataFrame(made, "user_id long, at string, user_session string").selectExpr(
        "cast(at as timestamp_ntz) event_time", "'view' event_type", "1 product_id", "2L category_id", "'c' category_code",
        "'b' brand", "1.5D price", "user_id", "user_session", "'e.csv' export_file",
    )
    rows = store.rows_by_day(events)
    rows.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffles and sum("user_session" in columns for columns in shuffles) == 1
    assert multiset(rows.collect()) == multiset(stored_rows(events).collect())
