"""External tables over the store."""

from __future__ import annotations

import glob
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from sessionlake import jobs
from sessionlake.sources import catalog
from sessionlake.sources.store import read_store, stored_rows, write_days
from tests.helpers import multiset


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("catalog") / "store")
    write_days(stored_rows(jobs.shop_events(spark, sf001)), path)
    return path


def name():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_table_reads_nothing_until_synced_and_drop_keeps_files(spark, stored):
    t = name()
    catalog.create_external_table(spark, t, stored, sync=False)
    assert spark.table(t).count() == 0
    catalog.sync_partitions(spark, t)
    n = read_store(spark, stored).count()
    assert spark.table(t).count() == n
    files = glob.glob(f"{stored}/*/*.parquet")
    catalog.drop_external_table(spark, t)
    assert not spark.catalog.tableExists(t)
    assert glob.glob(f"{stored}/*/*.parquet") == files
    catalog.create_external_table(spark, t, stored)
    assert spark.table(t).count() == n


def test_sync_drops_vanished_days(spark, stored, tmp_dir):
    copy = f"{tmp_dir}/store"
    shutil.copytree(stored, copy)
    t = name()
    catalog.create_external_table(spark, t, copy)
    shutil.rmtree(f"{copy}/partition_date=20261205")
    catalog.sync_partitions(spark, t)
    days = {r[0] for r in spark.table(t).select("partition_date").distinct().collect()}
    assert "20261205" not in days and "20261204" in days


def test_refuses_to_drop_a_managed_table(spark):
    t = name()
    spark.range(3).write.saveAsTable(t)
    with pytest.raises(ValueError):
        catalog.drop_external_table(spark, t)
    assert spark.table(t).count() == 3


def test_zoned_time_table_reads_back_wall_clock(spark, stored):
    t = name()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        catalog.create_zoned_time_table(spark, t, stored)
        for zone in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            back = catalog.read_zoned_time_table(spark, t)
            assert multiset(back.collect()) == multiset(read_store(spark, stored).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert dict(spark.table(t).dtypes)["event_time"] == "timestamp"
