"""CSV files loaded from their paths, month after month."""

from __future__ import annotations

import os
import uuid

from sessionlake.plans.csv_months import load_csv
from sessionlake.sources.csv_exports import EXPECTED_HEADER, file_lines, number_lines
from sessionlake.sources.store import read_store
from tests.helpers import multiset


def write(root, name, lines):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write("".join(f"{line}\n" for line in lines))


def event(time, user):
    return f"{time},view,1,2,,,1.5,{user},s"


def test_lines_keep_their_numbers_when_files_are_split(spark, tmp_dir):
    long = [f"line {k}" * (k % 9) for k in range(400)]
    write(tmp_dir, "in/a b+c%.csv", long)
    write(tmp_dir, "in/deep/é.csv", ["one\r", "", "three"])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        file_lines(spark, tmp_dir, "in").write.parquet(f"{tmp_dir}/stored")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    stored = spark.read.parquet(f"{tmp_dir}/stored")
    assert stored.select("file_name", "start").distinct().count() > 5
    want = [("in/a b+c%.csv", k + 1, line) for k, line in enumerate(long)] + [("in/deep/é.csv", 1, "one\r"), ("in/deep/é.csv", 2, ""), ("in/deep/é.csv", 3, "three")]
    assert sorted(map(tuple, number_lines(stored).collect())) == want


def test_months_in_any_order(spark, tmp_dir):
    first = [EXPECTED_HEADER, event("2024-01-31 14:58:00", 1), event("2024-01-31 14:58:00", 1), event("", 1), "damaged"]
    write(tmp_dir, "exports/2024-01/a.csv", first)
    write(tmp_dir, "exports/2024-01/b.csv", [EXPECTED_HEADER.replace("brand,price", "price,brand"), event("2024-01-31 14:59:00", 1)])
    write(tmp_dir, "exports/2024-02/c.csv", [EXPECTED_HEADER, event("2024-01-31 15:02:00", 1), event("2024-02-01 15:00:00", 1)])
    months, stores, table = ["exports/2024-01", "exports/2024-02"], [], f"t_{uuid.uuid4().hex[:8]}"
    for order in (months, months[::-1]):
        stores.append(f"{tmp_dir}/store{len(stores)}")
        loads = {m: load_csv(spark, stores[-1], tmp_dir, m, f"{stores[-1]}-rejected", table if order is months else None) for m in order}
        assert [(x.rejected_files, x.rejected_lines, x.rejected_rows) for x in (loads[m] for m in months)] == [(1, 1, 1), (0, 0, 0)]
    one, other = (read_store(spark, s).collect() for s in stores)
    assert multiset(one) == multiset(other) and spark.table(table).count() == 4
    assert len({r.session_id for r in one}) == 2 and {r.export_file for r in one} == {"exports/2024-01/a.csv", "exports/2024-02/c.csv"}

    # A file that comes again on its own replaces its rows only.
    write(tmp_dir, "exports/2024-01/a.csv", first[:2])
    load_csv(spark, stores[0], tmp_dir, "exports/2024-01/a.csv", f"{stores[0]}-rejected", table)
    assert read_store(spark, stores[0]).count() == 3
