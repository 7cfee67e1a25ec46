"""CSV export parsing on hand-built lines."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlake.plans.batch import new_table_name, row_counts, run_csv_batch
from sessionlake.sources import csv_exports as C
from sessionlake.sources.csv_exports import EXPECTED_HEADER, read_csv_inferred
from tests.helpers import ts

HEADER = C.EXPECTED_HEADER
SWAPPED = "event_time,event_type,user_id,category_id,category_code,brand,price,product_id,user_session"

# Lines made up for the test: good rows, quoting, damaged rows and skipped lines.
GOOD_FILE = [
    HEADER + "\r",
    "2019-10-01 14:59:59 UTC,view,101,2000000000000000001,home.lamp,acme,19.99,1,s-a\r",
    '2019-10-01 15:00:00 UTC,cart,102,2000000000000000002,,,5.5,1,s-b\r',
    '2019-10-02 01:00:00,purchase,103,2000000000000000003,home.desk,"north, ltd",120.0,2,s-c',
    ',view,104,5,,"say ""hi""",1,3,s-d',
    "2019-10-02 01:00:00.5,view,105,5,,b,1,3,s-e",
    "2019-10-02 01:00:00.1234567,view,105,5,,b,1,3,s-f",
    "2019-02-30 01:00:00,view,105,5,,b,1,3,s-g",
    "2019-10-02 01:00:60,view,105,5,,b,1,3,s-h",
    "1570000000,view,105,5,,b,1,3,s-i",
    "2019-10-02 01:00:00,view,12a45,5,,b,1,3,s-j",
    "2019-10-02 01:00:00,view,99999999999,5,,b,1,3,s-k",
    "2019-10-02 01:00:00,view,105,5,,b",
    "2019-10-02 01:00:00,view,105,5,,b,1,3,s-l,extra",
    "",
    "\r",
    HEADER,
    "2019-10-02 01:00:00,view,105,5,,b,abc,3,s-m",
]
BAD_FILE = [SWAPPED, "2019-10-02 01:00:00,view,3,5,,b,1,105,s-n"]


def _lines(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(GOOD_FILE)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(BAD_FILE)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_accepted_rows(spark):
    got = {r.line_no: r for r in C.parse_exports(_lines(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    assert got[2].event_time == dt.datetime(2019, 10, 1, 14, 59, 59)
    assert got[3].category_code is None and got[3].brand is None and got[3].price == 5.5
    assert got[4].brand == "north, ltd" and got[4].category_id == 2000000000000000003
    assert got[5].event_time is None and got[5].brand == 'say "hi"' and got[5].product_id == 104
    assert got[6].event_time == dt.datetime(2019, 10, 2, 1, 0, 0, 500000)


def test_rejected_and_skipped_lines(spark):
    rej = sorted(r.line_no for r in C.rejected_lines(_lines(spark)).collect())
    assert rej == [7, 8, 9, 10, 11, 12, 13, 14, 18]
    report = {r.file_name: r for r in C.header_report(_lines(spark)).collect()}
    a, b = report["a.csv"], report["b.csv"]
    assert (a.header_ok, a.data_lines, a.accepted_rows, a.rejected_rows) == (True, 14, 5, 9)
    assert (b.header_ok, b.data_lines, b.accepted_rows, b.rejected_rows) == (False, 1, 0, 1)


def test_month_filter(spark):
    rows = [("exports/2019-10/x.csv", 1, HEADER), ("exports/2019-10/x.csv", 2, GOOD_FILE[1])]
    rows += [("exports/2019-11/y.csv", 1, HEADER), ("exports/2019-11/y.csv", 2, GOOD_FILE[1])]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = C.parse_exports(C.files_of_month(lines, "2019-10")).select("file_name").collect()
    assert [r.file_name for r in got] == ["exports/2019-10/x.csv"]


def test_csv_file_round_trip(spark, tmp_dir):
    """Files written with the time format read back with inference and exactly with the declared schema."""
    lines = _lines(spark)
    events = C.parse_exports(lines).where(F.col("event_time").isNotNull()).select(*C.RAW_COLUMNS)
    path = f"{tmp_dir}/csv"
    events.write.option("header", True).option("timestampNTZFormat", C.TIME_FORMAT).csv(path)
    back = C.read_csv_declared(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, events.collect()))
    inferred = C.read_csv_inferred(spark, path)
    assert inferred.count() == events.count()
    assert dict(inferred.dtypes)["product_id"] == "int"


text_field = st.text(alphabet=st.sampled_from(list('ab ,"xé한') + [" "]), max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text_field, text_field, text_field), min_size=1, max_size=12))
def test_quoted_text_fields_round_trip(spark, fields):
    """Rows written by Python's csv module come back with the same text."""
    lines = [HEADER]
    for event_type, code, brand in fields:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(
            ["2024-01-01 00:00:00", event_type, 1, 2, code, brand, "1.5", 3, "s"]
        )
        lines.append(buf.getvalue())
    df = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )
    got = sorted((r.line_no, r.event_type, r.category_code, r.brand) for r in C.parse_exports(df).collect())
    # An empty unquoted field reads as null; Python writes empty strings unquoted.
    want = sorted((i + 2, a or None, b or None, c or None) for i, (a, b, c) in enumerate(fields))
    assert got == want


def test_long_quoted_fields_and_empty_quoted_numbers(spark):
    brands = ["b" * 300_000, '""' * 100_000, "plain"]
    rows = [("f.csv", 1, C.EXPECTED_HEADER)]
    rows += [("f.csv", k, f'2026-11-01 00:00:00 UTC,view,"",2,,"{b}","",7,s') for k, b in enumerate(brands, 2)]
    rows.append(("f.csv", 9, '2026-11-01 00:00:00 UTC,view,1,2,,"' + "x" * 100_000 + ",1,7,s"))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r for r in C.parse_exports(lines).collect()}
    assert [got[k].brand for k in sorted(got)] == [b.replace('""', '"') for b in brands]
    assert all(r.product_id is None and r.price is None for r in got.values())


def test_files_are_read_by_column_name_with_types_from_the_values(spark, tmp_dir):
    times = [f"2026-12-01 00:00:{k % 60:02d} UTC" for k in range(300)]
    named = ["event_time,price,user_id,brand"] + [f'{t},{k}.5,{k},"a ""b"", {k}"' for k, t in enumerate(times)]
    turned = ["user_id,brand,event_time", "7,seven,2026-12-02 00:00:00.25", "user_id,brand,event_time", "", "8,,1700000000"]
    for name, lines in (("a.csv", named), ("b.csv", turned)):
        with open(f"{tmp_dir}/{name}", "w", newline="") as file:
            file.write("\r\n".join(lines) + "\r\n")
    rows = read_csv_inferred(spark, tmp_dir)
    assert sorted(rows.dtypes) == [("brand", "string"), ("event_time", "timestamp_ntz"), ("price", "double"), ("user_id", "int")]
    got = {r.user_id: (r.event_time, r.brand, r.price) for r in rows.collect() if r.user_id != 7 or r.price is None}
    assert rows.count() == 302
    assert got[3] == (ts("2026-12-01 00:00:03"), 'a "b", 3', 3.5) and got[7] == (ts("2026-12-02 00:00:00.250000"), "seven", None)
    assert rows.where("event_time is null").count() == 1


def test_a_csv_batch_counts_what_it_rejects(spark, tmp_dir):
    good = "{},view,1,2,,,1.0,1,s"
    files = {
        "a.csv": [EXPECTED_HEADER, good.format("2026-12-01 00:00:00 UTC"), good.format(""), good.format("yesterday"), "too,few"],
        "b.csv": ["price,user_id", "1,2"],
    }
    lines = spark.createDataFrame([(f, k + 1, line) for f, own in files.items() for k, line in enumerate(own)], "file_name string, line_no long, line string")
    run = run_csv_batch(spark, lines, f"{tmp_dir}/store", new_table_name(), f"{tmp_dir}/rejects")
    assert (run.rejected_files, run.rejected_lines, run.rejected_rows) == (1, 2, 1)
    counts = row_counts(run.rejected.unionByName(spark.table(run.table).select(run.rejected.columns)), spark.table(run.table))
    assert [tuple(r) for r in counts.collect()] == [(2, 1, 1)]
    assert [r.wau_user_id for r in run.report.collect()] == [1]
