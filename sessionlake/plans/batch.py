"""The whole batch: locate, sessionize, store resumably, publish, report.

One run over an event log:

1. rows without a time are rejected and counted (optionally quarantined);
2. the rest get their local wall clock, day key and session over the whole
   batch;
3. only days the store does not hold yet are written (a rerun writes nothing);
4. the external table is created or re-created over the store and its
   partitions synced;
5. weekly users and sessions are reported from the table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.time import KST
from sessionlake.operators.activity import weekly_activity
from sessionlake.operators.calendar import with_local_day
from sessionlake.operators.sessions import DEFAULT_GAP, null_time_rows, session_state
from sessionlake.sources import fs
from sessionlake.sources.catalog import create_external_table
from sessionlake.sources.csv_exports import RAW_COLUMNS, as_events, classify_lines, file_headers
from sessionlake.sources.store import WriteResult, resumable_write, rows_by_day, write_state


@dataclass
class BatchRun:
    """What a batch did.  ``rejected`` holds the rows without a time, counted by ``rejected_rows``;
    for CSV input, files with an unexpected header and damaged lines are counted too."""

    table: str
    written: WriteResult
    rejected: DataFrame
    report: DataFrame
    rejected_rows: int
    rejected_files: int = 0
    rejected_lines: int = 0


def new_table_name(prefix: str = "sessionlake_events") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def run_batch(
    spark: SparkSession,
    events: DataFrame,
    store: str,
    table: str,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
    quarantine: str | None = None,
) -> BatchRun:
    rejected = null_time_rows(events)
    if quarantine is not None:
        rejected.write.mode("overwrite").parquet(quarantine)
        rejected = spark.read.schema(rejected.schema).parquet(quarantine)
    located = with_local_day(events.where(F.col("event_time").isNotNull()), zone)
    rows = rows_by_day(events, gap_seconds, zone)
    written = resumable_write(rows, spark, store, day_rows=located, rebalance=False)
    if written.written_days:
        state = session_state(located, gap_seconds, zone)
        write_state(state.where(F.col("partition_date").isin(written.written_days)), store)
    create_external_table(spark, table, store)
    report = weekly_activity(spark.table(table), users=True, sessions=True)
    return BatchRun(table, written, rejected, report, rejected.count())


def row_counts(events: DataFrame, table_rows: DataFrame) -> DataFrame:
    """One row: input rows, rejected (timeless) rows and rows the table reads."""
    inp = events.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("rejected_rows"),
    )
    tab = table_rows.agg(F.count(F.lit(1)).alias("table_rows"))
    return inp.crossJoin(tab).select(
        F.col("input_rows").cast("long"), F.col("rejected_rows").cast("long"), F.col("table_rows").cast("long")
    )


def run_csv_batch(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    table: str,
    rejects: str,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
) -> BatchRun:
    """The whole batch from raw export lines.

    Lines are classified and parsed once and staged as Parquet under the
    checkpoint folder; the rejected lines (quarantined to ``rejects``) and the
    accepted events both read the staged copy instead of parsing again.
    """
    staged = fs.scratch_path(spark, "parsed")
    classify_lines(lines).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    bad = parsed.where(F.col("header_ok") & (F.col("kind") == "data") & ~F.col("accepted"))
    bad.select("file_name", "line_no", "line").write.mode("overwrite").parquet(rejects)
    good = parsed.where(F.col("accepted")).select("file_name", "line_no", *RAW_COLUMNS)
    run = run_batch(spark, as_events(good), store, table, gap_seconds, zone, quarantine=f"{rejects}-timeless")
    run.rejected_files = file_headers(lines).where(~F.col("header_ok")).count()
    run.rejected_lines = spark.read.schema("file_name string").parquet(rejects).count()
    return run
