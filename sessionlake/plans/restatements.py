"""How loads restate weekly figures that were published before.

A late row changes the users or sessions of a past week, and by joining two sessions it can
also lower their number.  Only weeks with a changed day are counted again after a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.operators.activity import weekly_activity
from sessionlake.plans.incremental import load_export
from sessionlake.schema import DAY_KEY
from sessionlake.sources.store import read_store

COUNTS_SCHEMA = "load int, file_name string, iso_year int, week_number int, users long, sessions long"


def days_of_weeks(days: list[str]) -> list[str]:
    """All days of the ISO weeks that ``days`` lie in."""
    dates = {dt.datetime.strptime(d, "%Y%m%d") for d in days}
    mondays = {d - dt.timedelta(d.weekday()) for d in dates}
    return sorted((m + dt.timedelta(k)).strftime("%Y%m%d") for m in mondays for k in range(7))


def load_with_restatements(spark: SparkSession, store: str, events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Load the manifest's exports one at a time and report the weekly figures that each load sets or changes.

    One row per load and week whose distinct users or sessions are new or differ from those
    after the load before; ``users_before`` and ``sessions_before`` are null for a new week.
    The driver holds one row per load and touched week.
    """
    names = [r[0] for r in manifest.orderBy("exported_at", "file_name").select("file_name").collect()]
    counts = []
    for load, name in enumerate(names):
        result = load_export(spark, store, events.where(F.col("export_file") == F.lit(name)), name)
        if result.changes:
            days = days_of_weeks([day for day, *_ in result.changes])
            weeks = weekly_activity(read_store(spark, store).where(F.col(DAY_KEY).isin(days)), sessions=True, by_iso_year=True)
            counts += [(load, name, w.iso_year, w.week_number, w.wau_user_id, w.wau_session_id) for w in weeks.collect()]
    before = Window.partitionBy("iso_year", "week_number").orderBy("load")
    report = spark.createDataFrame(counts, COUNTS_SCHEMA)
    report = report.withColumns({f"{c}_before": F.lag(c).over(before) for c in ("users", "sessions")})
    changed = ~F.col("users").eqNullSafe(F.col("users_before")) | ~F.col("sessions").eqNullSafe(F.col("sessions_before"))
    return report.where(changed).orderBy("load", "iso_year", "week_number").select(
        "file_name", "iso_year", "week_number", "users_before", "users", "sessions_before", "sessions"
    )
