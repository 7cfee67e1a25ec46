"""Export bookkeeping: which rows each export delivered and whether they fall
inside its declared period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.operators.joins import broadcast_if_small


def export_period_counts(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest row: rows delivered, and how many have no time or fall
    before, inside or after the declared period ``[period_start, period_end)``.

    Events are first reduced to one row per ``(export, period side)`` with a
    partial aggregate after a broadcast join with the checked-size manifest,
    so the heavy per-export skew never reaches a shuffle.
    """
    m = broadcast_if_small(manifest.select("file_name", "period_start", "period_end"))
    t = F.col("event_time")
    side = (
        F.when(t.isNull(), F.lit("null"))
        .when(t < F.col("period_start"), F.lit("before"))
        .when(t >= F.col("period_end"), F.lit("after"))
        .otherwise(F.lit("in"))
    )
    tagged = events.join(m, events["export_file"] == m["file_name"], "inner").select(
        F.col("file_name"), side.alias("side")
    )
    counts = tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("side") == "null", 1)).alias("null_time_rows"),
        F.count(F.when(F.col("side") == "before", 1)).alias("before_period"),
        F.count(F.when(F.col("side") == "in", 1)).alias("in_period"),
        F.count(F.when(F.col("side") == "after", 1)).alias("after_period"),
    )
    out = manifest.select("file_name").join(counts, "file_name", "left")
    return out.select(
        "file_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("rows", "null_time_rows", "before_period", "in_period", "after_period")
        ],
    )


def out_of_period(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows with a time outside the declared period of the export that delivered them."""
    m = broadcast_if_small(manifest.select("file_name", "period_start", "period_end"))
    j = events.join(m, events["export_file"] == m["file_name"], "inner")
    t = F.col("event_time")
    j = j.where(t.isNotNull() & ((t < F.col("period_start")) | (t >= F.col("period_end"))))
    return j.select(
        *[events[c] for c in events.columns],
        "period_start",
        "period_end",
        F.when(t < F.col("period_start"), F.lit("before")).otherwise(F.lit("after")).alias("side"),
    )


def merge_resent(events: DataFrame, export: str = "export_file") -> DataFrame:
    """Each event once, although several exports deliver it; without the ``export`` column.

    Rows are copies if they are equal in every other column, nulls included.  Copies within
    one export are events of their own.  So of each set of copies as many rows stay as the
    export with most of them has, whatever the order of the exports, and merging one of
    them again changes nothing.  One shuffle brings the copies of a row together for both
    counts; a task holds each row once for each export, however often it is repeated.
    """
    columns = [c for c in events.columns if c != export]
    per_export = events.repartition(*columns).groupBy(*columns, export).agg(F.count("*").alias("__sl_copies"))
    events = per_export.groupBy(*columns).agg(F.max("__sl_copies").alias("__sl_copies"))
    return events.withColumn("__sl_nth", F.explode(F.sequence(F.lit(1).cast("long"), "__sl_copies"))).select(*columns)
