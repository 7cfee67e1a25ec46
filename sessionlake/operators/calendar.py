"""Local wall clock, day keys and ISO weeks for event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.time import KST, day_key, iso_week, iso_year, local_time


def with_local_day(
    events: DataFrame,
    zone: str = KST,
    time: str = "event_time",
    local_col: str = "event_time_kst",
    day_col: str = "partition_date",
) -> DataFrame:
    """Add the local wall clock and the ``yyyyMMdd`` day key; both null when the time is null.

    For Korea Standard Time the day turns at 15:00:00 UTC.  The result does
    not depend on the session time zone.
    """
    return events.withColumn(local_col, local_time(time, zone)).withColumn(day_col, day_key(local_col))


def with_iso_week(
    events: DataFrame,
    zone: str = KST,
    time: str = "event_time",
) -> DataFrame:
    """Add ``local_date``, ``iso_year`` and ``week_number`` of the local day."""
    local_date = F.to_date(local_time(time, zone))
    return (
        events.withColumn("local_date", local_date)
        .withColumn("iso_year", iso_year("local_date"))
        .withColumn("week_number", iso_week("local_date"))
    )


def events_of_day(located: DataFrame, day: str, day_col: str = "partition_date") -> DataFrame:
    """Rows of one local day, selected on the day key so a day-partitioned
    store is pruned to a single directory."""
    return located.where(F.col(day_col) == F.lit(day))


def events_of_days(located: DataFrame, first: str, last: str, day_col: str = "partition_date") -> DataFrame:
    """Rows of an inclusive range of local days, selected on the day key."""
    return located.where((F.col(day_col) >= F.lit(first)) & (F.col(day_col) <= F.lit(last)))


def first_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in a total, repeatable order: ascending, nulls first,
    strings by code point (Spark compares strings by UTF-8 bytes, which orders
    them by code point).  Spark plans this as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``n`` rows."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
