"""Weekly and daily activity reports over sessionized, day-located events.

Input rows carry ``event_time_kst`` (the local wall clock), ``partition_date``
and, for session counts, ``session_id``.  Any event makes its user and its
session active; weeks and days without events have no row.  ``start_date``
and ``end_date`` are the least and greatest local dates observed in the
group, not calendar bounds.

Exact distinct counts are planned by Spark as a deduplicating aggregate on
``(group, key)`` followed by a count per group, both with map-side partial
aggregation, so a busy week or a heavy user does not gather in one task.
The approximate forms use HyperLogLog++ sketches that merge map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.time import iso_week, iso_year

# Relative standard deviation of the approximate distinct counts; 1 % keeps
# estimates well inside a 5 % error bound.
APPROX_RSD = 0.01


def _measures(users: bool, sessions: bool, approx: bool, names: dict[str, str]) -> list[Column]:
    out = []
    if users:
        c = F.approx_count_distinct("user_id", APPROX_RSD) if approx else F.countDistinct("user_id")
        out.append(c.cast("long").alias(names["users"]))
    if sessions:
        c = F.approx_count_distinct("session_id", APPROX_RSD) if approx else F.countDistinct("session_id")
        out.append(c.cast("long").alias(names["sessions"]))
    return out


def weekly_activity(
    stored: DataFrame,
    users: bool = True,
    sessions: bool = False,
    by_iso_year: bool = False,
    approx: bool = False,
    local_col: str = "event_time_kst",
) -> DataFrame:
    """Active users and/or sessions per ISO week number of the local date.

    With ``by_iso_year`` the group is ``(iso_year, week_number)``, so equal
    week numbers of different years stay apart; without it they merge.
    Sorted by the group.
    """
    names = (
        {"users": "approx_users", "sessions": "approx_sessions"}
        if approx
        else {"users": "wau_user_id", "sessions": "wau_session_id"}
    )
    rows = stored.where(F.col(local_col).isNotNull()).withColumn("__sl_date", F.to_date(local_col))
    keys = [iso_week("__sl_date").alias("week_number")]
    if by_iso_year:
        keys = [iso_year("__sl_date").alias("iso_year")] + keys
    rep = rows.groupBy(*keys).agg(
        F.min("__sl_date").alias("start_date"),
        F.max("__sl_date").alias("end_date"),
        *_measures(users, sessions, approx, names),
    )
    order = ["iso_year", "week_number"] if by_iso_year else ["week_number"]
    return rep.orderBy(*order)


def daily_activity(stored: DataFrame, approx: bool = False, day_col: str = "partition_date") -> DataFrame:
    """Per local day: rows, active users and active sessions, sorted by day."""
    names = (
        {"users": "approx_users", "sessions": "approx_sessions"} if approx else {"users": "users", "sessions": "sessions"}
    )
    rows = stored.where(F.col(day_col).isNotNull())
    rep = rows.groupBy(day_col).agg(
        F.count(F.lit(1)).alias("events"),
        *_measures(True, True, approx, names),
    )
    return rep.orderBy(day_col)


def monthly_activity(stored: DataFrame, local_col: str = "event_time_kst") -> DataFrame:
    """Active users and sessions per local calendar month (``yyyy-MM``), with the
    least and greatest local dates observed in it; sorted by month."""
    rows = stored.where(F.col(local_col).isNotNull()).withColumn("__sl_date", F.to_date(local_col))
    rep = rows.groupBy(F.date_format("__sl_date", "yyyy-MM").alias("month")).agg(
        F.min("__sl_date").alias("start_date"),
        F.max("__sl_date").alias("end_date"),
        F.countDistinct("user_id").cast("long").alias("mau_user_id"),
        F.countDistinct("session_id").cast("long").alias("mau_session_id"),
    )
    return rep.orderBy("month")


# Lower bounds, in seconds, of the session-length buckets: one event or one
# second, under a minute, under five minutes, under fifteen, under thirty,
# under an hour, an hour or more.
DURATION_BUCKETS = [0, 1, 60, 300, 900, 1800, 3600]


def session_length_distribution(summary: DataFrame) -> DataFrame:
    """Sessions and their rows per duration bucket, from one-row-per-session summaries."""
    bucket = F.lit(DURATION_BUCKETS[0]).cast("long")
    for edge in DURATION_BUCKETS[1:]:
        bucket = F.when(F.col("duration_seconds") >= edge, F.lit(edge).cast("long")).otherwise(bucket)
    rep = summary.groupBy(bucket.alias("bucket_start_seconds")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").cast("long").alias("events"),
    )
    return rep.orderBy("bucket_start_seconds")


def weekly_retention(located: DataFrame, local_col: str = "event_time_kst") -> DataFrame:
    """Users of each first-active ISO week (the cohort) who are active in each
    week from then on.

    Works on distinct ``(user, ISO year, week)`` pairs, reduced with partial
    aggregation, so a heavy user contributes one row per active week.  The
    per-user first week is an aggregate of those pairs joined back on the
    user; no group ever holds more than one user's weeks.
    """
    d = F.to_date(local_col)
    weeks = (
        located.where(F.col(local_col).isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", (iso_year(d) * 100 + iso_week(d)).alias("__w"))
        .distinct()
    )
    first = weeks.groupBy("user_id").agg(F.min("__w").alias("__c"))
    pairs = weeks.join(first, "user_id")
    rep = pairs.groupBy("__c", "__w").agg(F.count(F.lit(1)).alias("users"))
    return rep.select(
        (F.col("__c") / 100).cast("int").alias("cohort_iso_year"),
        (F.col("__c") % 100).cast("int").alias("cohort_week"),
        (F.col("__w") / 100).cast("int").alias("iso_year"),
        (F.col("__w") % 100).cast("int").alias("week_number"),
        F.col("users").cast("long"),
    ).orderBy("cohort_iso_year", "cohort_week", "iso_year", "week_number")


def _week_start(local_col: str) -> Column:
    """The Monday of the ISO week: weeks in a row are seven days apart, also across years."""
    return F.date_trunc("week", F.to_date(local_col)).cast("date")


def weekly_growth(located: DataFrame, local_col: str = "event_time_kst") -> DataFrame:
    """Per ISO week, its active users and how many are new, stay, come back or are lost.

    Every week from the first to the last with active users has a row.  Users are reduced
    to one row per active week first, so a heavy user's events never gather in one task.
    """
    days = located.where(F.col(local_col).isNotNull() & F.col("user_id").isNotNull())
    weeks = days.select("user_id", _week_start(local_col).alias("week")).distinct()
    own = Window.partitionBy("user_id").orderBy("week")
    weeks = weeks.select("week", F.lag("week").over(own).alias("before"), F.lead("week").over(own).alias("after"))
    follows, next_week = F.col("before") == F.date_sub("week", 7), F.date_add("week", 7)
    active = weeks.groupBy("week").agg(
        F.count("*").alias("active_users"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("new_users"),
        F.count(F.when(follows, 1)).alias("retained_users"),
        F.count(F.when(~follows, 1)).alias("returning_users"),
        F.count(F.when(F.col("after").isNull() | (F.col("after") > next_week), 1)).alias("leaving"),
    )
    # The users lost in a week are those whose activity breaks off in the week before.
    lost = active.select(next_week.alias("week"), F.col("leaving").alias("lost_users"))
    span = active.agg(F.min("week").alias("first"), F.max("week").alias("last")).where("first is not null")
    every = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    report = every.join(active, "week", "left").join(lost, "week", "left")
    counts = ["active_users", "new_users", "retained_users", "returning_users", "lost_users"]
    return report.select(
        iso_year("week").alias("iso_year"), iso_week("week").alias("week_number"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts]
    ).orderBy("iso_year", "week_number")


def sessions_per_user(stored: DataFrame, local_col: str = "event_time_kst") -> DataFrame:
    """Per ISO week, how many users have how many sessions, and the events of these users."""
    d = F.to_date(local_col)
    rows = stored.where(F.col("user_id").isNotNull())
    each = rows.groupBy(iso_year(d).alias("iso_year"), iso_week(d).alias("week_number"), "user_id", "session_id").agg(F.count("*").alias("events"))
    users = each.groupBy("iso_year", "week_number", "user_id").agg(F.count("*").alias("sessions"), F.sum("events").alias("events"))
    report = users.groupBy("iso_year", "week_number", "sessions").agg(F.count("*").alias("users"), F.sum("events").alias("events"))
    return report.orderBy("iso_year", "week_number", "sessions")
