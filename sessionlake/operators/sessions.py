"""Gap-based sessions over per-user timelines.

A user's timeline is their events in time order; every row whose user is
null belongs to one shared timeline.  Times are cut to whole seconds before
they are compared, and an event starts a session when it is the first of its
timeline or comes ``gap_seconds`` or more after the previous one.  The
session ordinal is the running count of starts, and the session ID is the MD5
of ``<user>_<ordinal>``.

Design for skew.  Labels depend only on each timeline's distinct whole
seconds, so the work runs on those points rather than on the rows:

1. ``(user, second)`` points are deduplicated with a map-side partial
   aggregate, which collapses the dense bursts of automated accounts.
2. Gaps and local ordinals are computed by windows partitioned by
   ``(user, day bucket)``: a window group never holds more than the 86,400
   seconds of one UTC day of one user, however large the user is.
3. A small per-``(user, bucket)`` summary is stitched with a second window
   (one row per active day of a user) that carries the previous bucket's last
   time and the number of starts before each bucket.
4. Labels are joined back onto the rows with an equi-join on
   ``(user, second)``; adaptive execution splits that join if one key is hot
   (or broadcasts the labels when they are small).

:func:`event_gaps` needs the exact previous time.  It looks for it within the
event's own second, and else takes the last time of the previous second.

No step puts a whole user, or all null-user rows, in one task.

Rows that are to be written by day need a shuffle by day anyway.  :func:`label_by_day`
sends the sessions along with them, in place of the join of step 4: one row for each
session and local hour (:func:`session_spans`), from which the rows after it take their ordinal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.ids import session_id as _session_id
from sessionlake.functions.time import KST, day_key, local_time, whole_seconds

DEFAULT_GAP = 300
BUCKET_SECONDS = 86400
# Bucket number given to carried-over state so that it sorts before every real bucket.
_CARRY_BUCKET = -(1 << 62)

_UN = "__sl_user_is_null"
_UK = "__sl_user_key"
_SEC = "__sl_sec"
_BKT = "__sl_bucket"
# Sessions are cut into spans of one local hour, so that no window group holds more of a user.
SPAN_SECONDS = 3600
_HOUR = "__sl_hour"
_END = "__sl_end"
_LABEL = "__sl_label"


def _user_key_columns(df: DataFrame, user: str) -> DataFrame:
    """Add a null flag and a non-null stand-in for the user, so that plain
    equi-joins and hash partitioning treat the null user as one timeline."""
    dtype = df.schema[user].dataType
    fill = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
    return df.withColumn(_UN, F.col(user).isNull()).withColumn(_UK, F.coalesce(F.col(user), fill))


def _time_of(seconds: str) -> Column:
    return F.expr(f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def _local_hour(time, zone: str) -> Column:
    """Number of the local hour; local days consist of whole ones in every zone."""
    return F.floor(whole_seconds(local_time(time, zone)) / F.lit(SPAN_SECONDS)).cast("long")


def second_labels(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP,
    user: str = "user_id",
    time: str = "event_time",
    carry: DataFrame | None = None,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Session ordinal of every distinct ``(user, whole second)``.

    Sessions depend only on whole seconds, so the points are distinct
    ``(user, second)`` pairs: at most one day of seconds (86,400) per
    ``(user, day)`` window group, however many rows share them.  Returns the
    internal user-key columns, the second and ``session_ordinal``.
    """
    return _labelled_points(events, gap_seconds, user, time, carry, bucket_seconds).drop(_BKT)


def _labelled_points(
    events: DataFrame, gap_seconds: int, user: str, time: str, carry: DataFrame | None, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """The rows of :func:`second_labels` with their day bucket, by which they are partitioned."""
    pts = _user_key_columns(events.where(F.col(time).isNotNull()), user)
    # Keys are made non-nullable (times are non-null here), so the optimizer
    # infers no extra null filters and both uses of the points share one shuffle.
    sec = F.coalesce(whole_seconds(time), F.lit(0).cast("long"))
    pts = pts.select(_UN, _UK, sec.alias(_SEC)).distinct()
    pts = pts.withColumn(
        _BKT, F.coalesce(F.floor(F.col(_SEC) / F.lit(bucket_seconds)).cast("long"), F.lit(0).cast("long"))
    )
    w_in = Window.partitionBy(_UN, _UK, _BKT).orderBy(_SEC)
    prev = F.lag(F.col(_SEC)).over(w_in)
    pts = pts.withColumn(
        "__sl_lstart",
        F.when(prev.isNotNull() & ((F.col(_SEC) - prev) >= F.lit(gap_seconds)), F.lit(1)).otherwise(F.lit(0)),
    ).withColumn(
        "__sl_lrank",
        F.sum("__sl_lstart").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    buckets = pts.groupBy(_UN, _UK, _BKT).agg(
        F.min(_SEC).alias("__sl_first"),
        F.max(_SEC).alias("__sl_last"),
        F.sum("__sl_lstart").cast("long").alias("__sl_inner"),
        F.lit(None).cast("long").alias("__sl_carry"),
    )
    if carry is not None:
        c = _user_key_columns(carry, user).select(
            _UN,
            _UK,
            F.lit(_CARRY_BUCKET).cast("long").alias(_BKT),
            whole_seconds("last_time").alias("__sl_first"),
            whole_seconds("last_time").alias("__sl_last"),
            F.lit(0).cast("long").alias("__sl_inner"),
            F.col("sessions").cast("long").alias("__sl_carry"),
        )
        buckets = buckets.unionByName(c)
    w_b = Window.partitionBy(_UN, _UK).orderBy(_BKT)
    plast = F.lag("__sl_last").over(w_b)
    buckets = (
        buckets.withColumn(
            "__sl_fstart",
            F.when(
                plast.isNull() | ((F.col("__sl_first") - plast) >= F.lit(gap_seconds)), F.lit(1)
            ).otherwise(F.lit(0)),
        )
        .withColumn("__sl_starts", F.coalesce(F.col("__sl_carry"), F.col("__sl_fstart") + F.col("__sl_inner")))
        .withColumn(
            "__sl_before",
            F.coalesce(F.sum("__sl_starts").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .where(F.col("__sl_carry").isNull())
        .select(_UN, _UK, _BKT, (F.col("__sl_before") + F.col("__sl_fstart")).alias("__sl_base"))
    )
    labels = pts.join(buckets, [_UN, _UK, _BKT], "inner")
    return labels.select(_UN, _UK, _BKT, _SEC, (F.col("__sl_base") + F.col("__sl_lrank")).cast("long").alias("session_ordinal"))


def session_spans(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
    user: str = "user_id",
    time: str = "event_time",
    carry: DataFrame | None = None,
) -> DataFrame:
    """Each session's first and last second within every local hour in which it has events.

    There are far fewer spans than labelled seconds, and they tell as much: an event belongs
    to the last span of its user and hour that does not begin after it.
    """
    points = _labelled_points(events, gap_seconds, user, time, carry).withColumn(_HOUR, _local_hour(_time_of(_SEC), zone))
    # The bucket is a key only because the points are partitioned by it.
    spans = points.groupBy(_UN, _UK, _BKT, _HOUR, "session_ordinal").agg(F.min(_SEC).alias(_SEC), F.max(_SEC).alias(_END))
    return spans.select(_UN, _UK, _SEC, _END, "session_ordinal")


def _with_spans(rows: DataFrame, spans: DataFrame, user: str, time: str) -> DataFrame:
    """``rows`` and a row for the start of each span, which alone has a label: its session ordinal."""
    starts = spans.select(
        F.when(F.col(_UN), F.lit(None).cast(rows.schema[user].dataType)).otherwise(F.col(_UK)).alias(user),
        _time_of(_SEC).alias(time),
        F.col("session_ordinal").alias(_LABEL),
    )
    return rows.withColumn(_LABEL, F.lit(None).cast("long")).unionByName(starts, allowMissingColumns=True)


def _ordinal_by_spans(both: DataFrame, zone: str, user: str, time: str, output: str, layout: list[str]) -> DataFrame:
    """The rows of :func:`_with_spans` that have no label, with the ordinal of their span."""
    both = _user_key_columns(both, user).withColumn(_SEC, whole_seconds(time)).withColumn(_HOUR, _local_hour(time, zone))
    # Ordinals grow with time, so the largest one up to a row's second is that of its span.
    until = Window.partitionBy(*layout, _UN, _UK, _HOUR).orderBy(_SEC).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(output, F.max(_LABEL).over(until)).where(F.col(_LABEL).isNull())


def _label_by_second(events: DataFrame, labels: DataFrame, user: str, time: str) -> DataFrame:
    sec = F.coalesce(whole_seconds(time), F.lit(0).cast("long"))
    rows = _user_key_columns(events.where(F.col(time).isNotNull()), user).withColumn(_SEC, sec)
    return rows.join(labels, [_UN, _UK, _SEC], "inner").drop(_UN, _UK, _SEC)


def label_by_day(
    events: DataFrame,
    spans: DataFrame,
    zone: str = KST,
    slices: int = 1,
    user: str = "user_id",
    time: str = "event_time",
    day: str = "partition_date",
    ordinal: str = "session_ordinal",
) -> DataFrame:
    """Every row with a time plus its local ``day`` and its ``ordinal`` by the :func:`session_spans`,
    with the rows of a day together, ready to be written by day.

    Each span travels as a row of its own user and first second, so the rows are shuffled once,
    with no more columns than they have.  Rows of users without ``spans`` get no
    ordinal.  ``slices`` cuts large days: rows of one user and local hour stay together.
    """
    # Never null, so that a write by day keeps the order that the ordinals need and does not sort again.
    own_day = F.coalesce(day_key(local_time(time, zone)), F.lit(""))
    both = _with_spans(events.where(F.col(time).isNotNull()).drop(day), spans, user, time).withColumn(day, own_day)
    layout = [day]
    if slices > 1:
        both = both.withColumn("__sl_slice", F.pmod(F.xxhash64(user, _local_hour(time, zone)), F.lit(slices)))
        layout.append("__sl_slice")
    found = _ordinal_by_spans(both.repartition(*layout), zone, user, time, ordinal, layout)
    return found.select(*[c for c in events.columns if c != day], day, ordinal)


def sessionize(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP,
    user: str = "user_id",
    time: str = "event_time",
    carry: DataFrame | None = None,
    output: str = "session_id",
    ordinal: str | None = None,
) -> DataFrame:
    """Every row with a time, unchanged, plus its ``session_id`` (and, when
    ``ordinal`` names a column, the session ordinal too).

    Rows with a null time cannot be placed in a timeline and are left out;
    :func:`null_time_rows` returns them for quarantine.
    """
    labels = second_labels(events, gap_seconds, user, time, carry).withColumnRenamed("session_ordinal", "__sl_ordinal")
    number = F.col("__sl_ordinal")
    extra = [number.alias(ordinal)] if ordinal else []
    labelled = _label_by_second(events, labels, user, time)
    return labelled.select(*events.columns, _session_id(F.col(user), number).alias(output), *extra)


def session_state(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
    user: str = "user_id",
    time: str = "event_time",
    carry: DataFrame | None = None,
    day: str = "partition_date",
) -> DataFrame:
    """Per local day and user: the last event second of the day (``last_time``)
    and the session ordinal reached by its end (``sessions``).

    A later period continues every user from the latest such row before its
    first day.  Computed from the spans of the sessions, never from the rows, so
    it is a small aggregate (one row per active user-day).
    """
    return state_of_spans(session_spans(events, gap_seconds, zone, user, time, carry), events.schema[user].dataType, zone, user, day)


def state_of_spans(
    spans: DataFrame, user_type: T.DataType, zone: str = KST, user: str = "user_id", day: str = "partition_date"
) -> DataFrame:
    """The session state of :func:`session_state` from the :func:`session_spans`."""
    g = spans.withColumn(day, day_key(local_time(_time_of(_SEC), zone))).groupBy(day, _UN, _UK).agg(
        F.max(_END).alias("__sl_last_sec"), F.max("session_ordinal").alias("sessions")
    )
    return g.select(
        day,
        F.when(F.col(_UN), F.lit(None).cast(user_type)).otherwise(F.col(_UK)).alias(user),
        _time_of("__sl_last_sec").alias("last_time"),
        F.col("sessions").cast("long").alias("sessions"),
    )


def of_users(rows: DataFrame, users: DataFrame, user: str = "user_id", others: bool = False) -> DataFrame:
    """The rows whose user is in ``users``, or is not with ``others``; a null user is a user like any other."""
    keys = _user_key_columns(users.select(user).distinct(), user).select(_UN, _UK)
    return _user_key_columns(rows, user).join(keys, [_UN, _UK], "left_anti" if others else "left_semi").select(rows.columns)


def relabel(
    rows: DataFrame,
    spans: DataFrame,
    output: str,
    zone: str = KST,
    user: str = "user_id",
    time: str = "event_time",
    session: str = "session_id",
) -> DataFrame:
    """``rows`` plus ``output``: the session ID by the :func:`session_spans`, or the row's own where its user has none."""
    found = _ordinal_by_spans(_with_spans(rows, spans, user, time), zone, user, time, "__sl_ordinal", [])
    new = F.when(F.col("__sl_ordinal").isNotNull(), _session_id(F.col(user), F.col("__sl_ordinal"))).otherwise(F.col(session))
    return found.select(*rows.columns, new.alias("__sl_new")).withColumn(output, F.col("__sl_new")).drop("__sl_new")


def session_ordinals(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP, user: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """Every row with a time plus ``session_ordinal``, the running count of session starts."""
    labels = second_labels(events, gap_seconds, user, time)
    return _label_by_second(events, labels, user, time).select(*events.columns, "session_ordinal")


def event_gaps(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP, user: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """For every row with a time: its user and time, ``prev_event_time``, ``gap_seconds`` and ``starts_session``.

    Of rows with equal user and time one comes first and has the gap to the
    previous distinct time; the others follow it with gap 0.  Such rows do not
    differ in any column returned, so each distinct time is repeated by its
    number of rows, and no row needs an identity.
    """
    dtype = events.schema[user].dataType
    pts = _user_key_columns(events.where(F.col(time).isNotNull()), user)
    pts = pts.groupBy(_UN, _UK, F.col(time).alias("__sl_time")).agg(F.count(F.lit(1)).alias("__sl_rows"))
    pts = pts.withColumn(_SEC, whole_seconds("__sl_time"))

    seconds = pts.groupBy(_UN, _UK, _SEC).agg(F.max("__sl_time").alias("__sl_last"))
    seconds = seconds.withColumn(_BKT, F.floor(F.col(_SEC) / F.lit(BUCKET_SECONDS)).cast("long"))
    days = seconds.groupBy(_UN, _UK, _BKT).agg(F.max("__sl_last").alias("__sl_day_last"))
    before_day = F.lag("__sl_day_last").over(Window.partitionBy(_UN, _UK).orderBy(_BKT))
    days = days.select(_UN, _UK, _BKT, before_day.alias("__sl_before_day"))
    before_second = F.lag("__sl_last").over(Window.partitionBy(_UN, _UK, _BKT).orderBy(_SEC))
    seconds = seconds.withColumn("__sl_before", before_second).join(days, [_UN, _UK, _BKT])
    seconds = seconds.select(_UN, _UK, _SEC, F.coalesce("__sl_before", "__sl_before_day").alias("__sl_before"))

    within = F.lag("__sl_time").over(Window.partitionBy(_UN, _UK, _SEC).orderBy("__sl_time"))
    pts = pts.withColumn("__sl_within", within).join(seconds, [_UN, _UK, _SEC])
    pts = pts.withColumn("__sl_prev", F.coalesce("__sl_within", "__sl_before"))
    pts = pts.withColumn("__sl_gap", (F.col(_SEC) - whole_seconds("__sl_prev")).cast("long"))
    rows = pts.withColumn("__sl_nth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__sl_rows"))))
    first = F.col("__sl_nth") == 1
    starts = F.col("__sl_gap").isNull() | (F.col("__sl_gap") >= F.lit(gap_seconds))
    return rows.select(
        F.when(F.col(_UN), F.lit(None).cast(dtype)).otherwise(F.col(_UK)).alias(user),
        F.col("__sl_time").alias(time),
        F.when(first, F.col("__sl_prev")).otherwise(F.col("__sl_time")).alias("prev_event_time"),
        F.when(first, F.col("__sl_gap")).otherwise(F.lit(0).cast("long")).alias("gap_seconds"),
        (first & starts).cast("int").alias("starts_session"),
    )


def null_time_rows(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Rows that have no event time: they cannot be placed on a day or in a session."""
    return events.where(F.col(time).isNull())


def carryover_state(
    stored: DataFrame,
    before_day: str,
    user: str = "user_id",
    time: str = "event_time",
    session: str = "session_id",
    day: str = "partition_date",
) -> DataFrame:
    """Per user, what a later period needs to continue sessions: the last event
    time (``last_time``) and the number of sessions (``sessions``) on local days
    before ``before_day``.

    ``sessions`` is a distinct count of session IDs, which equals the last
    ordinal reached because ordinals run 1, 2, ... without holes.  The day
    filter is on the partition key, so a stored table is pruned to the days
    before the boundary.
    """
    hist = stored.where(F.col(day) < F.lit(before_day))
    return hist.groupBy(user).agg(
        F.max(time).alias("last_time"),
        F.countDistinct(session).alias("sessions"),
    )


def session_summary(
    sessionized: DataFrame,
    user: str = "user_id",
    time: str = "event_time",
    session: str = "session_id",
    day: str = "partition_date",
) -> DataFrame:
    """One row per session: user, first and last time, rows, length in whole
    seconds and first and last local day.  Aggregated with partial (map-side)
    aggregation, so a very long session does not gather in one task."""
    g = sessionized.groupBy(session, user).agg(
        F.min(time).alias("first_event_time"),
        F.max(time).alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    return g.select(
        session,
        user,
        "first_event_time",
        "last_event_time",
        "events",
        (whole_seconds("last_event_time") - whole_seconds("first_event_time")).cast("long").alias("duration_seconds"),
        "first_day",
        "last_day",
    )


def sessions_crossing_days(
    sessionized: DataFrame,
    user: str = "user_id",
    session: str = "session_id",
    day: str = "partition_date",
) -> DataFrame:
    """Sessions whose rows fall on two or more local days."""
    g = sessionized.groupBy(session, user).agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.countDistinct(day).alias("days"),
        F.count(F.lit(1)).alias("events"),
    )
    return g.where(F.col("days") >= 2).select(session, user, "first_day", "last_day", "days", "events")
