"""Sessions: edge cases, a brute-force reference and properties."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlake.operators import sessions
from tests.helpers import events, ts

EPOCH = dt.datetime(1970, 1, 1)


def brute_force(rows, gap=300):
    """Reference sessionizer: one timeline per user (None shared), whole-second gaps."""
    by_user = {}
    for u, t in rows:
        if t is not None:
            by_user.setdefault(u, []).append(t)
    labels = {}
    for u, times in by_user.items():
        ordinal = 0
        prev = None
        for t in sorted(set(times)):
            sec = int((t - EPOCH).total_seconds() // 1)
            if prev is None or sec - prev >= gap:
                ordinal += 1
            prev = sec
            key = f"{ordinal}" if u is None else f"{u}_{ordinal}"
            labels[(u, t)] = hashlib.md5(key.encode("utf-8")).hexdigest()
    return sorted(
        ((u, t, labels[(u, t)]) for u, t in rows if t is not None), key=lambda r: (str(r[0]), r[1], r[2])
    )


def spark_labels(spark, rows, gap=300, carry=None):
    df = sessions.sessionize(events(spark, rows), gap, carry=carry)
    got = [(r.user_id, r.event_time, r.session_id) for r in df.collect()]
    return sorted(got, key=lambda r: (str(r[0]), r[1], r[2]))


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


# Hand-written timeline with threshold gaps, ties, fractions, a KST day change and null keys.
EDGE_ROWS = [
    (1, "2024-01-01 00:00:00"),
    (1, "2024-01-01 00:04:59"),
    (1, "2024-01-01 00:09:59"),
    (1, "2024-01-01 00:09:59"),
    (1, "2024-01-01 00:15:00"),
    (2, "2024-01-01 00:00:00.900000"),
    (2, "2024-01-01 00:05:00.100000"),
    (3, "2024-01-07 14:59:59"),
    (3, "2024-01-07 15:00:00"),
    (None, "2024-01-02 00:00:00"),
    (None, "2024-01-02 00:01:00"),
    (4, None),
    (4, "2024-01-03 00:00:00"),
]


def test_edge_cases(spark):
    rows = [(u, ts(t) if t else None) for u, t in EDGE_ROWS]
    got = spark_labels(spark, rows)
    want = {
        (1, "2024-01-01 00:00:00"): md5("1_1"),
        (1, "2024-01-01 00:04:59"): md5("1_1"),
        (1, "2024-01-01 00:09:59"): md5("1_2"),
        (1, "2024-01-01 00:15:00"): md5("1_3"),
        (2, "2024-01-01 00:00:00.900000"): md5("2_1"),
        (2, "2024-01-01 00:05:00.100000"): md5("2_2"),
        (3, "2024-01-07 14:59:59"): md5("3_1"),
        (3, "2024-01-07 15:00:00"): md5("3_1"),
        (None, "2024-01-02 00:00:00"): md5("1"),
        (None, "2024-01-02 00:01:00"): md5("1"),
        (4, "2024-01-03 00:00:00"): md5("4_1"),
    }
    assert len(got) == 12
    for u, t, sid in got:
        assert sid == want[(u, t.isoformat(sep=" ", timespec="microseconds").replace(".000000", ""))]


def test_gaps_and_ordinals(spark):
    rows = [(u, ts(t) if t else None) for u, t in EDGE_ROWS]
    df = sessions.event_gaps(events(spark, rows)).where(F.col("user_id") == 1).orderBy("event_time", "gap_seconds")
    got = [(r.gap_seconds, r.starts_session) for r in df.collect()]
    assert got == [(None, 1), (299, 0), (0, 0), (300, 1), (301, 1)]
    ords = sessions.session_ordinals(events(spark, rows)).where(F.col("user_id") == 2).orderBy("event_time")
    assert [r.session_ordinal for r in ords.collect()] == [1, 2]


def test_gaps_do_not_depend_on_the_layout_of_the_rows(spark):
    rows = [(u, ts(t) if t else None) for u, t in EDGE_ROWS] * 3
    ev = events(spark, rows)
    want = sorted(map(str, sessions.event_gaps(ev.coalesce(1)).collect()))
    assert len(want) == 36
    assert sorted(map(str, sessions.event_gaps(ev.repartition(7)).collect())) == want


def test_null_time_rows_are_left_out_and_returned(spark):
    rows = [(u, ts(t) if t else None) for u, t in EDGE_ROWS]
    ev = events(spark, rows)
    assert sessions.sessionize(ev).count() == 12
    assert sessions.null_time_rows(ev).count() == 1


def test_session_summary_and_crossing(spark):
    from sessionlake.operators.calendar import with_local_day

    rows = [(u, ts(t) if t else None) for u, t in EDGE_ROWS]
    located = with_local_day(sessions.sessionize(events(spark, rows)))
    summ = {r.session_id: r for r in sessions.session_summary(located).collect()}
    assert summ[md5("1_2")].events == 2
    assert summ[md5("1_1")].duration_seconds == 299
    crossing = sessions.sessions_crossing_days(located).collect()
    assert [(r.session_id, r.first_day, r.last_day, r.days) for r in crossing] == [
        (md5("3_1"), "20240107", "20240108", 2)
    ]


times = st.integers(min_value=0, max_value=4000).map(
    lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s // 3, microseconds=(s % 3) * 400000)
)
row = st.tuples(st.sampled_from([1, 2, None]), st.one_of(times, st.none()))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([1, 300, 600]))
def test_matches_brute_force(spark, rows, gap):
    assert spark_labels(spark, rows, gap) == brute_force(rows, gap)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), times), min_size=2, max_size=40), st.integers(0, 4000))
def test_any_split_with_carry_equals_full_run(spark, rows, cut_s):
    """Sessionizing a later part with the carried state of the earlier part
    gives the same IDs as one run over everything."""
    cut = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=cut_s // 3)
    early = [r for r in rows if r[1] < cut]
    late = [r for r in rows if r[1] >= cut]
    full = brute_force(rows)
    if not early or not late:
        return
    first = sessions.sessionize(events(spark, early))
    carry = first.groupBy("user_id").agg(
        F.max("event_time").alias("last_time"), F.countDistinct("session_id").alias("sessions")
    )
    got = spark_labels(spark, early) + spark_labels(spark, late, carry=carry)
    assert sorted(got, key=lambda r: (str(r[0]), r[1], r[2])) == full


def test_input_order_and_partitioning_do_not_matter(spark):
    rows = [(u, ts(t) if t else None) for u, t in EDGE_ROWS]
    a = spark_labels(spark, rows)
    ev = events(spark, list(reversed(rows))).repartition(5)
    b = sorted(
        ((r.user_id, r.event_time, r.session_id) for r in sessions.sessionize(ev).collect()),
        key=lambda r: (str(r[0]), r[1], r[2]),
    )
    assert a == b


def test_hot_user_spans_many_buckets(spark):
    """One user holding most rows, across several UTC days, with dense ties."""
    base = dt.datetime(2024, 1, 1, 23, 50)
    rows = [(7, base + dt.timedelta(seconds=s)) for s in range(0, 3 * 86400, 97)] * 3
    rows += [(8, base), (8, base + dt.timedelta(seconds=300))]
    assert spark_labels(spark, rows) == brute_force(rows)


def test_session_length_buckets(spark):
    from sessionlake.operators.activity import session_length_distribution
    from sessionlake.operators.calendar import with_local_day

    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0)]
    rows += [(2, t0), (2, t0 + dt.timedelta(seconds=30))]
    rows += [(3, t0), (3, t0 + dt.timedelta(seconds=200)), (3, t0 + dt.timedelta(seconds=450))]
    rows += [(4, t0 + dt.timedelta(seconds=s)) for s in range(0, 4001, 200)]
    summary = sessions.session_summary(with_local_day(sessions.sessionize(events(spark, rows))))
    got = [tuple(r) for r in session_length_distribution(summary).collect()]
    assert got == [(0, 1, 1), (1, 1, 2), (300, 1, 3), (3600, 1, 21)]


def test_spans_label_rows_by_day_and_stay_few(spark):
    """Local midnight lies within a UTC hour, and one session with many seconds crosses it."""
    zone = "+05:30"
    start = dt.datetime(2024, 1, 1, 18, 20)
    times = [start + dt.timedelta(seconds=20 * k) for k in range(60)] + [start + dt.timedelta(hours=2)]
    rows = events(spark, [(t, "view", 1, 2, None, None, 1.0, u, "s", "e") for u in (1, None) for t in times])
    spans = sessions.session_spans(rows, zone=zone)
    assert spans.count() == 6  # for each user: before and after midnight, and the later session
    for slices in (1, 3):
        got = sessions.label_by_day(rows, spans, zone, slices).collect()
        assert len(got) == len(times) * 2
        assert all(r.session_ordinal == (2 if r.event_time == times[-1] else 1) for r in got)
        assert all(r.partition_date == ("20240101" if r.event_time < dt.datetime(2024, 1, 1, 18, 30) else "20240102") for r in got)
