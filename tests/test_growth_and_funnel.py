"""Reports on users over weeks and on steps within sessions, on hand-built rows."""

from __future__ import annotations

from sessionlake.operators.activity import sessions_per_user, weekly_growth
from sessionlake.operators.calendar import with_local_day
from sessionlake.operators.funnel import abandoned_carts, viewed_then_bought, weekly_funnel
from sessionlake.sources.store import stored_rows
from tests.helpers import events, ts


def event(time, kind, user=1, product=1):
    return (ts(time), kind, product, 2, None, None, 1.0, user, "s", "f")


def test_growth_across_years_and_breaks(spark):
    # Weeks 52 and 53 of 2026, then 1 to 4 of 2027; nobody is active in week 2.
    seen = {1: ["2026-12-22", "2026-12-29", "2027-01-05"], 2: ["2026-12-22", "2027-01-05"], 3: ["2027-01-19", "2027-01-26"], None: ["2027-02-09"]}
    rows = events(spark, [(u, f"{day} 00:00:00") for u, days in seen.items() for day in days * 2])
    got = [tuple(r) for r in weekly_growth(with_local_day(rows)).collect()]
    assert got == [(2026, 52, 2, 2, 0, 0, 0), (2026, 53, 1, 0, 1, 0, 1), (2027, 1, 2, 0, 1, 1, 0), (2027, 2, 0, 0, 0, 0, 2), (2027, 3, 1, 1, 0, 0, 0), (2027, 4, 1, 0, 1, 0, 0)]
    for before, now in zip(got, got[1:], strict=False):
        assert now[2] == now[3] + now[4] + now[5] == before[2] - now[6] + now[3] + now[5]
    assert weekly_growth(with_local_day(events(spark, []))).collect() == []


def test_funnel_needs_the_steps_in_order(spark):
    day = "2024-01-02 {}"
    rows = [
        event(day.format("00:00:00"), " View", 1), event(day.format("00:01:00"), "CART", 1), event(day.format("00:01:00"), "purchase\t", 1),  # ties count
        event(day.format("00:00:00"), "cart", 2), event(day.format("00:01:00"), "view", 2), event(day.format("00:02:00"), "purchase", 2),  # cart too early
        event(day.format("00:00:00"), "purchase", 3), event(day.format("00:01:00"), "view", 3), event(day.format("00:02:00"), "cart", 3),  # purchase too early
        event(day.format("00:00:00"), "cart", 4), event(day.format("00:01:00"), None, 4), event(day.format("00:00:00"), "view", None),
    ]
    for given in (rows, rows[::-1] + rows):
        got = [tuple(r) for r in weekly_funnel(stored_rows(events(spark, given))).collect()]
        assert got == [(2024, 1, 5, 4, 2, 1)]


def test_sessions_per_user(spark):
    rows = [(1, "2024-01-02 00:00:00"), (1, "2024-01-02 00:00:00"), (1, "2024-01-03 00:00:00"), (2, "2024-01-02 00:00:00"), (None, "2024-01-02 00:00:00")]
    assert [tuple(r) for r in sessions_per_user(stored_rows(events(spark, rows))).collect()] == [(2024, 1, 1, 1, 1), (2024, 1, 2, 1, 3)]


def test_products_viewed_then_bought(spark):
    rows = [
        event("2024-01-02 00:00:00", "view", 1, 10), event("2024-01-02 00:00:00", "purchase", 1, 20), event("2024-01-02 00:01:00", "view", 1, 20),
        event("2024-01-02 00:02:00", "purchase", 1, 10), event("2024-01-03 00:00:00", "view", 1, 10), event("2024-01-02 00:00:00", "view", None, 10),
    ]
    got = sorted(tuple(r) for r in viewed_then_bought(stored_rows(events(spark, rows * 2))).collect())
    assert got == [(10, 20, 1, 2), (20, 10, 1, 1)]


def test_abandoned_carts(spark):
    rows = [
        event("2024-01-02 00:00:00", "cart", 1, 10), event("2024-01-03 00:00:00", "cart", 1, 10), event("2024-01-02 12:00:00", "purchase", 1, 10),
        event("2024-01-02 00:00:00", "cart", 1, 20), event("2024-01-02 00:00:00", "remove_from_cart", 1, 20), event("2024-01-02 00:00:00", "purchase", 1, 30),
    ]
    got = [(r.user_id, r.product_id, r.last_cart_time) for r in abandoned_carts(stored_rows(events(spark, rows * 2))).collect()]
    assert got == [(1, 10, ts("2024-01-03 00:00:00"))]
