"""Accounts that act faster than people do.

People look at a page before they open the next, so few of their minutes hold many events.
A program keeps its pace up.  Events are counted by account and minute first, so an account
with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.time import whole_seconds

FAST_MINUTE = 5  # events in a minute that are more than reading allows
LEAST_MINUTES = 20  # active minutes below which a pace says little


def automated_accounts(events: DataFrame, fast_minute: int = FAST_MINUTE, least_minutes: int = LEAST_MINUTES, share: float = 0.5) -> DataFrame:
    """Accounts of which at least ``share`` of the active minutes hold ``fast_minute`` events or more.

    Events without an account or a time are left out.  Events logged twice count twice.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    minute = F.floor(whole_seconds("event_time") / 60)
    minutes = known.groupBy("user_id", minute.alias("minute")).agg(F.count("*").alias("events"))
    accounts = minutes.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.count("*").alias("active_minutes"),
        F.count(F.when(F.col("events") >= fast_minute, 1)).alias("fast_minutes"),
        F.max("events").alias("most_in_a_minute"),
    )
    return accounts.where((F.col("active_minutes") >= least_minutes) & (F.col("fast_minutes") >= share * F.col("active_minutes")))


def without_automated_accounts(rows: DataFrame, **rule) -> DataFrame:
    """The rows of all other accounts, and those without an account."""
    return rows.join(automated_accounts(rows, **rule).select("user_id"), "user_id", "left_anti").select(*rows.columns)
