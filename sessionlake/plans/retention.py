"""Erase the data of accounts that have been inactive for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators.sessions import of_users
from sessionlake.plans.incremental import write_quarantine
from sessionlake.schema import DAY_KEY
from sessionlake.sources import fs
from sessionlake.sources.catalog import sync_partitions
from sessionlake.sources.store import (
    STATE_SCHEMA,
    clear_finished_copies,
    day_dirs,
    finish_publishes,
    publish_own,
    read_store,
    stage_days,
    state_path,
)


def inactive_users(stored: DataFrame, cutoff_day: str) -> DataFrame:
    """Accounts with rows in the store, but none on ``cutoff_day`` or later.  Rows without a user are nobody's."""
    last = stored.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max(DAY_KEY).alias("last_day"))
    return last.where(F.col("last_day") < F.lit(cutoff_day)).select("user_id")


def erase_inactive_users(
    spark: SparkSession, store: str, cutoff_day: str, quarantine: str | None = None, table: str | None = None
) -> list[str]:
    """Remove every row of accounts without an event since ``cutoff_day``; returns the days rewritten.

    Only days that hold such rows are written again, with their session state; all other
    rows keep their values, session IDs included.  The quarantine loses these accounts'
    rows too, and so do finished copies that a stopped job left in the store.
    """
    finish_publishes(spark, store)
    stored = read_store(spark, store)
    with fs.scratch_tables(spark) as keep:
        users = keep(inactive_users(stored, cutoff_day), "inactive")
        hit = sorted(r[0] for r in of_users(stored.where(F.col(DAY_KEY) < F.lit(cutoff_day)), users).select(DAY_KEY).distinct().collect())
        if hit:
            rows = of_users(stored.where(F.col(DAY_KEY).isin(hit)), users, others=True)
            known = [d for d in day_dirs(spark, state_path(store)) if d in set(hit)]
            state = spark.read.schema(STATE_SCHEMA).parquet(state_path(store)).where(F.col(DAY_KEY).isin(known)) if known else None
            state = of_users(state, users, others=True) if known else None
            publish_own(spark, store, stage_days(rows, store, replaced=hit, state=state), table)
        clear_finished_copies(spark, store)
        if quarantine is not None and fs.exists(spark, quarantine):
            held = spark.read.parquet(quarantine)
            for load in [r[0] for r in of_users(held, users).select(F.col("load").cast("string")).distinct().collect()]:
                write_quarantine(keep(of_users(held.where(F.col("load") == load), users, others=True).drop("load"), "kept"), quarantine, load)
    if table is not None:
        sync_partitions(spark, table)
    return hit
