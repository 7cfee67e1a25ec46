"""Further periods: load exports one at a time and keep sessions continuous.

Session ordinals depend on each user's whole history, so one late event can
renumber that user's later sessions.  Only users with changed events are concerned,
and only days on which their session IDs move are rewritten:

1. Compare the export's rows with those that the store holds of it, day by day.  Days
   that are equal need nothing, so loading an export again is cheap and harmless.
2. Take the users with rows on the other days, and their session state before the first
   of these days.  The store keeps it per day and user beside the day directories
   (:func:`~sessionlake.sources.store.carry_before`), so history is not read.
3. Number the later sessions of these users anew and find the stored days on which an ID
   changes.
4. Stage the changed days in the store, then publish them with dynamic partition
   overwrite.  The files of all other days stay as they are.

Events have no key, so an export is identified by its ``export_file``, or by the folder
that this lies in: loading an export again *replaces* its earlier rows, and withdrawing it replaces them by none.  That makes
the store a function of the set of exports loaded, in any order.  The store's journal
notes each load before it is published and after.  A load that stops before its stage is
ready changes nothing; one that stops later is completed by whichever load comes next,
before it reads the store.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.ids import session_id
from sessionlake.functions.time import KST
from sessionlake.operators.calendar import with_local_day
from sessionlake.operators.sessions import DEFAULT_GAP, label_by_day, of_users, relabel, session_spans, state_of_spans
from sessionlake.schema import DAY_KEY, EVENT_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from sessionlake.sources import fs, journal
from sessionlake.sources.catalog import sync_partitions
from sessionlake.sources.store import (
    ORDINAL,
    STATE_SCHEMA,
    Stage,
    carry_before,
    day_dirs,
    day_fingerprints,
    finish_publishes,
    publish_own,
    read_store,
    require_store_schema,
    slices_of,
    stage_days,
    state_path,
)

CHANGES_SCHEMA = "partition_date string, added_rows long, renumbered_rows long"


@dataclass
class LoadResult:
    """What a load did.  ``changes`` has for each day that differs its rows of the export just loaded,
    and its rows of other exports whose session ID moved."""

    first_day: str | None
    rewritten_days: list[str] = field(default_factory=list)
    emptied_days: list[str] = field(default_factory=list)
    changes: list[tuple[str, int, int]] = field(default_factory=list)


def write_quarantine(rows: DataFrame, path: str, key: str) -> None:
    """Write what a load rejected to ``path``, in place of what the same load rejected before."""
    # Characters that a folder named after a value writes as %XX.
    folder = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", key)
    rows.write.mode("overwrite").parquet(f"{path}/load={folder}")


def _day_digests(rows: DataFrame) -> dict[str | None, tuple[int, str]]:
    """Number and digest of the events of each day, and under None of those without a time."""
    return {r[DAY_KEY]: (r["rows"], r["digest"]) for r in day_fingerprints(rows, EVENT_COLUMNS).collect()}


def _any_of(days) -> Any:
    return F.col(DAY_KEY).isin(sorted(days))


def prepare_export_load(
    spark: SparkSession,
    store: str,
    export_rows: DataFrame,
    export_name: str,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
    action: str = "load",
) -> tuple[Stage | None, list[tuple[str, int, int]]]:
    """Stage the store days that change when ``export_name`` is (re)loaded with ``export_rows``.

    Returns the stage, None if no day changes, and the changes as in :class:`LoadResult`.
    """
    finish_publishes(spark, store)
    stored_before = day_dirs(spark, store)
    if stored_before:
        require_store_schema(spark, store)
    delivered = with_local_day(export_rows.select(*EVENT_COLUMNS), zone)
    new = delivered.where(F.col("event_time").isNotNull())
    stored = read_store(spark, store)
    mine = F.col("export_file").eqNullSafe(F.lit(export_name)) | F.coalesce(F.col("export_file").startswith(f"{export_name}/"), F.lit(False))
    known = journal.days_of_export(spark, store, export_name)
    old = stored.where(mine if known is None else mine & _any_of(known))

    now, before = _day_digests(delivered), _day_digests(old) if stored_before else {}
    rejected, _ = now.pop(None, (0, ""))
    entry = {
        "action": action,
        "file_name": export_name,
        "loaded_rows": sum(n for n, _ in now.values()),
        "rejected_rows": rejected,
        "days": sorted(now),
    }
    moved = {day for day in now.keys() | before.keys() if now.get(day) != before.get(day)}
    if not moved:
        journal.append(spark, store, fs.new_name(), journal.COMPLETE, entry)
        return None, []

    first = min(moved)
    users = old.where(_any_of(moved)).select("user_id").unionAll(new.where(_any_of(moved)).select("user_id"))
    with fs.scratch_tables(spark) as keep:
        users = keep(users.distinct(), "users")
        later = of_users(stored.where(F.col(DAY_KEY) >= F.lit(first)), users)
        points = later.where(~mine).select("user_id", "event_time")
        points = points.unionAll(of_users(new.where(F.col(DAY_KEY) >= F.lit(first)), users).select("user_id", "event_time"))
        carry = of_users(carry_before(spark, store, first), users)
        spans = keep(session_spans(points, gap_seconds, zone, carry=carry), "spans")

        renumbered: dict[str, int] = {}
        if first <= max(stored_before, default=""):
            others = relabel(later, spans, "new_id", zone).where(F.col("new_id") != F.col("session_id"))
            others = others.groupBy(DAY_KEY).agg(F.count(F.when(~mine, 1)))
            renumbered = dict(map(tuple, others.collect()))
        days = moved | renumbered.keys()
        new = new.withColumn("session_id", F.lit(None).cast("string")).select(*STORED_COLUMNS)
        rows = stored.where(_any_of(days) & ~mine).select(*STORED_COLUMNS).unionByName(new.where(_any_of(days)))
        rows = label_by_day(rows, spans, zone, slices_of(rows.select(DAY_KEY)), ordinal=ORDINAL)
        own_id = F.coalesce(F.when(F.col(ORDINAL).isNotNull(), session_id(F.col("user_id"), F.col(ORDINAL))), "session_id")
        rows = rows.withColumn("session_id", own_id).select(*STORED_COLUMNS)

        # A day stored without session state stays so: what its other users reached is not known.
        with_state = set(day_dirs(spark, state_path(store)))
        continued = days & with_state
        state = state_of_spans(spans, STORED_SCHEMA["user_id"].dataType, zone).where(_any_of(continued | days - set(stored_before)))
        if continued:
            kept = spark.read.schema(STATE_SCHEMA).parquet(state_path(store)).where(_any_of(continued))
            state = state.unionByName(of_users(kept, users, others=True))
        stage = stage_days(rows, store, replaced=sorted(days & set(stored_before)), rebalance=False, state=state, entry=entry)
    return stage, [(d, now.get(d, (0, ""))[0], renumbered.get(d, 0)) for d in sorted(days)]


def load_export(
    spark: SparkSession,
    store: str,
    export_rows: DataFrame,
    export_name: str,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
    quarantine: str | None = None,
    action: str = "load",
    table: str | None = None,
) -> LoadResult:
    """Load (or reload) one export as a further period of the store, and of its external ``table``."""
    if quarantine is not None:
        write_quarantine(export_rows.where(F.col("event_time").isNull()), quarantine, export_name)
    staged, changes = prepare_export_load(spark, store, export_rows, export_name, gap_seconds, zone, action)
    if staged is None:
        return LoadResult(None)
    published = publish_own(spark, store, staged, table)
    if table is not None:
        sync_partitions(spark, table)
    return LoadResult(changes[0][0], published, staged.emptied_days, changes)


def withdraw_export(
    spark: SparkSession,
    store: str,
    export_name: str,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
    quarantine: str | None = None,
    table: str | None = None,
) -> LoadResult:
    """Take an export back out of the store, as though it had never been loaded.

    Equal rows that other exports delivered stay, and sessions are those of the rows that
    remain.  Days left without rows also leave the external ``table``.
    """
    nothing = spark.createDataFrame([], STORED_SCHEMA).select(*EVENT_COLUMNS)
    return load_export(spark, store, nothing, export_name, gap_seconds, zone, quarantine, "withdraw", table)


def change_report(spark: SparkSession, store: str, result: LoadResult) -> DataFrame:
    """The days that a load changed, with all of their rows now, for those who keep copies of the table."""
    rows = read_store(spark, store).where(_any_of(day for day, *_ in result.changes)).groupBy(DAY_KEY).agg(F.count("*").alias("rows"))
    changes = spark.createDataFrame(result.changes, CHANGES_SCHEMA).join(rows, DAY_KEY, "left")
    return changes.fillna(0, ["rows"]).orderBy(DAY_KEY)


def load_exports_in_order(
    spark: SparkSession,
    store: str,
    events: DataFrame,
    manifest: DataFrame,
    gap_seconds: int = DEFAULT_GAP,
    quarantine: str | None = None,
) -> list[LoadResult]:
    """Load every export of the manifest one at a time, in ``exported_at`` order.

    The manifest has one row per export, so its names are read on the driver.
    """
    names = [r[0] for r in manifest.orderBy("exported_at", "file_name").select("file_name").collect()]
    return [
        load_export(
            spark,
            store,
            events.where(F.col("export_file") == F.lit(n)),
            n,
            gap_seconds,
            quarantine=quarantine,
        )
        for n in names
    ]
