"""The day-partitioned event store: Snappy Parquet in ``partition_date=yyyyMMdd``
directories.

Writes use dynamic partition overwrite, so writing a set of days replaces
exactly those day directories and leaves every other day alone; Spark
commits the new directories only after all tasks finish.  Rows are
gathered by day before writing so each day ends in a few files instead of
one file per upstream task.  Sessionized rows come gathered from
:func:`rows_by_day`, which shuffles them once for both; others are rebalanced.

Replacing a day deletes its old files before the new ones move in, so a job that
stops there would lose the day.  Rewrites of stored days therefore go through a
stage: the new days are written under ``_publish`` in the store, recorded as
ready, and only then copied over the old ones.  Whatever next changes the store
first finishes a publish that was left ready (:func:`finish_publishes`).  One job
at a time may change a store.

Reads always pass the stored schema, so ``partition_date`` stays a string
instead of being inferred as a number.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.time import KST, local_time
from sessionlake.functions.ids import row_hash, session_id
from sessionlake.operators.calendar import with_local_day
from sessionlake.operators.sessions import DEFAULT_GAP, label_by_day, session_spans, sessionize
from sessionlake.schema import DAY_KEY, STORED_COLUMNS, STORED_SCHEMA, stored_schema_for
from sessionlake.sources import catalog, fs, journal

COMPRESSION = "snappy"
# Per-day session state lives beside the day directories; the leading
# underscore hides it from Parquet readers and from partition discovery.
STATE_DIR = "_session_state"
STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("last_time", T.TimestampNTZType()),
        T.StructField("sessions", T.LongType()),
        T.StructField(DAY_KEY, T.StringType()),
    ]
)
PUBLISH_DIR = "_publish"
# Stages written by earlier versions keep the session ordinal, from which the session state of their days follows.
ORDINAL = "session_ordinal"
STAGED_SCHEMA = T.StructType(
    [f for f in STORED_SCHEMA.fields if f.name != DAY_KEY]
    + [T.StructField(ORDINAL, T.LongType()), STORED_SCHEMA[DAY_KEY]]
)
# Most rows of a day that are gathered in one task, about.
SLICE_ROWS = 1_000_000
# Target size of one compacted file.
COMPACT_FILE_BYTES = 128 * 1024 * 1024


def stored_rows(events: DataFrame, gap_seconds: int = DEFAULT_GAP, zone: str = KST) -> DataFrame:
    """The rows a batch stores: every event with a time, its local wall clock
    and day key, and its session over the whole batch, in stored column order."""
    return sessionize_located(with_local_day(events.where(F.col("event_time").isNotNull()), zone), gap_seconds)


def slices_of(days: DataFrame) -> int:
    """Into how many tasks the rows of a day go, for rows that have their day, by the largest day."""
    largest = days.groupBy(DAY_KEY).count().agg(F.max("count")).first()[0] or 0
    return -(-largest // SLICE_ROWS) or 1


def rows_by_day(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP,
    zone: str = KST,
    spans: DataFrame | None = None,
) -> DataFrame:
    """The rows of :func:`stored_rows`, gathered by day for :func:`write_days` without ``rebalance``.

    A first pass over the event times finds the largest day, so that days are cut into as
    many files as they need.  ``spans`` are the sessions of the events, if they are known already.
    """
    spans = session_spans(events, gap_seconds, zone) if spans is None else spans
    slices = slices_of(with_local_day(events.where(F.col("event_time").isNotNull()), zone))
    rows = label_by_day(events, spans, zone, slices, ordinal=ORDINAL)
    rows = rows.withColumn("event_time_kst", local_time("event_time", zone))
    rows = rows.withColumn("session_id", session_id(F.col("user_id"), F.col(ORDINAL)))
    own = [c for c in events.columns if c not in STORED_COLUMNS and c != ORDINAL]
    cols = [c for c in STORED_COLUMNS if c in rows.columns] + own
    return rows.select(*cols)


def write_events(events: DataFrame, path: str, gap_seconds: int = DEFAULT_GAP, zone: str = KST) -> None:
    """Store a whole batch of events: its day directories and their session
    state, so that later periods can continue it without reading history."""
    from sessionlake.operators.sessions import session_state

    write_days(rows_by_day(events, gap_seconds, zone), path, rebalance=False)
    write_state(session_state(events, gap_seconds, zone), path)


def sessionize_located(located: DataFrame, gap_seconds: int = DEFAULT_GAP) -> DataFrame:
    """Stored rows from events already located on their days."""
    sess = sessionize(located, gap_seconds)
    cols = [c for c in STORED_COLUMNS if c in sess.columns] + [
        c for c in sess.columns if c not in STORED_COLUMNS
    ]
    return sess.select(*cols)


def write_days(rows: DataFrame, path: str, rebalance: bool = True) -> None:
    """Write rows into their day directories, replacing only the days present in ``rows``.

    ``rebalance=False`` skips the shuffle by day, for rows that are laid out by day
    already: those of :func:`rows_by_day`, and staged ones that are published.
    """
    (
        (rows.hint("rebalance", DAY_KEY) if rebalance else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(DAY_KEY)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """The stored rows, or an empty frame with the stored schema when the path does not exist."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_days(spark: SparkSession, path: str, schema: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Days whose directory holds at least one row.

    An empty or file-less day directory is not a stored day, so a partial
    write is redone.  Only the partition column is requested, so the scan
    reads file footers, not data pages.
    """
    return read_store(spark, path, schema).select(DAY_KEY).distinct()


def pending_days(batch_rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Days of a located batch that the store does not hold yet, with their row counts.

    Both sides are reduced to one row per day before the anti join.
    """
    per_day = (
        batch_rows.where(F.col(DAY_KEY).isNotNull()).groupBy(DAY_KEY).agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_day.join(stored_days(spark, path), DAY_KEY, "left_anti")


@dataclass
class WriteResult:
    written_days: list[str]

    @property
    def nothing_to_write(self) -> bool:
        return not self.written_days


def resumable_write(
    batch_rows: DataFrame, spark: SparkSession, path: str, day_rows: DataFrame | None = None, rebalance: bool = True
) -> WriteResult:
    """Store only the days of the batch that are not stored yet; do nothing when none are.

    The day list is calendar-sized metadata, so it is brought to the driver to
    decide whether to write and to build the day filter.  Sessions must have
    been computed over the whole batch before this call, so days written now
    and days stored earlier agree.  ``day_rows``, the same rows located on
    their days but not sessionized, lets the day list skip the sessions.  On
    a path without any day yet every day is pending, so the batch is
    written whole and the written days are read from the directory listing.
    ``rebalance`` is that of :func:`write_days`.
    """
    finish_publishes(spark, path)
    if not day_dirs(spark, path):
        write_days(batch_rows, path, rebalance)
        return WriteResult(day_dirs(spark, path))
    require_store_schema(spark, path, batch_rows.schema)
    source = day_rows if day_rows is not None else batch_rows
    days = sorted(r[DAY_KEY] for r in pending_days(source, spark, path).select(DAY_KEY).collect())
    if not days:
        return WriteResult([])
    write_days(batch_rows.where(F.col(DAY_KEY).isin(days)), path, rebalance)
    return WriteResult(days)


def nothing_to_write(batch_rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """One row: whether every day of the batch is already a stored day with rows."""
    pend = pending_days(batch_rows, spark, path)
    return pend.agg((F.count(F.lit(1)) == 0).alias("nothing_to_write"))


def day_fingerprints(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per day: row count and an order-independent digest of the day's rows.

    The digest is the sum, as a wide decimal, of two independent 64-bit row
    hashes (nulls count as values), so it depends only on the multiset of
    rows: any file layout or row order gives the same value, and an added,
    removed or changed row changes it with overwhelming likelihood.  Summing
    is a partial aggregate, so a large day never gathers in one task.
    """
    cols = columns or [c for c in rows.columns if c != DAY_KEY]
    h1 = row_hash(cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("sessionlake"), row_hash(cols)).cast("decimal(38,0)")
    g = rows.groupBy(DAY_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h1).alias("__h1"),
        F.sum(h2).alias("__h2"),
    )
    return g.select(
        DAY_KEY,
        "rows",
        F.concat_ws(":", F.col("__h1").cast("string"), F.col("__h2").cast("string")).alias("digest"),
    )


def audit_days(source_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Status of every day in the source or the store: ``ok``, ``mismatch``, ``missing`` or ``extra``.

    Compares per-day fingerprints, so each side is reduced to one row per day
    before the full outer join.
    """
    cols = [c for c in STORED_COLUMNS if c != DAY_KEY]
    src = day_fingerprints(source_rows, cols).select(
        DAY_KEY, F.col("rows").alias("source_rows"), F.col("digest").alias("source_digest")
    )
    sto = day_fingerprints(stored, cols).select(
        DAY_KEY, F.col("rows").alias("stored_rows"), F.col("digest").alias("stored_digest")
    )
    j = src.join(sto, DAY_KEY, "full_outer")
    status = (
        F.when(F.col("stored_rows").isNull(), F.lit("missing"))
        .when(F.col("source_rows").isNull(), F.lit("extra"))
        .when(
            (F.col("source_rows") == F.col("stored_rows")) & (F.col("source_digest") == F.col("stored_digest")),
            F.lit("ok"),
        )
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        DAY_KEY,
        status.alias("status"),
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
    )


def repair_days(source_rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Audit the store against the source and rewrite its ``missing`` and ``mismatch`` days.

    ``ok`` and ``extra`` days are not touched.  The source must hold whole
    local days sessionized over their full history, or a rewrite would
    replace good data with wrong session IDs.  Returns the audit taken before
    the repair; the audit holds one row per day, so it is collected and
    returned as a fixed frame that does not change when the store does.
    """
    finish_publishes(spark, path)
    audit_rows = audit_days(source_rows, read_store(spark, path)).collect()
    bad = sorted(r[DAY_KEY] for r in audit_rows if r["status"] in ("missing", "mismatch"))
    if bad:
        publish_own(spark, path, stage_days(source_rows.where(F.col(DAY_KEY).isin(bad)), path))
    schema = T.StructType(
        [
            T.StructField(DAY_KEY, T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("source_rows", T.LongType()),
            T.StructField("stored_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame([tuple(r) for r in audit_rows], schema)


def store_column_types(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Every data column present in any file of the store, with its Spark type name.

    The file schemas are merged by Spark (a distributed footer read); the day
    key comes from directory names and is always reported as a string.
    """
    merged = spark.read.option("mergeSchema", "true").option("basePath", path).parquet(path).schema
    cols = [(f.name, f.dataType.simpleString()) for f in merged.fields if f.name != DAY_KEY]
    return cols + [(DAY_KEY, "string")]


def _schema_matches(spark: SparkSession, path: str, expected: T.StructType) -> list[tuple[str, str, bool]]:
    want = {f.name: f.dataType.simpleString() for f in expected.fields}
    return [(name, dtype, want.get(name) == dtype) for name, dtype in store_column_types(spark, path)]


def check_store_schema(spark: SparkSession, path: str, expected: T.StructType = STORED_SCHEMA) -> DataFrame:
    """Columns of the store with ``matches``: name and type equal to what the job writes."""
    return spark.createDataFrame(
        _schema_matches(spark, path, expected), "column_name string, data_type string, matches boolean"
    )


def require_store_schema(spark: SparkSession, path: str, rows_schema: T.StructType | None = None) -> None:
    """Refuse to add to a store whose files do not have the columns and types the job writes."""
    expected = stored_schema_for(rows_schema) if rows_schema is not None else STORED_SCHEMA
    stored = _schema_matches(spark, path, expected)
    bad = [f"{n} {t}" for n, t, ok in stored if not ok]
    bad += [f"{n} is missing" for n in expected.names if n not in {name for name, _, _ in stored}]
    if bad:
        raise ValueError(f"store at {path} does not match the stored schema: {', '.join(bad)}")


def compact_days(
    spark: SparkSession,
    path: str,
    days: list[str] | None = None,
    target_bytes: int = COMPACT_FILE_BYTES,
    table: str | None = None,
) -> list[str]:
    """Rewrite stored days as few files each: ``ceil(bytes / target_bytes)`` files
    per day (128 MB by default).

    Rows are spread over each day's file count by a row hash, and the day
    table that drives it holds one row per stored day.  The new files are
    staged before any day is replaced, so a stopped compaction loses nothing, and
    readers of an external ``table`` over the store see every day whole meanwhile.
    Returns the days rewritten.
    """
    finish_publishes(spark, path)
    all_days = [d.split("=", 1)[1] for d in fs.list_dirs(spark, path) if d.startswith(DAY_KEY + "=")]
    todo = sorted(set(all_days) & set(days)) if days is not None else all_days
    if not todo:
        return []
    plan = [
        (d, max(1, -(-fs.dir_bytes(spark, f"{path}/{DAY_KEY}={d}") // target_bytes))) for d in todo
    ]
    files = spark.createDataFrame(plan, f"{DAY_KEY} string, __files int")
    rows = read_store(spark, path).where(F.col(DAY_KEY).isin(todo))
    cols = [c for c in rows.columns if c != DAY_KEY]
    spread = rows.join(F.broadcast(files), DAY_KEY).withColumn(
        "__slot", F.pmod(row_hash(cols), F.col("__files"))
    )
    total = sum(n for _, n in plan)
    out = spread.repartition(total, DAY_KEY, "__slot").drop("__files", "__slot")
    publish_own(spark, path, stage_days(out, path, rebalance=False), table)
    return todo


@dataclass
class Stage:
    """New content of some days of a store, complete and ready to publish."""

    name: str
    days: list[str]
    emptied_days: list[str]
    has_ordinal: bool
    has_state: bool = False
    # What the journal notes about the load that made this stage.
    entry: dict[str, Any] | None = None


def _stage_path(store: str, name: str) -> str:
    return f"{store}/{PUBLISH_DIR}/{name}"


def stage_days(
    rows: DataFrame,
    store: str,
    replaced: list[str] | None = None,
    rebalance: bool = True,
    state: DataFrame | None = None,
    entry: dict[str, Any] | None = None,
) -> Stage:
    """Write ``rows`` beside the days of the store and record them as ready to publish.

    Days in ``replaced`` that get no new rows will hold none afterwards.  ``state`` is
    the session state of the staged days.  With an ``entry``, the journal shows the load
    as unfinished until all days are published.
    """
    spark, name = rows.sparkSession, uuid.uuid4().hex
    path = _stage_path(store, name)
    write_days(rows, path, rebalance)
    days = day_dirs(spark, path)
    if state is not None:
        write_state(state, path)
    stage = Stage(name, days, sorted(set(replaced or []) - set(days)), ORDINAL in rows.columns, state is not None, entry)
    fs.write_text(spark, f"{path}.ready", json.dumps(asdict(stage)))
    if entry is not None:
        journal.append(spark, store, name, journal.UNFINISHED, entry)
    return stage


def publish(spark: SparkSession, store: str, stage: Stage, days: list[str] | None = None) -> list[str]:
    """Replace store days by their staged content (all staged days, or ``days``).

    The staged files are laid out by day, so they are copied without another
    shuffle.  Publishing again gives the same store.  Returns the days with rows.
    """
    wanted = set(stage.days + stage.emptied_days if days is None else days)
    todo = [d for d in stage.days if d in wanted]
    if todo:
        schema = STAGED_SCHEMA if stage.has_ordinal else STORED_SCHEMA
        rows = read_store(spark, _stage_path(store, stage.name), schema).where(F.col(DAY_KEY).isin(todo))
        write_days(rows.drop(ORDINAL), store, rebalance=False)
        if stage.has_ordinal:
            write_state(state_of_rows(rows, ORDINAL), store)
        if stage.has_state:
            staged = spark.read.schema(STATE_SCHEMA).parquet(state_path(_stage_path(store, stage.name)))
            write_state(staged.where(F.col(DAY_KEY).isin(todo)), store)
    for d in (d for d in stage.emptied_days if d in wanted):
        empty = spark.createDataFrame([], STORED_SCHEMA).drop(DAY_KEY)
        empty.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{store}/{DAY_KEY}={d}")
        no_state = spark.createDataFrame([], STATE_SCHEMA).drop(DAY_KEY)
        no_state.write.mode("overwrite").parquet(f"{state_path(store)}/{DAY_KEY}={d}")
    return todo


def publish_own(spark: SparkSession, store: str, stage: Stage, table: str | None = None) -> list[str]:
    """Publish a stage made in this run, then remove its record and its files.

    While days of the store are replaced, an external ``table`` over it reads their new
    rows from the stage, so whoever queries it sees each day whole, old or new.
    """
    if table is not None:
        catalog.point_days(spark, table, stage.days, _stage_path(store, stage.name))
    days = publish(spark, store, stage)
    if table is not None:
        catalog.point_days(spark, table, stage.days, store)
    if stage.entry is not None:
        journal.append(spark, store, stage.name, journal.COMPLETE, stage.entry)
    path = _stage_path(store, stage.name)
    fs.remove_own(spark, f"{path}.ready", made_by_us=True)
    fs.remove_own(spark, path, made_by_us=True)
    return days


def finish_publishes(spark: SparkSession, store: str) -> None:
    """Complete what a stopped run had staged for the store but not fully published.

    The files of that run are kept; a ``.done`` file beside them tells that they
    are no longer needed.
    """
    names = fs.list_files(spark, f"{store}/{PUBLISH_DIR}")
    for name in (n.removesuffix(".ready") for n in names if n.endswith(".ready")):
        if f"{name}.done" not in names:
            record = spark.read.text(f"{_stage_path(store, name)}.ready", wholetext=True).first()[0]
            stage = Stage(**json.loads(record))
            publish(spark, store, stage)
            if stage.entry is not None:
                journal.append(spark, store, name, journal.COMPLETE, stage.entry)
            fs.write_text(spark, f"{_stage_path(store, name)}.done", "")


def clear_finished_copies(spark: SparkSession, store: str) -> None:
    """Empty the copies of days that stopped jobs left behind and later ones finished."""
    for name in fs.list_dirs(spark, f"{store}/{PUBLISH_DIR}"):
        spark.createDataFrame([], STORED_SCHEMA).write.mode("overwrite").parquet(_stage_path(store, name))


def state_path(store: str) -> str:
    return f"{store}/{STATE_DIR}"


def state_of_rows(rows: DataFrame, ordinal: str = "session_ordinal") -> DataFrame:
    """Per-day session state from sessionized rows that carry their ordinal:
    a partial aggregate to one row per active user-day."""
    from sessionlake.functions.time import second_floor

    g = rows.groupBy(DAY_KEY, "user_id").agg(F.max("event_time").alias("__t"), F.max(ordinal).alias("sessions"))
    return g.select(DAY_KEY, "user_id", second_floor("__t").alias("last_time"), F.col("sessions").cast("long"))


def write_state(state: DataFrame, store: str) -> None:
    """Write per-day session state for the days present in ``state``, replacing only those days."""
    (
        state.select(*STATE_SCHEMA.names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(DAY_KEY)
        .parquet(state_path(store))
    )


def day_dirs(spark: SparkSession, path: str) -> list[str]:
    """Day keys of the day directories under ``path`` (a metadata listing)."""
    prefix = DAY_KEY + "="
    return sorted(d[len(prefix):] for d in fs.list_dirs(spark, path) if d.startswith(prefix))


def carry_before(spark: SparkSession, store: str, before_day: str) -> DataFrame:
    """Each user's last event time and session count before ``before_day``.

    When every stored day before it has its session state, this reads the
    state (one row per active user-day; ordinals never decrease, so the
    latest values are maxima).  Otherwise it falls back to aggregating the
    stored rows of those days.
    """
    from sessionlake.operators.sessions import carryover_state

    history = [d for d in day_dirs(spark, store) if d < before_day]
    with_state = set(day_dirs(spark, state_path(store)))
    if all(d in with_state for d in history):
        if not history:
            return spark.createDataFrame([], "user_id bigint, last_time timestamp_ntz, sessions bigint")
        st = spark.read.schema(STATE_SCHEMA).parquet(state_path(store)).where(F.col(DAY_KEY) < F.lit(before_day))
        return st.groupBy("user_id").agg(F.max("last_time").alias("last_time"), F.max("sessions").alias("sessions"))
    return carryover_state(read_store(spark, store), before_day)
