"""Ready-to-run jobs over a folder of event tables.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``shop_events.parquet``, ``export_lines.parquet``, ``export_files.parquet``)
and returns a DataFrame.  Jobs that store data write to fresh paths under the
shared folder named by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.operators import activity, automation, calendar, exports, funnel, sessions
from sessionlake.functions.time import second_floor
from sessionlake.operators.calendar import first_rows, with_iso_week, with_local_day

DEFAULT_DAY = "20261127"
DEFAULT_BOUNDARY = "20261201"
PREVIEW_ORDER_TAIL = [
    "product_id",
    "event_type",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_session",
    "export_file",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _located_sessions(spark: SparkSession, data_dir: str, gap: int = sessions.DEFAULT_GAP) -> DataFrame:
    """Sessionized rows with local wall clock and day key (the rows a store holds)."""
    from sessionlake.sources.store import stored_rows

    return stored_rows(shop_events(spark, data_dir), gap)


# ---- local time and days -------------------------------------------------


def local_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its KST wall clock and ``yyyyMMdd`` day key."""
    return with_local_day(shop_events(spark, data_dir))


def local_day_other_zone(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Local wall clock and day key in a zone given as a parameter (daylight saving included)."""
    df = with_local_day(shop_events(spark, data_dir), zone, local_col="event_time_local")
    return df.select("event_time", "user_id", "user_session", "event_time_local", "partition_date")


def event_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its local date, ISO week-numbering year and ISO week."""
    df = with_iso_week(shop_events(spark, data_dir))
    return df.select("event_time", "user_id", "local_date", "iso_year", "week_number")


def _day_window(day: str):
    """A UTC time range that surely contains local day ``day`` in any zone
    (offsets stay within a day).  It is pushed into the Parquet scan; the exact
    day-key filter is applied after it."""
    d = F.to_timestamp_ntz(F.lit(day), F.lit("yyyyMMdd"))
    t = F.col("event_time")
    return (t >= d - F.expr("INTERVAL 1 DAY")) & (t < d + F.expr("INTERVAL 2 DAYS"))


def day_events(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All events of one local day, selected by the day key."""
    ev = shop_events(spark, data_dir).where(_day_window(day))
    return calendar.events_of_day(with_local_day(ev), day)


def day_preview(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, n: int = 20) -> DataFrame:
    """The first ``n`` events of a local day in a total, repeatable order."""
    rows = day_events(spark, data_dir, day)
    top = first_rows(rows, ["event_time", "user_id"] + PREVIEW_ORDER_TAIL, n)
    return top.select("event_time", "event_time_kst", "partition_date", "user_id", "event_type", "product_id")


def null_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without a time, quarantined: they cannot be placed on a day or in a session."""
    return sessions.null_time_rows(shop_events(spark, data_dir))


# ---- sessions --------------------------------------------------------------


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with a time plus its session ID (300-second inactivity gap)."""
    return sessions.sessionize(shop_events(spark, data_dir))


def sessionize_custom_gap(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Sessions with the inactivity gap as a parameter."""
    return sessions.sessionize(shop_events(spark, data_dir), gap_seconds=gap)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: previous event time of the same user, whole-second gap and session-start flag."""
    df = sessions.event_gaps(shop_events(spark, data_dir))
    return df.select("user_id", "event_time", "prev_event_time", "gap_seconds", "starts_session")


def session_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the running count of session starts in its user's timeline."""
    return sessions.session_ordinals(shop_events(spark, data_dir)).select(
        "user_id", "event_time", "session_ordinal"
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: user, first and last event, rows, length and local days."""
    return sessions.session_summary(_located_sessions(spark, data_dir))


def sessions_crossing_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose events fall on two or more local days."""
    return sessions.sessions_crossing_days(_located_sessions(spark, data_dir))


def session_carryover_state(spark: SparkSession, data_dir: str, boundary: str = DEFAULT_BOUNDARY) -> DataFrame:
    """Per user, the last event second and session count before a boundary day."""
    st = sessions.carryover_state(_located_sessions(spark, data_dir), boundary)
    return st.select(
        "user_id",
        second_floor("last_time").alias("last_event_second"),
        F.col("sessions").cast("long").alias("sessions"),
    )


def session_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` sessionized events in a repeatable order."""
    rows = with_local_day(sessions.sessionize(shop_events(spark, data_dir)))
    top = first_rows(rows, ["user_id", "event_time"] + PREVIEW_ORDER_TAIL, n)
    return top.select("user_id", "event_time", "event_time_kst", "session_id")


# ---- activity reports on located sessions ----------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: events, distinct users and distinct sessions."""
    return activity.daily_activity(_located_sessions(spark, data_dir))


def _located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a time and their local day, without sessions (user-only reports need none)."""
    return with_local_day(shop_events(spark, data_dir).where(F.col("event_time").isNotNull()))


def wau_by_iso_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active users keyed by ISO year and week."""
    return activity.weekly_activity(_located_events(spark, data_dir), by_iso_year=True)


def wau_sessions_by_iso_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active sessions keyed by ISO year and week."""
    return activity.weekly_activity(
        _located_sessions(spark, data_dir), users=False, sessions=True, by_iso_year=True
    )


def wau_users_and_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users and sessions in one report."""
    return activity.weekly_activity(_located_sessions(spark, data_dir), users=True, sessions=True)


def wau_day_range(
    spark: SparkSession, data_dir: str, first: str = "20261201", last: str = "20261231"
) -> DataFrame:
    """Weekly users and sessions for a range of local days; sessions come from the full history."""
    rows = calendar.events_of_days(_located_sessions(spark, data_dir), first, last)
    return activity.weekly_activity(rows, users=True, sessions=True)


def approx_wau_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active users by HyperLogLog++ distinct counting."""
    return activity.weekly_activity(_located_events(spark, data_dir), approx=True)


def approx_wau_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active sessions by HyperLogLog++ distinct counting."""
    return activity.weekly_activity(_located_sessions(spark, data_dir), users=False, sessions=True, approx=True)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day events (exact) and approximate distinct users and sessions."""
    return activity.daily_activity(_located_sessions(spark, data_dir), approx=True)


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and sessions per local calendar month."""
    return activity.monthly_activity(_located_sessions(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions (and their rows) last how long, in fixed duration buckets."""
    return activity.session_length_distribution(sessions.session_summary(_located_sessions(spark, data_dir)))


def user_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first-active ISO week, how many of its users are active in each later week."""
    return activity.weekly_retention(_located_events(spark, data_dir))


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week, how many active users are new, stay, come back or are lost."""
    return activity.weekly_growth(_located_events(spark, data_dir))


def sessions_per_user_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week, how many users have how many sessions."""
    return activity.sessions_per_user(_located_sessions(spark, data_dir))


def session_funnel_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week, how many sessions go from a view to the cart to a purchase."""
    return funnel.weekly_funnel(_located_sessions(spark, data_dir))


def viewed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products: one viewed, the other bought later in the same session."""
    return funnel.viewed_then_bought(_located_sessions(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in users' carts, with the last time that they were put there."""
    return funnel.abandoned_carts(_located_sessions(spark, data_dir))


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that keep up a pace of events that people do not."""
    return automation.automated_accounts(shop_events(spark, data_dir))


def wau_without_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users and sessions, automated accounts left out."""
    people = automation.without_automated_accounts(_located_sessions(spark, data_dir))
    return activity.weekly_activity(people, sessions=True, by_iso_year=True)


# ---- exports ---------------------------------------------------------------


def export_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: rows and how many fall before, inside or after its declared period."""
    return exports.export_period_counts(shop_events(spark, data_dir), read_table(spark, data_dir, "export_files"))


def out_of_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late or early rows: events outside the declared period of the export that delivered them."""
    return exports.out_of_period(shop_events(spark, data_dir), read_table(spark, data_dir, "export_files"))




# ---- store and catalog -----------------------------------------------------


def _fresh_store(spark: SparkSession, data_dir: str, with_state: bool = False) -> str:
    """Store all of shop_events under a new scratch path; returns the path.

    ``with_state`` also writes the per-day session state that later periods
    continue from; stores built only to be reported on do without it.
    """
    from sessionlake.sources import fs
    from sessionlake.sources.store import rows_by_day, write_days, write_events

    path = fs.scratch_path(spark, "store")
    if with_state:
        write_events(shop_events(spark, data_dir), path)
    else:
        write_days(rows_by_day(shop_events(spark, data_dir)), path, rebalance=False)
    return path


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sessionized events as Snappy Parquet day directories and read them back."""
    from sessionlake.sources.store import read_store

    return read_store(spark, _fresh_store(spark, data_dir))


def day_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day: row count and an order-independent digest of its rows."""
    from sessionlake.sources.store import day_fingerprints as fingerprints
    from sessionlake.sources.store import read_store

    return fingerprints(read_store(spark, _fresh_store(spark, data_dir)))


def publish_external_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store, publish as a partitioned external table, and report the rows it reads."""
    from sessionlake.plans.batch import new_table_name
    from sessionlake.sources.catalog import create_external_table

    name = table or new_table_name()
    create_external_table(spark, name, _fresh_store(spark, data_dir))
    return spark.table(name).agg(F.count(F.lit(1)).cast("long").alias("total"))


def table_row_count(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Input rows, rejected rows and rows the registered table reads."""
    from sessionlake.plans.batch import new_table_name, row_counts
    from sessionlake.sources.catalog import create_external_table

    name = table or new_table_name()
    create_external_table(spark, name, _fresh_store(spark, data_dir))
    return row_counts(shop_events(spark, data_dir), spark.table(name))


def recreate_external_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Drop and re-create the table over an existing store; the files survive."""
    from sessionlake.plans.batch import new_table_name
    from sessionlake.sources.catalog import create_external_table, drop_external_table

    name = table or new_table_name()
    path = _fresh_store(spark, data_dir)
    create_external_table(spark, name, path)
    drop_external_table(spark, name)
    create_external_table(spark, name, path)
    return spark.table(name).groupBy("partition_date").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def publish_hive_format_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish with zoned TIMESTAMP columns and read back the same wall-clock values."""
    from sessionlake.plans.batch import new_table_name
    from sessionlake.sources.catalog import create_zoned_time_table, read_zoned_time_table

    name = table or new_table_name()
    create_zoned_time_table(spark, name, _fresh_store(spark, data_dir))
    return read_zoned_time_table(spark, name)


def wau_by_user(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Weekly active users per ISO week number, read from the registered external table."""
    from sessionlake.plans.batch import new_table_name
    from sessionlake.sources.catalog import create_external_table

    name = table or new_table_name()
    create_external_table(spark, name, _fresh_store(spark, data_dir))
    return activity.weekly_activity(spark.table(name), users=True)


def wau_by_session(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Weekly active sessions per ISO week number, read from the registered external table."""
    from sessionlake.plans.batch import new_table_name
    from sessionlake.sources.catalog import create_external_table

    name = table or new_table_name()
    create_external_table(spark, name, _fresh_store(spark, data_dir))
    return activity.weekly_activity(spark.table(name), users=False, sessions=True)


def batch_ingest_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The whole batch on typed events, ending in the weekly users-and-sessions report."""
    from sessionlake.plans.batch import new_table_name, run_batch
    from sessionlake.sources import fs

    run = run_batch(
        spark,
        shop_events(spark, data_dir),
        fs.scratch_path(spark, "store"),
        table or new_table_name(),
        quarantine=fs.scratch_path(spark, "rejected"),
    )
    return run.report


def append_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports one at a time as further periods; return the final store."""
    from sessionlake.plans.incremental import load_exports_in_order
    from sessionlake.sources import fs
    from sessionlake.sources.store import read_store

    store = fs.scratch_path(spark, "store")
    load_exports_in_order(
        spark,
        store,
        shop_events(spark, data_dir),
        read_table(spark, data_dir, "export_files"),
        quarantine=fs.scratch_path(spark, "rejected"),
    )
    return read_store(spark, store)


def replay_export(spark: SparkSession, data_dir: str, export: str = "events-2026-12.csv") -> DataFrame:
    """Load all exports, then load one of them again; the store must not change."""
    from sessionlake.plans.incremental import load_export, load_exports_in_order
    from sessionlake.sources import fs
    from sessionlake.sources.store import read_store

    store = fs.scratch_path(spark, "store")
    ev = shop_events(spark, data_dir)
    load_exports_in_order(spark, store, ev, read_table(spark, data_dir, "export_files"))
    load_export(spark, store, ev.where(F.col("export_file") == F.lit(export)), export)
    return read_store(spark, store)


def withdraw_export(spark: SparkSession, data_dir: str, export: str = "events-2026-12.csv") -> DataFrame:
    """Load all exports, then take one of them back out of the store."""
    from sessionlake.plans import incremental
    from sessionlake.sources import fs
    from sessionlake.sources.store import read_store

    store, quarantine = fs.scratch_path(spark, "store"), fs.scratch_path(spark, "rejected")
    ev = shop_events(spark, data_dir)
    incremental.load_exports_in_order(spark, store, ev, read_table(spark, data_dir, "export_files"), quarantine=quarantine)
    incremental.withdraw_export(spark, store, export, quarantine=quarantine)
    return read_store(spark, store)


def load_change_report(spark: SparkSession, data_dir: str, export: str = "events-2026-12-resend.csv") -> DataFrame:
    """The stored days that change, and how, when one export is loaded after all others."""
    from sessionlake.plans import incremental
    from sessionlake.sources import fs

    store, ev, last = fs.scratch_path(spark, "store"), shop_events(spark, data_dir), F.col("file_name") == F.lit(export)
    incremental.load_exports_in_order(spark, store, ev, read_table(spark, data_dir, "export_files").where(~last))
    result = incremental.load_export(spark, store, ev.where(F.col("export_file") == F.lit(export)), export)
    return incremental.change_report(spark, store, result)


def wau_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly users and sessions that each export sets or changes when it is loaded."""
    from sessionlake.plans.restatements import load_with_restatements
    from sessionlake.sources import fs

    return load_with_restatements(spark, fs.scratch_path(spark, "store"), shop_events(spark, data_dir), read_table(spark, data_dir, "export_files"))


def erase_inactive_users(spark: SparkSession, data_dir: str, cutoff_day: str = "20261201") -> DataFrame:
    """A published store without the accounts that have no event since the cutoff day."""
    from sessionlake.plans.batch import new_table_name
    from sessionlake.plans.incremental import write_quarantine
    from sessionlake.plans.retention import erase_inactive_users as erase
    from sessionlake.sources import fs
    from sessionlake.sources.catalog import create_external_table

    store, quarantine, table = _fresh_store(spark, data_dir), fs.scratch_path(spark, "rejected"), new_table_name()
    write_quarantine(null_time_rejects(spark, data_dir), quarantine, "all")
    create_external_table(spark, table, store)
    erase(spark, store, cutoff_day, quarantine, table)
    return spark.table(table)


def merge_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store that holds each event once, although a resend or a later export delivers it again."""
    from sessionlake.schema import stored_schema_for
    from sessionlake.sources import fs
    from sessionlake.sources.store import read_store, rows_by_day, write_days

    merged, store = exports.merge_resent(shop_events(spark, data_dir).where(F.col("event_time").isNotNull())), fs.scratch_path(spark, "merged")
    with fs.scratch_tables(spark) as keep:
        # Finding days and sessions reads the events several times; they are merged once.
        events = keep(merged, "events")
        write_days(rows_by_day(events), store, rebalance=False)
    return read_store(spark, store, stored_schema_for(events.schema))


def report_of_table(spark: SparkSession, table: str) -> DataFrame:
    """Weekly users and sessions of an event table that exists already; the table stays as it is."""
    return activity.weekly_activity(spark.table(table), users=True, sessions=True)


# ---- CSV exports -------------------------------------------------------------


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def csv_scan_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export files read as one event table with the declared raw schema."""
    from sessionlake.sources.csv_exports import parse_exports

    return parse_exports(export_lines(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header status and an account of every line."""
    from sessionlake.sources.csv_exports import header_report

    return header_report(export_lines(spark, data_dir))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of well-headed files that cannot be parsed, for quarantine."""
    from sessionlake.sources.csv_exports import rejected_lines

    return rejected_lines(export_lines(spark, data_dir))


def csv_scan_period(spark: SparkSession, data_dir: str, month: str = "2026-12") -> DataFrame:
    """The export files of one month only, parsed like the full scan."""
    from sessionlake.sources.csv_exports import files_of_month, parse_exports

    return parse_exports(files_of_month(export_lines(spark, data_dir), month))


def csv_sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the events parsed from all export files together."""
    from sessionlake.sources.csv_exports import parse_exports

    parsed = parse_exports(export_lines(spark, data_dir)).where(F.col("event_time").isNotNull())
    rows = with_local_day(sessions.sessionize(parsed))
    return rows.select(
        "file_name", "line_no", "user_id", "event_time", "event_time_kst", "partition_date", "session_id"
    )


def batch_ingest_csv(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The whole batch from raw CSV export lines to the weekly users-and-sessions report."""
    from sessionlake.plans.batch import new_table_name, run_csv_batch
    from sessionlake.sources import fs

    run = run_csv_batch(
        spark,
        export_lines(spark, data_dir),
        fs.scratch_path(spark, "store"),
        table or new_table_name(),
        fs.scratch_path(spark, "rejected"),
    )
    return run.report


def load_csv_months(spark: SparkSession, root: str, folder: str = "exports") -> DataFrame:
    """Load the month folders of CSV files below ``root`` one after another; return the final store."""
    from sessionlake.plans.batch import new_table_name
    from sessionlake.plans.csv_months import load_csv
    from sessionlake.sources import fs
    from sessionlake.sources.store import read_store

    store, rejected, table = fs.scratch_path(spark, "store"), fs.scratch_path(spark, "rejected"), new_table_name()
    for month in fs.list_dirs(spark, f"{root}/{folder}"):
        load_csv(spark, store, root, f"{folder}/{month}", rejected, table)
    rows = read_store(spark, store).withColumnRenamed("export_file", "file_name")
    return rows.select("file_name", *[c for c in rows.columns if c not in ("file_name", "event_time_kst", "session_id", "partition_date")], "event_time_kst", "session_id", "partition_date")
