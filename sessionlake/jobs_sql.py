"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`sessionlake.jobs` return.

Each constant is a self-contained query over the tables registered as views
under their own names (``shop_events``, ``export_files``, ``export_lines``).
They are brute-force statements of the semantics, used to test the Spark
jobs; they are not used to compute anything.  Korea Standard Time is a fixed
+9 hours over the data's dates.
"""

from __future__ import annotations

EVENT_COLS = (
    "event_time, event_type, product_id, category_id, category_code, brand, price, "
    "user_id, user_session, export_file"
)
STORED_COLS = EVENT_COLS + ", event_time_kst, session_id, partition_date"


def sessions_cte(gap: int = 300, source: str = "shop_events", extra: str = "") -> str:
    """CTE ``s``: events with a time, their KST clock, day key, session ordinal and ID."""
    return f"""
WITH t AS (
  SELECT * FROM {source} WHERE event_time IS NOT NULL
), p AS (
  SELECT DISTINCT user_id, event_time FROM t
), g AS (
  SELECT user_id, event_time,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev_event_time
  FROM p
), g2 AS (
  SELECT *, CAST(epoch(date_trunc('second', event_time)) AS BIGINT)
            - CAST(epoch(date_trunc('second', prev_event_time)) AS BIGINT) AS gap_seconds
  FROM g
), o AS (
  SELECT *, CAST(sum(CASE WHEN gap_seconds IS NULL OR gap_seconds >= {gap} THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS BIGINT)
            AS session_ordinal
  FROM g2
), s AS (
  SELECT t.*, t.event_time + INTERVAL 9 HOUR AS event_time_kst,
         strftime(t.event_time + INTERVAL 9 HOUR, '%Y%m%d') AS partition_date,
         md5(concat_ws('_', CAST(o.user_id AS VARCHAR), CAST(o.session_ordinal AS VARCHAR))) AS session_id,
         o.session_ordinal, o.prev_event_time, o.gap_seconds{extra}
  FROM t JOIN o ON t.user_id IS NOT DISTINCT FROM o.user_id AND t.event_time = o.event_time
)"""


def _weekly(measures: str, by_year: bool = False, where: str = "") -> str:
    year = "CAST(isoyear(CAST(event_time_kst AS DATE)) AS INTEGER) AS iso_year, " if by_year else ""
    group = "1, 2" if by_year else "1"
    return f"""{sessions_cte()}
SELECT {year}CAST(weekofyear(CAST(event_time_kst AS DATE)) AS INTEGER) AS week_number,
       min(CAST(event_time_kst AS DATE)) AS start_date,
       max(CAST(event_time_kst AS DATE)) AS end_date,
       {measures}
FROM s {where} GROUP BY {group} ORDER BY {group}"""


USERS = "count(DISTINCT user_id) AS wau_user_id"
SESSIONS = "count(DISTINCT session_id) AS wau_session_id"

SESSIONIZE = f"{sessions_cte()}\nSELECT {EVENT_COLS}, session_id FROM s"
SESSIONIZE_GAP_1800 = f"{sessions_cte(1800)}\nSELECT {EVENT_COLS}, session_id FROM s"
SESSION_ORDINALS = f"{sessions_cte()}\nSELECT user_id, event_time, session_ordinal FROM s"
STORED_ROWS = f"{sessions_cte()}\nSELECT {STORED_COLS} FROM s"

EVENT_GAPS = f"""{sessions_cte(extra=", row_number() OVER (PARTITION BY t.user_id, t.event_time) AS rn")}
SELECT user_id, event_time,
       CASE WHEN rn = 1 THEN prev_event_time ELSE event_time END AS prev_event_time,
       CASE WHEN rn = 1 THEN gap_seconds ELSE 0 END AS gap_seconds,
       CAST(CASE WHEN rn = 1 AND (gap_seconds IS NULL OR gap_seconds >= 300) THEN 1 ELSE 0 END AS INTEGER)
         AS starts_session
FROM s"""

LOCAL_DAY_EVENTS = """
SELECT *, event_time + INTERVAL 9 HOUR AS event_time_kst,
       strftime(event_time + INTERVAL 9 HOUR, '%Y%m%d') AS partition_date
FROM shop_events"""

LOCAL_DAY_NEW_YORK = """
WITH l AS (
  SELECT event_time, user_id, user_session,
         timezone('America/New_York', timezone('UTC', event_time)) AS event_time_local
  FROM shop_events
)
SELECT event_time, user_id, user_session, event_time_local,
       strftime(event_time_local, '%Y%m%d') AS partition_date
FROM l"""

EVENT_WEEKS = """
SELECT event_time, user_id, CAST(event_time + INTERVAL 9 HOUR AS DATE) AS local_date,
       CAST(isoyear(CAST(event_time + INTERVAL 9 HOUR AS DATE)) AS INTEGER) AS iso_year,
       CAST(weekofyear(CAST(event_time + INTERVAL 9 HOUR AS DATE)) AS INTEGER) AS week_number
FROM shop_events"""

DAY_EVENTS_20261127 = f"SELECT * FROM ({LOCAL_DAY_EVENTS}) WHERE partition_date = '20261127'"

DAY_PREVIEW_20261127 = f"""
SELECT event_time, event_time_kst, partition_date, user_id, event_type, product_id
FROM ({DAY_EVENTS_20261127})
ORDER BY event_time NULLS FIRST, user_id NULLS FIRST, product_id NULLS FIRST, event_type NULLS FIRST,
         category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
         user_session NULLS FIRST, export_file NULLS FIRST
LIMIT 20"""

NULL_TIME_REJECTS = "SELECT * FROM shop_events WHERE event_time IS NULL"

SESSION_PREVIEW = f"""{sessions_cte()}
SELECT user_id, event_time, event_time_kst, session_id FROM s
ORDER BY user_id NULLS FIRST, event_time NULLS FIRST, product_id NULLS FIRST, event_type NULLS FIRST,
         category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST,
         user_session NULLS FIRST, export_file NULLS FIRST
LIMIT 5"""

SESSION_SUMMARY = f"""{sessions_cte()}
SELECT session_id, user_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS events,
       CAST(epoch(date_trunc('second', max(event_time))) AS BIGINT)
         - CAST(epoch(date_trunc('second', min(event_time))) AS BIGINT) AS duration_seconds,
       min(partition_date) AS first_day, max(partition_date) AS last_day
FROM s GROUP BY session_id, user_id"""

SESSIONS_CROSSING_MIDNIGHT = f"""{sessions_cte()}
SELECT session_id, user_id, min(partition_date) AS first_day, max(partition_date) AS last_day,
       count(DISTINCT partition_date) AS days, count(*) AS events
FROM s GROUP BY session_id, user_id HAVING count(DISTINCT partition_date) >= 2"""

SESSION_CARRYOVER_20261201 = f"""{sessions_cte()}
SELECT user_id, date_trunc('second', max(event_time)) AS last_event_second,
       count(DISTINCT session_id) AS sessions
FROM s WHERE partition_date < '20261201' GROUP BY user_id"""

DAILY_ACTIVE_USERS = f"""{sessions_cte()}
SELECT partition_date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions
FROM s GROUP BY 1 ORDER BY 1"""

WAU_BY_USER = _weekly(USERS)
WAU_BY_SESSION = _weekly(SESSIONS)
WAU_USERS_AND_SESSIONS = _weekly(f"{USERS}, {SESSIONS}")
WAU_BY_ISO_YEAR = _weekly(USERS, by_year=True)
WAU_SESSIONS_BY_ISO_YEAR = _weekly(SESSIONS, by_year=True)
WAU_DECEMBER_2026 = _weekly(f"{USERS}, {SESSIONS}", where="WHERE partition_date BETWEEN '20261201' AND '20261231'")

EXPORT_FILE_COUNTS = """
SELECT f.file_name, count(e.export_file) AS rows,
       count(e.export_file) FILTER (WHERE e.event_time IS NULL) AS null_time_rows,
       count(e.export_file) FILTER (WHERE e.event_time < f.period_start) AS before_period,
       count(e.export_file) FILTER (WHERE e.event_time >= f.period_start AND e.event_time < f.period_end) AS in_period,
       count(e.export_file) FILTER (WHERE e.event_time >= f.period_end) AS after_period
FROM export_files f LEFT JOIN shop_events e ON e.export_file = f.file_name
GROUP BY f.file_name"""

OUT_OF_PERIOD_ROWS = f"""
SELECT {", ".join("e." + c.strip() for c in EVENT_COLS.split(","))}, f.period_start, f.period_end,
       CASE WHEN e.event_time < f.period_start THEN 'before' ELSE 'after' END AS side
FROM shop_events e JOIN export_files f ON e.export_file = f.file_name
WHERE e.event_time IS NOT NULL AND (e.event_time < f.period_start OR e.event_time >= f.period_end)"""

TABLE_ROW_COUNT = """
SELECT count(*) AS input_rows, count(*) FILTER (WHERE event_time IS NULL) AS rejected_rows,
       count(event_time) AS table_rows
FROM shop_events"""

PUBLISH_TOTAL = "SELECT count(event_time) AS total FROM shop_events"

ROWS_PER_DAY = f"SELECT partition_date, count(*) AS rows FROM ({LOCAL_DAY_EVENTS}) WHERE event_time IS NOT NULL GROUP BY 1"

MONTHLY_ACTIVE_USERS = f"""{sessions_cte()}
SELECT strftime(CAST(event_time_kst AS DATE), '%Y-%m') AS month,
       min(CAST(event_time_kst AS DATE)) AS start_date, max(CAST(event_time_kst AS DATE)) AS end_date,
       count(DISTINCT user_id) AS mau_user_id, count(DISTINCT session_id) AS mau_session_id
FROM s GROUP BY 1 ORDER BY 1"""

SESSION_LENGTH_DISTRIBUTION = f"""
WITH d AS ({SESSION_SUMMARY})
SELECT CAST(CASE WHEN duration_seconds >= 3600 THEN 3600 WHEN duration_seconds >= 1800 THEN 1800
                 WHEN duration_seconds >= 900 THEN 900 WHEN duration_seconds >= 300 THEN 300
                 WHEN duration_seconds >= 60 THEN 60 WHEN duration_seconds >= 1 THEN 1 ELSE 0 END AS BIGINT)
         AS bucket_start_seconds,
       count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events
FROM d GROUP BY 1 ORDER BY 1"""

USER_RETENTION_BY_WEEK = """
WITH w AS (
  SELECT DISTINCT user_id,
         isoyear(CAST(event_time + INTERVAL 9 HOUR AS DATE)) * 100
           + weekofyear(CAST(event_time + INTERVAL 9 HOUR AS DATE)) AS wk
  FROM shop_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), f AS (SELECT user_id, min(wk) AS cohort FROM w GROUP BY user_id)
SELECT CAST(cohort // 100 AS INTEGER) AS cohort_iso_year, CAST(cohort % 100 AS INTEGER) AS cohort_week,
       CAST(wk // 100 AS INTEGER) AS iso_year, CAST(wk % 100 AS INTEGER) AS week_number,
       count(*) AS users
FROM w JOIN f USING (user_id) GROUP BY cohort, wk ORDER BY cohort, wk"""


# ---- stores changed by loads, withdrawals and retention ------------------------

_LOADED = "SELECT * FROM shop_events WHERE export_file IN (SELECT file_name FROM export_files)"


def _stored(rows: str) -> str:
    """The rows that a store holds when ``rows`` are all that was loaded."""
    return f"SELECT * FROM ({sessions_cte(source=f'({rows})')} SELECT {STORED_COLS} FROM s)"


WITHDRAWN_DECEMBER = _stored(f"{_LOADED} AND export_file <> 'events-2026-12.csv'")

CHANGES_BY_RESEND = f"""
WITH after_ AS ({_stored(_LOADED)}),
before_ AS (SELECT DISTINCT user_id, event_time, session_id FROM ({_stored(f"{_LOADED} AND export_file <> 'events-2026-12-resend.csv'")})),
d AS (
  SELECT a.partition_date, count(*) FILTER (a.export_file = 'events-2026-12-resend.csv') AS added_rows,
         count(*) FILTER (a.export_file <> 'events-2026-12-resend.csv' AND a.session_id <> b.session_id) AS renumbered_rows, count(*) AS rows
  FROM after_ a LEFT JOIN before_ b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.event_time = b.event_time GROUP BY 1
)
SELECT * FROM d WHERE added_rows + renumbered_rows > 0 ORDER BY 1"""

ACTIVE_SINCE_DECEMBER = f"""
WITH r AS ({_stored("SELECT * FROM shop_events")})
SELECT * FROM r WHERE user_id IS NULL OR user_id IN (SELECT user_id FROM r WHERE partition_date >= '20261201')"""

_DELIVERED = EVENT_COLS.removesuffix(", export_file")
MERGED_RESENDS = f"""{sessions_cte(source=f'''(
  SELECT {_DELIVERED}, unnest(range(max(copies))) AS nth
  FROM (SELECT {_DELIVERED}, count(*) AS copies FROM shop_events GROUP BY {_DELIVERED}, export_file) GROUP BY {_DELIVERED})''')}
SELECT {_DELIVERED}, event_time_kst, session_id, partition_date FROM s"""

WAU_BEFORE_LAST_EXPORT = f"""
SELECT CAST(weekofyear(CAST(event_time_kst AS DATE)) AS INTEGER) AS week_number,
       min(CAST(event_time_kst AS DATE)) AS start_date, max(CAST(event_time_kst AS DATE)) AS end_date, {USERS}, {SESSIONS}
FROM ({_stored(f"{_LOADED} AND export_file <> (SELECT file_name FROM export_files ORDER BY exported_at DESC, file_name DESC LIMIT 1)")})
GROUP BY 1 ORDER BY 1"""


# ---- reports on users, sessions and products ------------------------------------

_ISO = "CAST(isoyear(CAST({0} AS DATE)) AS INTEGER) AS iso_year, CAST(weekofyear(CAST({0} AS DATE)) AS INTEGER) AS week_number"
_STEPS = f"{sessions_cte()}, e AS (SELECT *, lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS step FROM s)"

WEEKLY_USER_GROWTH = f"""
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_time + INTERVAL 9 HOUR) AS DATE) AS w
  FROM shop_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), k AS (SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS w FROM a), f AS (
  SELECT a.w, user_id, min(b.w) AS first, bool_or(b.w = a.w - 7) AS stays FROM a JOIN a b USING (user_id) GROUP BY 1, 2
), n AS (SELECT w, count(*) AS n, count(*) FILTER (first = w) AS new, count(*) FILTER (stays) AS stay FROM f GROUP BY 1)
SELECT {_ISO.format("k.w")}, coalesce(n.n, 0) AS active_users, coalesce(n.new, 0) AS new_users, coalesce(n.stay, 0) AS retained_users,
       coalesce(n.n - n.new - n.stay, 0) AS returning_users, coalesce(l.n, 0) - coalesce(n.stay, 0) AS lost_users
FROM k LEFT JOIN n ON n.w = k.w LEFT JOIN n l ON l.w = k.w - 7 ORDER BY k.w"""

SESSIONS_PER_USER_WEEK = f"""{sessions_cte()}, u AS (
  SELECT {_ISO.format("event_time_kst")}, user_id, count(DISTINCT session_id) AS sessions, count(*) AS events
  FROM s WHERE user_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT iso_year, week_number, sessions, count(*) AS users, CAST(sum(events) AS BIGINT) AS events FROM u GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

SESSION_FUNNEL_BY_WEEK = f"""{_STEPS}, v AS (
  SELECT session_id, min(event_time_kst) AS t0, min(event_time) FILTER (step = 'view') AS v FROM e GROUP BY 1
), c AS (
  SELECT v.*, (SELECT min(event_time) FROM e WHERE e.session_id = v.session_id AND step = 'cart' AND event_time >= v) AS c FROM v
), done AS (
  SELECT c.*, EXISTS (FROM e WHERE e.session_id = c.session_id AND step = 'purchase' AND event_time >= c) AS p FROM c)
SELECT {_ISO.format("t0")}, count(*) AS sessions, count(v) AS viewed, count(c) AS carted, count(*) FILTER (p) AS purchased
FROM done GROUP BY 1, 2 ORDER BY 1, 2"""

VIEWED_THEN_BOUGHT = f"""{_STEPS}, x AS (SELECT * FROM e WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS viewed_product_id, b.product_id AS bought_product_id, count(DISTINCT a.session_id) AS sessions,
       any_value(n.n) AS viewing_sessions
FROM x a JOIN x b ON a.session_id = b.session_id AND a.product_id <> b.product_id AND b.event_time >= a.event_time
JOIN (SELECT product_id, count(DISTINCT session_id) AS n FROM x WHERE step = 'view' GROUP BY 1) n ON n.product_id = a.product_id
WHERE a.step = 'view' AND b.step = 'purchase' GROUP BY 1, 2"""

ABANDONED_CARTS = f"""{_STEPS}, x AS (SELECT * FROM e WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT user_id, product_id, max(event_time) AS last_cart_time, arg_max(session_id, event_time) AS session_id FROM x WHERE step = 'cart' GROUP BY 1, 2)
SELECT * FROM c WHERE NOT EXISTS (
  FROM x WHERE x.user_id = c.user_id AND x.product_id = c.product_id AND step IN ('purchase', 'remove_from_cart') AND event_time >= last_cart_time)"""

AUTOMATED_ACCOUNTS = """
WITH m AS (
  SELECT user_id, date_trunc('minute', event_time) AS minute, count(*) AS n FROM shop_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT user_id, CAST(sum(n) AS BIGINT) AS events, count(*) AS active_minutes, count(*) FILTER (n >= 5) AS fast_minutes, max(n) AS most_in_a_minute
FROM m GROUP BY 1 HAVING count(*) >= 20 AND count(*) FILTER (n >= 5) >= 0.5 * count(*)"""

WAU_WITHOUT_AUTOMATED_ACCOUNTS = f"""{sessions_cte()}
SELECT {_ISO.format("event_time_kst")}, min(CAST(event_time_kst AS DATE)) AS start_date, max(CAST(event_time_kst AS DATE)) AS end_date, {USERS}, {SESSIONS}
FROM s WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM ({AUTOMATED_ACCOUNTS})) GROUP BY 1, 2 ORDER BY 1, 2"""

# Every load's store is sessionized from all rows loaded until then.
WAU_RESTATEMENTS = f"""
WITH f AS (SELECT file_name, row_number() OVER (ORDER BY exported_at, file_name) AS load FROM export_files),
t AS (
  SELECT l.load, l.file_name, user_id, event_time
  FROM shop_events JOIN f ON export_file = f.file_name JOIN f l ON l.load >= f.load WHERE event_time IS NOT NULL
), g AS (
  SELECT *, epoch(date_trunc('second', event_time))
            - epoch(date_trunc('second', lag(event_time) OVER (PARTITION BY load, user_id ORDER BY event_time))) AS gap FROM t
), s AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap >= 300) OVER (PARTITION BY load, user_id ORDER BY event_time) AS ordinal FROM g
), w AS (
  SELECT load, file_name, {_ISO.format("event_time + INTERVAL 9 HOUR")}, count(DISTINCT user_id) AS users,
         count(DISTINCT concat_ws('_', user_id, ordinal)) AS sessions
  FROM s GROUP BY ALL
), b AS (SELECT *, lag(users) OVER x AS users_before, lag(sessions) OVER x AS sessions_before FROM w WINDOW x AS (PARTITION BY iso_year, week_number ORDER BY load))
SELECT file_name, iso_year, week_number, users_before, users, sessions_before, sessions FROM b
WHERE users IS DISTINCT FROM users_before OR sessions IS DISTINCT FROM sessions_before ORDER BY load, iso_year, week_number"""
