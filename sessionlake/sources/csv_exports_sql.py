"""Reference SQL (DuckDB dialect) for the CSV export parser in :mod:`sessionlake.sources.csv_exports`.

Brute-force statements of the parsing rules over the ``export_lines`` view,
used to test the Spark implementation.
"""

from __future__ import annotations

import os

from sessionlake.jobs_sql import sessions_cte

with open(os.path.join(os.path.dirname(__file__), "sql", "csv_scan_declared.sql"), encoding="utf-8") as _f:
    CSV_SCAN_DECLARED = _f.read()

_HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"

_CLASSIFIED = f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM export_lines
), h AS (
  SELECT f.file_name, l.line AS header_line, coalesce(l.line = '{_HEADER}', false) AS header_ok
  FROM (SELECT DISTINCT file_name FROM export_lines) f LEFT JOIN l ON l.file_name = f.file_name AND l.line_no = 1
), d AS (
  SELECT l.file_name, l.line_no, l.line, h.header_ok FROM l JOIN h USING (file_name)
  WHERE l.line_no > 1 AND l.line <> '' AND l.line <> '{_HEADER}' AND l.line IS DISTINCT FROM h.header_line
), acc AS ({CSV_SCAN_DECLARED})"""

CSV_HEADER_CHECK = f"""{_CLASSIFIED}
SELECT h.file_name, h.header_ok,
       (SELECT count(*) FROM d WHERE d.file_name = h.file_name) AS data_lines,
       (SELECT count(*) FROM acc WHERE acc.file_name = h.file_name) AS accepted_rows,
       (SELECT count(*) FROM d WHERE d.file_name = h.file_name)
         - (SELECT count(*) FROM acc WHERE acc.file_name = h.file_name) AS rejected_rows
FROM h"""

CSV_REJECTED_LINES = f"""{_CLASSIFIED}
SELECT d.file_name, d.line_no, d.line FROM d
WHERE d.header_ok AND NOT EXISTS (
  SELECT 1 FROM acc WHERE acc.file_name = d.file_name AND acc.line_no = d.line_no)"""

CSV_SCAN_2026_12 = f"SELECT * FROM ({CSV_SCAN_DECLARED}) WHERE starts_with(file_name, 'exports/2026-12/')"

_CSV_EVENTS = f"""(SELECT file_name, line_no, event_time, event_type, product_id, category_id, category_code,
        brand, price, user_id, user_session, file_name AS export_file FROM ({CSV_SCAN_DECLARED}))"""

CSV_SESSIONIZE = f"""{sessions_cte(source=_CSV_EVENTS)}
SELECT file_name, line_no, user_id, event_time, event_time_kst, partition_date, session_id FROM s"""

BATCH_INGEST_CSV = f"""{sessions_cte(source=_CSV_EVENTS)}
SELECT CAST(weekofyear(CAST(event_time_kst AS DATE)) AS INTEGER) AS week_number,
       min(CAST(event_time_kst AS DATE)) AS start_date, max(CAST(event_time_kst AS DATE)) AS end_date,
       count(DISTINCT user_id) AS wau_user_id, count(DISTINCT session_id) AS wau_session_id
FROM s GROUP BY 1 ORDER BY 1"""

LOAD_CSV_MONTHS = f"""{sessions_cte(source=_CSV_EVENTS)}
SELECT file_name, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       event_time_kst, session_id, partition_date
FROM s"""
