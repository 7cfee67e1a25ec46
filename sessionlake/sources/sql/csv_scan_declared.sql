-- Accepted rows of well-headed export files, typed to the raw event schema.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM export_lines
), h AS (
  SELECT file_name, line AS header_line FROM l WHERE line_no = 1
), ok AS (
  SELECT file_name FROM h
  WHERE header_line = 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session'
), d AS (
  SELECT l.file_name, l.line_no, l.line FROM l JOIN ok USING (file_name)
  WHERE l.line_no > 1 AND l.line <> ''
    AND l.line <> 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session'
    AND regexp_full_match(l.line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){8}')
), f AS (
  SELECT file_name, line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS a FROM d
), u AS (
  SELECT file_name, line_no,
    list_transform(a, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x)-1], '""', '"')
                                 WHEN x = '' THEN NULL ELSE x END) AS v
  FROM f
), p AS (
  SELECT file_name, line_no, v,
    CASE WHEN regexp_full_match(v[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?( UTC)?')
         THEN TRY_CAST(replace(v[1], ' UTC', '') AS TIMESTAMP) END AS event_time,
    CASE WHEN regexp_full_match(v[3], '[+-]?\d+') THEN TRY_CAST(v[3] AS INTEGER) END AS product_id,
    CASE WHEN regexp_full_match(v[4], '[+-]?\d+') THEN TRY_CAST(v[4] AS BIGINT) END AS category_id,
    CASE WHEN regexp_full_match(v[7], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(v[7] AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(v[8], '[+-]?\d+') THEN TRY_CAST(v[8] AS BIGINT) END AS user_id
  FROM u
)
SELECT file_name, line_no, event_time, v[2] AS event_type, product_id, category_id,
       v[5] AS category_code, v[6] AS brand, price, user_id, v[9] AS user_session
FROM p
WHERE (v[1] IS NULL OR event_time IS NOT NULL) AND (v[3] IS NULL OR product_id IS NOT NULL)
  AND (v[4] IS NULL OR category_id IS NOT NULL) AND (v[7] IS NULL OR price IS NOT NULL)
  AND (v[8] IS NULL OR user_id IS NOT NULL)
