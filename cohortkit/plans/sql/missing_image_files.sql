WITH {{cleaned_case_rows}},
files_ AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, length, content,
    length <= 0 AS is_empty,
    starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.') AS is_hidden
  FROM image_files
),
names_ AS (
  SELECT file_name, bool_or(NOT is_empty AND NOT is_hidden) AS usable, bool_or(is_empty) AS empty
  FROM files_ GROUP BY file_name
)
SELECT c.record_id, c.received_at, c.filename,
  CASE WHEN n.empty THEN 'empty' WHEN n.file_name IS NOT NULL THEN 'skipped' ELSE 'absent' END AS reason
FROM cleaned c LEFT JOIN names_ n ON n.file_name = c.filename
WHERE c.filename IS NOT NULL AND NOT coalesce(n.usable, false)
