WITH named AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, length, hex(content[1:8]) AS start
  FROM image_files WHERE length > 0
),
formats AS (
  SELECT file_name, length,
    CASE WHEN lower(file_name) LIKE '%.png' THEN 'png' WHEN regexp_matches(lower(file_name), '\.jpe?g$') THEN 'jpeg' ELSE 'unknown' END AS named_format,
    CASE WHEN start = '89504E470D0A1A0A' THEN 'png' WHEN start LIKE 'FFD8FF%' THEN 'jpeg' ELSE 'unknown' END AS actual_format
  FROM named
)
SELECT * FROM formats WHERE named_format <> actual_format OR actual_format = 'unknown'
