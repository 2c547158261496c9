WITH {{cleaned_case_rows}},
files_ AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, length, content,
    length <= 0 AS is_empty,
    starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.') AS is_hidden
  FROM image_files
)
SELECT c.record_id, c.received_at, c.filename, f.length, md5(f.content) AS content_md5
FROM cleaned c JOIN files_ f ON f.file_name = c.filename
WHERE NOT f.is_empty AND NOT f.is_hidden
