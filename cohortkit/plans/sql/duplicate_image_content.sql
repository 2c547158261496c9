WITH files_ AS (
  SELECT regexp_extract(path, '[^/]*$') AS file_name, length, content,
    length <= 0 AS is_empty,
    starts_with(regexp_extract(path, '[^/]*$'), '_') OR starts_with(regexp_extract(path, '[^/]*$'), '.') AS is_hidden
  FROM image_files
)
SELECT md5(content) AS content_md5, length, count(*) AS n_files, list_sort(list(file_name)) AS file_names
FROM files_ WHERE NOT is_empty
GROUP BY content, length HAVING count(*) >= 2
