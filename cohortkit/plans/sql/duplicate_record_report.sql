WITH per_key AS (
  SELECT record_id, count(*) AS n_rows, min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM case_records GROUP BY record_id HAVING count(*) > 1
),
distinct_count AS (
  SELECT record_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM case_records) GROUP BY record_id
)
SELECT p.record_id, p.n_rows, d.n_distinct_rows, p.first_received_at, p.last_received_at
FROM per_key p JOIN distinct_count d ON d.record_id = p.record_id
