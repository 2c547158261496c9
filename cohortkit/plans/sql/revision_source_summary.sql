WITH r AS (SELECT DISTINCT * FROM case_revisions),
classified AS (
  SELECT r.*, op NOT IN ('U', 'D') OR record_id NOT IN (SELECT record_id FROM case_records) AS aside FROM r
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, aside ORDER BY revised_at DESC, revision_id DESC) AS n FROM classified
)
SELECT source, op, count(*) AS n_revisions,
  count(*) FILTER (NOT aside AND n = 1) AS n_won,
  count(*) FILTER (NOT aside AND n > 1) AS n_superseded,
  count(*) FILTER (aside) AS n_set_aside
FROM ranked GROUP BY source, op
