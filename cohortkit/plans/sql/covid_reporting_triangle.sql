-- For every month's end, the state of all records is worked out anew from what had arrived by then.
WITH months AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(received_at)::TIMESTAMP) FROM case_records),
    greatest((SELECT max(received_at)::TIMESTAMP FROM case_records), (SELECT max(revised_at)::TIMESTAMP FROM case_revisions)),
    INTERVAL 1 MONTH)) AS m
),
received AS (
  SELECT m, record_id, study_time, finding FROM months JOIN case_records ON received_at::TIMESTAMP < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, record_id ORDER BY received_at DESC) = 1
),
revised AS (
  SELECT m, record_id, op, finding FROM months JOIN case_revisions ON revised_at::TIMESTAMP < m + INTERVAL 1 MONTH
  WHERE op IN ('U', 'D')
  QUALIFY row_number() OVER (PARTITION BY m, record_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT m::DATE AS report_month, date_trunc('month', study_time::TIMESTAMP)::DATE AS study_month, count(*) AS n_cases
FROM received r LEFT JOIN revised v USING (m, record_id)
WHERE study_time IS NOT NULL AND v.op IS DISTINCT FROM 'D'
  AND contains(lower(CASE WHEN v.op = 'U' THEN v.finding ELSE r.finding END), 'covid')
GROUP BY ALL
