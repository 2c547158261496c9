WITH distinct_revisions AS (SELECT DISTINCT * FROM case_revisions),
classified AS (
  SELECT r.*,
    CASE WHEN r.op NOT IN ('U', 'D') THEN 'bad_op'
         WHEN NOT EXISTS (SELECT 1 FROM case_records c WHERE c.record_id = r.record_id) THEN 'unknown_record'
    END AS reason
  FROM distinct_revisions r
),
valid AS (SELECT * FROM classified WHERE reason IS NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn_ FROM case_records
  ) WHERE rn_ = 1
)
SELECT revision_id, record_id, op, reason FROM classified WHERE reason IS NOT NULL
