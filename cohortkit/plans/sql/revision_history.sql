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
),
versions AS (
  SELECT l.record_id, CAST(NULL AS BIGINT) AS revision_id, l.received_at AS valid_from, false AS is_deleted,
    l.finding, l.sex, l.age, l.view, 0 AS rank_
  FROM latest l WHERE l.record_id IN (SELECT record_id FROM valid)
  UNION ALL
  SELECT record_id, revision_id, revised_at, op = 'D',
    CASE WHEN op = 'D' THEN NULL ELSE finding END,
    CASE WHEN op = 'D' THEN NULL ELSE sex END,
    CASE WHEN op = 'D' THEN NULL ELSE age END,
    CASE WHEN op = 'D' THEN NULL ELSE view END,
    1
  FROM valid
)
SELECT record_id,
  CAST(row_number() OVER w - 1 AS INTEGER) AS version,
  revision_id, valid_from, lead(valid_from) OVER w AS valid_to, is_deleted, finding, sex, age, view
FROM versions
WINDOW w AS (PARTITION BY record_id ORDER BY rank_, valid_from, revision_id)
