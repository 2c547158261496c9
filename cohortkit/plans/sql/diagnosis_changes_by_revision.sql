-- Records per unified diagnosis before and after corrections; DELETED where a
-- correction removes the record.
WITH valid AS (
  SELECT DISTINCT * FROM case_revisions
  WHERE op IN ('U', 'D') AND record_id IN (SELECT record_id FROM case_records)
),
winner AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
latest AS (
  SELECT record_id, finding FROM case_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
),
texts AS (
  SELECT l.finding AS old, CASE WHEN w.op = 'U' THEN w.finding ELSE l.finding END AS new, w.op
  FROM latest l LEFT JOIN winner w USING (record_id)
)
SELECT
  CASE WHEN contains(lower(old), 'covid') THEN 'COVID-19' WHEN contains(lower(old), 'pneumonia') THEN 'PNEUMONIA' ELSE 'OTHER' END AS finding_before,
  CASE WHEN op = 'D' THEN 'DELETED' WHEN contains(lower(new), 'covid') THEN 'COVID-19' WHEN contains(lower(new), 'pneumonia') THEN 'PNEUMONIA' ELSE 'OTHER' END AS finding_after,
  count(*) AS n_records
FROM texts GROUP BY ALL
