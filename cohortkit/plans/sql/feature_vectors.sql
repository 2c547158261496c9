WITH {{cleaned_case_rows}},
{{enriched_case_rows}},
label_counts AS (SELECT sex, count(*) AS count FROM enriched GROUP BY sex),
labelled AS (
  SELECT sex, count, CAST(row_number() OVER (ORDER BY count DESC, sex) - 1 AS DOUBLE) AS sex_index
  FROM label_counts WHERE sex IS NOT NULL
),
labels AS (
  SELECT * FROM labelled
  UNION ALL
  SELECT sex, count, (SELECT CAST(count(*) AS DOUBLE) FROM labelled) FROM label_counts WHERE sex IS NULL
)
SELECT e.record_id, e.received_at, [e.age, l.sex_index] AS features
FROM enriched e JOIN labels l ON e.sex IS NOT DISTINCT FROM l.sex
WHERE e.age IS NOT NULL AND l.sex_index IS NOT NULL
