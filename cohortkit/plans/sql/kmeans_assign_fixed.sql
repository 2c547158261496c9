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
),
scored AS (
  SELECT e.record_id, e.received_at, e.age, l.sex_index,
    (e.age - 25) * (e.age - 25) + l.sex_index * l.sex_index AS d0,
    (e.age - 50) * (e.age - 50) + l.sex_index * l.sex_index AS d1,
    (e.age - 75) * (e.age - 75) + l.sex_index * l.sex_index AS d2
  FROM enriched e JOIN labels l ON e.sex IS NOT DISTINCT FROM l.sex
)
SELECT record_id, received_at, age, sex_index,
  CAST(CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS prediction
FROM scored
