WITH {{cleaned_case_rows}},
{{enriched_case_rows}},
counts AS (
  SELECT CAST(date_trunc('month', study_time AT TIME ZONE 'UTC') AS DATE) AS month, finding_unified, count(*) AS n_rows
  FROM enriched WHERE study_time IS NOT NULL GROUP BY ALL
)
SELECT month, finding_unified, n_rows,
  CAST(round(CAST(CAST(CAST(n_rows AS DOUBLE) / NULLIF(CAST(sum(n_rows) OVER (PARTITION BY month) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS share_percent
FROM counts
