WITH {{cleaned_case_rows}}
SELECT age_group,
  count(*) FILTER (WHERE finding_grouped = 'COVID-19') AS covid_count,
  count(*) AS total_count,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE finding_grouped = 'COVID-19') AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS covid_percent
FROM cleaned WHERE age_group IS NOT NULL GROUP BY age_group
