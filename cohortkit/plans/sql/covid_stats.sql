WITH {{cleaned_case_rows}},
stats AS (
  SELECT CAST(sum(CASE WHEN finding_grouped = 'COVID-19' THEN 1 ELSE 0 END) AS BIGINT) AS covid_count,
         count(*) AS total_count
  FROM cleaned
)
SELECT 'COVID-19' AS diagnosis, covid_count, total_count,
  CAST(round(CAST(CAST(CAST(covid_count AS DOUBLE) / NULLIF(CAST(total_count AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS covid_percent
FROM stats
