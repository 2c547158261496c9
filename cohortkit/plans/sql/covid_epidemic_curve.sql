-- COVID-19 records per day of study, with the mean over seven days and the running
-- total, for every calendar day from the first case to the last.
WITH {{cleaned_case_rows}},
latest AS (
  SELECT record_id, study_time FROM cleaned WHERE finding_grouped = 'COVID-19'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
),
days AS (
  SELECT CAST(study_time AS DATE) AS day, count(*) AS n FROM latest WHERE study_time IS NOT NULL GROUP BY ALL
),
calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days
),
curve AS (SELECT day, coalesce(n, 0) AS n_cases FROM calendar LEFT JOIN days USING (day))
SELECT day, n_cases,
  avg(n_cases) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7_days,
  CAST(sum(n_cases) OVER (ORDER BY day) AS BIGINT) AS total_cases
FROM curve
