WITH first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at) AS rn_ FROM case_records
  ) WHERE rn_ = 1
),
rows_ AS (
  SELECT CAST(date_trunc('month', study_time AT TIME ZONE 'UTC') AS DATE) AS month, CAST(epoch_us(received_at) - epoch_us(study_time) AS DOUBLE) / 86400000000.0 AS delay
  FROM first_rows WHERE study_time IS NOT NULL
)
SELECT month, count(*) AS n_records, count(*) FILTER (WHERE delay > 7) AS n_late, max(delay) AS max_delay_days
FROM rows_ GROUP BY month
