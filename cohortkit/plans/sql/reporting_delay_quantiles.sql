-- Quantiles of the days from study to first arrival, per location.
WITH first AS (
  SELECT location, received_at, study_time FROM case_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at) = 1
),
delays AS (
  SELECT location, (epoch_us(received_at) - epoch_us(study_time)) / 86400000000.0 AS delay
  FROM first WHERE study_time IS NOT NULL
)
SELECT location, count(*) AS n_records,
  quantile_cont(delay, 0.25) AS q25, quantile_cont(delay, 0.5) AS median,
  quantile_cont(delay, 0.75) AS q75, quantile_cont(delay, 0.95) AS q95
FROM delays GROUP BY location
