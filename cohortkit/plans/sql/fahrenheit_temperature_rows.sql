SELECT record_id, received_at, temperature,
  CAST(round(CAST(CAST((temperature - 32.0) * 5.0 / 9.0 AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS temperature_celsius
FROM case_records WHERE temperature >= 95 AND temperature <= 106
