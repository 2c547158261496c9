WITH {{cleaned_case_rows}},
seq_ AS (
  SELECT record_id, received_at, patientid, study_time,
    CAST(row_number() OVER w AS INTEGER) AS seq,
    lag(study_time) OVER w AS prev_
  FROM cleaned WHERE study_time IS NOT NULL
  WINDOW w AS (PARTITION BY patientid ORDER BY study_time, record_id, received_at)
)
SELECT record_id, received_at, patientid, study_time, seq,
  CAST(epoch_us(study_time) - epoch_us(prev_) AS DOUBLE) / 86400000000.0 AS days_since_previous
FROM seq_
