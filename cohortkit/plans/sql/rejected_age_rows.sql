SELECT record_id, received_at, patientid, age FROM case_records
WHERE age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120)
