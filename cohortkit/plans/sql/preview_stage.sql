WITH {{cleaned_case_rows}}
SELECT * FROM cleaned ORDER BY record_id, received_at LIMIT 5
