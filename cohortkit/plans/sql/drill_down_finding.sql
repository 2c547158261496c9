WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT * FROM enriched WHERE finding_unified = 'COVID-19' ORDER BY record_id, received_at LIMIT 5
