WITH {{cleaned_case_rows}}
SELECT * FROM cleaned WHERE finding_grouped = 'COVID-19'
