WITH {{cleaned_case_rows}}
SELECT * EXCLUDE (finding_grouped, age_group), finding_grouped, age_group FROM cleaned
WHERE finding_grouped = 'COVID-19'
