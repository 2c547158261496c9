WITH {{cleaned_case_rows}}
SELECT * FROM cleaned
