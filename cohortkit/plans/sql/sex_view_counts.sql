WITH {{cleaned_case_rows}}
SELECT sex, view, count(*) AS n_rows FROM cleaned GROUP BY sex, view
