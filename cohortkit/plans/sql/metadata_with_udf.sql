WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT * FROM enriched
