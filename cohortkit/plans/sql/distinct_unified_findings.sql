WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT DISTINCT finding_unified FROM enriched WHERE finding_unified IS NOT NULL ORDER BY finding_unified
