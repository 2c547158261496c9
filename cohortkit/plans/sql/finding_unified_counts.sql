WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT finding_unified, count(*) AS count FROM enriched
WHERE finding_unified IS NOT NULL GROUP BY finding_unified
ORDER BY count DESC, finding_unified
