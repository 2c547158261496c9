WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT finding_unified, age_category, sex,
  CAST(3 - grouping(finding_unified) - grouping(age_category) - grouping(sex) AS INTEGER) AS level,
  count(*) AS n_rows
FROM enriched GROUP BY ROLLUP (finding_unified, age_category, sex)
