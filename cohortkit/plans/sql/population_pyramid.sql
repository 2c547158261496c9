WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT age_category,
  -count(*) FILTER (WHERE sex = 'F') AS female,
  count(*) FILTER (WHERE sex = 'M') AS male
FROM enriched WHERE age_category IS NOT NULL GROUP BY age_category
