WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT finding_unified,
  avg(CASE WHEN isnan(age) THEN NULL ELSE age END) AS mean_age,
  avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS mean_temperature,
  avg(CASE WHEN isnan(pO2_saturation) THEN NULL ELSE pO2_saturation END) AS mean_pO2_saturation
FROM enriched WHERE finding_unified IS NOT NULL GROUP BY finding_unified
