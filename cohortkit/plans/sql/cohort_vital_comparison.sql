WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT age_category,
  CASE WHEN finding_unified = 'COVID-19' THEN 'COVID-19' ELSE 'OTHER' END AS cohort,
  count(*) AS n_rows,
  avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS mean_temperature,
  avg(CASE WHEN isnan(pO2_saturation) THEN NULL ELSE pO2_saturation END) AS mean_pO2_saturation
FROM enriched GROUP BY ALL
