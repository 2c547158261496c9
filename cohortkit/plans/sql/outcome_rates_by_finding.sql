WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT finding_unified, count(*) AS n_rows,
  count(*) FILTER (WHERE survival IN ('Y', 'N')) AS survival_known,
  count(*) FILTER (WHERE survival = 'Y') AS survival_yes,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE survival = 'Y') AS DOUBLE) / NULLIF(CAST(count(*) FILTER (WHERE survival IN ('Y', 'N')) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS survival_yes_percent,
  count(*) FILTER (WHERE intubated IN ('Y', 'N')) AS intubated_known,
  count(*) FILTER (WHERE intubated = 'Y') AS intubated_yes,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE intubated = 'Y') AS DOUBLE) / NULLIF(CAST(count(*) FILTER (WHERE intubated IN ('Y', 'N')) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS intubated_yes_percent,
  count(*) FILTER (WHERE went_icu IN ('Y', 'N')) AS icu_known,
  count(*) FILTER (WHERE went_icu = 'Y') AS icu_yes,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE went_icu = 'Y') AS DOUBLE) / NULLIF(CAST(count(*) FILTER (WHERE went_icu IN ('Y', 'N')) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS icu_yes_percent
FROM enriched WHERE finding_unified IS NOT NULL GROUP BY finding_unified
