WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT finding_unified, count(*) AS n_rows,
  count(*) FILTER (WHERE RT_PCR_positive = 'Y') AS n_pcr_positive,
  count(*) FILTER (WHERE RT_PCR_positive = 'N') AS n_pcr_negative,
  count(*) FILTER (WHERE RT_PCR_positive = 'Unclear') AS n_pcr_unclear,
  count(*) FILTER (WHERE RT_PCR_positive IS NULL) AS n_pcr_missing,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE RT_PCR_positive = 'Y') AS DOUBLE) / NULLIF(CAST(count(*) FILTER (WHERE RT_PCR_positive IN ('Y', 'N')) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS confirmed_percent
FROM enriched WHERE finding_unified IS NOT NULL GROUP BY finding_unified
