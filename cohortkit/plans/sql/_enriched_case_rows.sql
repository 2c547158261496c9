-- Cleaned rows plus finding_unified (case-insensitive rules, OTHER by
-- default) and age_category (60 is middle).
enriched AS (
  SELECT *,
    CASE WHEN contains(lower(finding), 'covid') THEN 'COVID-19'
         WHEN contains(lower(finding), 'pneumonia') THEN 'PNEUMONIA'
         ELSE 'OTHER' END AS finding_unified,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age < 30 THEN 'young'
         WHEN age <= 60 THEN 'middle' ELSE 'old' END AS age_category
  FROM cleaned
)
