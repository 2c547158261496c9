-- Rows of the shared release, with patientid where the release has a token.
WITH {{cleaned_case_rows}},
{{enriched_case_rows}},
hidden AS (
  SELECT e.* REPLACE (CASE WHEN g.n >= 5 THEN e.location END AS location)
  FROM enriched e JOIN (
    SELECT age_category, sex, location, count(DISTINCT patientid) AS n FROM enriched GROUP BY ALL
  ) g ON e.age_category = g.age_category AND e.sex IS NOT DISTINCT FROM g.sex AND e.location IS NOT DISTINCT FROM g.location
)
SELECT h.patientid, h.age_category, h.sex, h.location, year(study_time::TIMESTAMP) AS study_year, finding_unified, view, temperature, pO2_saturation
FROM hidden h JOIN (
  SELECT age_category, sex, location FROM hidden GROUP BY ALL HAVING count(DISTINCT patientid) >= 5
) g ON h.age_category = g.age_category AND h.sex IS NOT DISTINCT FROM g.sex AND h.location IS NOT DISTINCT FROM g.location
