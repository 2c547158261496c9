WITH counts AS (SELECT finding, count(*) AS n_rows FROM case_records GROUP BY finding),
cleaned_ AS (
  SELECT finding, n_rows, coalesce(CASE upper(finding)
      WHEN 'COVID-19 ARDS' THEN 'COVID-19'
      WHEN 'COVID19' THEN 'COVID-19'
      WHEN 'COVID-19 PNEUMONIA' THEN 'COVID-19'
      WHEN 'COVID19 PNEUMONIA' THEN 'COVID-19'
      ELSE upper(finding) END, 'UNKNOWN') AS finding_clean
  FROM counts
)
SELECT finding, finding_clean,
  CASE WHEN contains(finding_clean, 'COVID') THEN 'COVID-19'
       WHEN contains(finding_clean, 'PNEUMONIA') THEN 'PNEUMONIA'
       ELSE finding_clean END AS finding_grouped,
  CASE WHEN contains(lower(finding_clean), 'covid') THEN 'COVID-19'
       WHEN contains(lower(finding_clean), 'pneumonia') THEN 'PNEUMONIA'
       ELSE 'OTHER' END AS finding_unified,
  n_rows
FROM cleaned_
