WITH {{cleaned_case_rows}}
SELECT record_id, received_at, finding,
  CASE WHEN contains(lower(finding), 'covid') THEN 'COVID-19'
       WHEN contains(lower(finding), 'pneumonia') THEN 'PNEUMONIA'
       ELSE 'OTHER' END AS finding_unified
FROM cleaned
