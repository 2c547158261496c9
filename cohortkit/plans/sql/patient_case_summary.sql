WITH {{cleaned_case_rows}}
SELECT patientid, count(*) AS n_rows,
  count(*) FILTER (WHERE finding_grouped = 'COVID-19') AS n_covid,
  min(study_time) AS first_study_time, max(study_time) AS last_study_time, max(age) AS max_age
FROM cleaned GROUP BY patientid
