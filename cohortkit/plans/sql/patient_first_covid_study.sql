WITH {{cleaned_case_rows}}
SELECT patientid, first_covid_study_time, record_id FROM (
  SELECT patientid, study_time AS first_covid_study_time, record_id,
    row_number() OVER (PARTITION BY patientid ORDER BY study_time, record_id) AS rn_
  FROM cleaned WHERE finding_grouped = 'COVID-19' AND study_time IS NOT NULL
) WHERE rn_ = 1
