-- The joined star schema without its keys, which may be numbered in any order.
WITH {{cleaned_case_rows}},
{{enriched_case_rows}}
SELECT record_id, received_at, patientid, location, view, view_desc, finding, finding_grouped, finding_unified,
  study_time::TIMESTAMP::DATE AS study_day, sex, age, age_category, temperature, pO2_saturation
FROM enriched LEFT JOIN view_lookup USING (view)
