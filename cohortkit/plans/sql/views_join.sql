WITH {{cleaned_case_rows}}
SELECT c.patientid, c.finding_grouped, c.view, v.view_desc
FROM cleaned c LEFT JOIN view_lookup v ON c.view = v.view
