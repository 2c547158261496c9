WITH {{cleaned_case_rows}}
SELECT * FROM (
SELECT patientid, finding_grouped, age,
  CAST(row_number() OVER (PARTITION BY finding_grouped
                          ORDER BY age DESC NULLS LAST, record_id, received_at) AS INTEGER) AS rank
FROM cleaned
) WHERE rank <= 10 AND finding_grouped IS NOT NULL
