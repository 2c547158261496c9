-- The stored cases as corrected, and the delivered rows, before cleaning.  Reads
-- corrected (one row per record, see apply_case_revisions) and delivered (the good
-- rows of the CSV files with their received_at) beside the stored tables.
SELECT s.* REPLACE (c.finding AS finding, c.sex AS sex, c.age AS age, c.view AS view,
  c.temperature AS temperature, c.pO2_saturation AS pO2_saturation)
FROM (
  SELECT * FROM stored
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
) s JOIN corrected c USING (record_id)
UNION ALL BY NAME
SELECT * EXCLUDE (date), CAST(coalesce(
  CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date, '%d/%m/%Y') END) AS TIMESTAMP) AS study_time
FROM delivered
