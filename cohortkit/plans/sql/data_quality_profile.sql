-- Per column of case_records: rows, nulls, NaNs and distinct non-null values.
SELECT 'record_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "record_id" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "record_id") AS n_distinct
FROM case_records
UNION ALL
SELECT 'patientid' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "patientid" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "patientid") AS n_distinct
FROM case_records
UNION ALL
SELECT 'offset' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "offset" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "offset") AS n_distinct
FROM case_records
UNION ALL
SELECT 'sex' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "sex" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "sex") AS n_distinct
FROM case_records
UNION ALL
SELECT 'age' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "age" IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan("age")) AS n_nan, count(DISTINCT "age") AS n_distinct
FROM case_records
UNION ALL
SELECT 'finding' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "finding" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "finding") AS n_distinct
FROM case_records
UNION ALL
SELECT 'RT_PCR_positive' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "RT_PCR_positive" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "RT_PCR_positive") AS n_distinct
FROM case_records
UNION ALL
SELECT 'survival' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "survival" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "survival") AS n_distinct
FROM case_records
UNION ALL
SELECT 'intubated' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "intubated" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "intubated") AS n_distinct
FROM case_records
UNION ALL
SELECT 'went_icu' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "went_icu" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "went_icu") AS n_distinct
FROM case_records
UNION ALL
SELECT 'temperature' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "temperature" IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan("temperature")) AS n_nan, count(DISTINCT "temperature") AS n_distinct
FROM case_records
UNION ALL
SELECT 'pO2_saturation' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "pO2_saturation" IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan("pO2_saturation")) AS n_nan, count(DISTINCT "pO2_saturation") AS n_distinct
FROM case_records
UNION ALL
SELECT 'leukocyte_count' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "leukocyte_count" IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan("leukocyte_count")) AS n_nan, count(DISTINCT "leukocyte_count") AS n_distinct
FROM case_records
UNION ALL
SELECT 'view' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "view" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "view") AS n_distinct
FROM case_records
UNION ALL
SELECT 'modality' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "modality" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "modality") AS n_distinct
FROM case_records
UNION ALL
SELECT 'study_time' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "study_time" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "study_time") AS n_distinct
FROM case_records
UNION ALL
SELECT 'received_at' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "received_at" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "received_at") AS n_distinct
FROM case_records
UNION ALL
SELECT 'location' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "location" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "location") AS n_distinct
FROM case_records
UNION ALL
SELECT 'folder' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "folder" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "folder") AS n_distinct
FROM case_records
UNION ALL
SELECT 'filename' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "filename" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "filename") AS n_distinct
FROM case_records
UNION ALL
SELECT 'clinical_notes' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "clinical_notes" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "clinical_notes") AS n_distinct
FROM case_records
UNION ALL
SELECT 'other_notes' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "other_notes" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "other_notes") AS n_distinct
FROM case_records
UNION ALL
SELECT 'Unnamed_29' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE "Unnamed_29" IS NULL) AS n_null,
  CAST(0 AS BIGINT) AS n_nan, count(DISTINCT "Unnamed_29") AS n_distinct
FROM case_records
