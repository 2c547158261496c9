-- Cleaned case rows, as CTEs over case_records: the blank-header column
-- dropped; finding upper-cased and its COVID-19 synonyms rewritten; NaN age
-- as null; impossible ages dropped; a missing age hashed from record_id into
-- [20, 80]; a missing sex set to the mode of the kept rows (ties to the
-- smallest); a missing finding UNKNOWN; whole-row duplicates collapsed; then
-- age_group and finding_grouped.
normalized AS (
  SELECT * EXCLUDE ("Unnamed_29") REPLACE (
    CASE upper(finding)
      WHEN 'COVID-19 ARDS' THEN 'COVID-19'
      WHEN 'COVID19' THEN 'COVID-19'
      WHEN 'COVID-19 PNEUMONIA' THEN 'COVID-19'
      WHEN 'COVID19 PNEUMONIA' THEN 'COVID-19'
      ELSE upper(finding) END AS finding,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age)
  FROM case_records
),
kept AS (
  SELECT * FROM normalized WHERE age IS NULL OR (age >= 0 AND age <= 120)
),
sex_mode AS (
  SELECT sex FROM kept WHERE sex IS NOT NULL
  GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1
),
filled AS (
  SELECT * REPLACE (
    coalesce(age, CAST(20 + CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 61 AS DOUBLE)) AS age,
    coalesce(sex, (SELECT sex FROM sex_mode)) AS sex,
    coalesce(finding, 'UNKNOWN') AS finding)
  FROM kept
),
cleaned AS (
  SELECT *,
    CASE WHEN age < 18 THEN 'child' WHEN age < 60 THEN 'adult' ELSE 'elderly' END AS age_group,
    CASE WHEN contains(finding, 'COVID') THEN 'COVID-19'
         WHEN contains(finding, 'PNEUMONIA') THEN 'PNEUMONIA'
         ELSE finding END AS finding_grouped
  FROM (SELECT DISTINCT * FROM filled)
)
