"""Cleaning stored and delivered rows together, against the cleaning rules in SQL."""

from __future__ import annotations

import duckdb

from cohortkit.plans import jobs
from cohortkit.sources import csv as CSV
from cohortkit.sources.tables import metadata_exports, table_path
from tests.rowcompare import diff

COLS = ["record_id", "patientid", "sex", "age", "finding", "view", "temperature", "pO2_saturation"]

CLEAN_UNION_SQL = """
WITH both_ AS (
  SELECT record_id, patientid, sex, age, finding, view, temperature, pO2_saturation
  FROM read_parquet('{cases}')
  UNION ALL
  SELECT * FROM delivered
),
normalized AS (
  SELECT * REPLACE (
    CASE upper(finding)
      WHEN 'COVID-19 ARDS' THEN 'COVID-19' WHEN 'COVID19' THEN 'COVID-19'
      WHEN 'COVID-19 PNEUMONIA' THEN 'COVID-19' WHEN 'COVID19 PNEUMONIA' THEN 'COVID-19'
      ELSE upper(finding) END AS finding,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age)
  FROM both_
),
kept AS (SELECT * FROM normalized WHERE age IS NULL OR (age >= 0 AND age <= 120)),
sex_mode AS (SELECT sex FROM kept WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1),
filled AS (
  SELECT * REPLACE (
    coalesce(age, CAST(20 + CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 61 AS DOUBLE)) AS age,
    coalesce(sex, (SELECT sex FROM sex_mode)) AS sex,
    coalesce(finding, 'UNKNOWN') AS finding)
  FROM kept
)
SELECT *,
  CASE WHEN age < 18 THEN 'child' WHEN age < 60 THEN 'adult' ELSE 'elderly' END AS age_group,
  CASE WHEN contains(finding, 'COVID') THEN 'COVID-19' WHEN contains(finding, 'PNEUMONIA') THEN 'PNEUMONIA'
       ELSE finding END AS finding_grouped
FROM (SELECT DISTINCT * FROM filled)
"""


def test_clean_all_sources_matches_sql(spark, mid_dir):
    parsed = CSV.parse_export_records(metadata_exports(spark, mid_dir))
    delivered = CSV.good_export_rows(parsed).select(*COLS).toPandas()
    con = duckdb.connect()
    con.register("delivered", delivered)
    expected = con.execute(CLEAN_UNION_SQL.format(cases=table_path(mid_dir, "case_records"))).fetchall()
    got = jobs.clean_all_sources(spark, mid_dir)
    assert got.columns == [*COLS, "age_group", "finding_grouped"]
    problems = diff(got.collect(), expected)
    assert not problems, problems
