"""The approximate jobs on the stored tables, against exact values and their promised bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from cohortkit.functions.rules import month_start
from cohortkit.plans import jobs


def _within_rank(values, v, p, slack):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return v in values and below <= p + slack and at_or_below >= p - slack


def _groups(rows, key, col):
    out = defaultdict(list)
    for r in rows:
        x = r[col]
        if x is not None and not math.isnan(x):
            out[r[key]].append(x)
    return out


def test_age_quartiles(spark, mid_dir):
    exact = _groups(jobs.enriched_rows(spark, mid_dir).select("age_category", "age").collect(), "age_category", "age")
    got = jobs.approx_age_quantiles_by_category(spark, mid_dir).collect()
    assert {r["age_category"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["age_category"]]
        assert r["n"] == len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _within_rank(vals, r[name], p, 0.01)


def test_vital_medians(spark, mid_dir):
    rows = jobs.enriched_rows(spark, mid_dir).select("finding_unified", "temperature", "pO2_saturation").collect()
    got = jobs.approx_vital_medians_by_finding(spark, mid_dir).collect()
    for col in ("temperature", "pO2_saturation"):
        exact = _groups(rows, "finding_unified", col)
        for r in got:
            vals = exact.get(r["finding_unified"], [])
            assert r[f"n_{col}"] == len(vals)
            if vals:
                assert _within_rank(vals, r[f"median_{col}"], 0.5, 0.01)
            else:
                assert r[f"median_{col}"] is None


def _check_distinct(got, exact, key):
    assert {r[key] for r in got} == set(exact)
    for r in got:
        n_rows, patients = exact[r[key]]
        assert r["n_rows"] == n_rows
        true = len(patients)
        assert abs(r["n_patients"] - true) <= (1 if true < 20 else 0.05 * true)


def test_distinct_patients_by_location_and_month(spark, mid_dir):
    cleaned = jobs.cleaned_rows(spark, mid_dir)
    by_loc = defaultdict(lambda: [0, set()])
    for r in cleaned.filter(F.col("location").isNotNull()).select("location", "patientid").collect():
        by_loc[r[0]][0] += 1
        by_loc[r[0]][1].add(r[1])
    _check_distinct(jobs.approx_distinct_patients_by_location(spark, mid_dir).collect(), by_loc, "location")
    by_month = defaultdict(lambda: [0, set()])
    for r in cleaned.filter(F.col("study_time").isNotNull()).select(month_start("study_time").alias("m"), "patientid").collect():
        by_month[r[0]][0] += 1
        by_month[r[0]][1].add(r[1])
    _check_distinct(jobs.approx_distinct_patients_per_month(spark, mid_dir).collect(), by_month, "month")
