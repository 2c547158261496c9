"""Studies against plain Python: regression, matching and monthly reports."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from cohortkit.operators.matching import match_within
from cohortkit.operators.regression import fit_logistic
from cohortkit.operators.reporting import reporting_triangle
from cohortkit.plans import studies
from tests.rowcompare import duckdb_rows


def most_pairs(cases, controls, fits):
    """Size of the largest matching, by augmenting paths."""
    partner = {}

    def place(case, tried):
        for control in controls:
            if control not in tried and fits(case, control):
                tried.add(control)
                if control not in partner or place(partner[control], tried):
                    partner[control] = case
                    return True
        return False

    return sum(place(case, set()) for case in cases)


def close(a, b):
    return a[1:3] == b[1:3] and abs(a[3] - b[3]) <= 5


@pytest.mark.parametrize("seed", range(3))
def test_matching_is_as_large_as_possible(spark, seed):
    rng = random.Random(seed)
    person = lambda kind, i: (f"{kind}{i}", rng.choice("MF"), rng.choice(["a", "b", "B"]), rng.choice([rng.randint(0, 60), rng.random() * 60]) * 1.0)
    cases, controls = [person("case", i) for i in range(60)], [person("control", i) for i in range(50)]
    schema = "id string, sex string, place string, age double"
    found = match_within(spark.createDataFrame(cases, schema), spark.createDataFrame(controls, schema), ["sex", "place"], "age", 5.0, "id").collect()
    by_id = {c[0]: c for c in cases + controls}
    pairs = [(by_id[r["id"]], by_id[r["matched_id"]]) for r in found if r["matched_id"]]
    assert sorted(r["id"] for r in found) == sorted(c[0] for c in cases)
    assert all(close(a, b) for a, b in pairs) and len({b for _, b in pairs}) == len(pairs)
    assert len(pairs) == most_pairs(cases, controls, close)


def test_nobody_to_match(spark):
    schema = "id string, sex string, age double"
    cases, none = spark.createDataFrame([("x", "F", 3.0)], schema), spark.createDataFrame([], schema)
    assert [tuple(r) for r in match_within(cases, none, ["sex"], "age", 5.0, "id").collect()] == [("F", 3.0, "x", None, None)]
    assert match_within(none, cases, ["sex"], "age", 5.0, "id").isEmpty()


@pytest.fixture(params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


LATEST = "SELECT * FROM case_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1"
USABLE = "age BETWEEN 0 AND 120 AND sex IN ('M', 'F')"


def test_covid_patients_get_controls(spark, folder):
    sql = f"""
      WITH r AS (SELECT *, coalesce(contains(lower(finding), 'covid'), false) AS covid FROM ({LATEST}) WHERE patientid <> 'ANON')
      SELECT patientid, sex, location, age, covid FROM r
      WHERE {USABLE} AND location IS NOT NULL AND (covid OR patientid NOT IN (SELECT patientid FROM r WHERE covid))
      QUALIFY row_number() OVER (PARTITION BY patientid ORDER BY record_id) = 1"""
    people = duckdb_rows(sql, folder)[1]
    cases, controls = [p[:4] for p in people if p[4]], {p[0]: p[:4] for p in people if not p[4]}
    rows = [tuple(r) for r in studies.matched_covid_controls(spark, folder).collect()]
    assert sorted(r[:4] for r in rows) == sorted(cases)
    pairs = [(r[:4], controls[r[4]]) for r in rows if r[4] is not None]
    assert pairs and all(close(a, b) for a, b in pairs) and all(controls[r[4]][3] == r[5] for r in rows if r[4] is not None)
    groups = defaultdict(lambda: ([], []))
    for p in people:
        groups[p[1:3]][0 if p[4] else 1].append(p[:4])
    assert len(pairs) == len({b for _, b in pairs}) == sum(most_pairs(a, b, close) for a, b in groups.values())


def plain_fit(x, y):
    """Newton's method on single rows, with half a squared coefficient as penalty on all but the first."""
    b, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge
        b = b + np.linalg.solve(curvature, x.T @ (y - p) - ridge @ b)
    return b, np.sqrt(np.diag(np.linalg.inv(curvature)))


def test_death_odds_equal_numpy(spark, folder):
    known = f"{USABLE} AND survival IN ('Y', 'N') AND went_icu IN ('Y', 'N') AND contains(lower(finding), 'covid')"
    sql = f"SELECT 1, age / 10, sex = 'M', went_icu = 'Y', survival = 'N' FROM ({LATEST}) WHERE {known}"
    data = np.array(duckdb_rows(sql, folder)[1], dtype=float)
    b, s = plain_fit(data[:, :4], data[:, 4])
    rows = studies.covid_death_odds_ratios(spark, folder).collect()
    assert [r["term"] for r in rows] == ["age_10_years", "male", "icu"] and {r["n_records"] for r in rows} == {len(data)}
    found = [[r["odds_ratio"], r["ci_low"], r["ci_high"]] for r in rows]
    np.testing.assert_allclose(found, np.exp(np.stack([b, b - 1.96 * s, b + 1.96 * s], axis=1))[1:], rtol=1e-9)


def test_regression_with_parted_or_single_outcomes(spark):
    rows = spark.createDataFrame([(float(i), int(i > 500)) for i in range(1000)], "x double, y int")
    fit = fit_logistic(rows, ["x"], "y")
    p = 1 / (1 + np.exp(-(fit.coefficients[0] + fit.coefficients[1] * np.arange(1000.0))))
    left = np.arange(1000) > 500
    assert abs((left - p).sum()) < 1e-6 and abs((left - p) @ np.arange(1000.0) - fit.coefficients[1]) < 1e-4
    assert fit_logistic(rows.where("y = 1"), ["x"], "y") is None
    assert fit_logistic(rows.where("x < 0"), ["x"], "y") is None


def test_reports_of_past_months_stay(spark):
    day = lambda text: datetime.fromisoformat(text)
    cases = [
        (1, day("2020-01-05"), day("2020-01-03"), True),
        (2, day("2020-03-02"), day("2020-01-31"), True),
        (2, day("2020-05-02"), day("2020-02-01"), True),
        (3, day("2020-01-09"), None, True),
    ]
    revisions = [(10, 1, "D", day("2020-04-01"), False), (11, 2, "U", day("2020-02-01"), True), (12, 1, "x", day("2020-02-01"), False)]
    c_schema = "record_id bigint, received_at timestamp, study_time timestamp, is_case boolean"
    r_schema = "revision_id bigint, record_id bigint, op string, revised_at timestamp, is_case boolean"

    def report(until):
        c, r = [x for x in cases if x[1] < until], [x for x in revisions if x[3] < until]
        found = reporting_triangle(spark.createDataFrame(c, c_schema), spark.createDataFrame(r, r_schema), "is_case").collect()
        return {(x["report_month"].month, x["study_month"].month): x["n_cases"] for x in found}

    whole = report(day("2021-01-01"))
    assert whole == {(1, 1): 1, (2, 1): 1, (3, 1): 2, (4, 1): 1, (5, 2): 1}
    assert report(day("2020-04-01")) == {k: n for k, n in whole.items() if k[0] < 4}
