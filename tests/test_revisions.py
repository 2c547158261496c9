"""Revision validation, merge and history on small frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortkit.operators import revisions as V
from cohortkit.plans import tablejobs

T0 = dt.datetime(2021, 1, 1)


def _ts(days):
    return T0 + dt.timedelta(days=days)


# Invented case rows and revisions for the test.
CASES = [
    (1, "P1", _ts(0), "A", "F", 30.0, "PA", 37.0, 90.0),
    (1, "P1", _ts(5), "A2", "F", 31.0, "PA", 37.0, 90.0),
    (2, "P2", _ts(1), "B", "M", 40.0, "AP", None, None),
    (3, "P3", _ts(2), "C", None, 50.0, None, 38.0, 95.0),
]
CASE_SCHEMA = ("record_id long, patientid string, received_at timestamp, finding string, sex string, "
               "age double, view string, temperature double, pO2_saturation double")
REV_SCHEMA = ("revision_id long, record_id long, op string, revised_at timestamp, finding string, sex string, "
              "age double, view string, temperature double, pO2_saturation double, source string")
REVS = [
    (10, 1, "U", _ts(10), "X", None, 32.0, "L", None, None, "manual_review"),
    (11, 1, "U", _ts(10), "Y", "M", 33.0, "L", 36.0, 91.0, None),
    (11, 1, "U", _ts(10), "Y", "M", 33.0, "L", 36.0, 91.0, None),
    (12, 2, "D", _ts(3), None, None, None, None, None, None, "site_resubmission"),
    (13, 2, "U", _ts(2), "B2", "M", 41.0, "AP", None, None, None),
    (14, 3, "u", _ts(9), "C2", None, None, None, None, None, None),
    (15, 9, "U", _ts(9), "Z", None, None, None, None, None, None),
    (16, 3, "X", _ts(9), "C3", None, None, None, None, None, None),
]


def _frames(spark):
    cases = spark.createDataFrame(CASES, CASE_SCHEMA)
    revs = spark.createDataFrame(REVS, REV_SCHEMA)
    classified = V.classify_revisions(revs, cases.select("record_id"))
    return cases, classified


def test_invalid_revisions_and_reasons(spark):
    _, classified = _frames(spark)
    bad = {r["revision_id"]: r["reason"] for r in classified.filter(F.col("reason").isNotNull()).collect()}
    assert bad == {14: "bad_op", 15: "unknown_record", 16: "bad_op"}
    assert classified.count() == 7


def test_merge_latest_revision_wins_and_delete_removes(spark):
    cases, classified = _frames(spark)
    valid = classified.filter(F.col("reason").isNull())
    state = V.merge_revisions(V.current_cases(cases), valid)
    live = {r["record_id"]: r for r in V.live_rows(state).collect()}
    assert set(live) == {1, 3}
    assert (live[1]["finding"], live[1]["sex"], live[1]["revision_id"]) == ("Y", "M", 11)
    assert live[1]["received_at"] == _ts(5)
    assert (live[3]["finding"], live[3]["revision_id"]) == ("C", None)
    again = V.merge_revisions(state, valid)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_older_revision_does_not_override_and_newer_revives_a_delete(spark):
    cases, classified = _frames(spark)
    valid = classified.filter(F.col("reason").isNull())
    state = V.merge_revisions(V.current_cases(cases), valid)
    later = spark.createDataFrame(
        [(20, 1, "U", _ts(1), "OLD", None, None, None, None, None, None),
         (21, 2, "U", _ts(30), "BACK", "F", 42.0, "PA", None, None, None)],
        REV_SCHEMA,
    )
    live = {r["record_id"]: r for r in V.live_rows(V.merge_revisions(state, later)).collect()}
    assert live[1]["finding"] == "Y"
    assert live[2]["finding"] == "BACK" and live[2]["revision_id"] == 21


def test_history_versions_and_intervals(spark):
    cases, classified = _frames(spark)
    valid = classified.filter(F.col("reason").isNull())
    hist = V.revision_history(cases, valid).orderBy("record_id", "version").collect()
    rec2 = [(r["version"], r["revision_id"], r["valid_from"], r["valid_to"], r["is_deleted"]) for r in hist if r["record_id"] == 2]
    assert rec2 == [(0, None, _ts(1), _ts(2), False), (1, 13, _ts(2), _ts(3), False), (2, 12, _ts(3), None, True)]
    rec1 = [(r["version"], r["revision_id"]) for r in hist if r["record_id"] == 1]
    assert rec1 == [(0, None), (1, 10), (2, 11)]
    assert all(r["record_id"] != 3 for r in hist)


def test_later_calls_merge_only_new_revisions(spark, tmp_path, monkeypatch):
    """Equal results whether revisions come at once, in two calls, or are taken back."""
    spark.createDataFrame(CASES, CASE_SCHEMA).write.parquet(f"{tmp_path}/case_records.parquet")
    merged = []
    merge = tablejobs.merge_case_revisions
    monkeypatch.setattr(tablejobs, "merge_case_revisions", lambda table, new, folder: (merged.append(new.count()), merge(table, new, folder)))

    def apply(revisions):
        spark.createDataFrame(revisions, REV_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/case_revisions.parquet")
        return sorted(map(tuple, tablejobs.apply_case_revisions(spark, str(tmp_path)).collect()), key=repr)

    first = apply(REVS[:2])
    assert apply(REVS[:2]) == first and merged == [2]
    whole = apply(REVS)
    assert merged == [2, sum(r not in REVS[:2] for r in REVS)]
    assert apply(REVS[:2]) == first and apply(REVS[::-1]) == whole
