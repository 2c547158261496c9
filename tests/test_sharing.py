"""Shared copies of the cases: the star schema's keys, and releases without identities."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from cohortkit.operators.dimensions import extend_dimension
from cohortkit.plans import sharing
from cohortkit.plans.reference_sql import reference_sql
from cohortkit.sources.snapshots import SnapshotStore
from tests.rowcompare import diff, duckdb_rows


@pytest.fixture(params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def entries(spark, version, name):
    key, value = sharing.DIMENSIONS[name]
    return {r[value]: r[key] for r in spark.read.parquet(f"{version}/{name}").collect()}


def test_star_schema_equals_sql(spark, folder, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "star"))
    found = sharing.publish_star_schema(spark, folder, store)
    names, expected = duckdb_rows(reference_sql("_star_schema_rows"), folder)
    assert not diff(found.select(*names).collect(), expected)
    for name, (key, value) in sharing.DIMENSIONS.items():
        keys = entries(spark, store.versions(1)[0], name)
        assert sorted(keys.values()) == list(range(1, len(keys) + 1))
        assert {(r[0], r[1]) for r in found.select(value, key).collect()} == set(keys.items())


def test_keys_outlast_later_runs(spark, small_dir, mid_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "star"))
    sharing.publish_star_schema(spark, small_dir, store)
    found = sharing.publish_star_schema(spark, mid_dir, store)
    assert found.count() == duckdb_rows(f"SELECT count(*) FROM ({reference_sql('_star_schema_rows')})", mid_dir)[1][0][0]
    new, old = store.versions(2)
    for name in sharing.DIMENSIONS:
        before, after = entries(spark, old, name), entries(spark, new, name)
        assert before.items() <= after.items()
        assert sorted(after.values()) == list(range(1, len(after) + 1))


def test_null_is_a_value_of_a_dimension(spark):
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "v string")
    first = extend_dimension(rows(None, "a", "a", "A ", "A"), "v", "k")
    assert sorted(r["k"] for r in first.collect()) == [1, 2, 3, 4]
    second = extend_dimension(rows(None, "b", "a"), "v", "k", first)
    assert {tuple(r) for r in second.collect()} == {tuple(r) for r in first.collect()} | {(5, "b")}


def test_release_equals_sql(spark, folder, tmp_path):
    secret = "made up for this test"
    found = sharing.deidentified_case_release(spark, folder, secret, str(tmp_path / "release"))
    rows = duckdb_rows(reference_sql("_releasable_case_rows"), folder)[1]
    token = lambda patient: hmac.new(secret.encode(), patient.encode(), hashlib.sha256).hexdigest()
    assert rows and not diff(found.collect(), [(token(r[0]), *r[1:]) for r in rows])
    written = [p for p in (tmp_path / "release").rglob("*") if p.is_file()]
    assert written and not any(secret.encode() in p.read_bytes() for p in written)
    assert found.columns[0] == "patient_token" and "patientid" not in found.columns


def test_releases_without_a_secret_cannot_be_linked(spark, small_dir, tmp_path):
    tokens = [
        {r[0] for r in sharing.deidentified_case_release(spark, small_dir, folder=str(tmp_path)).select("patient_token").collect()} for _ in range(2)
    ]
    assert tokens[0] and not tokens[0] & tokens[1]
    with pytest.raises(ValueError):
        sharing.deidentified_case_release(spark, small_dir, "")
