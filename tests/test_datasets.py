"""Published datasets: refreshes against SQL, differences against plain Python, and stopped runs."""

from __future__ import annotations

import math

import duckdb
import pytest

from cohortkit.operators.changes import changed_rows
from cohortkit.plans import datasets, jobs
from cohortkit.plans.reference_sql import reference_sql
from cohortkit.sources import csv as CSV
from cohortkit.sources import tables
from cohortkit.sources.catalog import lookup_table, query_sql
from cohortkit.sources.snapshots import SnapshotStore
from tests.rowcompare import diff, duckdb_rows


@pytest.fixture(params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def csv_folder(spark, folder, tmp_path):
    (tmp_path / "csv").mkdir()
    for row in tables.metadata_exports(spark, folder).toLocalIterator():
        (tmp_path / "csv" / row["file_name"]).write_text(row["content"], encoding="utf-8", newline="")
    return str(tmp_path / "csv")


def delivered_rows(spark, folder, path):
    exports = tables.metadata_exports(spark, folder)
    good = CSV.good_export_rows(CSV.parse_export_records(exports))
    times = exports.select("file_name", exports["exported_at"].alias("received_at"))
    good.join(times, "file_name").drop("file_name").write.parquet(path)


def test_clean_raw_csv_equals_sql(spark, folder, csv_folder, tmp_path):
    delivered_rows(spark, folder, f"{tmp_path}/delivered")
    found = datasets.clean_raw_csv(spark, csv_folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW case_records AS SELECT * EXCLUDE (received_at), NULL AS \"Unnamed_29\" FROM read_parquet('{tmp_path}/delivered/*.parquet')")
    names = ", ".join(f'"{c}"' for c in found.columns)
    expected = con.execute(f"WITH {reference_sql('_cleaned_case_rows')} SELECT {names} FROM cleaned").fetchall()
    assert expected and not diff(found.collect(), expected)
    store = datasets.published(spark, "clean_raw_csv")
    parsed = CSV.quarantined_export_rows(CSV.parse_export_records(tables.metadata_exports(spark, folder)))
    assert not diff(store.read("quarantine").select("file_name", "n_fields", "reason").collect(), parsed.drop("record_no").collect())
    back = CSV.read_csv(spark, f"{store.versions(1)[0]}/metadata_cleaned.csv")
    assert back.columns == found.columns and back.count() == len(expected)


def test_refresh_that_stops_leaves_the_last_table(spark, small_dir, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path / "cases"))
    first = datasets.refresh_case_dataset(spark, small_dir, store).count()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(SnapshotStore, "publish", stop)
    with pytest.raises(RuntimeError):
        datasets.refresh_case_dataset(spark, small_dir, store)
    monkeypatch.undo()
    assert store.read("cases").count() == first and len(store.versions()) == 1
    datasets.refresh_case_dataset(spark, small_dir, store)
    before, after = store.versions()[::-1]
    assert before != after
    assert changed_rows(spark.read.parquet(f"{before}/cases"), spark.read.parquet(f"{after}/cases"), "record_id").isEmpty()


def test_run_diff_equals_plain_comparison(spark, small_dir):
    found = {r["record_id"]: (r["change"], r["changed_columns"]) for r in datasets.published_run_diff(spark, small_dir).collect()}
    store = datasets.published(spark, "case_dataset")
    new, old = [{r["record_id"]: r for r in spark.read.parquet(f"{v}/cases").collect()} for v in store.versions(2)]
    expected = {}
    for key in old.keys() | new.keys():
        if key in old and key in new:
            same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
            names = [c for c in old[key].asDict() if not same(old[key][c], new[key][c])]
            if names:
                expected[key] = ("changed", names)
        else:
            expected[key] = ("removed" if key in old else "added", [])
    assert found == expected and {c for c, _ in found.values()} == {"added", "removed", "changed"}


def test_nulls_that_swap_places_are_a_change(spark):
    schema = "k int, a string, b string, c double"
    old = spark.createDataFrame([(1, None, "x", math.nan), (2, "y", None, None)], schema)
    new = spark.createDataFrame([(1, "x", None, math.nan), (2, "y", None, None)], schema)
    assert [tuple(r) for r in changed_rows(old, new, "k").collect()] == [(1, "changed", ["a", "b"])]


def test_new_deliveries_get_the_nearest_saved_centre(spark, folder, csv_folder):
    rows = datasets.cluster_new_deliveries(spark, folder, csv_folder).collect()
    assert len(rows) == datasets.published(spark, "clean_raw_csv").read("cases").count()
    index = {r["sex"]: r["sex_index"] for r in jobs.sex_label_index(spark, folder).collect()}
    n_labels = float(len([s for s in index if s is not None]))
    centers = {r["prediction"]: (r["center_age"], r["center_sex_index"]) for r in rows}
    assert [centers[k] for k in sorted(centers)] == sorted(centers.values())
    for r in rows:
        assert r["sex_index"] == (index.get(r["sex"], n_labels) if r["sex"] is not None else n_labels)
        far = {k: (r["age"] - a) ** 2 + (r["sex_index"] - s) ** 2 for k, (a, s) in centers.items()}
        assert far[r["prediction"]] == min(far.values())


def test_any_select_over_tables_and_lookups(spark, small_dir):
    cases = jobs.cleaned_rows(spark, small_dir)
    lookup = lookup_table(spark, {"M": "man", "F": "woman"}, "sex", "label")
    text = "SELECT label, count(*) FROM cases LEFT JOIN labels USING (sex) GROUP BY label HAVING label IS NOT NULL"
    found = query_sql(spark, text, {"cases": cases, "labels": lookup})
    assert dict(map(tuple, found.collect())) == {"man": cases.where("sex = 'M'").count(), "woman": cases.where("sex = 'F'").count()}
    assert not spark.catalog.tableExists("labels")


def test_results_keep_their_name(spark, small_dir, folder):
    """A second run's result is found where the first one's was."""
    jobs.covid_only(spark, small_dir)
    latest = jobs.covid_only(spark, folder).count()
    assert datasets.published(spark, "covid_only").read("covid_only").count() == latest
