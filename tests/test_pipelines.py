"""The report run agrees with the individual report jobs; the analysis run publishes its outputs."""

from __future__ import annotations

import pytest

from cohortkit.plans import jobs, pipelines


def test_report_counts_equal_the_individual_jobs(spark, small_dir):
    manifest = {r["output"]: r["row_count"] for r in pipelines.report_tables(spark, small_dir).collect()}
    assert set(manifest) == set(pipelines.REPORTS)
    for name, count in manifest.items():
        assert getattr(jobs, name)(spark, small_dir).count() == count, name


def test_analysis_outputs_are_published_as_tables(spark, small_dir):
    manifest = {r["output"]: r["row_count"] for r in pipelines.analyze_cases(spark, small_dir).collect()}
    assert set(manifest) == set(pipelines.ANALYSIS_OUTPUTS)
    for name in pipelines.ANALYSIS_OUTPUTS:
        assert spark.table(name).count() == manifest[name]
    found = pipelines.published_analysis(spark)
    assert {n: found[n].count() for n in pipelines.ANALYSIS_OUTPUTS} == manifest


def test_failed_run_leaves_published_tables_alone(spark, small_dir, monkeypatch):
    """One output fails: every table name still reads the previous run."""
    pipelines.run_analysis(spark, small_dir)
    before = {n: sorted(spark.table(n).inputFiles()) for n in pipelines.ANALYSIS_OUTPUTS}

    def fail(*args):
        raise RuntimeError("no clusters")

    monkeypatch.setattr(pipelines, "_write_clusters", fail)
    with pytest.raises(RuntimeError):
        pipelines.run_analysis(spark, small_dir)
    assert {n: sorted(spark.table(n).inputFiles()) for n in pipelines.ANALYSIS_OUTPUTS} == before
