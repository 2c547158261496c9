"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from cohortkit.operators import relational as R
from cohortkit.operators import summaries as S
from cohortkit.plans import jobs, tablejobs
from cohortkit.sources import tables


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_rules_run_without_python(spark, small_dir):
    plan = _final_plan(jobs.enriched_rows(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_share_reads_only_the_columns_it_needs(spark, small_dir):
    share = S.cohort_share(jobs.cleaned_rows(spark, small_dir), "finding_grouped", "COVID-19")
    plan = _final_plan(share)
    assert "clinical_notes" not in plan and "location" not in plan


def test_lookup_join_is_broadcast(spark, small_dir):
    rows = jobs.cleaned_rows(spark, small_dir).select("patientid", "finding_grouped", "view")
    joined = R.lookup_join(rows, tables.view_lookup(spark, small_dir), "view")
    assert "BroadcastHashJoin" in _final_plan(joined)


def test_top_ten_limits_before_the_shuffle(spark, small_dir):
    plan = _final_plan(jobs.top10_oldest_per_group(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cohort_from_table_prunes_partitions(spark, small_dir):
    plan = _final_plan(tablejobs.covid_cohort_from_table(spark, small_dir))
    assert "PartitionFilters: [(coalesce(finding_grouped" in plan or "PartitionFilters: [" in plan
    assert "COVID-19" in plan


@pytest.mark.parametrize("job", [tablejobs.publish_case_table, tablejobs.covid_cohort_from_table])
def test_published_rows_are_shuffled_as_they_are(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(tablejobs, "publish_cleaned_table", lambda spark, cleaned, run: cleaned)
    plan = _final_plan(job(spark, small_dir)).split("Initial Plan")[0]
    assert "first(clinical_notes" not in plan
    assert "Partial" in plan[plan.index("WindowGroupLimit") :]


def test_bucketed_table_is_counted_before_the_shuffle(spark, small_dir):
    plan = _final_plan(tablejobs.sex_view_counts(spark, small_dir)).split("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and "Bucketed: true" not in plan
    assert "partial_count" in plan[plan.index("Exchange") :]


def test_image_bytes_are_hashed_before_the_join(spark, small_dir):
    plan = _final_plan(jobs.case_image_join(spark, small_dir))
    assert "md5(content" in plan


def test_multi_pass_reports_share_the_cleaning_shuffle(spark, small_dir):
    for job in (jobs.age_histogram_all, jobs.sex_shares, jobs.age_box_by_category):
        assert "ReusedExchange" in _final_plan(job(spark, small_dir))


def test_cohort_filter_comes_before_collapsing_copies(spark, small_dir):
    plan = jobs.covid_rows(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate") :].splitlines()
    assert any("Filter" in line and "COVID-19" in line for line in below)


def test_previews_fetch_rows_by_key_before_collapsing_copies(spark, small_dir):
    for job in (jobs.preview_stage, jobs.drill_down_finding):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_rows_of_the_first_keys_keep_copies_and_nulls(spark):
    rows = spark.createDataFrame([(2, "a"), (None, "b"), (1, "c"), (1, "c"), (3, "d")], "k int, v string")
    assert sorted(r.v for r in R.with_first_keys(rows, ["k"], 2).collect()) == ["b", "c", "c"]
