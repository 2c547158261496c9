"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every job reads the stored tables (``case_records``, ``case_revisions``,
``image_files``, ``metadata_exports``, ``view_lookup``), runs its operators
lazily and returns a DataFrame.  Jobs whose purpose includes publishing
write a complete new version of their output, make it the one found under the
job's name (see ``sources.snapshots``), and return the written data read back,
so collecting the result does not recompute the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions import presets as P
from cohortkit.functions.rules import days_between, last_path_element, month_start, nan_as_null
from cohortkit.operators import cleaning as C
from cohortkit.operators import clustering as K
from cohortkit.operators import images as I
from cohortkit.operators import quality as Q
from cohortkit.operators import relational as R
from cohortkit.operators import revisions as V
from cohortkit.operators import summaries as S
from cohortkit.operators import timelines as TL
from cohortkit.plans.cleaning import clean_cases, enrich_cases, finding_variants
from cohortkit.sources import csv as CSV
from cohortkit.sources import tables
from cohortkit.sources.snapshots import published
from cohortkit.workspace import new_run_dir

ROW_ORDER = ["record_id", "received_at"]
RANK_COLUMNS = ["patientid", "finding_grouped", "age", "rank"]


# ---------------------------------------------------------------------------
# Shared inputs

# Stored case rows equal in these columns are copies of each other.
CASE_COPY_KEY = ["record_id", "received_at"]
# What ranking needs: its result's columns, and those that break ties.
RANK_INPUT = ["patientid", "finding_grouped", "age", "record_id", "received_at"]


def cleaned_rows(
    spark: SparkSession,
    data_dir: str,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Cleaned case rows (lazy); ``narrow`` picks the wanted ones before copies are collapsed.

    ``whole_rows`` is for jobs that use all columns.
    """
    raw = tables.case_records(spark, data_dir)
    return clean_cases(raw, copy_key=CASE_COPY_KEY, narrow=narrow, whole_rows=whole_rows)


def covid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned case rows of the COVID-19 cohort (lazy)."""
    return cleaned_rows(spark, data_dir, lambda rows: rows.where(P.finding_grouped("finding") == P.COVID))


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned case rows with ``finding_unified`` and ``age_category`` (lazy)."""
    return enrich_cases(cleaned_rows(spark, data_dir))


def _publish_parquet(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    path = f"{run_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _publish(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    store = published(spark, job)
    run = store.new_version()
    result = _publish_parquet(df, run, job)
    store.publish(run)
    return result


# ---------------------------------------------------------------------------
# Cleaning

def clean_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw case rows and export them as a header CSV.

    The cleaned rows are materialised once as Parquet; the CSV export and the
    returned frame both read that copy.
    """
    store = published(spark, "clean_case_records")
    run = store.new_version()
    cleaned = _publish_parquet(cleaned_rows(spark, data_dir), run, "cleaned")
    CSV.write_csv(cleaned, f"{run}/metadata_cleaned.csv")
    store.publish(run)
    return cleaned


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned rows as CSV, then read the file back with header and inferred types."""
    run = new_run_dir(spark, "read_csv_inferred")
    path = f"{run}/metadata_cleaned.csv"
    CSV.write_csv(cleaned_rows(spark, data_dir), path)
    return CSV.read_csv(spark, path)


def rejected_age_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose age is present, not NaN and outside [0, 120], set aside for review."""
    raw = tables.case_records(spark, data_dir)
    return C.reject_range(raw, "age", P.AGE_MIN, P.AGE_MAX).select("record_id", "received_at", "patientid", "age")


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stored case rows and good rows of delivered CSV files together."""
    cols = ["record_id", "patientid", "sex", "age", "finding", "view", "temperature", "pO2_saturation"]
    stored = tables.case_records(spark, data_dir).select(*cols)
    parsed = CSV.parse_export_records(tables.metadata_exports(spark, data_dir))
    # The union is read twice (for the sex mode and for the rows), so the
    # parsed files are written once rather than parsed twice.
    run = new_run_dir(spark, "clean_all_sources")
    delivered = _publish_parquet(CSV.good_export_rows(parsed).select(*cols), run, "delivered")
    return clean_cases(stored.unionByName(delivered))


# ---------------------------------------------------------------------------
# The three SQL analyses and the enrichment

def top_patients_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every cleaned row within its finding_grouped, oldest first (ties by record id, then arrival); published as Parquet."""
    ranked = R.rank_in_group(cleaned_rows(spark, data_dir).select(*RANK_INPUT), "finding_grouped", "age", ["record_id", "received_at"])
    return _publish(spark, ranked.select(*RANK_COLUMNS), "top_patients_rank")


def views_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the projection description to every cleaned row by its exact view code; published as Parquet."""
    rows = cleaned_rows(spark, data_dir).select("patientid", "finding_grouped", "view")
    joined = R.lookup_join(rows, tables.view_lookup(spark, data_dir), "view")
    return _publish(spark, joined.select("patientid", "finding_grouped", "view", "view_desc"), "views_join")


def covid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: COVID-19 rows, all cleaned rows and the COVID-19 percent; published as Parquet."""
    share = S.cohort_share(cleaned_rows(spark, data_dir), "finding_grouped", P.COVID)
    return _publish(spark, share, "covid_stats")


def covid_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of the COVID-19 cohort with all their columns; published as Parquet."""
    return _publish(spark, covid_rows(spark, data_dir), "covid_only")


def metadata_with_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with finding_unified and age_category, published twice (metadata_with_udf and metadata)."""
    store = published(spark, "metadata_with_udf")
    run = store.new_version()
    out = _publish_parquet(enriched_rows(spark, data_dir), run, "metadata_with_udf")
    out.write.parquet(f"{run}/metadata")
    store.publish(run)
    return out


def covid_share_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The COVID-19 percent and its complement, as the two slices of a pie."""
    share = S.cohort_share(cleaned_rows(spark, data_dir), "finding_grouped", P.COVID)
    return S.share_complement(share)


def covid_share_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 count, total and percent within each age_group."""
    return S.cohort_share_by(cleaned_rows(spark, data_dir), "age_group", "finding_grouped", P.COVID)


def covid_share_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 count, total and percent per location."""
    return S.cohort_share_by(cleaned_rows(spark, data_dir), "location", "finding_grouped", P.COVID)


# ---------------------------------------------------------------------------
# Report tables

def age_histogram_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width age bins over all enriched rows, empty bins as 0."""
    return S.histogram(enriched_rows(spark, data_dir), "age", 30)


def age_histogram_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width age bins over the COVID-19 cohort, over its own age range."""
    cohort = covid_rows(spark, data_dir)
    return S.histogram(cohort, "age", 30)


def age_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age per age_category (quartiles, whiskers, outliers)."""
    return S.box_stats(enriched_rows(spark, data_dir), "age", "age_category")


def finding_unified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per unified diagnosis, largest first."""
    return S.value_counts(enriched_rows(spark, data_dir), "finding_unified")


def finding_unified_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of rows per unified diagnosis."""
    return S.category_shares(enriched_rows(spark, data_dir), "finding_unified")


def sex_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of rows per exact sex value."""
    return S.category_shares(enriched_rows(spark, data_dir), "sex")


def view_finding_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (view code, finding_grouped) pair in long form, absent pairs as 0."""
    rows = cleaned_rows(spark, data_dir).select("patientid", "finding_grouped", "view")
    joined = R.lookup_join(rows, tables.view_lookup(spark, data_dir), "view")
    return S.crosstab_long(joined, "view", "finding_grouped")


def population_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women (negated) and men per age_category."""
    return S.population_pyramid(enriched_rows(spark, data_dir), "age_category", "sex", "F", "M")


def top10_oldest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten oldest cleaned rows of each finding_grouped, limited before the shuffle."""
    top = R.top_n_per_group(cleaned_rows(spark, data_dir), "finding_grouped", "age", ["record_id", "received_at"], n=10)
    return top.select(*RANK_COLUMNS)


def finding_vital_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age, temperature and oxygen saturation per unified diagnosis."""
    return S.group_means(enriched_rows(spark, data_dir), "finding_unified", ["age", "temperature", "pO2_saturation"])


def distinct_unified_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct unified diagnoses, sorted, as offered in a selector."""
    return S.distinct_values(enriched_rows(spark, data_dir), "finding_unified")


def drill_down_finding(spark: SparkSession, data_dir: str, diagnosis: str = P.COVID) -> DataFrame:
    """The first five enriched rows of one unified diagnosis by record id."""

    def first_of_diagnosis(rows: DataFrame) -> DataFrame:
        return R.with_first_keys(rows.where(P.finding_unified("finding") == diagnosis), CASE_COPY_KEY, 5)

    return R.preview(enrich_cases(cleaned_rows(spark, data_dir, first_of_diagnosis)), ROW_ORDER, 5)


def preview_stage(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the cleaned stage in record order."""
    return R.preview(cleaned_rows(spark, data_dir, lambda rows: R.with_first_keys(rows, CASE_COPY_KEY, n)), ROW_ORDER, n)


# ---------------------------------------------------------------------------
# Clustering

def _indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.index_labels(enriched_rows(spark, data_dir), "sex", "sex_index")


def sex_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex labels numbered by frequency for use as a numeric feature, with their counts."""
    return K.label_index(enriched_rows(spark, data_dir), "sex", "sex_index")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The [age, sex_index] feature vector of every enriched row."""
    rows = _indexed(spark, data_dir).na.drop(subset=["age", "sex_index"])
    return rows.select("record_id", "received_at", K.features_array(["age", "sex_index"]).alias("features"))


def _fit_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.assemble_features(_indexed(spark, data_dir), ["age", "sex_index"], "features")


def _fit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.distinct_points(_indexed(spark, data_dir), ["age", "sex_index"])


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k=3 on [age, sex_index] and tag every row with its (stably numbered) cluster."""
    model = K.kmeans_fit_points(_indexed(spark, data_dir), ["age", "sex_index"], k=3, seed=1)
    tagged = K.kmeans_predict(_fit_input(spark, data_dir), model, "features")
    return _publish(spark, K.features_to_array(tagged), "kmeans_clusters")


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=3) on [age, sex_index]; one row per centre with its size; published as Parquet."""
    points = _fit_points(spark, data_dir).persist()
    try:
        model = K.kmeans_fit(points, k=3, seed=1, weight="n_rows")
        return _publish(spark, K.centroid_table(points, model, weight="n_rows"), "kmeans_centroids")
    finally:
        points.unpersist()


def kmeans_assign_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every enriched row to the nearest of three fixed centres."""
    rows = _indexed(spark, data_dir).select("record_id", "received_at", "age", "sex_index")
    return K.assign_to_centers(rows, ["age", "sex_index"], [(25.0, 0.0), (50.0, 0.0), (75.0, 0.0)])


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster cost of k-means for k from 2 to 8, to choose k."""
    points = _fit_points(spark, data_dir).persist()
    try:
        rows = K.cost_by_k(points, ks=range(2, 9), seed=1, weight="n_rows")
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, n_clusters int")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per k-means cluster, by cluster id."""
    return S.cluster_sizes(kmeans_clusters(spark, data_dir), "prediction")


# ---------------------------------------------------------------------------
# User functions

def classify_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's Python function (the diagnosis rule) applied to every finding, nulls included."""
    rows = cleaned_rows(spark, data_dir).select("record_id", "received_at", "finding")
    return R.apply_scalar(rows, "finding", P.finding_unified_py, T.StringType(), out="finding_unified")


_TOP_SCHEMA = "patientid string, finding_grouped string, age double, rank int"


def _oldest_first(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["age", "record_id", "received_at"], ascending=[False, True, True], kind="mergesort")


def _keep_ten(pdf: pd.DataFrame) -> pd.DataFrame:
    return _oldest_first(pdf).head(10)


def _rank_ten(pdf: pd.DataFrame) -> pd.DataFrame:
    top = _keep_ten(pdf)
    return pd.DataFrame(
        {
            "patientid": top["patientid"].to_numpy(),
            "finding_grouped": top["finding_grouped"].to_numpy(),
            "age": top["age"].to_numpy(),
            "rank": range(1, len(top) + 1),
        }
    ).astype({"rank": "int32"})


def apply_grouped_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's per-group pandas function (top ten oldest), pre-reduced on salted sub-groups."""
    rows = cleaned_rows(spark, data_dir).select("patientid", "finding_grouped", "age", "record_id", "received_at")
    return R.apply_grouped(rows, ["finding_grouped"], _rank_ten, _TOP_SCHEMA, pre_reduce=_keep_ten)


# ---------------------------------------------------------------------------
# Further analyses

def finding_age_sex_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by unified diagnosis, age category and sex with subtotals and a grand total."""
    return S.rollup_counts(enriched_rows(spark, data_dir), ["finding_unified", "age_category", "sex"])


def top_locations_per_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three locations with most rows for each unified diagnosis."""
    return S.top_k_counts_per_group(enriched_rows(spark, data_dir), "finding_unified", "location", k=3)


def cohort_vital_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vitals of the COVID-19 cohort against all other rows, per age category."""
    rows = enriched_rows(spark, data_dir).withColumn(
        "cohort", F.when(F.col("finding_unified") == P.COVID, F.lit(P.COVID)).otherwise(F.lit("OTHER"))
    )
    grouped = rows.groupBy("age_category", "cohort").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(nan_as_null("temperature")).alias("mean_temperature"),
        F.avg(nan_as_null("pO2_saturation")).alias("mean_pO2_saturation"),
    )
    return grouped


def monthly_finding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per study month and unified diagnosis, with the month's share."""
    return TL.monthly_share(enriched_rows(spark, data_dir), "finding_unified").select(
        "month", "finding_unified", "n_rows", "share_percent"
    )


def arrival_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study month of first deliveries: records, late ones (over 7 days) and the longest delay."""
    return TL.lateness_by_month(tables.case_records(spark, data_dir), 7.0)


def patient_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient id: rows, COVID-19 rows, first and last study and oldest age."""
    return TL.patient_summary(cleaned_rows(spark, data_dir))


def patient_study_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's studies in time order with days since the previous one."""
    return TL.study_sequence(cleaned_rows(spark, data_dir))


def patient_first_covid_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's first COVID-19 study."""
    return TL.first_cohort_study(cleaned_rows(spark, data_dir))


def approx_age_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles per age_category (rank error well under 1%)."""
    return S.approx_quantiles(enriched_rows(spark, data_dir), "age", "age_category", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])


def approx_vital_medians_by_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of temperature and oxygen saturation per unified diagnosis."""
    rows = enriched_rows(spark, data_dir)
    t = nan_as_null("temperature")
    o = nan_as_null("pO2_saturation")
    return rows.groupBy("finding_unified").agg(
        F.count(t).alias("n_temperature"),
        F.percentile_approx(t, 0.5, 10_000).alias("median_temperature"),
        F.count(o).alias("n_pO2_saturation"),
        F.percentile_approx(o, 0.5, 10_000).alias("median_pO2_saturation"),
    )


def approx_distinct_patients_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct patients per location."""
    rows = cleaned_rows(spark, data_dir).filter(F.col("location").isNotNull())
    return S.approx_distinct(rows, "patientid", "location", rsd=0.01, out="n_patients")


def approx_distinct_patients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct patients per study month."""
    rows = cleaned_rows(spark, data_dir).filter(F.col("study_time").isNotNull())
    return S.approx_distinct(rows, "patientid", month_start("study_time").alias("month"), rsd=0.01, out="n_patients")


# ---------------------------------------------------------------------------
# Data quality

def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, NaNs and distinct values of every stored case column."""
    return Q.profile_columns(tables.case_records(spark, data_dir))


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids delivered more than once, with their row and distinct-row counts."""
    return Q.duplicate_key_report(tables.case_records(spark, data_dir), "record_id", "received_at")


def finding_variant_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw finding text is normalised and classified, with row counts."""
    return finding_variants(tables.case_records(spark, data_dir))


def unmatched_view_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw view codes with no description in the lookup, with row counts."""
    return Q.unmatched_codes(tables.case_records(spark, data_dir), tables.view_lookup(spark, data_dir), "view")


# ---------------------------------------------------------------------------
# Image files

def missing_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose image file is absent, empty or hidden in the staging listing."""
    rows = cleaned_rows(spark, data_dir).select("record_id", "received_at", "filename")
    return I.missing_files(rows, tables.image_files(spark, data_dir))


def orphan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable staged image files that no case row names."""
    return I.orphan_files(tables.image_files(spark, data_dir), tables.case_records(spark, data_dir))


def case_image_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows linked to their usable image file, with its size and MD5."""
    rows = cleaned_rows(spark, data_dir).select("record_id", "received_at", "filename")
    return I.link_files(rows, tables.image_files(spark, data_dir)).select(
        "record_id", "received_at", "filename", "length", "content_md5"
    )


def duplicate_image_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of staged image files with identical bytes."""
    return I.duplicate_contents(tables.image_files(spark, data_dir))


# ---------------------------------------------------------------------------
# Delivered CSV exports

def ingest_metadata_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV files; good rows go to a raw table, the rest to quarantine."""
    run = new_run_dir(spark, "ingest_metadata_exports")
    parsed = CSV.parse_export_records(tables.metadata_exports(spark, data_dir))
    parsed = _publish_parquet(parsed, run, "_parsed")
    CSV.quarantined_export_rows(parsed).write.mode("overwrite").parquet(f"{run}/quarantine")
    return _publish_parquet(CSV.good_export_rows(parsed), run, "raw_case_rows")


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered CSV file: records, good ones and quarantined ones."""
    exports = tables.metadata_exports(spark, data_dir)
    return CSV.export_file_summary(exports, CSV.parse_export_records(exports))


# ---------------------------------------------------------------------------
# Revisions

def _classified_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    known = tables.case_records(spark, data_dir).select("record_id")
    return V.classify_revisions(tables.case_revisions(spark, data_dir), known)


def invalid_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that cannot be applied (bad op or unknown record), with the reason."""
    return _classified_revisions(spark, data_dir).filter(F.col("reason").isNotNull()).select(
        "revision_id", "record_id", "op", "reason"
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each revised record with its validity interval."""
    valid = _classified_revisions(spark, data_dir).filter(F.col("reason").isNull())
    return V.revision_history(tables.case_records(spark, data_dir), valid)


# ---------------------------------------------------------------------------
# Clinical outcome and measurement checks

OUTCOME_COLUMNS = {"survival": "survival", "intubated": "intubated", "went_icu": "icu"}


def outcome_rates_by_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified diagnosis: how many rows record each outcome (Y or N) and the share of Y."""
    rows = enriched_rows(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for col, label in OUTCOME_COLUMNS.items():
        aggs += [
            F.count_if(F.col(col).isin("Y", "N")).alias(f"{label}_known"),
            F.count_if(F.col(col) == "Y").alias(f"{label}_yes"),
        ]
    grouped = rows.filter(F.col("finding_unified").isNotNull()).groupBy("finding_unified").agg(*aggs)
    return grouped.select(
        "finding_unified",
        "n_rows",
        *[
            c
            for label in OUTCOME_COLUMNS.values()
            for c in (
                F.col(f"{label}_known"),
                F.col(f"{label}_yes"),
                S.percent(f"{label}_yes", f"{label}_known").alias(f"{label}_yes_percent"),
            )
        ],
    )


def pcr_confirmation_by_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified diagnosis: RT-PCR results (Y, N, Unclear, missing) and the confirmed share of Y or N."""
    rows = enriched_rows(spark, data_dir).filter(F.col("finding_unified").isNotNull())
    pcr = F.col("RT_PCR_positive")
    grouped = rows.groupBy("finding_unified").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pcr == "Y").alias("n_pcr_positive"),
        F.count_if(pcr == "N").alias("n_pcr_negative"),
        F.count_if(pcr == "Unclear").alias("n_pcr_unclear"),
        F.count_if(pcr.isNull()).alias("n_pcr_missing"),
    )
    return grouped.withColumn(
        "confirmed_percent", S.percent("n_pcr_positive", F.col("n_pcr_positive") + F.col("n_pcr_negative"))
    )


FAHRENHEIT_RANGE = (95.0, 106.0)


def fahrenheit_temperature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored case rows whose body temperature looks entered in Fahrenheit, with the Celsius value.

    Temperatures in [95, 106] are implausible in Celsius and typical in
    Fahrenheit; the converted value is ``(t - 32) * 5 / 9`` rounded to 0.1.
    """
    lo, hi = FAHRENHEIT_RANGE
    raw = tables.case_records(spark, data_dir)
    t = F.col("temperature")
    return raw.filter(t.between(lo, hi)).select(
        "record_id", "received_at", "temperature", F.round((t - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0), 1).alias("temperature_celsius")
    )


# ---------------------------------------------------------------------------
# Reviews of corrections, units and image files

def revision_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions per source and op, with how many won, lost to a later revision or were set aside."""
    records = tables.case_records(spark, data_dir).select("record_id")
    classified = V.classify_revisions(tables.case_revisions(spark, data_dir), records)
    valid = classified.filter(F.col("reason").isNull())
    winners = valid.groupBy("record_id").agg(F.max(F.struct("revised_at", "revision_id"))["revision_id"].alias("revision_id"))
    tagged = classified.join(winners.select("revision_id", F.lit(True).alias("_won")), "revision_id", "left")
    aside, won = F.col("reason").isNotNull(), F.coalesce("_won", F.lit(False))
    return tagged.groupBy("source", "op").agg(
        F.count("*").alias("n_revisions"),
        F.count_if(won).alias("n_won"),
        F.count_if(~won & ~aside).alias("n_superseded"),
        F.count_if(aside).alias("n_set_aside"),
    )


def temperature_normalized_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vitals per unified diagnosis, with temperatures from 95 to 106 read as Fahrenheit."""
    fahrenheit = F.col("temperature").between(95, 106)
    rows = enriched_rows(spark, data_dir).withColumns(
        {
            "_converted": F.coalesce(fahrenheit, F.lit(False)),
            "temperature": F.when(fahrenheit, (F.col("temperature") - 32) * 5 / 9).otherwise(F.col("temperature")),
        }
    )
    mean = lambda c: F.avg(F.when(~F.isnan(c), F.col(c))).alias(f"mean_{c}")
    return rows.groupBy("finding_unified").agg(
        mean("age"), mean("temperature"), mean("pO2_saturation"), F.count_if("_converted").alias("n_converted")
    )


def image_format_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged image files whose first bytes are not the format that their name claims."""
    named = lambda name: F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    files = tables.image_files(spark, data_dir).filter(F.col("length") > 0)
    start = F.hex(F.substring("content", 1, 8))
    formats = files.select(
        last_path_element("path").alias("file_name"),
        "length",
        start.alias("_start"),
    ).select(
        "file_name",
        "length",
        F.when(named("file_name") == "png", "png").when(named("file_name").isin("jpg", "jpeg"), "jpeg").otherwise("unknown").alias("named_format"),
        F.when(F.col("_start") == "89504E470D0A1A0A", "png").when(F.startswith("_start", F.lit("FFD8FF")), "jpeg").otherwise("unknown").alias("actual_format"),
    )
    return formats.filter((F.col("named_format") != F.col("actual_format")) | (F.col("actual_format") == "unknown"))


def diagnosis_changes_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """How corrections move case records between unified diagnoses, deletions included."""
    valid = _classified_revisions(spark, data_dir).where("reason is null")
    return V.finding_changes(tables.case_records(spark, data_dir), valid, P.finding_unified)


def image_reuse_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case rows whose image was also filed, under another name, for another patient."""
    cases = tables.case_records(spark, data_dir).select("record_id", "received_at", "patientid", "filename")
    reused = I.reused_images(cases.dropDuplicates(CASE_COPY_KEY), tables.image_files(spark, data_dir))
    return reused.select("record_id", "received_at", "patientid", "filename", "content_md5", "n_files", "n_patients")


def covid_epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily COVID-19 cases with seven-day mean and running total, without gaps in the calendar."""
    cases = covid_rows(spark, data_dir).select("record_id", "received_at", "study_time")
    return TL.daily_curve(TL.latest_per_key(cases, "record_id", "received_at"), "study_time")


def reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 95th percentile of the days from study to first arrival, per location."""
    cases = tables.case_records(spark, data_dir).select("record_id", "received_at", "study_time", "location")
    first = TL.earliest_per_key(cases, "record_id", "received_at").where("study_time is not null")
    delays = first.select("location", days_between("received_at", "study_time").alias("delay"))
    return S.exact_quantiles(delays, "delay", "location", {"q25": 0.25, "median": 0.5, "q75": 0.75, "q95": 0.95})
