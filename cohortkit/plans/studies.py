"""Epidemiological studies over case records: completeness of reports, matched controls, risk factors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import presets as P
from cohortkit.operators.matching import match_within
from cohortkit.operators.regression import fit_logistic
from cohortkit.operators.reporting import reporting_triangle
from cohortkit.operators.timelines import latest_per_key
from cohortkit.sources import tables

# Stands for every patient of an anonymised source, so it is no single person.
ANONYMOUS = "ANON"
MATCH_YEARS = 5.0
# Half the width of a 95% confidence interval, in standard errors.
Z_95 = 1.96


def _is_covid() -> Column:
    return P.finding_unified("finding") == P.COVID


def _latest_cases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    cases = tables.case_records(spark, data_dir).select("record_id", "received_at", *columns, _is_covid().alias("is_covid"))
    return latest_per_key(cases, "record_id", "received_at")


def _known_age_and_sex() -> Column:
    return F.col("age").between(P.AGE_MIN, P.AGE_MAX) & F.col("sex").isin("M", "F")


def covid_reporting_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 records per study month, as known at the end of each later month.

    Shows how complete recent figures are: a month's count grows while late records arrive
    and may fall through corrections.
    """
    cases = tables.case_records(spark, data_dir).withColumn("is_covid", _is_covid())
    revisions = tables.case_revisions(spark, data_dir).withColumn("is_covid", _is_covid())
    return reporting_triangle(cases, revisions, "is_covid")


def matched_covid_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """COVID-19 patients, each with a control of the same sex and hospital and similar age where one is free.

    Patients count as cases by a COVID-19 record with known age, sex and hospital, and as
    controls if no record of theirs is COVID-19.  As many cases as possible get a control.
    """
    records = _latest_cases(spark, data_dir, "patientid", "sex", "age", "location").where(F.col("patientid") != ANONYMOUS)
    usable = _known_age_and_sex() & F.col("location").isNotNull()
    first = lambda which: F.min(F.when(usable & which, F.struct("record_id", "sex", "location", "age")))
    patients = records.groupBy("patientid").agg(
        F.max("is_covid").alias("is_covid"), first(F.col("is_covid")).alias("case"), first(~F.col("is_covid")).alias("control")
    )
    cases = patients.where("case is not null").select("patientid", "case.*")
    controls = patients.where("not is_covid and control is not null").select("patientid", "control.*")
    matched = match_within(cases, controls, ["sex", "location"], "age", MATCH_YEARS, "patientid")
    return matched.select(
        F.col("patientid").alias("case_patientid"),
        "sex",
        "location",
        F.col("age").alias("case_age"),
        F.col("matched_patientid").alias("control_patientid"),
        F.col("matched_age").alias("control_age"),
    )


def covid_death_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of death among COVID-19 patients for age, sex and intensive care, each adjusted for the others.

    From a logistic regression over records where all of these are known, with 95% confidence
    intervals.  No rows if all died or all survived.
    """
    records = _latest_cases(spark, data_dir, "sex", "age", "survival", "went_icu")
    known = _known_age_and_sex() & F.col("survival").isin("Y", "N") & F.col("went_icu").isin("Y", "N")
    model = records.where(F.col("is_covid") & known).select(
        (F.col("age") / 10).alias("age_10_years"),
        (F.col("sex") == "M").cast("int").alias("male"),
        (F.col("went_icu") == "Y").cast("int").alias("icu"),
        (F.col("survival") == "N").cast("int").alias("died"),
    )
    terms = ["age_10_years", "male", "icu"]
    fit = fit_logistic(model, terms, "died")
    rows = []
    if fit is not None:
        for term, b, s in zip(terms, fit.coefficients[1:].tolist(), fit.standard_errors[1:].tolist()):
            rows.append((term, math.exp(b), math.exp(b - Z_95 * s), math.exp(b + Z_95 * s), fit.n_rows))
    return spark.createDataFrame(rows, "term string, odds_ratio double, ci_low double, ci_high double, n_records bigint")
