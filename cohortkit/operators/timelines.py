"""Per-patient and per-period views of case rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.rules import days_between, month_start, percent, utc_date
from cohortkit.operators.ordering import global_row_number, previous_in_sequence


def earliest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """For each key, its row with the least ``time_col`` (first delivery wins).

    A ``min`` over a struct led by the time keeps the whole row; it
    aggregates partially in each map task, so a hot key costs no more than
    any other.  Stored rows tied on key and time are copies of each other, and the struct
    comparison breaks any remaining tie on the other columns, so the result
    is deterministic.
    """
    others = [c for c in df.columns if c not in (key, time_col)]
    packed = df.groupBy(key).agg(F.min(F.struct(time_col, *others)).alias("_r"))
    return packed.select(key, *[F.col(f"_r.{c}").alias(c) for c in [time_col, *others]]).select(*df.columns)


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """For each key, its row with the greatest ``time_col`` (last delivery wins)."""
    others = [c for c in df.columns if c not in (key, time_col)]
    packed = df.groupBy(key).agg(F.max(F.struct(time_col, *others)).alias("_r"))
    return packed.select(key, *[F.col(f"_r.{c}").alias(c) for c in [time_col, *others]]).select(*df.columns)


def patient_summary(df: DataFrame, patient: str = "patientid", cohort_col: str = "finding_grouped", cohort: str = "COVID-19") -> DataFrame:
    return df.groupBy(patient).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(cohort_col) == F.lit(cohort)).alias("n_covid"),
        F.min("study_time").alias("first_study_time"),
        F.max("study_time").alias("last_study_time"),
        F.max("age").alias("max_age"),
    )


def first_cohort_study(df: DataFrame, patient: str = "patientid", cohort_col: str = "finding_grouped", cohort: str = "COVID-19") -> DataFrame:
    """Each patient's earliest cohort study (smallest record id at that time)."""
    rows = df.filter((F.col(cohort_col) == F.lit(cohort)) & F.col("study_time").isNotNull())
    first = rows.groupBy(patient).agg(F.min(F.struct("study_time", "record_id")).alias("_f"))
    return first.select(
        patient,
        F.col("_f.study_time").alias("first_covid_study_time"),
        F.col("_f.record_id").alias("record_id"),
    )


def study_sequence(df: DataFrame, patient: str = "patientid") -> DataFrame:
    """Number each patient's studies in time and give the days since the previous one.

    Skew-tolerant: the numbering is a range-partitioned sort and the previous
    study is found by an equi-join on (patient, seq - 1), so a patient id
    holding a large share of rows is spread over many tasks.
    """
    rows = df.filter(F.col("study_time").isNotNull()).select("record_id", "received_at", patient, "study_time")
    numbered = global_row_number(
        rows, [patient], [F.col("study_time").asc(), F.col("record_id").asc(), F.col("received_at").asc()], out="seq"
    )
    with_prev = previous_in_sequence(numbered, [patient], "seq", "study_time", "_prev_time")
    return with_prev.select(
        "record_id", "received_at", patient, "study_time", "seq",
        days_between("study_time", "_prev_time").alias("days_since_previous"),
    )


def monthly_share(df: DataFrame, by: str, time_col: str = "study_time") -> DataFrame:
    """Rows per (month, ``by``) and each pair's share of its month."""
    rows = df.filter(F.col(time_col).isNotNull()).withColumn("month", month_start(time_col))
    counts = rows.groupBy("month", by).agg(F.count(F.lit(1)).alias("n_rows"))
    per_month = Window.partitionBy("month")
    return counts.withColumn("share_percent", percent("n_rows", F.sum("n_rows").over(per_month)))


def lateness_by_month(df: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Per study month of first deliveries: records, late ones and the longest delay in days."""
    first = earliest_per_key(df.select("record_id", "received_at", "study_time"), "record_id", "received_at")
    rows = first.filter(F.col("study_time").isNotNull()).withColumns(
        {"month": month_start("study_time"), "_delay": days_between("received_at", "study_time")}
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("_delay") > late_days).alias("n_late"),
        F.max("_delay").alias("max_delay_days"),
    )


def late_arrivals(first_rows: DataFrame, late_days: float = 7.0) -> DataFrame:
    """First deliveries that arrived more than ``late_days`` after their study."""
    delay = days_between("received_at", "study_time")
    return first_rows.filter(F.col("study_time").isNotNull() & (delay > late_days)).select(
        "record_id", "study_time", "received_at", delay.alias("delay_days")
    )


def daily_curve(df: DataFrame, time_col: str) -> DataFrame:
    """Rows per UTC day from the first day to the last, days without rows included.

    With the mean over seven days (fewer at the start) and the running total.  Rows
    without a time are left out.  The windows run over days, not rows.
    """
    days = df.where(F.col(time_col).isNotNull()).groupBy(utc_date(time_col).alias("day")).agg(F.count("*").alias("n"))
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    curve = calendar.join(days, "day", "left").select("day", F.coalesce("n", F.lit(0)).alias("n_cases"))
    order = Window.orderBy("day")
    return curve.select(
        "day",
        "n_cases",
        F.avg("n_cases").over(order.rowsBetween(-6, 0)).alias("mean_7_days"),
        F.sum("n_cases").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total_cases"),
    )
