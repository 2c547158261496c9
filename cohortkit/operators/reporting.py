"""How counts looked at the end of each past month, given what had arrived by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.rules import month_start
from cohortkit.operators.revisions import VALID_OPS


def _monthly_states(cases: DataFrame, revisions: DataFrame, is_case: str) -> DataFrame:
    """Per record and month with news about it: its study month if it counts by the month's end, else null.

    Only the last delivery and the last revision of a month matter, so a record has at most
    one row per month, however often it was delivered or revised.
    """
    row = F.struct("received_at", month_start("study_time").alias("study_month"), is_case)
    revision = F.struct("revised_at", "revision_id", ((F.col("op") == "U") & F.col(is_case)).alias(is_case))
    news = cases.select("record_id", month_start("received_at").alias("month"), row.alias("row")).unionByName(
        revisions.where(F.col("op").isin(VALID_OPS)).select("record_id", month_start("revised_at").alias("month"), revision.alias("revision")),
        allowMissingColumns=True,
    )
    monthly = news.groupBy("record_id", "month").agg(F.max("row").alias("row"), F.max("revision").alias("revision"))
    so_far = Window.partitionBy("record_id").orderBy("month")
    known = monthly.select("record_id", "month", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("row", "revision")])
    counts = F.coalesce(f"revision.{is_case}", f"row.{is_case}")
    return known.select("record_id", "month", F.when(counts, F.col("row.study_month")).alias("study_month"))


def reporting_triangle(cases: DataFrame, revisions: DataFrame, is_case: str) -> DataFrame:
    """Records that count as a case, per month of study and as known at the end of each report month.

    ``is_case`` names a boolean column (never null) of both inputs.  A record's latest valid
    revision decides over its latest delivery, once the record has been delivered.  Months run
    to the last one with a delivery or a revision; pairs without a case are left out.

    Each change of a record's state moves one count up or down, so rows are never repeated
    for the months in which nothing happens to them.
    """
    states = _monthly_states(cases, revisions, is_case)
    before = F.lag("study_month").over(Window.partitionBy("record_id").orderBy("month"))
    moved = states.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("study_month")))
    moves = F.array(F.struct(F.col("study_month").alias("study_month"), F.lit(1).alias("n")), F.struct(F.col("before").alias("study_month"), F.lit(-1).alias("n")))
    changes = moved.select("month", F.inline(moves)).where("study_month is not null")
    per_month = changes.groupBy("study_month", "month").agg(F.sum("n").alias("n"))

    last = cases.agg(F.max("received_at").alias("t")).unionByName(revisions.agg(F.max("revised_at").alias("t"))).agg(month_start(F.max("t"))).first()[0]
    order = Window.partitionBy("study_month").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.lit(last))
    totals = per_month.select("study_month", "month", F.sum("n").over(order).alias("n_cases"), until.alias("until")).where("n_cases > 0")
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    return totals.select(months.alias("report_month"), "study_month", "n_cases")
