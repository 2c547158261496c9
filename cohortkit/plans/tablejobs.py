"""Jobs over catalog tables: publishing the laid-out case table and merging revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import presets as P
from cohortkit.operators import revisions as V
from cohortkit.plans.jobs import cleaned_rows
from cohortkit.sources import tables
from cohortkit.sources.catalog import write_table
from cohortkit.sources.keyed_table import HashPartitionedTable
from cohortkit.workspace import new_run_dir, shared_root


def read_case_table(spark: SparkSession, name: str = P.TABLE_NAME) -> DataFrame:
    """The published case table, with its partition values restored exactly.

    Spark stores an empty-string partition value in the same default folder
    as null, so both read back as null.  Cleaned rows never have a null
    ``finding_grouped`` or ``age_group`` (missing findings and ages are
    filled first), so a null here can only have been an empty string.  The
    restoring expression references partition columns only, so filters on
    it still prune partitions.
    """
    table = spark.table(name)
    return table.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in P.TABLE_PARTITION_BY})


def publish_cleaned_table(spark: SparkSession, cleaned: DataFrame, run_dir: str, name: str = P.TABLE_NAME) -> DataFrame:
    """Write cleaned rows as the partitioned, bucketed, sorted catalog table and return it."""
    write_table(
        cleaned,
        name,
        partition_by=P.TABLE_PARTITION_BY,
        buckets=P.TABLE_BUCKETS,
        bucket_by=P.TABLE_BUCKET_BY,
        sort_by=P.TABLE_SORT_BY,
        path=f"{run_dir}/{P.TABLE_NAME}",
    )
    return read_case_table(spark, name)


def publish_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the case rows and store them as the laid-out catalog table (replacing it)."""
    run = new_run_dir(spark, "publish_case_table")
    return publish_cleaned_table(spark, cleaned_rows(spark, data_dir, whole_rows=True), run)


def covid_cohort_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The COVID-19 cohort read from the published table; only its partitions are scanned."""
    table = publish_case_table(spark, data_dir)
    return table.filter(F.col("finding_grouped") == F.lit(P.COVID))


def sex_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (sex, view) of the published table.

    Files hold few pairs each, as the table is bucketed on these columns.  They are counted in
    as many tasks as their size asks for, not one per bucket, and only the counts are shuffled.
    """
    run = new_run_dir(spark, "publish_case_table")
    publish_cleaned_table(spark, cleaned_rows(spark, data_dir), run)
    files = spark.read.parquet(f"{run}/{P.TABLE_NAME}")
    return files.groupBy("sex", "view").agg(F.count(F.lit(1)).alias("n_rows"))


def merge_case_revisions(table: HashPartitionedTable, revisions: DataFrame, folder: str) -> None:
    """Merge valid revisions into an existing case table; write invalid ones to ``folder`` with their reason.

    The table knows every record, deleted ones too, so ids are checked against
    the buckets that the revisions touch.  The classified revisions are written
    once, as the merge reads them several times.
    """
    spark = revisions.sparkSession
    classified = V.classify_revisions(revisions, table.rows_beside(revisions).select("record_id"))
    classified.write.mode("overwrite").parquet(f"{folder}/classified")
    classified = spark.read.parquet(f"{folder}/classified")
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/invalid_revisions")
    table.merge(classified.filter(F.col("reason").isNull()), V.merge_revisions, "revisions")


def _row_mark(df: DataFrame, seed: int = 1) -> Column:
    """A hash of all columns, with a flag for each null, as hashes skip nulls."""
    return F.xxhash64(F.lit(seed), *[v for c in df.columns for v in (F.isnull(c), F.col(c))])


def _content_name(df: DataFrame) -> str:
    """A name that stands for the rows, in any order."""
    sums = [F.sum(_row_mark(df, seed).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return df.agg(F.md5(F.concat_ws(" ", F.count("*").cast("string"), *sums))).first()[0]


def apply_case_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new valid revisions into the stored table of current cases, in place; set invalid ones aside.

    The table starts as each record's latest delivery and is stored in hash buckets
    of ``record_id``; a merge rewrites only the buckets that the revisions touch.
    Marks of the revisions merged so far are stored beside it, so later calls merge
    only new ones.  The table is made anew if the case records have changed or a
    merged revision is gone.  Stopping at any point and running again is safe.
    """
    cases = tables.case_records(spark, data_dir)
    revisions = tables.case_revisions(spark, data_dir)
    marked = revisions.withColumn("mark", _row_mark(revisions))
    run = new_run_dir(spark, "apply_case_revisions")
    used = cases.select("record_id", "patientid", "received_at", *V.REVISED_FIELDS)
    home = f"{shared_root(spark)}/cohortkit/current_cases/{_content_name(used)}"
    table = HashPartitionedTable(spark, "current_cases", home, "record_id")
    seen = spark.read.schema("mark bigint")
    if table.exists() and seen.parquet(f"{home}/seen").join(marked, "mark", "left_anti").isEmpty():
        table.attach()
    else:
        spark.createDataFrame([], "mark bigint").write.mode("overwrite").parquet(f"{home}/seen")
        table.create(V.current_cases(cases))
    marked.join(seen.parquet(f"{home}/seen"), "mark", "left_anti").write.parquet(f"{run}/new_revisions")
    new = spark.read.parquet(f"{run}/new_revisions")
    if not new.isEmpty():
        merge_case_revisions(table, new.drop("mark"), run)
        new.select("mark").write.mode("append").parquet(f"{home}/seen")
    return V.live_rows(table.read())
