"""Jobs that keep published datasets current: from delivered files to a checked new version.

Each publishes complete runs under a stable name (see ``sources.snapshots``).  A run
that stops early leaves the version before it in place, and running it again is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import presets as P
from cohortkit.operators import clustering as K
from cohortkit.operators import revisions as V
from cohortkit.operators.changes import changed_rows
from cohortkit.operators.timelines import latest_per_key
from cohortkit.plans.cleaning import clean_cases
from cohortkit.plans.jobs import cleaned_rows, enriched_rows
from cohortkit.plans.tablejobs import publish_case_table, read_case_table
from cohortkit.sources import csv as CSV
from cohortkit.sources import tables
from cohortkit.sources.catalog import lookup_table, query_sql
from cohortkit.sources.csv_blocks import csv_records
from cohortkit.sources.snapshots import SnapshotStore, published
from cohortkit.workspace import new_run_dir

CASES = "cases"


def clean_raw_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Clean the raw CSV files at ``csv_path``, of any number and size, together.

    Publishes the cleaned rows as Parquet and as CSV with a header, and beside them
    the malformed records with their file's name and the reason.
    """
    store = published(spark, "clean_raw_csv")
    run = store.new_version()
    records = CSV.validate_export_records(csv_records(spark, csv_path).withColumn("record", F.col("fields")))
    records.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record"))).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    records.where("reason is not null").select("file_name", "reason", "n_fields", "record").write.parquet(f"{run}/quarantine")
    clean_cases(CSV.good_export_rows(records).drop("file_name")).write.parquet(f"{run}/{CASES}")
    cleaned = spark.read.parquet(f"{run}/{CASES}")
    CSV.write_csv(cleaned, f"{run}/metadata_cleaned.csv")
    store.publish(run)
    return cleaned


def _midnight(date: Column) -> Column:
    """Midnight UTC of a date written YYYY-MM-DD or DD/MM/YYYY; null for any other text."""
    iso = F.regexp_replace(date, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    whole = F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(iso, F.lit(" 00:00:00Z")))
    return F.try_to_timestamp(whole, F.lit("yyyy-MM-dd HH:mm:ssX"))


def _corrected_cases(cases: DataFrame, valid: DataFrame) -> DataFrame:
    """Each record's last delivery with its latest valid revision applied; deleted records are gone.

    Both sides are grouped by record_id, so whole rows are shuffled once.
    """
    wins = V.winning_revisions(valid).select("record_id", F.struct("op", *V.REVISED_FIELDS).alias("_new"))
    joined = latest_per_key(cases, "record_id", "received_at").join(wins, "record_id", "left")
    changes = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in V.REVISED_FIELDS}
    return joined.where(~F.col("_new.op").eqNullSafe(F.lit("D"))).withColumns(changes).drop("_new")


def _delivered_cases(exports: DataFrame, parsed: DataFrame) -> DataFrame:
    """Good delivered rows in the shape of stored cases: received when their file was written."""
    times = exports.select("file_name", F.col("exported_at").alias("received_at"))
    rows = CSV.good_export_rows(parsed).join(times, "file_name").withColumn("study_time", _midnight(F.col("date")))
    return rows.drop("file_name", "date")


def refresh_case_dataset(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Bring the analysis-ready case table up to date and publish it.

    Stored cases with their corrections applied and newly delivered CSV records are
    cleaned together.  Invalid revisions and malformed records are published beside
    the table, with their reasons.
    """
    store = store or published(spark, "case_dataset")
    run, scratch = store.new_version(), new_run_dir(spark, "refresh_case_dataset")
    cases, exports = tables.case_records(spark, data_dir), tables.metadata_exports(spark, data_dir)

    V.classify_revisions(tables.case_revisions(spark, data_dir), cases.select("record_id")).write.parquet(f"{scratch}/revisions")
    revisions = spark.read.parquet(f"{scratch}/revisions")
    revisions.where("reason is not null").write.parquet(f"{run}/invalid_revisions")
    CSV.parse_export_records(exports).write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    CSV.quarantined_export_rows(records).write.parquet(f"{run}/quarantine")

    stored = _corrected_cases(cases, revisions.where("reason is null"))
    merged = stored.unionByName(_delivered_cases(exports, records), allowMissingColumns=True)
    # Cleaning reads the rows twice: once for the most frequent sex, once for themselves.
    merged.write.parquet(f"{scratch}/merged")
    clean_cases(spark.read.parquet(f"{scratch}/merged")).write.parquet(f"{run}/{CASES}")
    store.publish(run)
    return spark.read.parquet(f"{run}/{CASES}")


def published_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which case records a refresh adds, removes or changes, and in which columns.

    The version before the refresh holds the cleaned stored rows, each record's last
    delivery only.
    """
    store = published(spark, "case_dataset")
    before = store.new_version()
    latest_per_key(cleaned_rows(spark, data_dir), "record_id", "received_at").write.parquet(f"{before}/{CASES}")
    store.publish(before)
    after = refresh_case_dataset(spark, data_dir, store)
    return changed_rows(spark.read.parquet(f"{before}/{CASES}"), after, "record_id")


def cluster_new_deliveries(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Cluster the stored cases by age and sex, then tag newly delivered CSV records from the saved clusters."""
    store = published(spark, "case_clusters")
    run = store.new_version()
    K.save_clusters(enriched_rows(spark, data_dir), run)
    store.publish(run)
    tagged = K.tag_with_saved_clusters(clean_raw_csv(spark, csv_path), store.versions(1)[0])
    return tagged.select("record_id", "age", "sex", "sex_index", "prediction", "center_age", "center_sex_index")


COVID_BY_PROJECTION = """
SELECT v.view_desc, m.age_group, COUNT(*) AS n_rows,
       SUM(CASE WHEN m.finding_grouped = 'COVID-19' THEN 1 ELSE 0 END) AS covid_count
FROM covid_metadata_partitioned m LEFT JOIN view_lookup v ON m.view = v.view
GROUP BY v.view_desc, m.age_group
"""


def sql_over_published_tables(
    spark: SparkSession, data_dir: str, text: str = COVID_BY_PROJECTION, descriptions: dict[str, str] = P.VIEW_DESCRIPTIONS
) -> DataFrame:
    """Publish the case table, then answer any SELECT over it and an inline lookup of view codes."""
    publish_case_table(spark, data_dir)
    lookup = lookup_table(spark, descriptions, P.VIEW_LOOKUP_KEY, P.VIEW_LOOKUP_VALUE)
    return query_sql(spark, text, {P.TABLE_NAME: read_case_table(spark), "view_lookup": lookup})
