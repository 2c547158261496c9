"""Publishing cases for others: a star schema for BI tools and a release without identities."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import presets as P
from cohortkit.functions.rules import utc_date
from cohortkit.operators import relational as R
from cohortkit.operators.dimensions import extend_dimension, with_dimension_key
from cohortkit.operators.release import hide_small_groups, keyed_token
from cohortkit.plans.jobs import enriched_rows
from cohortkit.sources import tables
from cohortkit.sources.snapshots import SnapshotStore, published
from cohortkit.workspace import new_run_dir, shared_root

# Each dimension's table, key and the column whose values it lists.
DIMENSIONS = {
    "patient": ("patient_key", "patientid"),
    "location": ("location_key", "location"),
    "projection": ("projection_key", "view"),
    "diagnosis": ("diagnosis_key", "finding"),
}
MEASURES = ["study_day", "sex", "age", "age_category", "temperature", "pO2_saturation"]

LEAST_PATIENTS = 5


def star_schema_store(spark: SparkSession, source: str) -> SnapshotStore:
    """The published star schemas of one source folder; keys last within it."""
    return published(spark, f"star_schema/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}")


def publish_star_schema(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Publish the enriched cases as a fact table with keys into patient, location, projection and diagnosis tables.

    Keys given in earlier runs stay; new values take the next numbers.  All five tables are
    published together once complete.  Returns the facts joined back to their dimensions.
    """
    store = store or star_schema_store(spark, data_dir)
    last = store.versions(1)
    run, scratch = store.new_version(), new_run_dir(spark, "publish_star_schema")
    values = [value for _, value in DIMENSIONS.values()]
    cases = enriched_rows(spark, data_dir).withColumn("study_day", utc_date("study_time"))
    cases.select("record_id", "received_at", *values, *MEASURES).write.parquet(f"{scratch}/cases")
    facts = spark.read.parquet(f"{scratch}/cases")

    about = {
        "projection": lambda rows: R.lookup_join(rows, tables.view_lookup(spark, data_dir), "view").select("projection_key", "view", "view_desc"),
        "diagnosis": lambda rows: rows.withColumns(
            {"finding_grouped": P.finding_grouped("finding"), "finding_unified": P.finding_unified("finding")}
        ),
    }
    for name, (key, value) in DIMENSIONS.items():
        known = spark.read.parquet(f"{last[0]}/{name}") if last else None
        rows = extend_dimension(spark.read.parquet(f"{scratch}/cases"), value, key, known)
        about.get(name, lambda rows: rows)(rows).write.parquet(f"{run}/{name}")
        facts = with_dimension_key(facts, spark.read.parquet(f"{run}/{name}"), value, key)
    keys = [key for key, _ in DIMENSIONS.values()]
    facts.select("record_id", "received_at", *keys, *MEASURES).write.parquet(f"{run}/facts")
    store.publish(run)
    return star_schema_rows(spark, run)


def star_schema_rows(spark: SparkSession, version: str) -> DataFrame:
    """The facts of a published version with the entries that their keys name."""
    rows = spark.read.parquet(f"{version}/facts")
    columns = ["record_id", "received_at"]
    for name, (key, _) in DIMENSIONS.items():
        dimension = spark.read.parquet(f"{version}/{name}")
        rows = rows.join(dimension, key)
        columns += dimension.columns
    return rows.select(*columns, *MEASURES)


def deidentified_case_release(spark: SparkSession, data_dir: str, secret: str | None = None, folder: str | None = None) -> DataFrame:
    """A copy of the cases for sharing, without identifiers or free text, in which no patient stands out.

    Every combination of age category, sex and location has at least five patients: the
    location is hidden where there are fewer, and rows that still stand out are left out.

    Patients appear as tokens.  The same ``secret`` gives the same tokens in every run; it is
    never stored.  Without one, a random secret is used and forgotten, so that releases
    can't be linked by patient.  The release is written to a new version under ``folder``,
    by default one apart from the internal tables.
    """
    if secret == "":
        raise ValueError("the secret must not be empty")
    store = SnapshotStore(spark, folder or f"{shared_root(spark)}/cohortkit/releases/cases")
    run, scratch = store.new_version(), new_run_dir(spark, "deidentified_case_release")
    kept = ["age_category", "sex", "location", "study_year", "finding_unified", "view", "temperature", "pO2_saturation"]
    cases = enriched_rows(spark, data_dir).withColumn("study_year", F.year(utc_date("study_time")))
    cases.select("patientid", *kept).write.parquet(f"{scratch}/cases")
    cases = spark.read.parquet(f"{scratch}/cases")
    safe = hide_small_groups(cases, ["age_category", "sex", "location"], "location", "patientid", LEAST_PATIENTS)
    token = keyed_token("patientid", secret or secrets.token_hex(32))
    safe.select(token.alias("patient_token"), *kept).write.parquet(f"{run}/cases")
    store.publish(run)
    return spark.read.parquet(f"{run}/cases")
