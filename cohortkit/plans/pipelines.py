"""The end-to-end analytics job and the report built on its published results.

``run_analysis`` cleans the case rows once, materialises them, and writes
the eight analysis outputs into one run folder.  When all are complete, with a
manifest (one row per output with its row count), the run is published: all
outputs switch together (see ``published_analysis``).  Catalog tables of the
same names follow one by one, for use from SQL.  ``build_reports`` reads a
published run and writes the report tables behind the charts, again ending with
a manifest.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import presets as P
from cohortkit.operators import clustering as K
from cohortkit.operators import relational as R
from cohortkit.operators import summaries as S
from cohortkit.plans.cleaning import clean_cases, enrich_cases
from cohortkit.plans.jobs import CASE_COPY_KEY, RANK_INPUT
from cohortkit.plans.tablejobs import publish_cleaned_table
from cohortkit.sources import tables
from cohortkit.sources.catalog import point_table, read_results, replace_table
from cohortkit.sources.snapshots import published

ANALYSIS_OUTPUTS = [
    "covid_metadata_partitioned",
    "query1_top_patients",
    "query2_views_join",
    "query3_covid_stats",
    "covid_only",
    "metadata_with_udf",
    "kmeans_clusters",
    "metadata",
]
MANIFEST = "_manifest"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _run_all(tasks: list[Callable[[], object]], parallel: int = 4) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Each action is its own job; submitting several at once keeps the
    cluster busy when the individual jobs are small.  A failure in any of
    them is raised here, before the run's manifest is written.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def _write_all(outputs: dict[str, DataFrame | Callable[[], DataFrame]], folder: str, parallel: int = 4) -> None:
    """Write independent outputs as concurrent Spark jobs (a callable builds its frame in its thread)."""

    def task(name, df):
        return lambda: _write(df() if callable(df) else df, f"{folder}/{name}")

    _run_all([task(name, df) for name, df in outputs.items()], parallel)


def _counts(spark: SparkSession, folder: str, names: list[str]) -> list[tuple[str, int]]:
    """Row counts of written Parquet outputs (footer metadata only), counted concurrently."""
    tasks = [lambda n=n: (n, spark.read.parquet(f"{folder}/{n}").count()) for n in names]
    return _run_all(tasks, parallel=8)


def _write_clusters(enriched: DataFrame, path: str) -> None:
    """Index sex, fit k-means (k=3, seed 1) on [age, sex_index], tag every row and write them.

    The fit reads two columns and keeps only their distinct values.
    """
    indexed = K.index_labels(enriched, "sex", "sex_index")
    model = K.kmeans_fit_points(indexed, ["age", "sex_index"], k=3, seed=1)
    _write(K.features_to_array(K.kmeans_predict(K.assemble_features(indexed, ["age", "sex_index"]), model)), path)


def _manifest(spark: SparkSession, run: str, counts: list[tuple[str, int]]) -> DataFrame:
    frame = spark.createDataFrame(counts, "output string, row_count bigint")
    _write(frame.coalesce(1), f"{run}/{MANIFEST}")
    return spark.read.parquet(f"{run}/{MANIFEST}")


def run_analysis(spark: SparkSession, data_dir: str) -> str:
    """Run every analysis stage over freshly cleaned rows; return the published run folder."""
    store = published(spark, "analyze_cases")
    run = store.new_version()
    _write(clean_cases(tables.case_records(spark, data_dir), copy_key=CASE_COPY_KEY), f"{run}/_cleaned")
    cleaned = spark.read.parquet(f"{run}/_cleaned")

    unpublished = f"{P.TABLE_NAME}_{uuid.uuid4().hex[:12]}"
    table = publish_cleaned_table(spark, cleaned, run, unpublished)
    joined = R.lookup_join(table.select("patientid", "finding_grouped", "view"), tables.view_lookup(spark, data_dir), "view")
    outputs = {
        "query1_top_patients": lambda: R.rank_in_group(
            table.select(*RANK_INPUT), "finding_grouped", "age", ["record_id", "received_at"]
        ).select("patientid", "finding_grouped", "age", "rank"),
        "query2_views_join": joined.select("patientid", "finding_grouped", "view", "view_desc"),
        "query3_covid_stats": S.cohort_share(table, "finding_grouped", P.COVID),
        "covid_only": R.filter_cohort(cleaned, "finding_grouped", P.COVID),
        "metadata_with_udf": enrich_cases(cleaned),
        "metadata": enrich_cases(cleaned),
    }
    tasks = [lambda: _write_clusters(enrich_cases(cleaned), f"{run}/kmeans_clusters")]
    tasks += [
        (lambda name=name, df=df: _write(df() if callable(df) else df, f"{run}/{name}")) for name, df in outputs.items()
    ]
    _run_all(tasks)
    counts = [(P.TABLE_NAME, table.count())] + _counts(spark, run, ANALYSIS_OUTPUTS[1:])
    _manifest(spark, run, counts)
    store.publish(run)
    replace_table(spark, P.TABLE_NAME, unpublished)
    for name in ANALYSIS_OUTPUTS[1:]:
        point_table(spark, name, f"{run}/{name}")
    return run


def published_analysis(spark: SparkSession) -> dict[str, DataFrame]:
    """All outputs of the last complete analysis run, by name, and its manifest."""
    run = published(spark, "analyze_cases").versions(1)[0]
    return read_results(spark, run, [*ANALYSIS_OUTPUTS, MANIFEST])


def analyze_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job; return its manifest of ``(output, row_count)``."""
    run = run_analysis(spark, data_dir)
    return spark.read.parquet(f"{run}/{MANIFEST}")


# ---------------------------------------------------------------------------
# Report tables over a published run

def _results(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    return read_results(spark, run, ANALYSIS_OUTPUTS[1:])


REPORTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "age_histogram_all": lambda r: S.histogram(r["metadata_with_udf"], "age", 30),
    "age_histogram_covid": lambda r: S.histogram(r["covid_only"], "age", 30),
    "age_box_by_category": lambda r: S.box_stats(r["metadata_with_udf"], "age", "age_category"),
    "finding_unified_counts": lambda r: S.value_counts(r["metadata_with_udf"], "finding_unified"),
    "finding_unified_shares": lambda r: S.category_shares(r["metadata_with_udf"], "finding_unified"),
    "sex_shares": lambda r: S.category_shares(r["metadata_with_udf"], "sex"),
    "view_finding_crosstab": lambda r: S.crosstab_long(r["query2_views_join"], "view", "finding_grouped"),
    "population_pyramid": lambda r: S.population_pyramid(r["metadata_with_udf"], "age_category", "sex", "F", "M"),
    "top10_oldest_per_group": lambda r: r["query1_top_patients"].filter(F.col("rank") <= 10),
    "covid_share_complement": lambda r: S.share_complement(r["query3_covid_stats"]),
    "finding_vital_means": lambda r: S.group_means(
        r["metadata_with_udf"], "finding_unified", ["age", "temperature", "pO2_saturation"]
    ),
    "distinct_unified_findings": lambda r: S.distinct_values(r["metadata_with_udf"], "finding_unified"),
    "drill_down_finding": lambda r: R.drill_down(
        r["metadata_with_udf"], "finding_unified", P.COVID, [F.col("record_id"), F.col("received_at")], 5
    ),
}


def build_reports(spark: SparkSession, run: str) -> str:
    """Write every report table of a published run under ``<run>/report``; return that folder."""
    results = _results(spark, run)
    out = f"{run}/report"
    _write_all({name: (lambda b=build: b(results)) for name, build in REPORTS.items()}, out)
    counts = _counts(spark, out, list(REPORTS))
    _manifest(spark, out, counts)
    return out


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis, then build the report tables from its published results."""
    out = build_reports(spark, run_analysis(spark, data_dir))
    return spark.read.parquet(f"{out}/{MANIFEST}")
