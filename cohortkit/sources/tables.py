"""Readers for the stored case tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASE_RECORDS = "case_records"
CASE_REVISIONS = "case_revisions"
IMAGE_FILES = "image_files"
METADATA_EXPORTS = "metadata_exports"
VIEW_LOOKUP = "view_lookup"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table by name; Parquet gives pushdown and column pruning for free."""
    return spark.read.parquet(table_path(data_dir, name))


def case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CASE_RECORDS)


def case_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CASE_REVISIONS)


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IMAGE_FILES)


def metadata_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, METADATA_EXPORTS)


def view_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VIEW_LOOKUP)
