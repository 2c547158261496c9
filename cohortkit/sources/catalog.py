"""Catalog tables: the partitioned, bucketed and sorted case table, SQL and lookups."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    buckets: int,
    bucket_by: Sequence[str],
    sort_by: Sequence[str],
    path: str | None = None,
) -> None:
    """Create or replace a Parquet catalog table with a physical layout.

    Files are partitioned into folders by ``partition_by`` (which move to the
    end of the schema), hashed into ``buckets`` files per folder by
    ``bucket_by`` and sorted by ``sort_by`` inside each file.  Rows are first
    rebalanced on the partition and bucket columns, so each task writes the
    files of the buckets it owns instead of one file per bucket per task;
    adaptive execution splits a bucket that holds a large share of the rows
    over several tasks (each writing its own file of that bucket) and merges
    small ones.  ``path`` makes the table external, stored at a location of
    the caller's choosing.
    """
    cols = list(partition_by) + list(bucket_by)
    writer = (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(*partition_by)
        .bucketBy(buckets, *bucket_by)
        .sortBy(*sort_by)
    )
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def point_table(spark: SparkSession, name: str, location: str) -> None:
    """Make catalog table ``name`` read the Parquet data at ``location``.

    An existing table is repointed in one metadata change, so readers see
    either the old data or the new, never a mix.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def replace_table(spark: SparkSession, name: str, new: str) -> None:
    """Give the external table ``new`` the name ``name``, whose earlier table leaves the catalog.

    Only names change: both tables' files stay where they are.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")


def read_results(spark: SparkSession, base: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Load named Parquet results that live side by side in one folder."""
    return {n: spark.read.parquet(f"{base.rstrip('/')}/{n}") for n in names}


def query_sql(spark: SparkSession, text: str, relations: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The result of any SELECT over catalog tables and the given relations.

    The relations have their names for this statement only, and hide catalog
    tables of the same name.
    """
    relations = relations or {}
    try:
        for name, frame in relations.items():
            frame.createOrReplaceTempView(name)
        return spark.sql(text)
    finally:
        for name in relations:
            spark.catalog.dropTempView(name)


def lookup_table(spark: SparkSession, mapping: Mapping[str, str], key: str, value: str) -> DataFrame:
    """An inline key/value relation (a SQL ``VALUES`` list)."""
    rows = list(mapping.items())
    return spark.createDataFrame(rows, schema=f"`{key}` string, `{value}` string")
