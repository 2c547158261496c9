"""A catalog table updated by writing whole new versions.

Plain Parquet cannot be rewritten in place while it is being read, so each
update writes a complete new version into its own numbered folder and then
points the catalog table at it.  Readers of the table name always see a
complete version; a rerun of an interrupted update rewrites the same version
folder from the same predecessor, so retries are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.catalog import point_table


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``version`` (overwriting a partial earlier attempt) and publish it."""
        df.write.mode("overwrite").parquet(self.path(version))
        self._point_to(version)
        return self.read(version)

    def current(self) -> DataFrame:
        return self.spark.table(self.name)

    def _point_to(self, version: int) -> None:
        point_table(self.spark, self.name, self.path(version))
