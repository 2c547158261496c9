"""Results under a stable name: complete runs, switched by one pointer.

Every run writes its tables into a version folder of its own.  Only when all of
them are complete is the run published, by adding one line to a small log; readers
take the newest line.  The line's file appears as a whole or not at all, so a run
that stops at any point leaves the last one readable, and readers never see tables
of different runs together.  Earlier runs stay until the folder's owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.workspace import shared_root

LOG_SCHEMA = "published_at bigint, version string"


class SnapshotStore:
    """The published runs of one job, in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        """A fresh folder for a run's tables; nothing reads it before ``publish``."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/versions/{stamp}-{uuid.uuid4().hex[:12]}"

    def publish(self, folder: str) -> None:
        """Make a complete version the current one."""
        line = self.spark.range(1).select(F.lit(time.time_ns()).alias("published_at"), F.lit(folder.rsplit("/", 1)[1]).alias("version"))
        line.coalesce(1).write.mode("append").json(f"{self.root}/published")

    def versions(self, last: int = 10) -> list[str]:
        """Folders of the last published versions, newest first."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/published")
        except AnalysisException:
            return []
        rows = log.orderBy(F.desc("published_at")).limit(last).collect()
        return [f"{self.root}/versions/{r['version']}" for r in rows]

    def read(self, table: str) -> DataFrame:
        """A table of the current version."""
        current = self.versions(1)
        if not current:
            raise LookupError(f"nothing is published in {self.root}")
        return self.spark.read.parquet(f"{current[0]}/{table}")


def published(spark: SparkSession, job: str) -> SnapshotStore:
    """The published runs of a job under the session's shared folder."""
    return SnapshotStore(spark, f"{shared_root(spark)}/cohortkit/published/{job}")
