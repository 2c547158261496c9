"""A catalog table kept current by merges that rewrite only what they touch.

Rows are spread over hash buckets of a key (``pmod(xxhash64(key), n)``),
stored as partition folders.  A merge reads only the buckets that its
changes touch (partition pruning), computes their new content, stages it,
and overwrites just those partitions (dynamic partition overwrite).  The
staging copy is needed because Spark will not overwrite files a query is
still reading.

A small log beside the table keeps its number of buckets and the steps of
each merge.  A merge that stopped while it overwrote partitions is finished
from its staging copy before the table is used again, so no row is lost; if
the merge function is idempotent, running the merge again changes nothing.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
LOG_SCHEMA = "staging string, step string, buckets int"


class HashPartitionedTable:
    def __init__(self, spark: SparkSession, name: str, path: str, key: str, buckets: int | None = None):
        """Open the table at ``path``, or prepare to create it there.

        A stored table keeps the number of buckets it was created with.  For a
        new one, ``buckets`` defaults to the session's shuffle partitions, which
        a cluster sizes to its data.
        """
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")
        self.key = key
        stored = [r["buckets"] for r in self._log() if r["step"] == "created"]
        self.buckets = stored[0] if stored else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _log(self) -> list:
        """A few rows per merge; empty if there is no table."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").collect()
        except AnalysisException:
            return []

    def _note(self, staging: str, step: str, mode: str = "append") -> None:
        row = self.spark.createDataFrame([(staging, step, self.buckets)], LOG_SCHEMA)
        row.coalesce(1).write.mode(mode).parquet(f"{self.path}/log")

    def bucket_of(self, key: Column | str) -> Column:
        key = F.col(key) if isinstance(key, str) else key
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        """Whether this table was created completely (the catalog name may point elsewhere)."""
        return any(r["step"] == "created" for r in self._log())

    def attach(self) -> None:
        """Point the catalog name at this table's folder (after a restart, say) and finish a stopped merge."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{self.path}/table'")
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        self.recover()

    def create(self, df: DataFrame) -> None:
        """Create or replace the table with ``df`` as its content."""
        self._note("", "creating", mode="overwrite")
        (
            df.withColumn(BUCKET, self.bucket_of(self.key))
            .hint("rebalance", BUCKET)
            .write.mode("overwrite")
            .format("parquet")
            .partitionBy(BUCKET)
            .option("path", f"{self.path}/table")
            .saveAsTable(self.name)
        )
        self._note("", "created")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(BUCKET)

    def _touched(self, changes: DataFrame) -> list[int]:
        """Buckets that hold the changes' keys: at most ``buckets`` integers."""
        return [r[0] for r in changes.select(self.bucket_of(self.key).alias(BUCKET)).distinct().collect()]

    def rows_beside(self, changes: DataFrame) -> DataFrame:
        """Current rows of the buckets that ``changes`` touch; only these are read."""
        return self.spark.table(self.name).filter(F.col(BUCKET).isin(self._touched(changes))).drop(BUCKET)

    def recover(self) -> None:
        """Finish merges whose staging copy was complete when they stopped."""
        log = self._log()
        published = {r["staging"] for r in log if r["step"] == "published"}
        for row in log:
            if row["step"] == "staged" and row["staging"] not in published:
                self._publish(row["staging"])

    def _publish(self, staging: str) -> None:
        """Overwrite the partitions that a staging copy holds."""
        (
            self.spark.read.parquet(f"{self.path}/staging/{staging}")
            .select(*self.spark.table(self.name).columns)
            .hint("rebalance", BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(f"{self.path}/table")
        )
        self._note(staging, "published")
        self.spark.catalog.refreshTable(self.name)

    def merge(self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame], tag: str) -> None:
        """Apply ``merge_fn(current_rows_of_touched_buckets, changes)`` to the touched buckets.

        ``changes`` must carry the key column.  ``tag`` begins the name of the
        merge's staging folder.
        """
        self.recover()
        touched = self._touched(changes)
        if not touched:
            return
        current = self.spark.table(self.name).filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
        merged = merge_fn(current, changes).withColumn(BUCKET, self.bucket_of(self.key))
        staging = f"{tag}-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(f"{self.path}/staging/{staging}")
        self._note(staging, "staged")
        self._publish(staging)
