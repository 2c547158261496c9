"""Tables kept current by merges: versioned repointing and in-place bucket rewrites."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortkit.sources.keyed_table import BUCKET, HashPartitionedTable
from cohortkit.sources.versioned import VersionedTable


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                path = os.path.join(root, n)
                out[path] = os.stat(path).st_mtime_ns
    return out


def _upsert(current, changes):
    joined = current.join(changes.withColumnRenamed("v", "_new"), "k", "left")
    return joined.select("k", F.coalesce("_new", "v").alias("v"))


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    table = HashPartitionedTable(spark, "merge_probe", str(tmp_path / "t"), "k", buckets=8)
    table.create(spark.createDataFrame([(i, f"v{i}") for i in range(200)], "k long, v string"))
    before = _files(str(tmp_path / "t" / "table"))
    changes = spark.createDataFrame([(3, "new"), (4, "new")], "k long, v string")
    touched = {r[0] for r in changes.select(table.bucket_of("k")).collect()}
    table.merge(changes, _upsert, "first")
    after = _files(str(tmp_path / "t" / "table"))
    for path, mtime in before.items():
        bucket = int(path.split(f"{BUCKET}=")[1].split(os.sep)[0])
        if bucket not in touched:
            assert after.get(path) == mtime
    rows = dict(map(tuple, table.read().collect()))
    assert len(rows) == 200 and rows[3] == rows[4] == "new" and rows[5] == "v5"
    table.merge(changes, _upsert, "first")
    assert dict(map(tuple, table.read().collect())) == rows


def test_reopened_table_keeps_its_buckets(spark, tmp_path):
    rows = [(i, f"v{i}") for i in range(200)]
    HashPartitionedTable(spark, "reopen_probe", str(tmp_path / "t"), "k", buckets=8).create(spark.createDataFrame(rows, "k long, v string"))
    again = HashPartitionedTable(spark, "reopen_probe", str(tmp_path / "t"), "k", buckets=12)
    assert again.buckets == 8
    again.attach()
    again.merge(spark.createDataFrame([(k, "new") for k in range(0, 200, 7)], "k long, v string"), _upsert, "later")
    assert dict(map(tuple, again.read().collect())) == {k: "new" if k % 7 == 0 else v for k, v in rows}


def test_stopped_merge_is_finished_from_its_staging_copy(spark, tmp_path):
    """A merge stops after its first partitions are deleted, before new files are in place."""
    rows = [(i, f"v{i}") for i in range(200)]
    table = HashPartitionedTable(spark, "stop_probe", str(tmp_path / "t"), "k", buckets=4)
    table.create(spark.createDataFrame(rows, "k long, v string"))
    table._publish = lambda staging: None
    changes = spark.createDataFrame([(k, "new") for k in range(20)], "k long, v string")
    table.merge(changes, _upsert, "stopped")
    for file in (tmp_path / "t" / "table" / f"{BUCKET}=1").iterdir():
        file.unlink()
    again = HashPartitionedTable(spark, "stop_probe", str(tmp_path / "t"), "k")
    again.attach()
    expected = {k: "new" if k < 20 else v for k, v in rows}
    assert dict(map(tuple, again.read().collect())) == expected
    again.merge(changes, _upsert, "stopped")
    assert dict(map(tuple, again.read().collect())) == expected


def test_half_created_table_does_not_exist(spark, tmp_path):
    table = HashPartitionedTable(spark, "half_probe", str(tmp_path / "t"), "k", buckets=4)
    table._note("", "creating")
    spark.range(3).selectExpr("id AS k").write.parquet(str(tmp_path / "t" / "table"))
    assert not table.exists()


def test_versioned_table_repoints_to_each_new_version(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "v"), "versions_probe")
    store.write(0, spark.createDataFrame([(1,)], "x int"))
    store.write(1, spark.createDataFrame([(1,), (2,)], "x int"))
    assert sorted(r[0] for r in store.current().collect()) == [1, 2]
    assert store.read(0).count() == 1
