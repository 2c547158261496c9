"""Skew-tolerant numbering of rows within groups.

``ROW_NUMBER() OVER (PARTITION BY g ORDER BY ...)`` sends each whole group to
one task, so a group holding a large share of the table (one diagnosis, or a
placeholder patient id) becomes a single-task bottleneck.  The operators here
compute the same exact numbers with a range-partitioned sort instead: the
sort key includes the ordering columns, so a large group is spread over many
range partitions; each row gets its position inside its partition, and a
small per-(partition, group) count table turns positions into group-wide row
numbers.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.workspace import shared_root


def global_row_number(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    out: str = "rank",
    num_partitions: int | None = None,
    number_type: str = "int",
) -> DataFrame:
    """Exact ``row_number()`` per ``by`` group in ``order``, without one task per group.

    Numbers are ints, as Spark's own; groups of over two billion rows need
    ``number_type="bigint"``.

    ``order`` must make the numbering deterministic up to rows that are
    interchangeable for the caller.  Null group keys form a group of their
    own, as in SQL.  The sorted, position-tagged rows are written once to the
    shared checkpoint folder and read back, so that the positions stay fixed
    even if an executor is lost and tasks rerun (and the sort runs once).
    """
    spark = df.sparkSession
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    path = f"{shared_root(spark)}/cohortkit/_numbered/{uuid.uuid4().hex}"
    # Without a fixed count, adaptive execution sizes the range partitions
    # by data volume (coalescing neighbours keeps the global order).
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    (
        ranged
        .sortWithinPartitions(*keys)
        .withColumns({"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    firsts = tagged.groupBy("_pid", *by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(
        F.col("_pid").alias("_opid"), *[F.col(c).alias(f"_o_{c}") for c in by], "_first", "_before"
    )
    cond = [tagged["_pid"] == offsets["_opid"]] + [
        tagged[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by
    ]
    joined = tagged.join(offsets, on=reduce(lambda a, b: a & b, cond), how="inner")
    numbered = joined.withColumn(
        out, (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast(number_type)
    )
    return numbered.drop("_pid", "_pos", "_opid", "_first", "_before", *[f"_o_{c}" for c in by])


def previous_in_sequence(
    numbered: DataFrame, by: list[str], seq: str, value: str, out: str
) -> DataFrame:
    """Attach the ``value`` of the row numbered ``seq - 1`` in the same group.

    An equi-join on ``(group, seq)`` rather than ``lag()``: the composite key
    spreads even a huge group evenly over the shuffle.
    """
    prev = numbered.select(
        *[F.col(c).alias(f"_p_{c}") for c in by],
        (F.col(seq) + F.lit(1)).alias("_p_next"),
        F.col(value).alias(out),
    )
    cond = [numbered[seq] == prev["_p_next"]] + [numbered[c].eqNullSafe(prev[f"_p_{c}"]) for c in by]
    joined = numbered.join(prev, on=reduce(lambda a, b: a & b, cond), how="left")
    return joined.drop("_p_next", *[f"_p_{c}" for c in by])
