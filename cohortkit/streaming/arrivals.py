"""Stateful handling of case rows arriving as a stream.

``first_arrivals`` keeps, per key, only the row that arrived first, however
late a repeat or re-delivery comes.  Spark's ``dropDuplicates`` alone keeps
an arbitrary row when two rows of one key share a micro-batch, so it runs in
two native stateful steps:

1. Within each micro-batch, every key is reduced to its earliest row: an
   aggregation keyed on ``(key, batch time)``, where the batch time is
   ``current_timestamp()`` (constant within a micro-batch and restored on
   replay).  A zero-delay watermark on the batch time finalises and evicts
   these groups one batch later, so this state never holds more than one
   batch.
2. ``dropDuplicates(key)`` then passes each key's row only the first time the
   key is seen; its state holds the keys alone (RocksDB on a cluster).

Batches are emitted in arrival order, so the row that survives is the
earliest of the earliest batch that has the key.  Everything runs in the
JVM; no Python is called per row or per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_TIME = "_batch_time"


def first_arrivals(stream: DataFrame, key: str, time_col: str) -> DataFrame:
    """Per ``key``, emit once the earliest ``time_col`` row of the first batch that has the key.

    Output mode is append; each batch's rows are emitted by the following
    micro-batch (with ``availableNow`` a final batch without data flushes
    the last one).
    """
    others = [c for c in stream.columns if c not in (key, time_col)]
    per_batch = (
        stream.withColumn(BATCH_TIME, F.current_timestamp())
        .withWatermark(BATCH_TIME, "0 seconds")
        .groupBy(key, BATCH_TIME)
        .agg(F.min(F.struct(time_col, *others)).alias("_first"))
    )
    firsts = per_batch.dropDuplicates([key])
    return firsts.select(key, *[F.col(f"_first.`{c}`").alias(c) for c in [time_col, *others]]).select(
        *[F.col(f"`{c}`") for c in stream.columns]
    )
