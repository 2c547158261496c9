"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.workspace import new_run_dir

#: Characters that separate words: the space and the ASCII controls from tab to carriage return.
WORD_BREAKS = " \t\n\x0b\x0c\r"
WORD_BREAK_PATTERN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the plan, survives lost executors, and gives the planner the
    table's true size, by which it decides whether a join may broadcast it.
    """
    path = f"{new_run_dir(df.sparkSession, 'text')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The text's words in order, as an array; empty for null or blank text."""
    trimmed = F.btrim(text, F.lit(WORD_BREAKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_BREAK_PATTERN)).otherwise(
        F.array().cast("array<string>")
    )


def positions(first: int, last: Column) -> Column:
    """The integers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


#: Data up to which a stored table may be sent to every executor for a join.
BROADCAST_BYTES = 32_000_000


def _row_bytes(schema: T.StructType) -> Column:
    """About what a row holds: its texts and arrays, and 16 bytes for each column."""
    total = F.lit(16 * len(schema))
    for field in schema:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType):
            total += F.greatest(F.size(field.name), F.lit(0)) * 16
    return total.cast("long")


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows; else joins shuffle as usual."""
    size = stored.agg(F.sum(_row_bytes(stored.schema))).first()[0] or 0
    return F.broadcast(stored) if size <= BROADCAST_BYTES else stored


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name in df.columns:
        name += "_"
    return name


def without_rows(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the one column of ``dropped``.

    Only the keys to drop are stored and joined, as they are usually few.  Rows
    with a null key stay.
    """
    name = unused_name(docs, "dropped")
    keys = store(dropped.distinct().toDF(name), "dropped")
    return docs.join(broadcast_if_small(keys), key == F.col(name), "left_anti")
