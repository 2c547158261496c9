"""Data-quality reports over raw case rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs (doubles only) and distinct non-null values.

    Every row is unpivoted into one small entry per column (the column's
    name, null and NaN flags and a 96-bit fingerprint of the value made of
    two independent hashes), so one aggregation counts each column's
    distinct values and a second sums them per column.  Long texts never
    leave the scan.  Spark's hashes give NaN one value (and -0.0 the value
    of 0.0), as grouping does, so equal values always share a fingerprint.
    """
    entries = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        is_nan = F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(False)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                c.isNull().alias("_null"),
                is_nan.alias("_nan"),
                F.xxhash64(c).alias("_h1"),
                F.hash(c).alias("_h2"),
            )
        )
    long = df.select(F.inline(F.array(*entries)))
    per_value = long.groupBy("column_name", "_null", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_nan").alias("_nans")
    )
    counts = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(F.lit(0))).alias("n_null"),
        F.sum("_nans").alias("n_nan"),
        F.count_if(~F.col("_null")).alias("n_distinct"),
    )
    # Every column gets a row, also when the table is empty.
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    out = names.join(counts, on="column_name", how="left")
    return out.select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_nan", "n_distinct")]
    )


def row_fingerprint(df: DataFrame) -> list:
    """Two independent hashes of every column (96 bits), standing in for the whole row.

    Spark's hashes treat NaN as one value and nulls alike, as row equality
    does here, so equal rows always get equal fingerprints; two different
    rows of one key sharing both hashes is vanishingly unlikely.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]


def duplicate_key_report(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Keys that occur in more than one row, with their row and distinct-row counts.

    Rows are reduced to (key, time, fingerprint) before anything is
    shuffled, so long text columns never leave the scan; copies collapse by
    partial aggregation inside each map task.
    """
    distinct_rows = df.select(key, time_col, *row_fingerprint(df)).groupBy(key, time_col, "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min(time_col).alias(f"first_{time_col}"),
        F.max(time_col).alias(f"last_{time_col}"),
    )
    return per_key.filter(F.col("n_rows") > 1)


def unmatched_codes(df: DataFrame, lookup: DataFrame, col: str, out: str = "n_rows") -> DataFrame:
    """Distinct values of ``col`` (null included) with no exact match in the lookup."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    keys = lookup.select(col).distinct()
    return counts.join(keys, on=col, how="left_anti")
