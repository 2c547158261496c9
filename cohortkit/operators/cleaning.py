"""Row-level cleaning and imputation operators.

All operators are lazy ``DataFrame -> DataFrame`` functions that keep every
column they do not touch, so they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

import re
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.rules import hashed_uniform_int, nan_as_null, replace_whole

# Spark names a blank CSV header ``_c<N>``; spreadsheets export it as ``Unnamed...``.
_BLANK_HEADER = re.compile(r"^_c\d+$")


def drop_unnamed(df: DataFrame, prefix: str = "Unnamed") -> DataFrame:
    """Drop blank-header artefact columns, whatever they hold (case-sensitive prefix)."""
    names = [c for c in df.columns if c.startswith(prefix) or _BLANK_HEADER.match(c)]
    return df.drop(*names) if names else df


def normalize_case(df: DataFrame, col: str) -> DataFrame:
    """Upper-case a text column; nulls stay null and nothing is trimmed."""
    return df.withColumn(col, F.upper(F.col(col)))


def replace_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value replacement in one column."""
    return df.withColumn(col, replace_whole(col, dict(mapping)))


def nan_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn NaN into null, so that range checks and imputation treat it as missing."""
    return df.withColumns({c: nan_as_null(c) for c in cols})


def filter_range(df: DataFrame, col: str, lo: float, hi: float, keep_null: bool = True) -> DataFrame:
    """Keep rows whose value lies in ``[lo, hi]`` (and null rows when ``keep_null``)."""
    c = F.col(col)
    cond = c.between(lo, hi)
    return df.filter(c.isNull() | cond if keep_null else cond)


def reject_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """The complement of ``filter_range``: present, non-NaN values outside ``[lo, hi]``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~F.isnan(c) & ((c < lo) | (c > hi)))


def impute_uniform(df: DataFrame, col: str, lo: int, hi: int, key: str, seed: int) -> DataFrame:
    """Fill nulls with a repeatable uniform integer in ``[lo, hi]`` derived from ``key``."""
    c = F.col(col)
    fill = hashed_uniform_int(key, seed, lo, hi).cast(df.schema[col].dataType)
    return df.withColumn(col, F.coalesce(c, fill))


def mode_value(df: DataFrame, col: str):
    """The most frequent non-null value of ``col`` (smallest on a tie) as a scalar column.

    The counting is a distributed ``groupBy``; only the top row travels, via a
    top-1 sort, and the value is used as an uncorrelated scalar subquery, so
    no input rows are collected and nothing is cross-joined.  An all-null
    column gives null.
    """
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.desc("count"), F.asc(col))
        .limit(1)
        .select(col)
        .scalar()
    )


def impute_mode(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the column's mode; a no-op when the column is absent."""
    if col not in df.columns:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), mode_value(df, col)))


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column with a constant."""
    return df.na.fill(dict(values))


def deduplicate(df: DataFrame, subset: list[str] | None = None, whole_rows: bool = False) -> DataFrame:
    """Keep one of each set of equal rows (nulls equal; NaN equals NaN).

    Spark aggregates partially before the shuffle, so a large group of copies
    is collapsed inside each map task rather than in one reducer.

    ``whole_rows`` is for results that keep all columns of rows equal on
    ``subset``.  An aggregation would add a flag to every column that it
    shuffles; numbering the rows of a key and keeping the first shuffles the
    rows as they are, also after collapsing copies inside each map task.
    """
    if subset and whole_rows:
        copies = Window.partitionBy(*subset).orderBy(*subset)
        return df.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def drop_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.drop(subset=cols)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
