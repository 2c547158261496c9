"""Projections, filters, joins, windows, limits and the user-function surface."""

from __future__ import annotations

from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.ordering import global_row_number


def project(df: DataFrame, *cols: str | Column, **derived: Column) -> DataFrame:
    """Select columns and append derived ones in a single projection."""
    out = df.select(*cols) if cols else df
    return out.withColumns(derived) if derived else out


def filter_cohort(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly, all columns kept."""
    return df.filter(F.col(col) == F.lit(value))


def lookup_join(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left outer equi-join to a lookup with unique keys; unmatched rows keep a null.

    No broadcast hint: the planner broadcasts the lookup when its estimated
    size is below ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
    execution re-checks it at run time, so a lookup that grows large falls
    back to a shuffle join instead of failing.
    """
    return df.join(lookup, on=on, how="left")


def rank_in_group(
    df: DataFrame, by: str, order: str, tiebreak: Sequence[str], out: str = "rank"
) -> DataFrame:
    """``ROW_NUMBER()`` per ``by`` over ``order`` descending, then ``tiebreak`` ascending.

    No row is filtered out; a large group does not land on one task.
    """
    keys = [F.col(order).desc_nulls_last()] + [F.col(c).asc() for c in tiebreak]
    return global_row_number(df, [by], keys, out=out)


def top_n_per_group(
    df: DataFrame,
    by: str,
    order: str,
    tiebreak: Sequence[str],
    n: int = 10,
    out: str = "rank",
    drop_null_keys: bool = True,
) -> DataFrame:
    """The first ``n`` rows per group in rank order; ties do not extend the limit.

    Planned as a ``WindowGroupLimit``, which keeps only ``n`` rows per group
    in each map task before the shuffle, so a large group costs little.
    """
    if drop_null_keys:
        df = df.filter(F.col(by).isNotNull())
    w = Window.partitionBy(by).orderBy(F.col(order).desc_nulls_last(), *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def with_first_keys(df: DataFrame, key: Sequence[str], n: int) -> DataFrame:
    """All rows whose ``key`` is among the ``n`` smallest distinct ones (nulls first).

    Only the key columns are shuffled to find these; the ``n`` keys then travel to the rows.
    """
    first = df.select(*key).distinct().orderBy(*key).limit(n).toDF(*[f"_first_{c}" for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_first_{c}")) for c in key]
    return df.join(F.broadcast(first), same, "left_semi")


def drill_down(
    df: DataFrame, col: str, value: object, order: Sequence[str | Column], n: int = 5
) -> DataFrame:
    """The first ``n`` rows with ``col == value`` in a stated order."""
    return preview(filter_cohort(df, col, value), order, n)


def apply_scalar(
    df: DataFrame,
    col: str,
    fn: Callable[[object], object],
    return_type: T.DataType | str = T.StringType(),
    out: str | None = None,
) -> DataFrame:
    """Apply a user's one-argument Python function per value, nulls included.

    Arrow-batched, but still Python per value: prefer a native expression
    when the logic allows one.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out or col, udf(F.col(col)))


def with_sub_groups(df: DataFrame, by: Sequence[str], rows_each: int, out: str) -> DataFrame:
    """Number the rows' sub-groups of about ``rows_each`` rows within each ``by`` group, from 0.

    Group sizes are counted first, and only those of groups that need splitting are joined back.
    """
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_each)
    parts = sizes.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.ceil(F.col("_n") / rows_each).alias("_parts"))
    joined = df.join(parts, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in by], "left")
    number = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("_parts")), F.lit(0))
    return joined.select(*df.columns, number.alias(out))


def apply_grouped(
    df: DataFrame,
    by: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    pre_reduce: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    sub_group_rows: int = 100_000,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Apply a user's frame-to-frame function per group and union the results.

    A whole group is one pandas frame, so a huge group would overload one
    worker.  When the function only keeps a bounded part of its input (a
    top-k, a sample, an aggregate) pass ``pre_reduce``: a frame-to-frame
    function with the input's schema such that ``fn(concat(pre_reduce(part)
    for part in parts)) == fn(group)``.  It then runs first on sub-groups of
    about ``sub_group_rows`` rows, and ``fn`` sees only their reduced union.
    """
    by = list(by)
    if drop_null_keys:
        df = df.filter(F.col(by[0]).isNotNull()) if len(by) == 1 else df.na.drop(subset=by)
    if pre_reduce is not None:
        salted = with_sub_groups(df, by, sub_group_rows, "_salt")
        reduce_schema = salted.schema

        def _partial(pdf: pd.DataFrame) -> pd.DataFrame:
            salt = pdf["_salt"]
            reduced = pre_reduce(pdf.drop(columns=["_salt"]))
            return reduced.assign(_salt=salt.iloc[0] if len(salt) else 0)

        df = salted.groupBy(*by, "_salt").applyInPandas(_partial, reduce_schema).drop("_salt")
    return df.groupBy(*by).applyInPandas(fn, schema)
