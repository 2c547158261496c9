"""Dimension tables: small lasting keys in place of repeated values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import global_row_number


def extend_dimension(rows: DataFrame, value: str, key: str, known: DataFrame | None = None) -> DataFrame:
    """Every value that ``rows`` or the ``known`` dimension hold, with its key.

    Known values keep their keys.  New ones, null included, take the next whole numbers (from 1
    without a known dimension).  The numbers come from a distributed sort, so a dimension may
    be as large as a fact table.
    """
    new, last = rows.select(value).distinct(), 0
    if known is not None:
        old = known.select(F.col(value).alias("_old"))
        new = new.join(old, F.col(value).eqNullSafe(F.col("_old")), "left_anti")
        last = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = global_row_number(new, [], [F.col(value).asc_nulls_first()], out=key, number_type="bigint")
    added = numbered.select((F.col(key) + F.lit(last)).alias(key), value)
    return added if known is None else known.select(key, value).unionByName(added)


def with_dimension_key(rows: DataFrame, dimension: DataFrame, value: str, key: str) -> DataFrame:
    """Replace ``value`` by its key in the dimension; null finds the key of null."""
    keys = dimension.select(key, F.col(value).alias("_value"))
    return rows.join(keys, F.col(value).eqNullSafe(F.col("_value"))).drop(value, "_value")
