"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprints(df: DataFrame, key: str, side: str) -> DataFrame:
    """(key, fingerprint): 128 bits over all columns, with a mark for each null, as hashes skip nulls."""
    values = [v for c in df.columns if c != key for v in (F.isnull(c), F.col(c))]
    prints = F.struct(*[F.xxhash64(F.lit(seed), *values) for seed in (1, 2)])
    return df.select(F.col(key).alias(side), prints.alias(f"{side}_print"))


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns) for each row that only one table has or that differs.

    Both tables have the same columns, and each ``key`` once.  Rows are first compared
    by fingerprints; whole rows are read again only for keys whose fingerprints
    differ.  Null equals null.  ``changed_columns`` is empty for added and removed rows.
    """
    a, b = _fingerprints(old, key, "_old"), _fingerprints(new, key, "_new")
    differing = a.join(b, F.col("_old") == F.col("_new"), "full").where(~F.col("_old_print").eqNullSafe(F.col("_new_print")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    marked = differing.select(F.coalesce("_old", "_new").alias(key), change.alias("change"))

    ids = marked.where("change = 'changed'").select(key)
    pairs = old.join(ids, key, "left_semi").alias("a").join(new.join(ids, key, "left_semi").alias("b"), key)
    names = [F.when(~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")), F.lit(c)) for c in old.columns if c != key]
    changed = pairs.select(key, F.lit("changed").alias("change"), F.array_compact(F.array(*names)).alias("changed_columns"))
    none = F.array().cast("array<string>").alias("changed_columns")
    return marked.where("change != 'changed'").select(key, "change", none).unionByName(changed)
