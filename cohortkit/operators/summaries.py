"""Aggregations: counts, shares, crosstabs, histograms, box statistics, rollups.

Every operator here returns a small result DataFrame computed by distributed
aggregation (partial aggregation in each map task, then a shuffle of the
partial results).  Totals needed for percentages are uncorrelated scalar
subqueries, so nothing is cross-joined and no input rows reach the driver.
Null group keys are left out by default, as a report would.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.rules import col_of, nan_as_null, percent
from cohortkit.operators.ordering import global_row_number


def _keep_keys(df: DataFrame, cols: Sequence[str], drop_null_keys: bool) -> DataFrame:
    return df.na.drop(subset=list(cols)) if drop_null_keys else df


def conditional_count(df: DataFrame, predicate: Column, hit: str = "hit_count", total: str = "total_count") -> DataFrame:
    """One pass: ``SUM(CASE WHEN p THEN 1 ELSE 0 END)`` and ``COUNT(*)``.

    A null predicate counts only in the total; on empty input the hit count
    is null (SQL ``SUM`` of nothing) and the total 0.
    """
    return df.agg(
        F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(hit),
        F.count(F.lit(1)).alias(total),
    )


def cohort_share(
    df: DataFrame,
    col: str,
    value: str,
    label: str = "diagnosis",
    hit: str = "covid_count",
    total: str = "total_count",
    pct: str = "covid_percent",
) -> DataFrame:
    """One row: the cohort label, its row count, all rows, and its rounded percent."""
    counts = conditional_count(df, F.col(col) == F.lit(value), hit, total)
    return counts.select(F.lit(value).alias(label), hit, total, percent(hit, total).alias(pct))


def cohort_share_by(
    df: DataFrame,
    by: str,
    col: str,
    value: str,
    hit: str = "covid_count",
    total: str = "total_count",
    pct: str = "covid_percent",
    drop_null_keys: bool = True,
) -> DataFrame:
    """``cohort_share`` per group of ``by``."""
    df = _keep_keys(df, [by], drop_null_keys)
    counts = df.groupBy(by).agg(
        F.count_if(F.col(col) == F.lit(value)).alias(hit), F.count(F.lit(1)).alias(total)
    )
    return counts.withColumn(pct, percent(hit, total))


def value_counts(df: DataFrame, col: str, out: str = "count", drop_null_keys: bool = True) -> DataFrame:
    """Rows per value, largest first, ties by value."""
    df = _keep_keys(df, [col], drop_null_keys)
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(F.desc(out), F.asc(col))


def category_shares(df: DataFrame, col: str, drop_null_keys: bool = True) -> DataFrame:
    """Count and percent per value, as behind a pie chart (null keys left out of both)."""
    df = _keep_keys(df, [col], drop_null_keys)
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("percent", percent("count", total))


def cluster_sizes(df: DataFrame, col: str = "prediction") -> DataFrame:
    """Rows per cluster id, ordered by id; empty clusters are absent."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(col)


def crosstab_long(df: DataFrame, row: str, col: str) -> DataFrame:
    """Row counts of ``row`` by ``col`` in long form, missing pairs as 0.

    Rows with a null in either key are left out.  The result has a row for
    every ``row`` value with every ``col`` value, so the distinct values of
    both are paired; they are taken from the counts, not from the rows.
    """
    kept = df.na.drop(subset=[row, col])
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    pairs = counts.select(row).distinct().crossJoin(counts.select(col).distinct())
    out = pairs.join(counts, on=[row, col], how="left")
    return out.select(row, col, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def population_pyramid(
    df: DataFrame, band: str, side: str, negative: str = "F", positive: str = "M",
    neg_out: str = "female", pos_out: str = "male",
) -> DataFrame:
    """Per band: minus the ``negative`` count and the ``positive`` count (0 when absent)."""
    df = df.filter(F.col(band).isNotNull())
    return df.groupBy(band).agg(
        (-F.count_if(F.col(side) == F.lit(negative))).alias(neg_out),
        F.count_if(F.col(side) == F.lit(positive)).alias(pos_out),
    )


def group_means(df: DataFrame, by: str, cols: Sequence[str], prefix: str = "mean_", drop_null_keys: bool = True) -> DataFrame:
    """Mean of each column per group over non-null, non-NaN values; null if none."""
    df = _keep_keys(df, [by], drop_null_keys)
    return df.groupBy(by).agg(*[F.avg(nan_as_null(c)).alias(f"{prefix}{c}") for c in cols])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values, ascending."""
    return df.select(col).na.drop().distinct().orderBy(col)


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over the column's own min and max.

    Returns ``(bin, lower, upper, count)`` for all ``bins`` bins, empty ones
    as 0.  A value's bin is the number of inner edges ``lo + i * w`` that are
    ``<= value``, so bins are ``[lower, upper)`` and the last one also holds
    the maximum; a constant column uses ``[v - 0.5, v + 0.5]``.  Null and NaN
    are ignored, and no values gives no rows.

    The bounds are one scalar subquery (a min/max aggregation), bound once
    into columns; the bin index starts from ``floor((x - lo) / w)`` and is
    corrected by comparing with the edges themselves, which is exact where
    the division alone can be one off.
    """
    values = df.select(nan_as_null(col).alias("_x")).filter(F.col("_x").isNotNull())
    raw = values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    same = F.col("lo") == F.col("hi")
    lo = F.when(same, F.col("lo") - F.lit(0.5)).otherwise(F.col("lo"))
    hi = F.when(same, F.col("hi") + F.lit(0.5)).otherwise(F.col("hi"))
    bounds = raw.select(F.struct(lo.alias("lo"), ((hi - lo) / F.lit(float(bins))).alias("w")).alias("b")).scalar()

    def edge(i: Column) -> Column:
        return F.col("_lo") + i.cast("double") * F.col("_w")

    x = F.col("_x")
    bound = values.withColumn("_b", bounds).select("_x", F.col("_b.lo").alias("_lo"), F.col("_b.w").alias("_w"))
    guess = bound.withColumn(
        "_g", F.least(F.greatest(F.floor((x - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1)).cast("int")
    )
    g = F.col("_g")
    up = guess.withColumn("_g", F.when((g < bins - 1) & (edge(g + 1) <= x), g + 1).otherwise(g))
    exact = up.withColumn("bin", F.when((g > 0) & (edge(g) > x), g - 1).otherwise(g))
    counts = exact.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    frame = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"), bounds.alias("_b"))
        .filter(F.col("_b.lo").isNotNull())
        .select("bin", F.col("_b.lo").alias("_lo"), F.col("_b.w").alias("_w"))
    )
    out = frame.join(counts, on="bin", how="left").select(
        "bin",
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out.orderBy("bin")


def box_stats(df: DataFrame, col: str, by: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics per group.

    Quartiles interpolate linearly (``percentile``), whiskers are the most
    extreme observed values within ``whisker * IQR`` of the box but never
    inside it, and outliers are the values beyond the fences.  The exact
    percentile keeps one counter per distinct value, so memory follows the
    number of distinct values, not rows.
    """
    vals = df.select(F.col(by), nan_as_null(col).alias("_x")).filter(
        F.col("_x").isNotNull() & F.col(by).isNotNull()
    )
    quart = vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("_x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    ).select(
        by, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = quart.withColumns({"_lo": F.col("q1") - whisker * iqr, "_hi": F.col("q3") + whisker * iqr})
    joined = vals.join(fenced.select(by, "_lo", "_hi"), on=by, how="inner")
    x = F.col("_x")
    w = joined.groupBy(by).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("_wl"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("_wh"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_outliers"),
    )
    out = quart.join(w, on=by, how="inner")
    return out.select(
        by, "n", "q1", "median", "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
        "n_outliers",
    )


def share_complement(share: DataFrame, pct: str = "covid_percent", label: str = "COVID-19", other: str = "Other") -> DataFrame:
    """A one-row share becomes two slices: (label, p) and (other, 100 - p)."""
    p = F.col(pct)
    return share.select(
        F.inline(
            F.array(
                F.struct(F.lit(label).alias("label"), p.alias("percent")),
                F.struct(F.lit(other).alias("label"), (F.lit(100.0) - p).alias("percent")),
            )
        )
    )


def rollup_counts(df: DataFrame, cols: Sequence[str], out: str = "n_rows", level: str = "level") -> DataFrame:
    """Row counts at every prefix of ``cols`` (a ROLLUP), with the grouping depth as ``level``."""
    cols = list(cols)
    depth = sum((F.lit(1) - F.grouping(c)) for c in cols)
    return df.rollup(*cols).agg(F.count(F.lit(1)).alias(out), depth.cast("int").alias(level)).select(
        *cols, level, out
    )


def top_k_counts_per_group(
    df: DataFrame, by: str, col: str, k: int = 3, out: str = "n_rows", rank: str = "rank"
) -> DataFrame:
    """The ``k`` most frequent non-null ``col`` values per group (ties by value)."""
    counts = df.filter(F.col(col).isNotNull() & F.col(by).isNotNull()).groupBy(by, col).agg(
        F.count(F.lit(1)).alias(out)
    )
    w = Window.partitionBy(by).orderBy(F.desc(out), F.asc(col))
    return counts.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k).select(by, rank, col, out)


def approx_quantiles(
    df: DataFrame, col: str, by: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Exact count and approximate quantiles per group (rank error about ``1 / accuracy``)."""
    x = nan_as_null(col)
    vals = df.select(F.col(by), x.alias("_x")).filter(F.col("_x").isNotNull())
    agg = vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", list(probs), accuracy).alias("_q"),
    )
    return agg.select(by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct(df: DataFrame, col: str, by: str | Column, rsd: float = 0.01, out: str = "n_distinct") -> DataFrame:
    """Exact rows and HyperLogLog++ distinct count of ``col`` per group."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(col_of(col), rsd).alias(out)
    )


def exact_quantiles(df: DataFrame, col: str, by: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group (null is one): ``n_records`` and exact quantiles of ``col``, interpolated linearly.

    Rows are sorted over all tasks and numbered within their group; only those at
    the wanted places are looked at.  So neither a large group nor a column with as
    many values as rows is held by one task.  Rows with a null in ``col`` are left out.
    """
    rows = df.where(F.col(col).isNotNull()).select(F.col(by).alias("_group"), F.col(col).alias("_value"))
    numbered = global_row_number(rows, ["_group"], [F.col("_value").asc()], "_place", number_type="bigint")
    sizes = numbered.groupBy("_group").agg(F.max("_place").alias("n_records")).withColumnRenamed("_group", by)
    places = numbered.join(sizes, F.col("_group").eqNullSafe(F.col(by)))
    at = {name: F.lit(q) * (F.col("n_records") - 1) + 1 for name, q in quantiles.items()}
    ends = {name: (F.floor(p), F.ceil(p)) for name, p in at.items()}
    wanted = places.where(F.col("_place").isin(*[e for pair in ends.values() for e in pair]))
    value = lambda place: F.max(F.when(F.col("_place") == place, F.col("_value")))
    found = wanted.groupBy(by, "n_records").agg(*[value(e).alias(f"_{name}_{i}") for name, pair in ends.items() for i, e in enumerate(pair)])
    between = lambda name: F.col(f"_{name}_0") + (at[name] - F.floor(at[name])) * (F.col(f"_{name}_1") - F.col(f"_{name}_0"))
    return found.select(by, "n_records", *[between(name).alias(name) for name in quantiles])
