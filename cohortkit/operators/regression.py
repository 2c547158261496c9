"""Logistic regression whose coefficients are exact to double precision, with their standard errors.

Rows equal in features and outcome are counted together once.  Each Newton step is then one
aggregation over these counts; only sums reach Spark's driver, a handful for any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
# Newton's predicted gain of the log-likelihood, per record, below which a step no longer matters.
TOLERANCE = 1e-20


class LogisticFit(NamedTuple):
    """Intercept first, then one entry per feature."""

    coefficients: np.ndarray
    standard_errors: np.ndarray
    n_rows: int


def _derivatives(points: DataFrame, features: Sequence[str], outcome: str, b: np.ndarray, ridge: np.ndarray):
    """The penalised log-likelihood at ``b``, its gradient and its negated second derivatives."""
    x = [F.lit(1.0), *[F.col(c) for c in features]]
    score = reduce(lambda s, t: s + t, [F.lit(float(w)) * c for w, c in zip(b, x)])
    scored = points.withColumn("_z", score).withColumn("_p", 1 / (1 + F.exp(-F.col("_z"))))
    z, p, n, y = F.col("_z"), F.col("_p"), F.col("_n"), F.col(outcome)
    fit = n * (y * z - F.greatest(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z))))
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = [fit, *[n * (y - p) * c for c in x], *[n * p * (1 - p) * x[i] * x[j] for i, j in pairs]]
    row = scored.agg(*[F.sum(s).alias(f"s{i}") for i, s in enumerate(sums)]).first()
    curvature = np.diag(ridge)
    for (i, j), value in zip(pairs, row[1 + len(x) :]):
        curvature[i, j] += value
        curvature[j, i] = curvature[i, j]
    return row[0] - ridge @ b**2 / 2, np.array(row[1 : 1 + len(x)]) - ridge * b, curvature


def fit_logistic(df: DataFrame, features: Sequence[str], outcome: str, penalty: float = 1.0) -> LogisticFit | None:
    """Fit the log-odds of ``outcome`` (0 or 1) as a linear function of the numeric ``features``.

    Maximises the log-likelihood less ``penalty / 2`` times the sum of squared coefficients, the
    intercept's left out.  A penalty above zero gives a finite answer even where a feature tells
    the outcomes apart completely.  None if the rows don't hold both outcomes.
    """
    x = [F.col(c).cast("double").alias(c) for c in features]
    points = df.select(*x, F.col(outcome).cast("double").alias(outcome)).groupBy(*features, outcome).agg(F.count("*").alias("_n"))
    points = points.persist()
    try:
        n_rows, n_positive = points.agg(F.sum("_n"), F.sum(F.col("_n") * F.col(outcome))).first()
        if not n_rows or n_positive in (0, n_rows):
            return None
        ridge = np.array([0.0] + [penalty] * len(features))
        b = np.array([np.log(n_positive / (n_rows - n_positive))] + [0.0] * len(features))
        value, gradient, curvature = _derivatives(points, features, outcome, b, ridge)
        for _ in range(MAX_STEPS):
            step = np.linalg.solve(curvature, gradient)
            if gradient @ step <= TOLERANCE * n_rows:
                break
            # A full step can overshoot far from the maximum; near it, rounding hides the last gains.
            while True:
                reached = _derivatives(points, features, outcome, b + step, ridge)
                if reached[0] >= value - 1e-12 * abs(value):
                    break
                step = step / 2
            b, (value, gradient, curvature) = b + step, reached
        return LogisticFit(b, np.sqrt(np.diag(np.linalg.inv(curvature))), int(n_rows))
    finally:
        points.unpersist()
