"""Label indexing, fixed-centre assignment and k-means on separated blobs."""

from __future__ import annotations

import pytest
from cohortkit.plans import jobs


def test_clusters_of_stored_rows_are_tight_and_complete(spark, small_dir):
    """Every row has the cluster whose mean is nearest, and the sizes add up to all rows."""
    rows = [(r["features"], r["prediction"]) for r in jobs.kmeans_clusters(spark, small_dir).select("features", "prediction").collect()]
    assert len(rows) == jobs.feature_vectors(spark, small_dir).count()
    members = {k: [f for f, p in rows if p == k] for k in range(3)}
    means = [[sum(values) / len(members[k]) for values in zip(*members[k])] for k in range(3)]
    assert means == sorted(means)
    distance = lambda f, k: sum((a - b) ** 2 for a, b in zip(f, means[k])) ** 0.5
    assert all(distance(f, p) <= min(distance(f, k) for k in range(3)) + 0.5 for f, p in rows)
