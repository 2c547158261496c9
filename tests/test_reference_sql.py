"""Each job against its reference SQL (DuckDB) on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cohortkit.plans import datasets, jobs, pipelines, studies, tablejobs
from cohortkit.plans.reference_sql import reference_sql_catalog
from tests.rowcompare import diff, duckdb_rows

CATALOG = reference_sql_catalog()
MODULES = (jobs, tablejobs, pipelines, datasets, studies)


def _job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


LIBRARY_QUERIES = sorted(n for n in CATALOG if _job(n) is not None)


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_reference_sql(spark, mid_dir, name):
    _compare(spark, mid_dir, name)


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The same comparison on a copy of the tables with nulls, repeated rows and repeated keys."""
    _compare(spark, odd_dir, name)


def _compare(spark, folder, name):
    result = _job(name)(spark, folder)
    rows = result.collect()
    names, expected = duckdb_rows(CATALOG[name], folder)
    assert result.columns == names
    problems = diff(rows, expected)
    assert not problems, problems
