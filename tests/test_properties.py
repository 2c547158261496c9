"""Properties that hold for any input: checked on generated case rows."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.operators import relational as R
from cohortkit.operators import summaries as S
from cohortkit.plans.cleaning import clean_cases, enrich_cases

SCHEMA = "record_id long, sex string, age double, finding string, view string"

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 30),
        st.sampled_from(["M", "F", "m", "F ", "", None]),
        st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 130, allow_nan=False).map(lambda x: round(x, 1))),
        st.sampled_from(["covid19", "COVID-19 ARDS", "Pneumonia", "non-covid pneumonia", "No Finding", "", None]),
        st.sampled_from(["PA", "pa", " AP", "AP", "L", None]),
    ),
    min_size=0,
    max_size=60,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _canon(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


@SETTINGS
@given(rows=rows_strategy)
def test_cleaning_does_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    one = clean_cases(df.coalesce(1)).collect()
    many = clean_cases(df.repartition(7)).collect()
    assert _canon(one) == _canon(many)


@SETTINGS
@given(rows=rows_strategy)
def test_bins_and_cells_sum_to_their_rows(spark, rows):
    df = enrich_cases(clean_cases(spark.createDataFrame(rows, SCHEMA)))
    n_aged = df.filter("age IS NOT NULL AND NOT isnan(age)").count()
    hist = S.histogram(df, "age", 30).collect()
    assert sum(r["count"] for r in hist) == n_aged
    assert len(hist) in (0, 30)
    cells = S.crosstab_long(df, "view", "finding_grouped").collect()
    assert sum(r["count"] for r in cells) == df.filter("view IS NOT NULL AND finding_grouped IS NOT NULL").count()


@SETTINGS
@given(rows=rows_strategy)
def test_ranks_are_gapless_and_the_lookup_keeps_rows(spark, rows):
    df = clean_cases(spark.createDataFrame(rows, SCHEMA))
    ranked = R.rank_in_group(df, "finding_grouped", "age", ["record_id"]).collect()
    per = {}
    for r in ranked:
        per.setdefault(r["finding_grouped"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())
    lookup = spark.createDataFrame([("PA", "a"), ("AP", "b")], "view string, view_desc string")
    assert R.lookup_join(df, lookup, "view").count() == df.count()
