"""Report aggregations against brute-force computations on frames the tests build."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortkit.operators import summaries as S


def _hist_brute(values, bins=30):
    xs = [v for v in values if v is not None and not math.isnan(v)]
    if not xs:
        return []
    lo, hi = min(xs), max(xs)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for x in xs:
        counts[sum(1 for i in range(1, bins) if lo + i * w <= x)] += 1
    return [(b, lo + b * w, lo + (b + 1) * w, counts[b]) for b in range(bins)]


@pytest.mark.parametrize(
    "values",
    [
        [float(v) for v in range(0, 121)] + [None, float("nan"), 120.0, 0.0],
        [41.0] * 7,
        [None, float("nan")],
        [0.1 * i for i in range(97)] + [1e-9, 9.6],
        [random.Random(7).uniform(-3, 3) for _ in range(500)],
    ],
)
def test_histogram_matches_edge_counting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "age double")
    got = [tuple(r) for r in S.histogram(df, "age", 30).collect()]
    want = _hist_brute(values)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[3] == w[3]
        assert g[1] == pytest.approx(w[1]) and g[2] == pytest.approx(w[2])


def test_box_stats_match_numpy(spark):
    rng = random.Random(3)
    rows = [("a", float(rng.randint(0, 100))) for _ in range(301)] + [("a", 400.0), ("a", -300.0)]
    rows += [("b", float(v)) for v in (5, 5, 5, 5)] + [("b", None), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "grp string, x double")
    got = {r["grp"]: r for r in S.box_stats(df, "x", "grp").collect()}
    assert set(got) == {"a", "b"}
    for grp in ("a", "b"):
        xs = np.array([x for g, x in rows if g == grp and x is not None and not math.isnan(x)])
        q1, med, q3 = np.percentile(xs, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[grp]
        assert r["n"] == len(xs)
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["whisker_low"] == min(xs[xs >= lo].min(), q1)
        assert r["whisker_high"] == max(xs[xs <= hi].max(), q3)
        assert r["n_outliers"] == int(((xs < lo) | (xs > hi)).sum())


def test_crosstab_fills_missing_pairs_and_drops_null_keys(spark):
    rows = [("PA", "X"), ("PA", "X"), ("pa", "Y"), (None, "X"), ("AP", None), ("AP", "Y")]
    df = spark.createDataFrame(rows, "view string, grp string")
    got = {(r["view"], r["grp"]): r["count"] for r in S.crosstab_long(df, "view", "grp").collect()}
    assert got == {("PA", "X"): 2, ("PA", "Y"): 0, ("pa", "X"): 0, ("pa", "Y"): 1, ("AP", "X"): 0, ("AP", "Y"): 1}


def test_shares_leave_null_keys_out_and_round_half_up(spark):
    rows = [("M",)] * 3 + [("F",)] * 5 + [("",)] * 1 + [(None,)] * 4 + [("m",)] * 31
    df = spark.createDataFrame(rows, "sex string")
    got = {r["sex"]: (r["count"], r["percent"]) for r in S.category_shares(df, "sex").collect()}
    total = 40
    assert got == {
        "M": (3, 7.5), "F": (5, 12.5), "": (1, 2.5), "m": (31, round(31 / total * 100, 2))
    }


def test_percent_rounds_like_the_decimal_text(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (0, 0), (None, 5)], "a long, b long")
    got = [r[0] for r in df.select(S.percent("a", "b")).collect()]
    assert got == [0.58, 33.33, None, None]


def test_share_complement_from_rounded_percent_and_null(spark):
    df = spark.createDataFrame([(53.86,), (None,)], "covid_percent double")
    got = sorted((r["label"], r["percent"]) for r in S.share_complement(df).collect() if r["percent"] is not None)
    assert got == [("COVID-19", 53.86), ("Other", pytest.approx(46.14))]
    assert sum(1 for r in S.share_complement(df).collect() if r["percent"] is None) == 2


def test_population_pyramid_counts_exact_labels_only(spark):
    rows = [("old", "F"), ("old", "M"), ("old", "m"), ("young", "F "), ("young", None), ("middle", "M")]
    df = spark.createDataFrame(rows, "band string, sex string")
    got = {r["band"]: (r["female"], r["male"]) for r in S.population_pyramid(df, "band", "sex").collect()}
    assert got == {"old": (-1, 1), "young": (0, 0), "middle": (0, 1)}


def test_rollup_levels_sum_to_total(spark):
    rows = [("A", "x", "M"), ("A", "x", None), ("A", "y", "F"), ("B", "x", "F")]
    df = spark.createDataFrame(rows, "f string, a string, s string")
    out = S.rollup_counts(df, ["f", "a", "s"]).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r["level"], 0)
        by_level[r["level"]] += r["n_rows"]
    assert by_level == {0: 4, 1: 4, 2: 4, 3: 4}
    assert ("A", "x", None, 3, 1) in [tuple(r) for r in out]
    assert ("A", "x", None, 2, 2) in [tuple(r) for r in out]


def test_approx_quantiles_and_distinct_meet_their_bounds(spark):
    rng = random.Random(11)
    rows = [("g", float(rng.randint(0, 120)), f"p{rng.randint(0, 5000)}") for _ in range(20000)]
    df = spark.createDataFrame(rows, "grp string, x double, pid string")
    q = S.approx_quantiles(df, "x", "grp", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).collect()[0]
    xs = sorted(x for _, x, _ in rows)
    n = len(xs)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        v = q[name]
        below = sum(1 for x in xs if x < v) / n
        at_or_below = sum(1 for x in xs if x <= v) / n
        assert below <= p + 0.01 and at_or_below >= p - 0.01
    d = S.approx_distinct(df, "pid", "grp", out="n_patients").collect()[0]
    exact = len({pid for _, _, pid in rows})
    assert abs(d["n_patients"] - exact) <= 0.05 * exact
    assert d["n_rows"] == n


def test_exact_quantiles_of_distinct_values_equal_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {"large": rng.normal(size=5000), None: rng.exponential(size=37), "one": np.array([2.5])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("large", None), ("nothing", None)]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(6)
    found = S.exact_quantiles(frame, "v", "g", {"low": 0.05, "mid": 0.5, "top": 1.0}).collect()
    assert {r["g"]: r["n_records"] for r in found} == {g: len(v) for g, v in groups.items()}
    for r in found:
        assert np.allclose([r["low"], r["mid"], r["top"]], np.quantile(groups[r["g"]], [0.05, 0.5, 1.0]), rtol=1e-12)
