"""Ranks, top-n and per-group functions against brute force, with a dominant group."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from cohortkit.operators import relational as R
from cohortkit.operators.ordering import global_row_number, previous_in_sequence


def _skewed_rows(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        grp = "HOT" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        age = float(rng.randint(0, 100)) if rng.random() > 0.02 else None
        rows.append((i, grp, age))
    return rows


def _brute_ranks(rows):
    out = {}
    groups = {}
    for rid, grp, age in rows:
        groups.setdefault(grp, []).append((rid, age))
    for grp, members in groups.items():
        members.sort(key=lambda m: (m[1] is None, -(m[1] or 0), m[0]))
        for rank, (rid, _) in enumerate(members, start=1):
            out[rid] = rank
    return out


def test_global_row_number_matches_brute_force_with_a_hot_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "rid long, grp string, age double").repartition(5)
    got = global_row_number(df, ["grp"], [F.col("age").desc_nulls_last(), F.col("rid").asc()], out="rank", num_partitions=7)
    assert {r["rid"]: r["rank"] for r in got.collect()} == _brute_ranks(rows)


def test_rank_in_group_is_gapless_per_group(spark):
    rows = _skewed_rows(800, seed=9)
    df = spark.createDataFrame(rows, "rid long, grp string, age double")
    ranked = R.rank_in_group(df, "grp", "age", ["rid"]).collect()
    per = {}
    for r in ranked:
        per.setdefault(r["grp"], []).append(r["rank"])
    for ranks in per.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_previous_in_sequence(spark):
    rows = [(1, "p", 1), (2, "p", 2), (3, "p", 3), (4, "q", 1), (5, None, 1), (6, None, 2)]
    df = spark.createDataFrame(rows, "v long, grp string, seq int")
    got = {r["v"]: r["prev"] for r in previous_in_sequence(df, ["grp"], "seq", "v", "prev").collect()}
    assert got == {1: None, 2: 1, 3: 2, 4: None, 5: None, 6: 5}


def test_top_n_per_group_ties_do_not_extend(spark):
    rows = [(i, "g", 50.0) for i in range(15)] + [(100, "h", 1.0), (101, None, 99.0)]
    df = spark.createDataFrame(rows, "rid long, grp string, age double")
    top = R.top_n_per_group(df, "grp", "age", ["rid"], n=10).collect()
    assert sorted(r["rid"] for r in top if r["grp"] == "g") == list(range(10))
    assert [r["rid"] for r in top if r["grp"] == "h"] == [100]
    assert all(r["grp"] is not None for r in top)


def _keep_three(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["age", "rid"], ascending=[False, True], kind="mergesort").head(3)


def _rank_three(pdf: pd.DataFrame) -> pd.DataFrame:
    top = _keep_three(pdf)
    return pd.DataFrame({"grp": top["grp"].to_numpy(), "rid": top["rid"].to_numpy(), "rank": range(1, len(top) + 1)})


def test_apply_grouped_pre_reduced_equals_plain(spark):
    rows = [(r[0], r[1], r[2] if r[2] is not None else -1.0) for r in _skewed_rows(2000, seed=2)]
    df = spark.createDataFrame(rows, "rid long, grp string, age double")
    schema = "grp string, rid long, rank long"
    plain = R.apply_grouped(df, ["grp"], _rank_three, schema).collect()
    salted = R.apply_grouped(df, ["grp"], _rank_three, schema, pre_reduce=_keep_three, sub_group_rows=5).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, salted))
    assert len(plain) == 3 * 4


def test_apply_scalar_sees_nulls(spark):
    df = spark.createDataFrame([("a",), (None,)], "x string")
    out = R.apply_scalar(df, "x", lambda v: "null" if v is None else v.upper(), "string", out="y").collect()
    assert sorted((r["x"] or "", r["y"]) for r in out) == [("", "null"), ("a", "A")]


def test_sub_groups_follow_the_size_of_their_group(spark):
    groups = {"small": 50, "large": 1000, "larger": 10_000, None: 1000}
    rows = spark.createDataFrame([(g, i) for g, n in groups.items() for i in range(n)], "g string, i int")
    split = R.with_sub_groups(rows, ["g"], 100, "part")
    assert split.count() == sum(groups.values())
    found = {r["g"]: r["parts"] for r in split.groupBy("g").agg(F.count_distinct("part").alias("parts")).collect()}
    assert found == {"small": 1, "large": 10, "larger": 100, None: 10}
