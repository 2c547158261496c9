"""Cleaning rules on a small edge table: boundaries, ties, nulls and step order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators import cleaning as C
from cohortkit.operators import relational as R
from cohortkit.operators import summaries as S
from cohortkit.plans.cleaning import clean_cases, enrich_cases
from cohortkit.sources.csv import read_raw_csv

# Invented case rows; the trailing comma makes a blank-header column.
EDGE_CSV = """record_id,patientid,sex,age,finding,view,temperature,pO2_saturation,
0,P1,F,,covid19,PA,38.5,91,
0,P1,F,,covid19,PA,38.5,91,
1,P2,F,0,Pneumonia/Bacterial,AP,39,,
2,P3,F,17,No Finding,L,,,
3,P4,,18,COVID-19 ARDS,AP Supine,37.5,85,
4,P5,M,29,,,,,
5,P6,F,30,Pneumonia/Viral/COVID-19,LATERAL,,94,
6,P7,M,59,Tuberculosis,pa,36.5,,
7,P8,M,60,Covid-19 Pneumonia,PA,38,90,
8,P8,M,60,"COVID-19, ARDS",AP,,,
9,P9,M,61,Pneumonia,PA,37,96,
10,P10,,120,Pneumonia,AP,,,
11,P11,M,-1,COVID-19,PA,,,
12,P12,M,121,COVID-19,PA,,,
"""

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("patientid", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("finding", T.StringType()),
        T.StructField("view", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pO2_saturation", T.DoubleType()),
        T.StructField("Unnamed: 8", T.StringType()),
    ]
)

# (record_id, sex, age, finding, age_group, finding_grouped, finding_unified, age_category, rank)
EXPECTED = [
    (0, "F", 56.0, "COVID-19", "adult", "COVID-19", "COVID-19", "middle", 3),
    (1, "F", 0.0, "PNEUMONIA/BACTERIAL", "child", "PNEUMONIA", "PNEUMONIA", "young", 3),
    (2, "F", 17.0, "NO FINDING", "child", "NO FINDING", "OTHER", "young", 1),
    (3, "F", 18.0, "COVID-19", "adult", "COVID-19", "COVID-19", "young", 5),
    (4, "M", 29.0, "UNKNOWN", "adult", "UNKNOWN", "OTHER", "young", 1),
    (5, "F", 30.0, "PNEUMONIA/VIRAL/COVID-19", "adult", "COVID-19", "COVID-19", "middle", 4),
    (6, "M", 59.0, "TUBERCULOSIS", "adult", "TUBERCULOSIS", "OTHER", "middle", 1),
    (7, "M", 60.0, "COVID-19", "elderly", "COVID-19", "COVID-19", "middle", 1),
    (8, "M", 60.0, "COVID-19, ARDS", "elderly", "COVID-19", "COVID-19", "middle", 2),
    (9, "M", 61.0, "PNEUMONIA", "elderly", "PNEUMONIA", "PNEUMONIA", "old", 2),
    (10, "F", 120.0, "PNEUMONIA", "elderly", "PNEUMONIA", "PNEUMONIA", "old", 1),
]


@pytest.fixture(scope="module")
def edge_raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CSV)
    return read_raw_csv(spark, str(path), EDGE_SCHEMA)


@pytest.fixture(scope="module")
def edge_clean(edge_raw):
    return enrich_cases(clean_cases(edge_raw))


def test_blank_header_column_is_dropped(edge_clean):
    assert "Unnamed: 8" not in edge_clean.columns
    assert edge_clean.columns[-4:] == ["age_group", "finding_grouped", "finding_unified", "age_category"]


def test_edge_table_after_cleaning_enrichment_and_rank(edge_clean):
    ranked = R.rank_in_group(edge_clean, "finding_grouped", "age", ["record_id"])
    rows = ranked.select(
        "record_id", "sex", "age", "finding", "age_group", "finding_grouped", "finding_unified", "age_category", "rank"
    ).orderBy("record_id").collect()
    assert [tuple(r) for r in rows] == EXPECTED


def test_share_and_means_on_edge_table(edge_clean):
    share = S.cohort_share(edge_clean, "finding_grouped", "COVID-19").collect()
    assert tuple(share[0]) == ("COVID-19", 5, 11, 45.45)
    means = {
        r["finding_unified"]: (r["mean_age"], r["mean_temperature"], r["mean_pO2_saturation"])
        for r in S.group_means(edge_clean, "finding_unified", ["age", "temperature", "pO2_saturation"]).collect()
    }
    assert means["COVID-19"] == pytest.approx((44.8, 38.0, 90.0))
    assert means["OTHER"][:2] == pytest.approx((35.0, 36.5)) and means["OTHER"][2] is None
    assert means["PNEUMONIA"] == pytest.approx((60.3333333, 38.0, 96.0))


def test_lookup_codes_are_exact(spark, edge_clean):
    lookup = spark.createDataFrame([("PA", "a"), ("AP", "b"), ("LATERAL", "c")], "view string, view_desc string")
    joined = R.lookup_join(edge_clean, lookup, "view")
    unmatched = sorted(r["record_id"] for r in joined.filter(F.col("view_desc").isNull()).collect())
    assert unmatched == [2, 3, 4, 6]
    assert joined.count() == edge_clean.count()


def test_mode_is_taken_after_the_age_filter_and_before_deduplication(spark):
    # Three F rows, two of them copies, and two M rows; an out-of-range F row must not vote.
    rows = [
        (1, "F", 30.0, "x"), (1, "F", 30.0, "x"), (2, "M", 40.0, "x"), (3, "M", 50.0, "x"),
        (4, "F", 200.0, "x"), (5, None, 20.0, "x"),
    ]
    df = spark.createDataFrame(rows, "record_id long, sex string, age double, finding string")
    filled = {r["record_id"]: r["sex"] for r in clean_cases(df).collect()}
    assert filled[5] == "F"
    assert 4 not in filled


def test_whole_rows_are_collapsed_like_others(spark):
    # Copies, a repeated id, null keys, and a key whose rows differ, of which any one may stay.
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (1, None, None), (1, None, None), (None, None, "y"), (None, None, "y"), (2, "a", "p"), (2, "a", "q")]
    df = spark.createDataFrame(rows, "id long, at string, other string").repartition(3)
    for some in (df, df.limit(0)):
        plain, whole = C.deduplicate(some, ["id", "at"]), C.deduplicate(some, ["id", "at"], whole_rows=True)
        assert whole.schema == plain.schema and whole.count() == plain.count()
        assert whole.where("id <=> 1 or id is null").exceptAll(plain).isEmpty()


def test_all_null_sex_stays_null_and_nan_age_is_imputed(spark):
    rows = [(1, None, float("nan"), None), (2, None, None, "covid19 pneumonia")]
    df = spark.createDataFrame(rows, "record_id long, sex string, age double, finding string")
    out = {r["record_id"]: r for r in clean_cases(df).collect()}
    assert out[1]["sex"] is None and out[2]["sex"] is None
    assert 20 <= out[1]["age"] <= 80 and out[1]["age"] == int(out[1]["age"])
    assert out[1]["finding"] == "UNKNOWN" and out[2]["finding"] == "COVID-19"


def test_cleaning_of_empty_input_gives_empty_share(spark):
    df = spark.createDataFrame([], "record_id long, sex string, age double, finding string")
    row = S.cohort_share(clean_cases(df), "finding_grouped", "COVID-19").collect()[0]
    assert (row["covid_count"], row["total_count"], row["covid_percent"]) == (None, 0, None)


def test_csv_dialect_keeps_text_and_nulls_tokens(spark, tmp_path):
    # Invented rows: a quoted newline, doubled quotes, padded text and null tokens.
    text = 'id,note,value\n1,"two\nlines",1.5\n2,"say ""hi""",NA\n3,  padded  ,nan\n4,#N/A,-2\n'
    path = tmp_path / "dialect.csv"
    path.write_text(text)
    schema = "id int, note string, value double"
    rows = read_raw_csv(spark, str(path), T._parse_datatype_string(schema)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "two\nlines", 1.5), (2, 'say "hi"', None), (3, "  padded  ", None), (4, None, -2.0)
    ]


def test_csv_write_then_read_round_trips_text(spark, tmp_path):
    from cohortkit.sources.csv import write_csv

    # Invented values: padding, embedded quotes, commas and newlines, and a null.
    rows = [(1, "  padded  ", 1.25), (2, 'say "hi", twice', None), (3, "two\nlines", -0.5), (4, None, 3.0)]
    schema = "id int, note string, value double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out.csv")
    write_csv(df.coalesce(1), path)
    back = read_raw_csv(spark, path, T._parse_datatype_string(schema)).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_cleaning_without_a_sex_column(spark):
    df = spark.createDataFrame([(1, 30.0, "covid19"), (1, 30.0, "covid19"), (2, None, None)], "record_id long, age double, finding string")
    out = sorted(tuple(r) for r in clean_cases(df).collect())
    assert [r[0] for r in out] == [1, 2]
    assert out[0][2:] == ("COVID-19", "adult", "COVID-19") and out[1][2] == "UNKNOWN"


def test_profile_of_an_empty_table_has_a_row_per_column(spark):
    from cohortkit.operators.quality import profile_columns

    df = spark.createDataFrame([], "a long, b double, c string")
    rows = sorted(tuple(r) for r in profile_columns(df).collect())
    assert rows == [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0), ("c", 0, 0, 0, 0)]
    df = spark.createDataFrame([(1, float("nan"), "x"), (1, float("nan"), None), (2, 1.0, "x")], "a long, b double, c string")
    got = {r[0]: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got == {"a": (3, 0, 0, 2), "b": (3, 0, 2, 2), "c": (3, 1, 0, 1)}
