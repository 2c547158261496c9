"""The export-file parser against a plain-Python reading of the same text."""

from __future__ import annotations

import csv
import io
import re

import pytest

from cohortkit.sources import csv as CSV
from cohortkit.sources.tables import metadata_exports

HEADER = ("record_id,patientid,offset,sex,age,finding,RT_PCR_positive,survival,view,modality,date,"
          "location,filename,temperature,pO2_saturation,clinical_notes,")
INT = re.compile(CSV.INTEGER_PATTERN)
DEC = re.compile(CSV.DECIMAL_PATTERN)
NUMERIC = {0: "int", 2: "int", 4: "dec", 13: "dec", 14: "dec"}


def brute(file_name, text):
    """(good rows, number of records) of one file, by the documented rules."""
    if text.startswith("﻿"):
        text = text[1:]
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
    good = []
    for rec in records:
        if len(rec) != 17:
            continue
        vals = [None if v in CSV.NULL_TOKENS else v for v in rec[:16]]
        ok = True
        for i, kind in NUMERIC.items():
            v = vals[i]
            if v is None:
                continue
            if kind == "int" and INT.match(v) and -(2**31) <= int(v) < 2**31 or kind == "int" and i == 0 and INT.match(v):
                vals[i] = int(v)
            elif kind == "dec" and DEC.match(v):
                vals[i] = float(v)
            else:
                ok = False
        if ok:
            good.append((file_name, *vals))
    return good, len(records)


# Invented export files: a BOM, CRLF ends, quoted newlines and quotes, null spellings,
# malformed numbers, short and long records, a blank line and a header-only file.
FILES = {
    "a (1).csv": "﻿" + HEADER + "\r\n"
    + '1,P1,3,F,45,COVID-19,Y,N,PA,X-ray,2020-01-02,"Town, Place",a.jpg,38.5,90,"line1\r\nline2 ""q"""," "\r\n'
    + "2,P2,NA,M,abc,x,,,AP,CT,,,b.jpg,,,,\r\n"
    + "\r\n"
    + "3,P3,,M,1e3,x,,,AP,CT,,,c.jpg,38,5,,\r\n",
    "b.csv": HEADER + "\n" + "4, P4 ,-2,,nan,,,,L,X-ray,,,,37.5C,,note,\n" + "5,P5,1,F,12.5,y,N,Y,PA,X-ray,,,,None,99,,x,extra\n"
    + "6,P6,1,F,-1,,,,,X-ray,,,,,,,\n" + "7,P7,,F,150,z,,,PA,X-ray,,,d.jpg,-.5,NULL,,\n",
    "empty.csv": HEADER + "\n",
}


@pytest.fixture(scope="module")
def exports(spark):
    return spark.createDataFrame(list(FILES.items()), "file_name string, content string")


def test_good_rows_match_plain_python(exports):
    parsed = CSV.parse_export_records(exports)
    got = sorted(map(tuple, CSV.good_export_rows(parsed).collect()), key=repr)
    want = sorted((row for name, text in FILES.items() for row in brute(name, text)[0]), key=repr)
    assert got == want
    assert {r[1] for r in got} == {1, 3, 6, 7}


def test_file_summary_counts_records(exports):
    parsed = CSV.parse_export_records(exports)
    got = {r["file_name"]: tuple(r)[1:] for r in CSV.export_file_summary(exports, parsed).collect()}
    assert got == {"a (1).csv": (3, 2, 1), "b.csv": (4, 2, 2), "empty.csv": (0, 0, 0)}


def test_quarantine_reasons(exports):
    parsed = CSV.parse_export_records(exports)
    reasons = sorted(r["reason"] for r in CSV.quarantined_export_rows(parsed).collect())
    assert reasons == ["bad_age", "bad_temperature", "field_count"]


def test_delivered_files_parse_like_plain_python(spark, mid_dir):
    exports_df = metadata_exports(spark, mid_dir)
    parsed = CSV.parse_export_records(exports_df)
    got = sorted(map(tuple, CSV.good_export_rows(parsed).collect()), key=repr)
    want, n_records = [], 0
    for row in exports_df.collect():
        good, n = brute(row["file_name"], row["content"])
        want.extend(good)
        n_records += n
    assert got == sorted(want, key=repr)
    assert parsed.count() == n_records
