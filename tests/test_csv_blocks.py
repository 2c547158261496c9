"""Large CSV files shared out over tasks: the same records as a plain reader gives."""

from __future__ import annotations

import csv
import io
import random

import pytest

from cohortkit.sources.csv_blocks import csv_records, cut_block

PIECES = ["plain", "", "a,b", 'say "hi"', "two\nlines", "\n\n", '"', 'x\r\ny"', "ünï", '""\n""']


def csv_text(rows, line_end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=line_end).writerows(rows)
    return out.getvalue()


def test_cutting_anywhere_keeps_every_record():
    random.seed(4)
    text = csv_text([[random.choice(PIECES) for _ in range(4)] for _ in range(60)])
    line_ends = [i + 1 for i, c in enumerate(text) if c == "\n"]
    for _ in range(300):
        a, b = sorted(random.sample([0, *line_ends], 2))
        rest, whole, begun = cut_block(text[a:b], text.count('"', 0, a) % 2 == 1)
        assert rest + whole + begun == text[a:b]
        if whole:
            start = a + len(rest)
            assert text.count('"', 0, start) % 2 == text.count('"', start, start + len(whole)) % 2 == 0


@pytest.mark.parametrize("block_chars", [300, 1_000_000])
def test_one_large_file_gives_the_records_of_many_small_ones(spark, tmp_path, block_chars):
    random.seed(block_chars)
    header = ["h1", "two\nlines", "h3"]
    rows = [[str(i), *random.choices(PIECES, k=2)] for i in range(3000)] + [["7", "long " + 'word\n"' * 20_000, "z"]] * 2
    random.shuffle(rows)
    large, small = tmp_path / "large", tmp_path / "small"
    large.mkdir(), small.mkdir()
    (large / "all + 1%.csv").write_text("\ufeff" + csv_text([header, *rows]) + "\n\n", encoding="utf-8", newline="")
    for i in range(0, len(rows), 500):
        (small / f"part {i}.csv").write_text(csv_text([header, *rows[i : i + 500]], "\r\n"), encoding="utf-8", newline="")
    (small / "header only.csv").write_text("a,b,c\n")
    (small / "empty.csv").write_text("")

    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = csv_records(spark, str(large), block_chars).collect()
        pieces = csv_records(spark, str(small), block_chars).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {r["file_name"] for r in found} == {"all + 1%.csv"}
    assert sorted(r["fields"] for r in found) == sorted(rows) == sorted(r["fields"] for r in pieces)
