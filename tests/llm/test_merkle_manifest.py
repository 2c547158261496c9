"""The Merkle manifest against a plain build of the same tree, on small invented rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from cohortkit.llm import merkle_manifest as M

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, root string"


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row[0], row[2], row[3], row[4], text]
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes):
    """The root over a list of digests, and per node the siblings of each level."""
    ways, at, marks = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(marks) > 1:
        runs = [marks[i : i + 3] for i in range(0, len(marks), 3)]
        for way, i in zip(ways, at):
            way.append((runs[i // 3][: i % 3], runs[i // 3][i % 3 + 1 :]))
        at, marks = [i // 3 for i in at], [digest(r) for r in runs]
    return marks[0], ways


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row, leaf(row, row[1])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0][0] is not None, r[0][0], r[1]))
    trees = {name: climb([d for _, d in groups[name]]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        subroot, ways = trees[name]
        for (row, original), way in zip(groups[name], ways):
            text = row[1]
            if row[0] is not None and text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf(row, text)
            for left, right in way + top:
                folded = digest([*left, folded, *right])
            proof = digest(d for left, right in way + top for d in [*left, *right])
            out.append((row[0], original, subroot, root, proof, folded, folded == root))
    return out


def result(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    return [tuple(r) for r in M.manifest_against_lost_line_breaks(spark, str(tmp_path)).collect()]


def test_equals_plain_tree(spark, tmp_path):
    rows = [(i, f"line {i}\nmore" if i % 3 else None, "big", "en", i, "x") for i in range(1600)]
    rows += [(5000 + i, f"a\nb{i}", f"s{i % 11}", None, None, "x") for i in range(60)]
    rows += [(9000, "alone\n", "é", "fr", 6, "x"), (2**60 + 1, "", None, "en", 0, "x"), (None, "no\nid", None, "en", 5, "x")]
    rows += [rows[1], (1, "same id", "big", "en", 7, "x")]
    found = result(spark, rows, tmp_path)
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)
    assert {r[6] for r in found} == {True, False}


def test_one_row_and_none(spark, tmp_path):
    rows = [(7, "only", "s", "en", 4, "x")]
    assert result(spark, rows, tmp_path / "one") == expected(rows)
    assert result(spark, [], tmp_path / "none") == []


def test_many_rounds_of_blocks(spark):
    """Trees of sizes around those of blocks, with blocks of one level only."""
    leaves = {str(n): [digest([f"{n}/{i}"]) for i in range(n)] for n in [1, 2, 3, 4, 9, 10, 28]}
    rows = [(i, tree, d) for tree, ds in leaves.items() for i, d in enumerate(ds)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("found", F.col("leaf"))
    checked = M.verify_leaves(frame, levels=1).collect()
    trees = {tree: climb(ds)[0] for tree, ds in leaves.items()}
    top = climb([trees[t] for t in sorted(trees)])[0]
    source = {d: tree for tree, ds in leaves.items() for d in ds}
    assert len(checked) == len(rows)
    assert all(r["subroot"] == trees[source[r["leaf"]]] and r["root"] == top and r["verified"] for r in checked)


def test_versions_share_untouched_nodes():
    tree, height = M.grow([str(i) for i in range(27)], 27, 6)
    version = M.with_leaf(tree, M.route(13, height), "other")
    old, new = tree, version
    for step in M.route(13, height):
        assert all((a is b) == (i != step) for i, (a, b) in enumerate(zip(old.children, new.children)))
        old, new = old.children[step], new.children[step]
    assert version.digest != tree.digest and M.siblings(version, M.route(13, height)) == M.siblings(tree, M.route(13, height))
