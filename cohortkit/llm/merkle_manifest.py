"""A Merkle manifest of a dataset, and the versions that altered rows would give it.

Every row is a leaf.  The leaves of each source form a tree, and the sources'
roots form the tree above, whose root stands for the whole dataset.  Any change
to any row changes that root.  The digests beside a leaf's way to the root prove
that the leaf belongs to the dataset.

A tree is cut into aligned blocks of a fixed number of levels, each folded
by one task into one node of the tree above, and so on up.  Trees are persistent:
nodes never change.  An altered leaf makes a new version of its block, which copies
the leaf's ancestors and shares every other node; above the block, the version goes
on along the way from the block to the root.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read_table, store
from cohortkit.operators.ordering import global_row_number

FANOUT = 3
#: Levels of a block; with six, one task call folds 729 nodes at most.
BLOCK_LEVELS = 6

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
PATH = "array<struct<left: string, right: string>>"


def combine(digests: Iterable[str]) -> str:
    """The digest of a parent: SHA-256 of its children's hexadecimal digests."""
    return sha256("".join(digests).encode()).hexdigest()


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def parent(children: Iterable[Node]) -> Node:
    children = tuple(children)
    return Node(combine(c.digest for c in children), children)


def grow(digests: list[str], tree_size: int, levels: int) -> tuple[Node, int]:
    """The tree over one block's nodes, and its height.

    ``tree_size`` counts the nodes of the whole tree at this level.  A block of
    a larger tree always rises by all its levels, as its neighbours do.
    """
    nodes, height = [Node(d) for d in digests], 0
    while len(nodes) > 1 or (tree_size > FANOUT**levels and height < levels):
        nodes = [parent(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        height += 1
    return nodes[0], height


def route(index: int, height: int) -> list[int]:
    """Which child to take at each level, from the top, to reach a leaf."""
    return [index // FANOUT**level % FANOUT for level in reversed(range(height))]


def with_leaf(node: Node, steps: list[int], digest: str) -> Node:
    """The version of a tree that has another leaf: only the leaf's ancestors are new."""
    if not steps:
        return Node(digest)
    at, children = steps[0], node.children
    return parent((*children[:at], with_leaf(children[at], steps[1:], digest), *children[at + 1 :]))


def siblings(node: Node, steps: list[int]) -> list[tuple[str, str]]:
    """The digests left and right of a leaf's way, joined, from the leaf's level up."""
    found = []
    for at in steps:
        found.append(("".join(c.digest for c in node.children[:at]), "".join(c.digest for c in node.children[at + 1 :])))
        node = node.children[at]
    return found[::-1]


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"pos div {FANOUT**levels}"))


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes one block higher: (tree, pos, size, digest), ``pos`` counting from 0 in each tree of ``size`` nodes."""

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        first, rows = rows.iloc[0], rows.sort_values("pos")
        top, _ = grow(rows["digest"].tolist(), first["size"], levels)
        return pd.DataFrame({"tree": [first["tree"]], "pos": [first["block"]], "size": [-(-first["size"] // FANOUT**levels)], "digest": [top.digest]})

    return _in_blocks(nodes, levels).groupBy("tree", "block").applyInPandas(fold, "tree string, pos bigint, size bigint, digest string")


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, pos, path, root) per node: what lies beside its way up, and where that ends."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "pos", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = _paths(store(_block_roots(nodes, levels), "nodes"), levels).withColumnRenamed("pos", "block")

    def extend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, upper = rows.sort_values("pos"), above.iloc[0]
        top, height = grow(rows["digest"].tolist(), rows["size"].iloc[0], levels)
        rest = [(step["left"], step["right"]) for step in upper["path"]]
        paths = [[dict(zip(("left", "right"), s)) for s in siblings(top, route(i, height)) + rest] for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "pos": rows["pos"], "path": paths, "root": upper["root"]})

    blocks = _in_blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    return blocks.applyInPandas(extend, f"tree string, pos bigint, path {PATH}, root string")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in each tree, from 0, and the tree's size."""
    placed = global_row_number(rows, ["tree"], [F.col(c).asc_nulls_first() for c in order], "pos", number_type="bigint")
    placed = store(placed.withColumn("pos", F.col("pos") - 1), "leaves")
    sizes = placed.groupBy("tree").agg(F.count("*").alias("size"))
    return placed.join(store(sizes, "sizes"), "tree")


def leaf_digest(columns: Iterable[Column]) -> Column:
    """SHA-256 over a row's values, each with its length in front, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def verify_leaves(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``leaves`` (doc_id, source, leaf, found) and check each found leaf against it.

    ``leaf`` is the digest when the manifest was made, ``found`` the one met later.
    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) per
    row: the source's root, the dataset's root, a digest of the leaf's proof, the
    root of the version that holds the found leaf, and whether that is the
    dataset's root.

    Leaves go by doc_id within their source, null first; equal ids by digest.  A
    null source is a source of its own and comes first.  No rows give no rows.
    """
    # A mark before the name keeps a null source apart from all others, and first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "found")
    rows = _numbered(store(rows, "digests"), ["doc_id", "digest", "found"])
    # As text, ids stay exact in pandas even beside a null.
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("string"))

    blocks = store(_paths(store(_block_roots(rows, levels), "nodes"), levels), "paths")
    tops = blocks.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    sources = _numbered(tops, ["source"])
    to_root = sources.select("source", "pos").join(_paths(sources.drop("source"), levels), "pos")
    ways = blocks.join(store(to_root.select(F.col("source").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("top")), "sources"), "tree")
    ways = ways.select("tree", F.col("pos").alias("block"), F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root"))

    def check(rows: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
        rows, way = rows.sort_values("pos"), ways.iloc[0]
        block, height = grow(rows["digest"].tolist(), rows["size"].iloc[0], levels)
        above = [(step["left"], step["right"]) for step in way["path"]]
        proofs, folded = [], []
        for i, found in enumerate(rows["found"]):
            steps = route(i, height)
            proofs.append(combine(left + right for left, right in siblings(block, steps) + above))
            version = with_leaf(block, steps, found).digest
            for left, right in above:
                version = combine((left, version, right))
            folded.append(version)
        out = rows[["doc_id"]].assign(leaf=rows["digest"], subroot=way["subroot"], root=way["root"], proof_sha256=proofs, folded_root=folded)
        return out.assign(verified=out["folded_root"] == out["root"])

    schema = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    checked = _in_blocks(rows, levels).groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(check, schema)
    return checked.withColumn("doc_id", F.col("doc_id").cast(leaves.schema["doc_id"].dataType))


def manifest_against_lost_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' manifest, checked against copies of which half have lost their line breaks.

    A drill that shows which rows such a fault reaches: those with an even CRC-32 of
    their id, if their text has a line break.
    """
    docs = read_table(spark, data_dir, "documents").select(*LEAF_COLUMNS)
    hit = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    harmed = F.when(hit, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    columns = [F.col(c) for c in LEAF_COLUMNS]
    found = F.when(hit & F.contains("text", F.lit("\n")), leaf_digest([*columns[:-1], harmed]))
    original = docs.select("doc_id", "source", leaf_digest(columns).alias("leaf"), found.alias("other"))
    return verify_leaves(original.select("doc_id", "source", "leaf", F.coalesce("other", "leaf").alias("found")))
