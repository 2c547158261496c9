"""SimHash near-duplicate groups, found by the generalised pigeonhole principle.

A text's fingerprint has 64 bits; texts are linked if their fingerprints differ
in few bits.  The bits are put into parts, correlated bits together.  If the
parts' allowed differences, each plus one, sum to the total plus one, then two
linked fingerprints agree well enough in one part at least.  Which parts get how
much is chosen by dynamic programming on candidate counts that a sample
predicts; the sample steers cost alone, never the result.  Candidates are then
verified on all bits.

Many fingerprints may share a part.  Where pairs would outnumber one-bit
changes, links are found in another exact way: two fingerprints differ in at
most two bits if and only if some value is within one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import broadcast_if_small, read_table, store, without_rows
from cohortkit.llm.components import component_labels

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PARTS = 3
#: Fingerprints drawn to estimate bit correlations and candidate counts.
SAMPLE_ROWS = 10_000
#: A part value shared by more fingerprints than this is handled by one-bit changes.
DENSE = 64

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: the majority of each bit over its shingles' XXH64 hashes.

    A-Z are lower-cased; words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())], dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, 65536):
        counts += np.unpackbits(hashes[i : i + 65536].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) per row, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select("doc_id", signed("text").alias("fp"))


def bit_parts(sample: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """Split the bits into equal parts, putting each next to the bits it correlates with most."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits.astype(float) - bits.mean(axis=0) if len(sample) else np.zeros((1, BITS))
    cov = np.abs(centred.T @ centred)
    scale = np.sqrt(np.maximum(np.diag(cov), 1e-9))
    corr = cov / scale[:, None] / scale[None, :]
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [min(free, key=lambda b: (-corr[b, list(free)].sum(), b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(min(free, key=lambda b: (-corr[b, group].sum(), b)))
            free.remove(group[-1])
        out.append(sorted(group))
    return out


def allocate_thresholds(costs: list[list[float]], max_distance: int = MAX_DISTANCE) -> list[int]:
    """Allowed differences per part (-1: unused) at least total cost.

    ``costs[i][t]`` is the expected number of candidates if part i may differ in
    t bits.  The thresholds plus one sum to ``max_distance + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_distance - used + 1):
                option = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                after[used + t + 1] = min(after.get(used + t + 1, option), option)
        best = after
    return best[max_distance + 1][1]


def _candidate_costs(sample: np.ndarray, parts: list[list[int]], total: int, max_distance: int) -> list[list[float]]:
    """Expected probes and candidates of ``total`` fingerprints, by part and threshold."""
    half = len(sample) // 2
    left, right = sample[: min(half, 1000)], sample[half:]
    costs = []
    for part in parts:
        mask = np.uint64(sum(1 << b for b in part))
        apart = np.bitwise_count((left[:, None] ^ right[None, :]) & mask) if half else np.zeros((1, 1))
        probes = np.cumsum([1, len(part), len(part) * (len(part) - 1) / 2])
        costs.append([float((apart <= t).mean()) * total + float(probes[t]) for t in range(max_distance + 1)])
    return costs


def _long(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _flipped(part: int, own: Column, flips: Column) -> Column:
    return F.transform(flips, lambda c: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(c).alias("value")))


def _part_keys(parts: list[list[int]], thresholds: list[int], probe: bool) -> Column:
    """(part, value) entries of a fingerprint; probes also name the values within the threshold."""
    keys = []
    for k, (part, t) in enumerate(zip(parts, thresholds)):
        if t < 0:
            continue
        own = F.col("fp").bitwiseAND(F.lit(_long(sum(1 << b for b in part))))
        changes = [0]
        if probe and t >= 1:
            changes += [1 << b for b in part]
        if probe and t >= 2:
            changes += [1 << b | 1 << c for b in part for c in part if b < c]
        flips = F.array(*[F.lit(_long(c)) for c in changes])
        keys.append(_flipped(k, own, flips))
    return F.inline(F.concat(*keys))


def near_links(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (node, fp; fp distinct) within two bits.

    Linked nodes get an edge or, in dense places, a path of edges.
    """
    total = nodes.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    drawn = nodes.where(F.pmod(F.xxhash64("fp"), F.lit(1_000_000)) < int(share * 1_000_000)).select("fp").toPandas()
    sample = np.random.default_rng(0).permutation(drawn["fp"].to_numpy(dtype=np.int64).view(np.uint64))
    parts = bit_parts(sample)
    thresholds = allocate_thresholds(_candidate_costs(sample, parts, total, MAX_DISTANCE))

    index = nodes.select(F.col("node").alias("b"), F.col("fp").alias("fp_b"), _part_keys(parts, thresholds, probe=False))
    probes = nodes.select(F.col("node").alias("a"), F.col("fp").alias("fp_a"), _part_keys(parts, thresholds, probe=True))
    crowded = store(index.groupBy("part", "value").count().where(F.col("count") > DENSE).drop("count"), "crowded")
    sparse = index.join(crowded, ["part", "value"], "left_anti")
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= MAX_DISTANCE
    pairs = probes.join(sparse, ["part", "value"]).where((F.col("a") < F.col("b")) & near).select("a", "b")

    dense = probes.join(crowded, ["part", "value"], "left_semi").select(F.col("a").alias("node"), F.col("fp_a").alias("fp")).distinct()
    one_bit = F.array(F.lit(0), *[F.lit(_long(1 << b)) for b in range(BITS)]).cast("array<bigint>")
    around = dense.select("node", F.explode(F.transform(one_bit, lambda c: F.col("fp").bitwiseXOR(c))).alias("value"))
    meet = around.groupBy("value").agg(F.min("node").alias("b"), F.max("node").alias("top"))
    shared = meet.where("b < top").drop("top")
    stars = around.join(shared, "value").where(F.col("node") != F.col("b")).select(F.col("node").alias("a"), "b")
    return pairs.unionByName(stars)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included.  Equal texts share a fingerprint and so a group; null and empty
    texts all have fingerprint 0.  Rows without a doc_id get the group of their
    fingerprint, null if no row with an id has it.  Other columns are ignored.
    """
    prints = store(fingerprints(docs), "fingerprints")
    nodes = store(prints.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    labels = component_labels(near_links(nodes))
    groups = nodes.join(labels, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(broadcast_if_small(store(groups, "groups")), "fp", "left").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group only the document with the smallest doc_id.

    Rows repeating that doc_id collapse to one; rows without a doc_id are kept.
    """
    groups = store(near_duplicate_groups(docs.select("doc_id", "text")).where("doc_id is not null"), "members")
    first = F.col("doc_id") == F.col("component_id")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(first).alias("first"))
    kept = without_rows(docs, F.col("doc_id"), ids.where("not first").select("doc_id"))
    repeated = store(ids.where("first and rows > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = docs.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without_rows(kept, F.col("doc_id"), repeated).unionByName(once.select(docs.columns))


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every stored document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
