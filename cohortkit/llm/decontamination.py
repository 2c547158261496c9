"""Benchmark decontamination: find documents that hold test items.

The test items form a BM25 inverted index whose terms are pairs of neighbouring
words.  Every document is read in overlapping passages, each long enough to hold
any item whole; each passage is a query, and block-max WAND finds the items that
score above the item's own threshold, skipping blocks that cannot.  The threshold
is the least score a passage can have that shares enough of the item's shingles,
so no leak is lost.  A retrieved item counts as leaked if its question and its
answer both overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read_table, without_rows

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
K1, B = 1.2, 0.75
#: Items per block of the index.
BLOCK = 16
#: Characters of test items in one index; larger test sets are searched in several passes.
INDEX_CHARS = 8_000_000

#: ASCII characters that are neither letters nor digits separate words.
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_last_sentence = re.compile(r"(?s)^(.*[.?!:\n])\s*(\S.*)$")


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item's question and answer: its last sentence answers what comes before.

    A single sentence is both.
    """
    found = _last_sentence.match(text.strip())
    parts = (_words(found[1]), _words(found[2])) if found else ([], [])
    return parts if all(parts) else (_words(text), _words(text))


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[i:] for i in range(SHINGLE_WORDS)]))


def _overlaps(part: list[bytes], shingles: set, passage: list[bytes]) -> bool:
    """Whether a passage has a shingle of the part, or all of it in a row if it is shorter than a shingle."""
    if len(part) >= SHINGLE_WORDS:
        return not _shingles(part).isdisjoint(shingles)
    return tuple(part) in zip(*[passage[i:] for i in range(len(part))])


class ItemIndex:
    """Inverted index over test items, with impacts scaled so that every threshold is 1.

    Items of fewer than five words are left out: finding them shows no leak.
    """

    def __init__(self, rows: list[tuple[object, str]]):
        texts = [(i, _words(t), question_and_answer(t)) for i, t in rows]
        self.items = [(i, _shingles(w), parts) for i, w, parts in texts if len(w) >= SHINGLE_WORDS]
        pairs = [Counter(zip(w, w[1:])) for _, w, _ in texts if len(w) >= SHINGLE_WORDS]
        average = sum(p.total() for p in pairs) / max(len(pairs), 1)
        spread = Counter(pair for p in pairs for pair in p)
        self.longest = max((p.total() + 1 for p in pairs), default=1)
        self.vocabulary = {w: k for k, w in enumerate(sorted({w for pair in spread for w in pair}))}
        code = lambda pair: self.vocabulary[pair[0]] * (len(self.vocabulary) + 1) + self.vocabulary[pair[1]]
        ordered = sorted(spread, key=code)
        self.codes = np.array([*map(code, ordered), np.iinfo(np.int64).max], dtype=np.int64)
        self.lists: list[list[int]] = [[] for _ in ordered]
        self.impacts: list[list[float]] = [[] for _ in ordered]
        # Blocks are ranges of items, so that they line up between lists.
        self.block_max: list[dict[int, float]] = [{} for _ in ordered]
        number = {pair: k for k, pair in enumerate(ordered)}
        for n, counts in enumerate(pairs):
            impact = {}
            for pair, tf in counts.items():
                idf = log(1 + (len(pairs) - spread[pair] + 0.5) / (spread[pair] + 0.5))
                impact[pair] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * counts.total() / average))
            # Each missing shingle takes at most one pair with it, and one more at the ends.
            missing = int((1 - MIN_OVERLAP) * len(self.items[n][1]) + 1e-9) + 1
            least = sum(sorted(impact.values())[: max(1, len(impact) - missing)]) * (1 - 1e-9)
            for pair, x in impact.items():
                k = number[pair]
                self.lists[k].append(n)
                self.impacts[k].append(x / least)
                self.block_max[k][n // BLOCK] = max(self.block_max[k].get(n // BLOCK, 0.0), x / least)
        self.bounds = np.array([max(p) for p in self.impacts] or [0.0])

    def search(self, terms: list[int]) -> list[int]:
        """All items that score at least 1 for the distinct query ``terms``, by block-max WAND."""
        found, end = [], len(self.items)
        lists, impacts, blocks, bounds = self.lists, self.impacts, self.block_max, self.bounds
        cursors = [[lists[t][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            total, pivot = 0.0, -1
            for k, (_, _, t) in enumerate(cursors):
                total += bounds[t]
                if total >= 1:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # Only these lists can hold the item; see what its block could give at most.
            head, block = cursors[: pivot + 1], item // BLOCK
            if sum(blocks[c[2]].get(block, 0.0) for c in head) < 1:
                after = max(item + 1, min([(block + 1) * BLOCK, *[c[0] for c in cursors[pivot + 1 :]]]))
            else:
                after, score = item + 1, 0.0
                for c in head:
                    at = bisect_left(lists[c[2]], item, c[1])
                    if at < len(lists[c[2]]) and lists[c[2]][at] == item:
                        score += impacts[c[2]][at]
                if score >= 1:
                    found.append(item)
            for c in head:
                ids = lists[c[2]]
                c[1] = bisect_left(ids, after, c[1])
                c[0] = ids[c[1]] if c[1] < len(ids) else end
            cursors = [c for c in cursors if c[0] < end]
        return found

    def leaks(self, text: str) -> dict[int, float]:
        """Items leaked into ``text``, with the share of their shingles found."""
        words = _words(text)
        unknown = len(self.vocabulary)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(unknown)), dtype=np.int64, count=len(words))
        at = np.nonzero((ids[:-1] < unknown) & (ids[1:] < unknown))[0]
        codes = ids[at] * (unknown + 1) + ids[at + 1]
        terms = np.searchsorted(self.codes, codes)
        hit = self.codes[terms] == codes
        at, terms = at[hit], terms[hit]
        out: dict[int, float] = defaultdict(float)
        if not len(at):
            return out
        # Passages of two steps that begin at every step hold any item whole.
        step = self.longest
        score = np.bincount(at // step, self.bounds[terms])
        for k in np.nonzero(score + np.append(score[1:], 0) >= 1)[0].tolist():
            first = k * step
            inside = terms[(at >= first) & (at < first + 2 * step)]
            candidates = self.search(np.unique(inside).tolist())
            if candidates:
                passage = words[first : first + 2 * step]
                shingles = _shingles(passage)
                for n in candidates:
                    _, own, parts = self.items[n]
                    share = len(own & shingles) / len(own)
                    if share >= MIN_OVERLAP and all(_overlaps(p, shingles, passage) for p in parts):
                        out[n] = max(out[n], share)
        return out


def _index_parts(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most about INDEX_CHARS characters, each fetched only when it is needed."""
    rows = items.where(F.length("text") > 0).select("item_id", "text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = ceil(total / INDEX_CHARS)
    for k in range(parts):
        mine = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        yield ItemIndex([tuple(r) for r in mine.distinct().orderBy("item_id").toLocalIterator()])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, overlap) per document and test item that it holds.

    ``docs`` has doc_id and text, ``items`` item_id and text.  ``overlap`` is the
    share of the item's five-word shingles found in one passage.  Case and ASCII
    punctuation don't count.  Null and empty texts and items match nothing, nor
    do items of under five words; repeated rows of ``docs`` give repeated results;
    other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, overlap double"
    found = spark.createDataFrame([], schema)
    for index in _index_parts(items):
        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(_searcher(spark.sparkContext.broadcast(index)), schema))
    return found


def _searcher(shared):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            hits = [
                (doc_id, index.items[n][0], share)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                if text
                for n, share in index.leaks(text).items()
            ]
            yield pd.DataFrame(hits, columns=["doc_id", "item_id", "overlap"])

    return search


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a test item; null and empty texts stay."""
    key = F.xxhash64("text")
    return without_rows(docs, key, find_leaks(docs.select(key.alias("doc_id"), "text"), items).select("doc_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each stored document holds."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
