"""Text quality by lines: a linear-chain conditional random field.

Every line is good or bad.  What speaks for either are simple figures of the line
and of the lines before and after it (length, kinds of characters, word length,
repetition), each put into a bin; the chain adds how well the states of
neighbouring lines go together.  The forward-backward algorithm sums over all
labellings of a text and gives every line's probability of being good; their mean,
weighted by line length, is the text's quality.

The field learns from labelled documents, whose label stands for all their lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read_table, store

#: Labelled documents to learn from at most, and lines a document may have to be one of them.
FIT_DOCUMENTS, FIT_LINES = 4000, 300
#: From this quality on, a text counts as good.
GOOD_FROM = 0.3
BINS = 10
#: Pull of the weights towards 0, against the mean over documents.
SHRINKAGE = 1e-4

LETTER, UPPER, DIGIT, SPACE, STOP, OTHER = range(6)
FIGURES = 10
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every character of the basic plane; those beyond count as letters."""
    kinds = np.full(65537, OTHER, dtype=np.uint8)
    for code in range(65536):
        c = chr(code)
        if c.isalpha():
            kinds[code] = UPPER if c.isupper() else LETTER
        elif c.isdigit():
            kinds[code] = DIGIT
        elif c.isspace():
            kinds[code] = SPACE
        elif c in ".,;:?'\"-()":
            kinds[code] = STOP
    kinds[65536] = LETTER
    return kinds


def line_figures(text: str | None) -> np.ndarray:
    """One row per line: length, shares of character kinds, word length, repetition; the first is the length.

    Null and empty texts have one empty line.
    """
    text = text or ""
    codes = np.frombuffer((text + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    kinds = character_kinds()[np.minimum(codes, 65536)]
    # The line break itself counts as space; that keeps every stretch non-empty.
    counts = np.array([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)], dtype=float)
    words = [WORD.findall(line) for line in text.split("\n")]
    n_words = np.array([len(w) for w in words], dtype=float)
    distinct = np.array([len(set(w)) for w in words], dtype=float)
    echoes = np.array([sum(map(str.__eq__, w, w[1:])) for w in words], dtype=float)
    length = (ends - starts).astype(float)
    dark = np.maximum(length + 1 - counts[SPACE], 1)
    letters = counts[LETTER] + counts[UPPER]
    return np.stack(
        [
            length,
            n_words,
            letters / dark,
            counts[UPPER] / np.maximum(letters, 1),
            counts[DIGIT] / dark,
            counts[STOP] / dark,
            counts[OTHER] / dark,
            dark / np.maximum(n_words, 1),
            distinct / np.maximum(n_words, 1),
            echoes / np.maximum(n_words, 1),
        ],
        axis=1,
    )


@dataclass(frozen=True)
class LineField:
    """``edges`` cut each figure into bins; ``weights`` say how far a bin of the line before,
    the line itself and the line after speaks for good; ``steps`` rate (state, next state)."""

    edges: np.ndarray
    weights: np.ndarray
    steps: np.ndarray


def _features(figures: Sequence[np.ndarray], edges: np.ndarray) -> np.ndarray:
    """Per line of all texts, the indices of the weights that hold for it."""
    rows = np.concatenate(figures)
    bins = np.stack([np.searchsorted(edges[k], rows[:, k], side="right") for k in range(FIGURES)], axis=1)
    sizes = np.array([len(f) for f in figures])
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    before, after = np.roll(bins, 1, axis=0), np.roll(bins, -1, axis=0)
    # A bin of its own stands for the missing neighbour of a text's first and last line.
    before[first] = after[first + sizes - 1] = BINS
    beside = np.stack([before, bins, after], axis=1)
    return (beside + np.arange(3 * FIGURES).reshape(3, FIGURES) * (BINS + 1)).reshape(len(rows), -1)


def _good_first(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[features].sum(axis=1)


def marginals(rates: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``rates`` rate good against bad per line, chain after chain; ``sizes`` are the
    chains' lengths.  Returns every line's probability of being good, the expected
    number of each (state, next state), and every chain's log of the sum over all
    labellings.  States are bad, good.  Sums are scaled line by line, so that no
    length overflows.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    top = np.maximum(rates, 0.0)
    local = np.exp(np.stack([-top, rates - top], axis=1))
    shift = steps.max()
    pair = np.exp(steps - shift)
    ahead, scale = np.empty_like(local), np.empty(len(rates))
    for t, m in enumerate(active):
        at = first[:m] + t
        value = local[at] if t == 0 else (ahead[at - 1] @ pair) * local[at]
        scale[at] = value.sum(axis=1)
        ahead[at] = value / scale[at][:, None]
    behind = np.ones_like(local)
    moves = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        onward = behind[at] * local[at] / scale[at][:, None]
        behind[at - 1] = onward @ pair.T
        moves += (ahead[at - 1].T @ onward) * pair
    logs = np.add.reduceat(np.log(scale) + top, np.cumsum(sizes) - sizes) + (sizes - 1) * shift if len(sizes) else np.zeros(0)
    return (ahead * behind)[:, 1], moves, logs


def fit_field(figures: Sequence[np.ndarray], good: Sequence[bool], rounds: int = 400) -> LineField:
    """The field under which the labels are likeliest, found by gradient steps of adaptive size (Adam).

    Without any document it rates all lines alike, at even odds.
    """
    edges = np.zeros((FIGURES, BINS - 1))
    weights, steps = np.zeros(3 * FIGURES * (BINS + 1)), np.zeros((2, 2))
    if not len(figures):
        return LineField(edges, weights, steps)
    rows = np.concatenate(figures)
    # Over distinct values, as most lines have no digits or symbols at all.
    edges = np.array([np.quantile(np.unique(column), np.arange(BINS - 1) / BINS, method="higher") for column in rows.T])
    features, sizes = _features(figures, edges), np.array([len(f) for f in figures])
    labels = np.repeat(np.asarray(good, dtype=float), sizes)
    inner = sizes - 1
    seen = np.diag([(inner * (1 - np.asarray(good, dtype=float))).sum(), (inner * np.asarray(good, dtype=float)).sum()])
    # Long documents weigh no more than short ones.
    share = 1 / len(sizes)
    flat = features.ravel()
    state = np.zeros(len(weights) + 4)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for k in range(1, rounds + 1):
        weights, steps = state[:-4], state[-4:].reshape(2, 2)
        chance, moves, _ = marginals(_good_first(features, weights), sizes, steps)
        pull = np.bincount(flat, np.repeat(labels - chance, features.shape[1]), minlength=len(weights))
        gradient = np.concatenate((pull, (seen - moves).ravel())) * share - SHRINKAGE * state
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        state = state + 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    return LineField(edges, state[:-4], state[-4:].reshape(2, 2))


def score_texts(texts: Sequence[str | None], field: LineField) -> np.ndarray:
    """Every text's quality, from 0 to 1."""
    if not len(texts):
        return np.zeros(0)
    figures = [line_figures(t) for t in texts]
    sizes = np.array([len(f) for f in figures])
    good, _, _ = marginals(_good_first(_features(figures, field.edges), field.weights), sizes, field.steps)
    weight = np.maximum(np.concatenate([f[:, 0] for f in figures]), 1)
    first = np.cumsum(sizes) - sizes
    return np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 0.0, 1.0)


def learn(docs: DataFrame, labels: DataFrame) -> LineField:
    """Learn from ``docs`` (doc_id, text) that have a quality of 0 or 1 in ``labels`` (doc_id, quality).

    Of the labelled ids, the ``FIT_DOCUMENTS`` with the smallest hashes are used, without
    documents of over ``FIT_LINES`` lines.  An id labelled twice counts once, by its higher label.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = store(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS), "labelled")

    @F.pandas_udf("array<array<double>>")
    def figures(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(line_figures(t)))

    # The choice has a fixed size, so every task can have it.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    short = texts.where(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < FIT_LINES)
    rows = short.select("doc_id", "quality", figures("text").alias("figures")).toPandas().sort_values("doc_id", kind="stable")
    return fit_field([np.array(list(f)) for f in rows["figures"]], rows["quality"] == 1)


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with a ``score`` from their ``text`` (null: as empty); a column of that name is replaced."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            # In small lots, so that long texts' figures don't pile up.
            lots = [score_texts(texts.iloc[i : i + 200].tolist(), field) for i in range(0, len(texts), 200)]
            yield pd.Series(np.concatenate(lots) if lots else np.zeros(0))

    return docs.withColumn("score", score("text"))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored document; a fifth of the ids are held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    field = learn(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_documents(docs.withColumn("held_out", held_out), field)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
