"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's likelihood is the sum over all ways to cut it into pieces, which a forward
pass adds up.  A text's language is the one under which its words are likeliest.
The probabilities are learned by expectation maximisation over word counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.byte_bpe import read_vocabulary, vocabulary_pieces
from cohortkit.llm.common import read_table, store

UNKNOWN = "und"
#: Labelled documents per language, about, that the piece probabilities are learned from.
TRAIN_DOCUMENTS = 2000
EM_ROUNDS = 3
#: Count added to every piece, so that none is impossible.
SMOOTHING = 0.05
#: The likelihoods of longer words would round to zero, so their logarithms are added up instead.
PLAIN_BYTES = 60
#: Bytes of such words that are worked through together, unless one word has more.
LONG_BYTES = 200_000
#: Words whose likelihoods a worker remembers before it starts afresh.
REMEMBERED = 250_000
#: New words that are scored together.
SCORED_AT_ONCE = 10_000

#: Words are runs of lower-case ASCII letters and of characters beyond ASCII.
_LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_in(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _word_column(text: Column) -> Column:
    """The words of ``words_in`` as an array column."""
    return F.filter(F.split(F.lower(text), r"[\x00-\x60\x7B-\x7F]+"), lambda w: F.length(w) > 0)


class PieceMatcher:
    """Finds the pieces that can stand in a word: word bytes, after a space or none."""

    def __init__(self, pieces: list[bytes]):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.sizes = np.array([len(piece) for piece in pieces])
        for k, piece in enumerate(pieces):
            if b" " not in piece[1:].translate(_LETTERS) and (piece[:1] == b" " or piece[:1].translate(_LETTERS) != b" "):
                self.automaton.add_word(piece.decode("latin-1"), k)
        self.automaton.make_automaton()

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every match in the words joined by line ends, which no piece holds."""
        joined = b"\n".join(words).decode("latin-1")
        last, piece = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int64).reshape(-1, 2).T
        return last + 1 - self.sizes[piece], last + 1, piece


@cache
def _matcher(rank_file: bytes) -> PieceMatcher:
    return PieceMatcher(vocabulary_pieces(rank_file))


def lots_of(words: list[bytes]) -> Iterator[tuple[np.ndarray, bool]]:
    """Places of words to work through together, and whether they are long."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    short = np.flatnonzero(sizes < PLAIN_BYTES)
    if len(short):
        yield short, False
    long = np.flatnonzero(sizes >= PLAIN_BYTES)
    lots = np.cumsum(sizes[long]) // LONG_BYTES
    for lot in np.unique(lots):
        yield long[lots == lot], True


class Segmentations:
    """All ways to cut some words, each after a space, into pieces, worked through for all words at once.

    With ``logs``, weights and sums are logarithms.
    """

    def __init__(self, matcher: PieceMatcher, words: list[bytes], logs: bool = False):
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.size = int((sizes + 1).sum())
        self.begins = np.cumsum(sizes + 1) - sizes - 1
        self.finals = self.begins + sizes
        self.start, self.end, self.piece = matcher.matches([b" " + word for word in words])
        self.word = np.searchsorted(self.begins, self.start, side="right") - 1
        self.add, self.join, self.never, self.always = (np.logaddexp, np.add, -np.inf, 0.0) if logs else (np.add, np.multiply, 0.0, 1.0)

    def ahead(self, weights: np.ndarray) -> np.ndarray:
        """Per position, the summed probability of the segmentations from its word's begin up to it."""
        return self._sums(self.begins, self.start, self.end, self.end - self.begins[self.word], weights)

    def behind(self, weights: np.ndarray) -> np.ndarray:
        """The same from each position to its word's end."""
        return self._sums(self.finals, self.end, self.start, self.finals[self.word] - self.start, weights)

    def _sums(self, seeds, source, target, step, weights) -> np.ndarray:
        """Add the source's sum, weighted, to each match's target, nearest targets first."""
        order = np.lexsort((target, step))
        source, target, weights = source[order], target[order], weights[order]
        sums = np.full((self.size, weights.shape[1]), self.never)
        sums[seeds] = self.always
        limits = np.append(np.flatnonzero(np.diff(step[order], prepend=-1)), len(order))
        for low, high in pairwise(limits):
            firsts = np.flatnonzero(np.diff(target[low:high], prepend=-1))
            sums[target[low:high][firsts]] = self.add.reduceat(self.join(sums[source[low:high]], weights[low:high]), firsts)
        return sums


def expected_counts(matcher: PieceMatcher, words: list[bytes], times: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece occurs in ``words``, averaged over segmentations; word i counts ``times[i]`` times."""
    total = np.zeros(len(probabilities))
    for places, long in lots_of(words):
        cuts = Segmentations(matcher, [words[i] for i in places], long)
        weights = probabilities[cuts.piece, None]
        weights = np.log(weights) if long else weights
        ahead, behind = cuts.ahead(weights)[:, 0], cuts.behind(weights)[:, 0]
        through, whole = cuts.join(cuts.join(ahead[cuts.start], weights[:, 0]), behind[cuts.end]), ahead[cuts.finals[cuts.word]]
        shares = np.exp(through - whole) if long else through / whole
        total += np.bincount(cuts.piece, shares * times[places][cuts.word], minlength=len(probabilities))
    return total


def word_log_likelihoods(matcher: PieceMatcher, words: list[bytes], tables: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all segmentations: a row per word, a column per language.

    ``tables`` has a row per piece.
    """
    out = np.zeros((len(words), tables.shape[1]))
    for places, long in lots_of(words):
        cuts = Segmentations(matcher, [words[i] for i in places], long)
        weights = tables[cuts.piece]
        out[places] = cuts.ahead(np.log(weights))[cuts.finals] if long else np.log(cuts.ahead(weights)[cuts.finals])
    return out


def learn_piece_probabilities(labelled: DataFrame, rank_file: bytes) -> tuple[list[str], np.ndarray]:
    """Languages, and their piece probabilities as rows of a matrix.

    ``labelled`` has doc_id, text and lang; rows lacking text or lang are left
    out.  About TRAIN_DOCUMENTS whole documents per language are drawn by a hash
    of their id.  Words are counted and expectations summed in Spark; what comes
    back is one number per language and piece.
    """
    rows = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages, n = sorted(sizes), len(vocabulary_pieces(rank_file))
    tables = np.full((len(languages), n), 1.0 / n)
    if not languages:
        return languages, tables
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, TRAIN_DOCUMENTS / sizes[lang])])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < share[F.col("lang")] * 10**6)
    words = drawn.select("lang", F.explode(_word_column(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    words = store(words, "words")
    for _ in range(EM_ROUNDS):
        expected = words.mapInPandas(_expectations(rank_file, languages, tables), "lang int, piece int, n double")
        sums = expected.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full(tables.shape, SMOOTHING)
        counts[sums["lang"], sums["piece"]] += sums["n"]
        tables = counts / counts.sum(axis=1, keepdims=True)
    return languages, tables


def _expectations(rank_file: bytes, languages: list[str], tables: np.ndarray):
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, total = _matcher(rank_file), np.zeros(tables.shape)
        for batch in batches:
            for k, lang in enumerate(languages):
                rows = batch[batch["lang"] == lang]
                for i in range(0, len(rows), SCORED_AT_ONCE):
                    some = rows.iloc[i : i + SCORED_AT_ONCE]
                    words = [word.encode("utf-8") for word in some["word"]]
                    total[k] += expected_counts(matcher, words, some["count"].to_numpy(), tables[k])
        lang, piece = np.nonzero(total)
        yield pd.DataFrame({"lang": lang, "piece": piece, "n": total[lang, piece]})

    return summed


class LanguageScorer:
    def __init__(self, rank_file: bytes, tables: np.ndarray):
        self.matcher, self.tables = _matcher(rank_file), np.ascontiguousarray(tables.T)
        self.rows: dict[bytes, int] = {}
        self.scores = np.zeros((1024, len(tables)))

    def score(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """Log-likelihood per language of each text; None for a text without letters."""
        waiting: list[np.ndarray | None] = []
        fresh: list[bytes] = []
        for text in texts:
            words = words_in(text) if text else []
            if words and any(map(str.isalpha, text)):
                for word in set(words).difference(self.rows):
                    self.rows[word] = len(self.rows)
                    fresh.append(word)
                waiting.append(np.fromiter(map(self.rows.__getitem__, words), dtype=np.int32, count=len(words)))
            else:
                waiting.append(None)
            if len(fresh) >= SCORED_AT_ONCE:
                yield from self._sums(waiting, fresh)
                waiting, fresh = [], []
        yield from self._sums(waiting, fresh)

    def _sums(self, waiting: list[np.ndarray | None], fresh: list[bytes]) -> list[np.ndarray | None]:
        """Score the fresh words, which have the last rows, and add up each waiting text's words."""
        known = len(self.rows) - len(fresh)
        if len(self.rows) > len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros((len(self.rows), self.scores.shape[1]))))
        for i in range(0, len(fresh), SCORED_AT_ONCE):
            some = fresh[i : i + SCORED_AT_ONCE]
            self.scores[known + i : known + i + len(some)] = word_log_likelihoods(self.matcher, some, self.tables)
        sums = [None if rows is None else self.scores[rows].sum(axis=0) for rows in waiting]
        if len(self.rows) > REMEMBERED:
            self.rows.clear()
        return sums


def identify_languages(docs: DataFrame, languages: list[str], tables: np.ndarray, rank_file: bytes) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs`` (doc_id, text).

    ``score`` is the language's posterior probability, all being equally likely
    beforehand.  Null texts, texts without letters, and all texts if no language
    was learned, give ``und`` with score 0.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(rank_file, shared.value)
        for texts in batches:
            out = []
            for found in scorer.score(texts) if languages else [None] * len(texts):
                if found is None:
                    out.append((UNKNOWN, 0.0))
                else:
                    best = int(found.argmax())
                    out.append((languages[best], float(1 / np.exp(found - found[best]).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document; a fifth of the ids takes no part in learning."""
    docs, ranks = read_table(spark, data_dir, "documents"), read_vocabulary()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    languages, tables = learn_piece_probabilities(docs.where(~held_out), ranks)
    predicted = identify_languages(docs, languages, tables, ranks)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
