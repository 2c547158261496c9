"""Byte-level BPE encoding and decoding in linear time.

A text is split by a pattern; each piece is encoded by the vocabulary's merge
ranks.  Instead of merging pair by pair, a piece takes the longest token at its
start, then the longest compatible one after it, and steps back where no token
fits.  Two tokens are compatible if merging their joined bytes gives just these
two; a sequence whose neighbours are all compatible is the one that merging
gives.  Compatibility of token pairs is remembered, as are encoded pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import read_table, unused_name

#: Split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded pieces, words and token pairs that a worker remembers of each before it starts afresh.
REMEMBERED = 250_000
#: Texts whose results a worker holds at once.
TEXTS_AT_ONCE = 500
NO_RANK = 1 << 31

_space_run = re.compile(r" \s").search


def vocabulary_pieces(rank_file: bytes) -> list[bytes]:
    """The tokens of a rank file, in its order."""
    return [base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line.strip()]


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as the bytes of its rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = [len(token) for token in self.tokens]
        self.split = regex.compile(pattern).findall
        self.by_space = pattern == SPLIT_PATTERN
        self.automaton = ahocorasick.Automaton()
        #: The next shorter token that a token begins with; -1 if there is none.
        self.shorter = [-1] * len(self.tokens)
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
            self.shorter[rank] = next((self.ranks[p] for n in range(len(token) - 1, 0, -1) if (p := token[:n]) in self.ranks), -1)
        self.automaton.make_automaton()
        self.edges = cache(self._edges)
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Encode by definition: merge the adjacent pair of lowest rank until none is left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == NO_RANK:
                break
            i = joined.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def _edges(self, token: int) -> tuple[tuple[int, ...], tuple[int, ...], bool]:
        """The tokens that a token's first and last parts grow through as its bytes merge.

        Each token but the first is also the rank of the merge that makes it.
        The flag says whether the merges come in order of rank.
        """
        text = self.tokens[token]
        parts, ranks = [text[i : i + 1] for i in range(len(text))], [-1]
        first, last = [self.ranks[parts[0]]], [self.ranks[parts[-1]]]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_RANK:
                return tuple(first), tuple(last), False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                first.append(rank)
            if i == len(parts) - 1:
                last.append(rank)
            ranks.append(rank)
        return tuple(first), tuple(last), ranks == sorted(ranks)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens merge to just these two.

        The parts at the border grow in order of rank.  If at some point their
        own merge comes before the next growth of either, the border is crossed.
        """
        (_, grown_left, ordered), (grown_right, _, also) = self.edges(left), self.edges(right)
        if not (ordered and also):
            return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        i = j = 0
        while True:
            across = self.ranks.get(self.tokens[grown_left[i]] + self.tokens[grown_right[j]], NO_RANK)
            next_left = grown_left[i + 1] if i + 1 < len(grown_left) else NO_RANK
            next_right = grown_right[j + 1] if j + 1 < len(grown_right) else NO_RANK
            if across < next_left and across <= next_right and across != NO_RANK:  # of equal ranks the leftmost merges first
                return False
            if next_left == next_right == NO_RANK:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [-1] * (len(piece) + 1)
        for end, (token, size) in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - size] = token  # longer tokens end, and so come, later
        out: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, token, last = 0, longest[0], -1
        shorter, sizes, pairs = self.shorter, self.sizes, self.pairs
        while at < len(piece):
            while token >= 0:
                if not dead[at + sizes[token]]:
                    if last < 0:
                        break
                    fits = pairs.get(last << 32 | token)
                    if fits is None:
                        fits = pairs[last << 32 | token] = self._compatible(last, token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += sizes[token]
                last, token = token, longest[at]
            else:  # what lies before has one encoding only, so none passes here
                dead[at] = 1
                at -= sizes[last]
                token = shorter[out.pop()]
                last = out[-1] if out else -1
        return out

    def _encode_split(self, text: str) -> bytes:
        known, parts = self.pieces, self.split(text)
        for piece in parts:
            if piece not in known:
                known[piece] = np.array(self.encode_piece(piece.encode("utf-8")), dtype="<u4").tobytes()
        return b"".join([known[piece] for piece in parts])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        With this split pattern a piece never runs across a single space before
        a word, so texts without longer white space are looked up word by word.
        """
        for known in (self.pieces, self.chunks, self.pairs):
            if len(known) > REMEMBERED:
                known.clear()
        if not self.by_space or _space_run(text):
            return self._encode_split(text)
        first, *rest = text.split(" ")
        chunks = self.chunks
        for chunk in set(rest).difference(chunks):
            chunks[chunk] = self._encode_split(" " + chunk)
        return self._encode_split(first) + b"".join(map(chunks.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@cache
def codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One codec per worker process."""
    return ByteBpe(rank_file, pattern)


def _few_at_once(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in shorter arrays."""
    for values in batches:
        for at in range(0, len(values), TEXTS_AT_ONCE):
            yield values.slice(at, TEXTS_AT_ONCE)


def encode_column(text: Column | str, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, packed as binary; null counts as empty text."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(rank_file, pattern)
        for texts in _few_at_once(batches):  # one text at a time becomes a Python object
            yield pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))

    return encoded(text)


def round_trip_column(text: Column | str, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of a text's ``token_ids``, packed as binary, and ``decoded``, the bytes that these ids stand for.

    One worker does both, so only one holds the vocabulary and what it remembers.
    """

    @F.arrow_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(rank_file, pattern)
        for texts in _few_at_once(batches):
            ids = pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))
            decoded = pa.array((bpe.decode(x.as_py()) for x in ids), pa.binary(), size=len(texts))
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    return both(text)


def decode_column(ids: Column | str, rank_file: bytes) -> Column:
    """Bytes of the text that packed token ids stand for; null gives empty bytes."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = codec(rank_file)
        for packed in _few_at_once(batches):
            yield pa.array((bpe.decode(x.as_py() or b"") for x in packed), pa.binary(), size=len(packed))

    return decoded(ids)


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's bytes; by default the multilingual vocabulary in TOKENIZER_DIR.

    It is read once, where the job starts, and travels with the tasks (under 1 MB).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, rank_file: bytes, decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` (packed binary) and ``n_tokens``; columns of these names are replaced.

    With ``decode``, ``decoded`` has the bytes that the ids give when decoded again.
    """
    if decode:
        both = unused_name(docs, "both")
        docs = docs.withColumn(both, round_trip_column("text", rank_file))
        docs = docs.withColumns({c: F.col(both)[c] for c in ("token_ids", "decoded")}).drop(both)
    else:
        docs = docs.withColumn("token_ids", encode_column("text", rank_file))
    return docs.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored document, decode the ids again, and return digests of both."""
    ranks = read_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, ranks, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
