"""Zstandard-compressed WARC archives of web pages, written and read by Spark.

An archive begins with a skippable frame that holds the compression dictionary;
after it comes one frame per record.  The writer puts an empty skippable frame
behind each record's: decoders pass over it, and it serves Spark's text writer
as the line end, so that archives go to any storage Spark can write to.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import broadcast_if_small, read_table, store
from cohortkit.workspace import new_run_dir

#: Magic number of the skippable frame with the dictionary, and of an empty one.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
ZSTD_DICTIONARY_MAGIC = 0xEC30A437
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
#: Pages that the dictionary is trained on, what is read of each, and its size.
SAMPLE_PAGES = 400
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 * 1024
#: An archive is closed at this many frames, or at this size, as readers hold it whole.
ARCHIVE_FRAMES = 20_000
ARCHIVE_BYTES = 128_000_000
#: Shorter payloads are never replaced by a reference to an equal one.
MIN_REVISIT_BYTES = 1000


class DamagedArchive(ValueError):
    """An archive that breaks the format: wrong frames, headers, lengths or digests."""


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a small sample of ``html``; empty if there is too little to train on."""
    start = F.substring("html", 1, SAMPLE_CHARS).alias("start")
    sample = [r["start"].encode() for r in pages.where(F.length("html") > 0).select(start).limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes() if len(sample) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with the payload, or a revisit without it."""
    block = b"" if refers_to is not None else payload
    encoded = base64.b32encode(bytes.fromhex(digest)).decode()
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    headers = [
        ("WARC-Type", "revisit" if refers_to is not None else "response"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{encoded}"),
        ("X-Payload-Length", str(len(payload))),
        ("Content-Type", "text/html;charset=utf-8"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        headers.insert(2, ("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        headers.insert(3, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of one record, after checking its form."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not version.startswith("WARC/"):
        raise DamagedArchive("a record must begin with its WARC version and headers")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise DamagedArchive(f"not a header: {line!r}")
        headers[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "content-length"):
        if name not in headers:
            raise DamagedArchive(f"a record lacks the header {name}")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise DamagedArchive(f"content length {size} doesn't match the record's {len(rest) - 4} bytes")
    return headers, rest[:size]


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of one archive: the leading dictionary frame, then one record per frame."""
    view, at, dictionary, first = memoryview(data), 0, None, True
    decoder = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise DamagedArchive("the archive ends inside a frame's header")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise DamagedArchive("the archive ends inside a skippable frame")
            if magic == DICTIONARY_MAGIC and first:
                dictionary = bytes(view[at + 8 : at + 8 + size])
                if dictionary[:4] == struct.pack("<I", FRAME_MAGIC):  # the dictionary may itself be compressed
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                if dictionary[:4] != struct.pack("<I", ZSTD_DICTIONARY_MAGIC):
                    raise DamagedArchive("the leading frame holds no dictionary")
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at, first = at + 8 + size, False
        elif magic == FRAME_MAGIC:
            frame, parts = decoder.decompressobj(), []
            start = at
            while not frame.eof:  # feed in steps: a frame doesn't say how long it is
                if start >= len(view):
                    raise DamagedArchive("the archive ends inside a record's frame")
                step = view[start : start + 65536]
                parts.append(frame.decompress(step))
                start += len(step)
            at, first = start - len(frame.unused_data), False
            yield parse_record(b"".join(parts))
        else:
            raise DamagedArchive(f"no frame begins with {magic:#x}")


def _compressed(dictionary: bytes, max_frames: int, max_bytes: int):
    """Frames of consecutive archives, each of exactly ``max_frames`` but for a task's last one.

    An archive that reaches ``max_bytes`` earlier is filled up with empty frames.
    """
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else SEPARATOR

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=known)
        n = size = 0
        for batch in batches:
            out = []
            for page_id, url, html, digest, refers in zip(*[batch[c] for c in ("page_id", "url", "html", "digest", "refers_to")]):
                if size >= max_bytes:
                    out += [SEPARATOR] * (max_frames - n)
                    n = max_frames
                if n in (0, max_frames):
                    out.append(lead)
                    n, size = 1, len(lead)
                refers_to = None if pd.isna(refers) else int(refers)
                out.append(encoder.compress(record_bytes(page_id, url, (html or "").encode("utf-8"), digest, refers_to)))
                n, size = n + 1, size + len(out[-1])
            yield pd.DataFrame({"frame": out})

    return frames


def write_archives(pages: DataFrame, path: str, max_frames: int = ARCHIVE_FRAMES, max_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) as archives under ``path``.

    Null html is an empty payload.  Of rows with equal payloads of at least
    MIN_REVISIT_BYTES, that with the largest page_id becomes a response and the
    others revisit it.  Tasks begin a new archive after ``max_frames`` frames or
    ``max_bytes``.  Rows without a page_id are left out, as a record needs an id;
    rows that repeat a page_id are written as often as they come.
    """
    rows = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    digests = store(digests.where(F.col("size") >= MIN_REVISIT_BYTES).drop("size"), "digests")
    newest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("oldest"))
    repeated = newest.where("oldest < refers_to").drop("oldest")
    revisits = digests.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    marked = rows.withColumn("digest", F.sha1("html")).join(
        broadcast_if_small(store(revisits, "revisits")), ["page_id", "digest"], "left"
    )
    frames = marked.mapInPandas(_compressed(train_dictionary(pages), max_frames, max_bytes), "frame binary")
    writer = frames.select(F.col("frame").cast("string").alias("value")).write
    # Spark starts a new file just where the frames of a new archive begin.
    writer.option("maxRecordsPerFile", max_frames).option("lineSep", SEPARATOR.decode("ascii")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, after validation.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest
    (hex SHA-1) and payload, which is null for revisits.  A record whose headers,
    length or digest are wrong raises DamagedArchive.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

    def page_number(urn: str) -> int:
        return int(urn.removeprefix("<urn:page:").removesuffix(">"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for headers, block in read_archive(content):
                    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                    response = headers["warc-type"] == "response"
                    length = int(headers["x-payload-length"])
                    if response and (len(block) != length or hashlib.sha1(block).hexdigest() != digest):
                        raise DamagedArchive(f"payload of {headers['warc-record-id']} doesn't match its length and digest")
                    refers_to = headers.get("warc-refers-to")
                    rows.append(
                        (page_number(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
                         page_number(refers_to) if refers_to else None, length, digest, block if response else None)
                    )
                    size += len(block)
                    if size > 8_000_000:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
        return out.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInPandas(records, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back, and list their records."""
    path = f"{new_run_dir(spark, 'text')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
