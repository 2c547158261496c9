"""Large CSV files, read by many tasks at once.

A line end inside quotes does not end a record, so a task that starts in the middle
of a file cannot tell where a record begins.  The files are read as plain lines,
which Spark splits at any size, and stored as blocks of about a megabyte.  Quotes
come in pairs in every record; whether a block begins inside a record therefore
follows from the number of quotes before it, a sum over a few numbers per block.
Each task then parses the whole records of its blocks.  Only records that a block's
end cuts in two are brought together.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.rules import last_path_element
from cohortkit.workspace import new_run_dir

BLOCK_CHARS = 1_000_000
PLACE = ["file", "start", "number"]
RECORDS = T.ArrayType(T.ArrayType(T.StringType()))
PIECES = T.ArrayType(T.StructType().add("part", T.IntegerType()).add("text", T.StringType()))


def parse_csv(text: str) -> list[list[str]]:
    """The records of a CSV text; blank lines are none."""
    csv.field_size_limit(sys.maxsize)
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def cut_block(text: str, inside: bool) -> tuple[str, str, str]:
    """Split a block of lines into the rest of a record begun earlier, whole records, and the start of one that goes on.

    ``inside`` says that the block begins inside a record.  If that record goes on
    beyond the block, all text is its rest.
    """
    begin, end, is_open = 0, len(text), inside
    while is_open:
        line_end = text.find("\n", begin)
        if line_end < 0:
            return text, "", ""
        is_open ^= text.count('"', begin, line_end) % 2 == 1
        begin = line_end + 1
    is_open = text.count('"', begin) % 2 == 1
    while is_open:
        line_start = max(text.rfind("\n", begin, end - 1) + 1, begin)
        is_open ^= text.count('"', line_start, end) % 2 == 1
        end = line_start
    return text[:begin], text[begin:end], text[end:]


def _line_blocks(spark: SparkSession, path: str, block_chars: int) -> DataFrame:
    """(file, start, number, quotes, text): blocks of whole lines; ``start`` is where the task's share of the file begins."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, number, lines, size, quotes = None, 0, [], 0, 0

        def block() -> pd.DataFrame:
            row = (*place, number, quotes, "\n".join(lines) + "\n")
            return pd.DataFrame([row], columns=[*PLACE, "quotes", "text"])

        for batch in batches:
            for file, start, line in zip(batch["file"], batch["start"], batch["value"]):
                if (file, start) != place:
                    if lines:
                        yield block()
                    place, number, lines, size, quotes = (file, start), 0, [], 0, 0
                lines.append(line)
                size += len(line) + 1
                quotes += line.count('"')
                # A file's first block always holds its header.
                has_header = start > 0 or number > 0 or (quotes % 2 == 0 and any(map(str.strip, lines)))
                if size >= block_chars and has_header:
                    yield block()
                    number, lines, size, quotes = number + 1, [], 0, 0
        if lines:
            yield block()

    # Paths come escaped as in a URI, where a plus sign stands for itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(file.alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    return lines.mapInPandas(gather, "file string, start bigint, number bigint, quotes bigint, text string")


@F.pandas_udf(RECORDS)
def _whole_records(texts: pd.Series, inside: pd.Series, first: pd.Series) -> pd.Series:
    """The records that lie whole in each block, without a file's header."""

    def parse(text: str, inside: bool, first: bool) -> list[list[str]]:
        records = parse_csv(cut_block(text.removeprefix("\ufeff") if first else text, inside)[1])
        return records[1:] if first else records

    return pd.Series([parse(*row) for row in zip(texts, inside, first)], dtype=object)


@F.pandas_udf(PIECES)
def _cut_records(texts: pd.Series, inside: pd.Series) -> pd.Series:
    """What each block holds of records that it shares with others: part 0 goes on from before, part 1 begins."""

    def cut(text: str, inside: bool) -> list[dict]:
        rest, _, begun = cut_block(text, inside)
        return [{"part": part, "text": piece} for part, piece in enumerate((rest, begun)) if piece]

    return pd.Series([cut(*row) for row in zip(texts, inside)], dtype=object)


@F.pandas_udf(RECORDS)
def _parsed(texts: pd.Series) -> pd.Series:
    return texts.map(parse_csv)


def csv_records(spark: SparkSession, path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(file_name, fields) for every data record of the CSV files at ``path``.

    The first record of each file is its header and left out, as are blank lines and
    a leading byte-order mark.  Fields keep their text as it is.  Fields with a
    quote, comma or line end must be quoted, with quotes inside doubled; line ends
    are LF or CRLF.  Neither the number of files nor their sizes matter.
    """
    folder = new_run_dir(spark, "csv_blocks")
    _line_blocks(spark, path, block_chars).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    before = Window.partitionBy("file").orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    quotes = blocks.select(*PLACE, "quotes").withColumn("before", F.coalesce(F.sum("quotes").over(before), F.lit(0)))
    odd = lambda c: c % 2 == 1
    edges = quotes.select(*PLACE, odd(F.col("before")).alias("inside"), odd(F.col("before") + F.col("quotes")).alias("open"))
    # Most blocks begin and end between records; the others' few numbers usually fit a broadcast.
    edges.where("inside or open").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    first = (F.col("start") == 0) & (F.col("number") == 0)
    placed = blocks.join(edges.drop("open"), PLACE, "left")
    whole = placed.select("file", F.explode(_whole_records("text", F.coalesce("inside", F.lit(False)), first)).alias("fields"))

    pieces = blocks.join(edges, PLACE).select(*PLACE, F.inline(_cut_records("text", "inside")))
    upto = Window.partitionBy("file").orderBy("start", "number", "part")
    owned = pieces.withColumn("record", F.sum("part").over(upto))
    in_order = F.array_sort(F.collect_list(F.struct("start", "number", "part", "text")))
    joined = owned.groupBy("file", "record").agg(F.array_join(in_order["text"], "").alias("text"))
    cut = joined.select("file", F.explode(_parsed("text")).alias("fields"))
    return whole.unionByName(cut).select(last_path_element("file").alias("file_name"), "fields")
