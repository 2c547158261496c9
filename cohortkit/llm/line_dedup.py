"""Line deduplication: remove runs of three or more lines found earlier in the corpus.

Every window of three consecutive non-blank lines is hashed.  A window that
occurs several times in the corpus stays where it occurs first, by document id
and position; the lines that its later occurrences cover are removed.  Each
removed line therefore still stands at an earlier place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import broadcast_if_small, positions, read_table, store, unused_name

WINDOW = 3
BLANKS = " \t\x0b\x0c\r"


def _filled(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(BLANKS))) > 0


def _line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, h1, h2) per window; two hashes make chance matches negligible."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("i"), F.btrim(x, F.lit(BLANKS)).alias("line")))
    lines = docs.select("doc_id", F.filter(numbered, lambda x: F.length(x["line"]) > 0).alias("lines"))

    def window(i: Column) -> Column:
        part = F.array_join(F.slice("lines", i + 1, WINDOW)["line"], "\n")
        return F.struct(
            F.get("lines", i)["i"].alias("start"),
            F.get("lines", i + WINDOW - 1)["i"].alias("end"),
            F.xxhash64(part).alias("h1"),
            F.xxhash64(F.lit(1), part).alias("h2"),
        )

    windows = F.transform(positions(0, F.size("lines") - WINDOW), window)
    return lines.where(F.size("lines") >= WINDOW).select("doc_id", F.inline(windows))


def repeated_line_positions(docs: DataFrame) -> DataFrame:
    """(doc_id, removed): per document with removals, the covered lines, counted from 0."""
    windows = _line_windows(docs)
    place = F.struct("doc_id", "start")
    spans = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = spans.where("first < last").drop("last")
    later = windows.join(repeated, ["h1", "h2"]).where(place > F.col("first"))
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "end")), lambda x: F.sequence(x["start"], x["end"])))
    return later.groupBy("doc_id").agg(F.array_distinct(covered).alias("removed"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of line windows that stand earlier in the corpus.

    Columns ``n_lines`` (non-blank lines before) and ``n_removed`` (those taken
    out) are added, or replaced.  Lines compare without blanks at their ends;
    blank lines inside a removed window go with it.  Null, empty and shorter
    texts stay as they are, as do rows without a doc_id.  Rows that share a
    doc_id count as one document and lose the same lines.  A document that is
    wholly repeated keeps its row, with empty text.
    """
    removed = broadcast_if_small(store(repeated_line_positions(docs.select("doc_id", "text")), "removed"))
    # Columns of their own, so that each text is split once.
    lines, cut, left = (unused_name(docs, name) for name in ("lines", "cut", "left"))
    joined = docs.join(removed, docs["doc_id"] == removed["doc_id"], "left")
    split = joined.select(*[docs[c] for c in docs.columns], F.split(docs["text"], "\n").alias(lines), removed["removed"].alias(cut))
    others = F.array_except(positions(0, F.size(lines) - 1), F.col(cut))
    split = split.withColumn(left, F.when(F.col(cut).isNotNull(), F.transform(others, lambda i: F.get(lines, i))))
    filled = F.coalesce(F.size(F.filter(lines, _filled)), F.lit(0)).cast("long")
    is_cut = F.col(left).isNotNull()
    return split.withColumns(
        {
            "n_lines": filled,
            "n_removed": F.when(is_cut, filled - F.size(F.filter(left, _filled))).otherwise(F.lit(0)).cast("long"),
            "text": F.when(is_cut, F.array_join(left, "\n")).otherwise(F.col("text")),
        }
    ).drop(lines, cut, left)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the line windows that stand earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
