"""Training-corpus pipeline: from stored documents to token ids.

Each stage takes what the one before kept.  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_bpe, decontamination, line_dedup, quality_rules, simhash
from cohortkit.llm.common import read_table, store, without_rows


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, with or without a doc_id.

    A verdict depends on text, language and source alone, so a digest of these carries it back.
    """
    parts = [F.coalesce(F.col(c), F.lit("\x00")) for c in ("lang", "source", "text")]
    digest = F.sha2(F.concat_ws("\x01", *parts), 256)
    judged = quality_rules.judge_quality(docs.select(digest.alias("doc_id"), "lang", "source", "text"))
    return without_rows(docs, digest, judged.where("not kept").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line windows that stand earlier in the corpus; documents left without text go."""
    cut = line_dedup.remove_repeated_lines(docs)
    changed = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group.

    Null and empty texts are near-duplicates of each other.  Rows that share the
    kept doc_id collapse to one; rows without a doc_id stay.
    """
    return simhash.keep_one_per_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text holds a benchmark item; null and empty texts stay."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its token ids, row by row; null and empty texts have none."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_vocabulary()).drop("text")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
