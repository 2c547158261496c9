"""CSV sources and sinks, including delivered export files stored as text.

Spark's CSV reader handles most files; the options here make it match the
common spreadsheet dialect: a header line, '"' quoting with doubled quotes,
quoted newlines, and the usual spreadsheet null tokens.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.csv_blocks import RECORDS, csv_records, parse_csv

# Field texts that spreadsheet tools write for a missing value.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Accepted spellings of numbers: optional sign, digits, optional fraction and exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def null_tokens_to_null(c: Column, tokens: list[str] = NULL_TOKENS) -> Column:
    return F.when(~c.isin(tokens), c)


def read_raw_csv(
    spark: SparkSession, path: str, schema: T.StructType, null_tokens: list[str] = NULL_TOKENS
) -> DataFrame:
    """Header CSV files read as text, null tokens nulled, then cast to ``schema``.

    Fields are read as strings first, so that every null spelling is caught
    and nothing is trimmed.  Casting uses ANSI rules, so a malformed number
    fails the job instead of silently becoming a null that would later be
    imputed.  Missing fields at a record's end are null.  Files of any size
    are shared out over many tasks (see ``csv_blocks``).
    """
    fields = enumerate(schema.fields)
    return csv_records(spark, path).select(
        *[null_tokens_to_null(F.get("fields", F.lit(i)), null_tokens).cast(f.dataType).alias(f.name) for i, f in fields]
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A header CSV with types inferred from the text (or a given schema)."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header; values are written untrimmed."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


# ---------------------------------------------------------------------------
# Delivered export files: one CSV file per row of a (file_name, content) table.

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("patientid", T.StringType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("finding", T.StringType()),
        T.StructField("RT_PCR_positive", T.StringType()),
        T.StructField("survival", T.StringType()),
        T.StructField("view", T.StringType()),
        T.StructField("modality", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pO2_saturation", T.DoubleType()),
        T.StructField("clinical_notes", T.StringType()),
    ]
)
# The export header ends in a comma, which adds one blank-named column.
EXPORT_FIELD_COUNT = len(EXPORT_SCHEMA.fields) + 1


def _split_csv_text(text: str | None) -> list[list[str]]:
    """Data records of one CSV text: BOM removed, header and blank lines skipped."""
    if text is None:
        return []
    return parse_csv(text.removeprefix("\ufeff"))[1:]


@F.pandas_udf(RECORDS)
def split_csv_records(texts: pd.Series) -> pd.Series:
    """Split each whole-file CSV text into its data records (lists of field texts).

    Quote-aware: a newline inside quotes does not end a record, and doubled
    quotes become one.  Runs on Arrow batches inside the executors; each file
    is parsed by the task that holds its row.
    """
    return texts.map(_split_csv_text)


def parse_export_records(exports: DataFrame, name_col: str = "file_name", text_col: str = "content") -> DataFrame:
    """One row per data record of every stored file text, validated (see ``validate_export_records``).

    Returns ``file_name, record_no, n_fields, reason`` and the typed fields.
    """
    recs = exports.select(
        F.col(name_col).alias("file_name"),
        F.posexplode(split_csv_records(F.col(text_col))).alias("record_no", "fields"),
    )
    return validate_export_records(recs)


def validate_export_records(records: DataFrame) -> DataFrame:
    """Records (``fields`` and any other columns) checked against ``EXPORT_SCHEMA`` and typed.

    Adds ``n_fields``, ``reason`` and the typed fields in place of ``fields``.
    ``reason`` is null for a good record, ``field_count`` when the record does
    not have exactly the header's number of fields, or ``bad_<column>`` for
    the first numeric field that does not parse.  Null tokens become null;
    no other text is changed.
    """
    n_fields = F.size("fields")
    typed, problems = {}, []
    for i, field in enumerate(EXPORT_SCHEMA.fields):
        raw = null_tokens_to_null(F.get("fields", F.lit(i)))
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(field.dataType))
        elif isinstance(field.dataType, T.DoubleType):
            value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(field.dataType))
        else:
            typed[field.name] = raw
            continue
        typed[field.name] = value
        problems.append((raw.isNotNull() & value.isNull(), f"bad_{field.name}"))
    reason = F.when(n_fields != EXPORT_FIELD_COUNT, F.lit("field_count"))
    for bad, label in problems:
        reason = reason.when(bad, F.lit(label))
    return records.select(
        *[c for c in records.columns if c != "fields"],
        n_fields.alias("n_fields"),
        reason.alias("reason"),
        *[F.when(n_fields == EXPORT_FIELD_COUNT, v).alias(k) for k, v in typed.items()],
    )


def good_export_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select("file_name", *EXPORT_SCHEMA.fieldNames())


def quarantined_export_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "record_no", "n_fields", "reason")


def export_file_summary(exports: DataFrame, parsed: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Per file: data records, good ones and quarantined ones (header-only files give zeros)."""
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reason").isNull()).alias("n_good"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
    )
    files = exports.select(F.col(name_col).alias("file_name")).distinct()
    out = files.join(per_file, on="file_name", how="left")
    return out.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_good", "n_quarantined")],
    )
