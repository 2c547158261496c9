"""The cleaning and enrichment pipelines over case rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import presets as P
from cohortkit.functions.rules import replace_whole
from cohortkit.operators import cleaning as C


def clean_cases(
    raw: DataFrame,
    key: str = "record_id",
    seed: int = P.IMPUTE_SEED,
    finding: str = "finding",
    age: str = "age",
    sex: str = "sex",
    copy_key: list[str] | None = None,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Clean raw case rows, lazily, in this order:

    1. drop blank-header columns (``Unnamed*``);
    2. upper-case ``finding`` and rewrite its COVID-19 synonyms;
    3. treat a NaN age as missing and drop rows whose age lies outside [0, 120];
    4. fill a missing age with a repeatable integer in [20, 80] hashed from ``key``;
    5. fill a missing sex with the most frequent sex of the rows kept so far;
    6. fill a missing finding with ``UNKNOWN``;
    7. collapse rows equal on every column;
    8. add ``age_group`` and ``finding_grouped``.

    The order matters: the mode is taken after the age filter and before
    deduplication, so repeated rows vote.  Columns not named here pass
    through unchanged.

    ``copy_key`` names columns on which equal raw rows are known to be
    copies (equal in every column).  Every cleaning step is a function of
    the row and of table-wide constants, so equal raw rows stay equal, and
    collapsing on the key then gives the same rows as collapsing on every
    column.  It matters at scale: the aggregation keyed on a few columns
    lets the optimizer drop every column a query does not use, while a
    whole-row key must read and shuffle all of them (free-text notes
    included).

    ``narrow`` picks the rows that are wanted, after step 6, so that only
    those are shuffled for step 7.  It must keep or drop copies together.

    ``whole_rows`` makes step 7 cheaper for jobs that use all columns.
    """
    df = C.drop_unnamed(raw)
    df = C.normalize_case(df, finding)
    df = C.replace_values(df, finding, P.FINDING_SYNONYMS)
    df = C.nan_to_null(df, [age])
    df = C.filter_range(df, age, P.AGE_MIN, P.AGE_MAX)
    df = C.impute_uniform(df, age, P.IMPUTE_LO, P.IMPUTE_HI, key, seed)
    df = C.impute_mode(df, sex)
    df = C.impute_constant(df, {finding: P.UNKNOWN_FINDING})
    df = C.deduplicate(narrow(df) if narrow else df, copy_key, whole_rows)
    return df.withColumns({"age_group": P.age_group(age), "finding_grouped": P.finding_grouped(finding)})


def enrich_cases(cleaned: DataFrame, finding: str = "finding", age: str = "age") -> DataFrame:
    """Add ``finding_unified`` and ``age_category`` as native expressions."""
    return cleaned.withColumns(
        {"finding_unified": P.finding_unified(finding), "age_category": P.age_category(age)}
    )


def finding_variants(raw: DataFrame, finding: str = "finding") -> DataFrame:
    """Per distinct raw finding text: its cleaned form, both classifications and its row count.

    Counting happens first, so the rules run once per distinct text.
    """
    counts = raw.groupBy(finding).agg(F.count(F.lit(1)).alias("n_rows"))
    clean = F.coalesce(
        replace_whole(F.upper(F.col(finding)), P.FINDING_SYNONYMS), F.lit(P.UNKNOWN_FINDING)
    )
    out = counts.withColumn("finding_clean", clean)
    return out.select(
        finding,
        "finding_clean",
        P.finding_grouped("finding_clean").alias("finding_grouped"),
        P.finding_unified("finding_clean").alias("finding_unified"),
        "n_rows",
    )
