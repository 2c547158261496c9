"""Corrections to case rows: validation, merge (upsert/delete) and version history.

A revision names a record and either replaces a fixed set of fields (``U``)
or deletes the record (``D``).  Per record the valid revision with the
latest ``revised_at`` (then the larger ``revision_id``) wins.  Every step is
an aggregation or an equi-join on ``record_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import global_row_number
from cohortkit.operators.timelines import latest_per_key

REVISED_FIELDS = ["finding", "sex", "age", "view", "temperature", "pO2_saturation"]
VALID_OPS = ["U", "D"]
STATE_COLUMNS = ["record_id", "patientid", "received_at", *REVISED_FIELDS, "revision_id", "revised_at"]
# The stored state keeps deleted records as tombstones, so that a later, newer
# revision of a deleted record is still judged against the delete.
STORED_COLUMNS = [*STATE_COLUMNS, "is_deleted"]


def current_cases(cases: DataFrame) -> DataFrame:
    """The current state: per record its latest-received row, with no revision applied yet."""
    latest = latest_per_key(cases.select("record_id", "patientid", "received_at", *REVISED_FIELDS), "record_id", "received_at")
    return latest.withColumns(
        {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_at": F.lit(None).cast("timestamp"),
            "is_deleted": F.lit(False),
        }
    ).select(*STORED_COLUMNS)


def live_rows(state: DataFrame) -> DataFrame:
    """The visible table: stored state without tombstones."""
    return state.filter(~F.col("is_deleted")).select(*STATE_COLUMNS)


def classify_revisions(revisions: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Distinct revisions with a ``reason``: null when valid, else ``bad_op`` or ``unknown_record``.

    ``known_ids`` is a one-column frame of ``record_id`` values that exist.
    """
    distinct = revisions.dropDuplicates()
    known = known_ids.select("record_id").distinct().withColumn("_known", F.lit(True))
    tagged = distinct.join(known, on="record_id", how="left")
    reason = (
        F.when(~F.col("op").isin(VALID_OPS), F.lit("bad_op"))
        .when(F.col("_known").isNull(), F.lit("unknown_record"))
    )
    return tagged.withColumn("reason", reason).drop("_known")


def winning_revisions(valid: DataFrame) -> DataFrame:
    """Per record, the valid revision with the latest ``revised_at``, then largest ``revision_id``."""
    packed = valid.groupBy("record_id").agg(
        F.max(F.struct("revised_at", "revision_id", "op", *REVISED_FIELDS)).alias("_w")
    )
    return packed.select("record_id", *[F.col(f"_w.{c}").alias(c) for c in ["revised_at", "revision_id", "op", *REVISED_FIELDS]])


def merge_revisions(state: DataFrame, valid: DataFrame) -> DataFrame:
    """Merge valid revisions into a stored state table (``STORED_COLUMNS``).

    A revision replaces the record only if it is newer, in (``revised_at``,
    ``revision_id``) order, than the one already applied, so applying the
    same or older revisions again changes nothing.  ``D`` turns the record
    into a tombstone (see ``live_rows``).
    """
    win = winning_revisions(valid)
    w = win.select("record_id", *[F.col(c).alias(f"_n_{c}") for c in ["revised_at", "revision_id", "op", *REVISED_FIELDS]])
    joined = state.join(w, on="record_id", how="left")
    newer = F.col("_n_revision_id").isNotNull() & (
        F.col("revised_at").isNull()
        | (F.struct(F.col("_n_revised_at"), F.col("_n_revision_id")) > F.struct(F.col("revised_at"), F.col("revision_id")))
    )
    merged = joined.select(
        "record_id",
        "patientid",
        "received_at",
        *[F.when(newer, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in REVISED_FIELDS],
        F.when(newer, F.col("_n_revision_id")).otherwise(F.col("revision_id")).alias("revision_id"),
        F.when(newer, F.col("_n_revised_at")).otherwise(F.col("revised_at")).alias("revised_at"),
        F.when(newer, F.col("_n_op") == F.lit("D")).otherwise(F.col("is_deleted")).alias("is_deleted"),
    )
    return merged


def revision_history(cases: DataFrame, valid: DataFrame) -> DataFrame:
    """Every version of each revised record, with ``valid_from``/``valid_to``.

    Version 0 is the record's latest-received row; then one version per
    valid revision in (``revised_at``, ``revision_id``) order.  Versions are
    numbered by the skew-tolerant row numbering (one record may carry a
    large share of all revisions), and each version's end is the next
    version's start, found by an equi-join on (record, version + 1).
    """
    base = latest_per_key(
        cases.select("record_id", "received_at", "finding", "sex", "age", "view"), "record_id", "received_at"
    )
    revised_ids = valid.select("record_id").distinct()
    v0 = base.join(revised_ids, on="record_id", how="left_semi").select(
        "record_id",
        F.lit(None).cast("bigint").alias("revision_id"),
        F.col("received_at").alias("valid_from"),
        F.lit(False).alias("is_deleted"),
        "finding", "sex", "age", "view",
        F.lit(0).alias("_rank"),
    )
    deleted = F.col("op") == F.lit("D")
    vn = valid.select(
        "record_id",
        "revision_id",
        F.col("revised_at").alias("valid_from"),
        deleted.alias("is_deleted"),
        *[F.when(~deleted, F.col(c)).alias(c) for c in ["finding", "sex", "age", "view"]],
        F.lit(1).alias("_rank"),
    )
    versions = v0.unionByName(vn)
    numbered = global_row_number(
        versions, ["record_id"], [F.col("_rank").asc(), F.col("valid_from").asc(), F.col("revision_id").asc()], out="_n"
    )
    nxt = numbered.select(
        F.col("record_id").alias("_next_id"), (F.col("_n") - 1).alias("_prev_n"), F.col("valid_from").alias("valid_to")
    )
    joined = numbered.join(
        nxt, (numbered["record_id"] == nxt["_next_id"]) & (numbered["_n"] == nxt["_prev_n"]), "left"
    ).withColumn("version", (F.col("_n") - 1).cast("int"))
    return joined.select(
        "record_id", "version", "revision_id", "valid_from", "valid_to", "is_deleted", "finding", "sex", "age", "view"
    )


def finding_changes(cases: DataFrame, valid: DataFrame, classify: Callable[[str], Column], deleted: str = "DELETED") -> DataFrame:
    """Records per class of their finding before and after corrections; ``deleted`` if they are gone."""
    before = latest_per_key(cases.select("record_id", "received_at", "finding"), "record_id", "received_at")
    wins = winning_revisions(valid).select("record_id", "op", F.col("finding").alias("corrected"))
    joined = before.join(wins, "record_id", "left")
    after = F.when(F.col("op") == "D", deleted).when(F.col("op") == "U", classify("corrected")).otherwise(classify("finding"))
    classes = joined.select(classify("finding").alias("finding_before"), after.alias("finding_after"))
    return classes.groupBy("finding_before", "finding_after").agg(F.count("*").alias("n_records"))
