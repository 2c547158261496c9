"""Making rows about people fit for sharing: tokens for identifiers, and no one who stands out."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_token(identifier: str, secret: str) -> Column:
    """A token per identifier that nobody can compute without the secret (HMAC-SHA-256, hex).

    A Python function, since a native expression would show the secret in query plans and
    event logs.
    """
    key = secret.encode()

    def token(value: str | None) -> str | None:
        return None if value is None else hmac.new(key, value.encode(), hashlib.sha256).hexdigest()

    return F.udf(token, "string", useArrow=True)(F.col(identifier))


def _with_people(rows: DataFrame, group: list[str], person: str) -> DataFrame:
    """Add ``_people``, the distinct persons in the row's group; nulls are equal.

    Groups are counted first and joined back, so none is gathered in one task.
    """
    people = rows.groupBy(*group).agg(F.count_distinct(person).alias("_people"))
    people = people.select("_people", *[F.col(c).alias(f"_g_{c}") for c in group])
    same = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group]
    return rows.join(people, same).drop(*[f"_g_{c}" for c in group])


def hide_small_groups(rows: DataFrame, group: list[str], hide: str, person: str, least: int) -> DataFrame:
    """Rows such that each group, by the columns ``group``, has at least ``least`` persons.

    In smaller groups the column ``hide`` becomes null first; rows whose group is still too
    small after that are left out.
    """
    hidden = _with_people(rows, group, person).withColumn(hide, F.when(F.col("_people") >= least, F.col(hide))).drop("_people")
    return _with_people(hidden, group, person).where(F.col("_people") >= least).drop("_people")
