"""Pairing rows of two groups that agree on some columns and lie close on another."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import global_row_number


def _pair_runs(values: Sequence[float], n_left: Sequence[int], n_right: Sequence[int], width: float) -> Iterator[tuple]:
    """Runs ``(value, first left, last left, first right)`` of the largest possible matching.

    ``values`` ascend, with the numbers of left and right rows at each.  Rows are numbered from 1
    in that order.  Giving each left row the lowest free right row within reach is optimal, as
    both ends of the reach rise with the value.
    """
    i = j = 0
    left, right = list(n_left), list(n_right)
    at_left = at_right = 1
    while i < len(values) and j < len(values):
        if not left[i] or values[j] - values[i] > width:
            at_left += left[i]
            i += 1
        elif not right[j] or values[i] - values[j] > width:
            at_right += right[j]
            j += 1
        else:
            n = min(left[i], right[j])
            yield values[i], at_left, at_left + n - 1, at_right
            left[i] -= n
            right[j] -= n
            at_left += n
            at_right += n


def match_within(left: DataFrame, right: DataFrame, same: list[str], near: str, width: float, key: str) -> DataFrame:
    """All rows of ``left``, each with a row of ``right`` of its own or nulls; as many pairs as possible.

    A pair is equal in the ``same`` columns (never null) and differs by at most ``width`` in
    ``near``.  The partner's ``key`` and ``near`` come as ``matched_<name>``.

    The pairing itself is worked out on numbers of rows per distinct value of ``near``, so one
    task gets a line per distinct value of a group, however many rows the group has.  The rows
    are numbered by a distributed sort and find their partners by an equi-join on the number.
    """
    order = [F.col(near).asc(), F.col(key).asc()]
    sides = left.select(*same, near, key, F.lit(True).alias("_left")).unionByName(right.select(*same, near, key, F.lit(False).alias("_left")))
    numbered = global_row_number(sides, [*same, "_left"], order, out="_no", number_type="bigint")
    counts = numbered.groupBy(*same, near).agg(F.count_if("_left").alias("_n_left"), F.count_if(~F.col("_left")).alias("_n_right"))

    def runs(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(near)
        found = list(_pair_runs(group[near].tolist(), group["_n_left"].tolist(), group["_n_right"].tolist(), width))
        out = pd.DataFrame(found, columns=[near, "_first", "_last", "_partner"])
        for i, c in enumerate(same):
            out.insert(i, c, group[c].iloc[0])
        return out

    types = dict(numbered.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in [*same, near]) + ", _first bigint, _last bigint, _partner bigint"
    found = counts.groupBy(*same).applyInPandas(runs, schema)
    per_value = found.groupBy(*same, near).agg(F.collect_list(F.struct("_first", "_last", "_partner")).alias("_runs"))
    run = F.filter("_runs", lambda r: F.col("_no").between(r["_first"], r["_last"]))
    wanted = numbered.where("_left").join(per_value, [*same, near], "left").withColumn("_run", F.try_element_at(run, F.lit(1)))
    wanted = wanted.withColumn("_partner", F.col("_run._partner") + F.col("_no") - F.col("_run._first"))
    partners = numbered.where(~F.col("_left")).select(
        *same, F.col("_no").alias("_partner"), F.col(key).alias(f"matched_{key}"), F.col(near).alias(f"matched_{near}")
    )
    matched = wanted.join(partners, [*same, "_partner"], "left")
    return matched.select(*same, near, key, f"matched_{key}", f"matched_{near}")
