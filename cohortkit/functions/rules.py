"""Generic column-expression builders.

Everything here returns a ``Column`` built from native Spark expressions, so
it stays inside whole-stage code generation and never calls into Python per
row.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: Column | str) -> Column:
    """NaN becomes null; everything else (null included) passes through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def bucketize(
    c: Column | str,
    bands: Sequence[tuple[float, bool, str]],
    default: str,
    null_label: str | None = None,
) -> Column:
    """Label a numeric column by ordered upper edges.

    ``bands`` is a list of ``(upper, inclusive, label)``; the first band whose
    edge admits the value wins (``value < upper`` or ``value <= upper`` when
    ``inclusive``).  Values above every edge get ``default``; null gets
    ``null_label`` (null by default).
    """
    c = col_of(c)
    expr = F.when(c.isNull(), F.lit(null_label).cast("string"))
    for upper, inclusive, label in bands:
        expr = expr.when(c <= upper if inclusive else c < upper, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify(
    c: Column | str,
    rules: Sequence[tuple[str, str]],
    case_sensitive: bool,
    default: Column | str | None,
) -> Column:
    """Substring rules, first match wins.

    ``rules`` is a list of ``(needle, label)``.  With ``case_sensitive`` off
    both sides are lower-cased.  A value matching no rule (null included) gets
    ``default``, which may be a literal or a column (e.g. the input itself).
    """
    c = col_of(c)
    probe = c if case_sensitive else F.lower(c)
    expr = None
    for needle, label in rules:
        needle = needle if case_sensitive else needle.lower()
        cond = probe.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if isinstance(default, Column):
        fallback = default
    else:
        fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def replace_whole(c: Column | str, mapping: dict[str, str]) -> Column:
    """Whole-value replacement; values not in ``mapping`` (and null) pass through."""
    c = col_of(c)
    if not mapping:
        return c
    items = list(mapping.items())
    expr = F.when(c == items[0][0], F.lit(items[0][1]))
    for old, new in items[1:]:
        expr = expr.when(c == old, F.lit(new))
    return expr.otherwise(c)


def percent(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """``part / total * 100`` in double arithmetic, rounded half up.

    Division by zero or a null operand gives null instead of an error.
    """
    ratio = F.try_divide(col_of(part).cast("double"), col_of(total).cast("double"))
    return F.round(ratio * F.lit(100.0), scale)


def hashed_uniform_int(key: Column | str, seed: int, lo: int, hi: int) -> Column:
    """A repeatable pseudo-random integer in ``[lo, hi]`` derived from a key.

    It is ``lo + u mod (hi - lo + 1)``, where ``u`` is the first eight hex
    digits of ``md5('<seed>:' || key)`` read as an unsigned number.  Unlike
    ``rand(seed)`` it does not depend on partitioning or row order, so
    re-runs and retried tasks give the same value.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    unsigned = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.lit(lo) + unsigned % F.lit(hi - lo + 1)


def last_path_element(path: Column | str) -> Column:
    """The file name of a path or URI: the text after the last '/'."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    c = col_of(c)
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact fractional days between two timestamps (microsecond precision)."""
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")
