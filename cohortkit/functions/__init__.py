"""Column expressions: generic builders and the domain presets built on them."""

from cohortkit.functions.presets import (
    age_category,
    age_group,
    finding_grouped,
    finding_unified,
)
from cohortkit.functions.rules import (
    bucketize,
    classify,
    days_between,
    hashed_uniform_int,
    last_path_element,
    month_start,
    nan_as_null,
    percent,
    replace_whole,
)

__all__ = [
    "age_category",
    "age_group",
    "bucketize",
    "classify",
    "days_between",
    "finding_grouped",
    "finding_unified",
    "hashed_uniform_int",
    "last_path_element",
    "month_start",
    "nan_as_null",
    "percent",
    "replace_whole",
]
