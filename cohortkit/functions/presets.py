"""Domain presets: the labels, bands and constants of the case-record rules.

Two age schemes and two diagnosis schemes exist side by side and give
different answers on purpose: the cleaning step labels ages 60 and over as
``elderly`` and passes unknown findings through, while the enrichment step
counts 60 as ``middle`` and folds unknown findings into ``OTHER``.
"""

from __future__ import annotations

from pyspark.sql import Column

from cohortkit.functions.rules import bucketize, classify, col_of

# Finding spellings that the cleaning step rewrites to 'COVID-19' (matched on
# the whole, upper-cased value).
FINDING_SYNONYMS = {
    "COVID-19 ARDS": "COVID-19",
    "COVID19": "COVID-19",
    "COVID-19 PNEUMONIA": "COVID-19",
    "COVID19 PNEUMONIA": "COVID-19",
}

# Label for a missing finding after cleaning.
UNKNOWN_FINDING = "UNKNOWN"

# Valid age range, both ends inclusive.
AGE_MIN, AGE_MAX = 0.0, 120.0

# Imputed ages: a repeatable uniform integer in [20, 80] keyed by record id.
IMPUTE_SEED, IMPUTE_LO, IMPUTE_HI = 42, 20, 80

# Cleaning-time age groups: < 18 child, < 60 adult, otherwise elderly.
AGE_GROUP_BANDS = [(18.0, False, "child"), (60.0, False, "adult")]
AGE_GROUP_DEFAULT = "elderly"

# Enrichment-time age categories: null unknown, < 30 young, <= 60 middle, else old.
AGE_CATEGORY_BANDS = [(30.0, False, "young"), (60.0, True, "middle")]
AGE_CATEGORY_DEFAULT = "old"
AGE_CATEGORY_NULL = "unknown"

# Diagnosis rules, first match wins.  Grouping is case-sensitive on the
# cleaned (upper-case) text; unification is case-insensitive on any text.
GROUPED_RULES = [("COVID", "COVID-19"), ("PNEUMONIA", "PNEUMONIA")]
UNIFIED_RULES = [("covid", "COVID-19"), ("pneumonia", "PNEUMONIA")]
UNIFIED_DEFAULT = "OTHER"

COVID = "COVID-19"

# Projection codes of the view lookup (the lookup table itself is read from data).
VIEW_LOOKUP_KEY = "view"
VIEW_LOOKUP_VALUE = "view_desc"
VIEW_DESCRIPTIONS = {
    "PA": "Posteroanterior view",
    "AP": "Anteroposterior view",
    "LATERAL": "Lateral view",
}

# Catalog layout of the published case table.
TABLE_NAME = "covid_metadata_partitioned"
TABLE_PARTITION_BY = ("finding_grouped", "age_group")
TABLE_BUCKETS = 8
TABLE_BUCKET_BY = ("sex", "view")
TABLE_SORT_BY = ("age",)


def age_group(age: Column | str) -> Column:
    return bucketize(age, AGE_GROUP_BANDS, AGE_GROUP_DEFAULT)


def age_category(age: Column | str) -> Column:
    return bucketize(age, AGE_CATEGORY_BANDS, AGE_CATEGORY_DEFAULT, AGE_CATEGORY_NULL)


def finding_grouped(finding: Column | str) -> Column:
    finding = col_of(finding)
    return classify(finding, GROUPED_RULES, case_sensitive=True, default=finding)


def finding_unified(finding: Column | str) -> Column:
    return classify(finding, UNIFIED_RULES, case_sensitive=False, default=UNIFIED_DEFAULT)


def finding_unified_py(finding: str | None) -> str:
    """The unification rule as a plain Python function, for user-function demos."""
    if finding:
        low = finding.lower()
        for needle, label in UNIFIED_RULES:
            if needle in low:
                return label
    return UNIFIED_DEFAULT
