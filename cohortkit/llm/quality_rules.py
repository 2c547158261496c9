"""Quality rules: reject documents whose statistics are far from their group's.

Fixed base rules drop texts that are too short or that repeat themselves.  For
the others, a minimum-covariance-determinant (MCD) estimate of the usual
statistics is fitted per language and source: starting from medians, the
estimate is refitted on the half-plus of rows nearest to it, so that junk does
not shift it.  A document whose squared Mahalanobis distance from its group's
estimate passes a cut-off is rejected.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import WORD_BREAK_PATTERN, positions, read_table, store, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Statistic vector, with the least standard deviation taken for each entry: many
#: statistics are zero in nearly every clean text, where any estimate would be too tight.
FEATURES = {
    "log_word_length": 0.05,
    "log_symbol_percent": 0.3,
    "log_upper_percent": 0.3,
    "log_mark_percent": 0.3,
    "duplicate_line_share": 0.1,
}
#: Share of a group's rows on which its estimate is refitted: just over half, so that
#: junk stays outside as long as it is the smaller part.
CORE_SHARE = 0.51
REFITS = 3
#: Groups with fewer rows are estimated together; fewer than this in all reject nothing.
MIN_GROUP_ROWS = 100
#: Median of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN = 4.3515
#: Squared distance beyond which a document is rejected. Twice the 0.999 quantile
#: (20.5), as text statistics have longer tails than a normal distribution.
MAX_DISTANCE = 41.0


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word and line statistics to ``docs``; null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0
    split = docs.withColumns(
        {
            "_words": words_of(text),
            "_lines": F.filter(F.split(text, "\n"), has_word),
        }
    )
    hashed = split.withColumn(
        "_hashes",
        F.transform(
            positions(0, F.size("_words") - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    )
    # Sorting brings equal windows together; texts without a repeated window skip it.
    some_repeat = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    hashed = hashed.withColumn("_windows", F.when(some_repeat, F.sort_array(placed)))
    window_hash = lambda j: F.get("_windows", j)["h"]
    repeated = F.filter(
        positions(0, F.size("_windows") - 1),
        lambda j: F.coalesce(window_hash(j) == window_hash(j - 1), F.lit(False))
        | F.coalesce(window_hash(j) == window_hash(j + 1), F.lit(False)),
    )
    covered = F.flatten(
        F.transform(repeated, lambda j: F.transform(F.array(*map(F.lit, range(3))), lambda k: F.get("_windows", j)["i"] + k))
    )
    joined = F.regexp_replace(text, WORD_BREAK_PATTERN, "")
    return hashed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(joined).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_upper": (F.length(joined) - F.length(F.regexp_replace(joined, r"\p{Lu}+", ""))).cast("long"),
            "n_marks": F.length(F.regexp_replace(joined, r"[\p{L}\p{N}]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_hashes", "_windows")


def _features() -> dict[str, Column]:
    percent = lambda name: F.log1p(100 * F.col(name) / F.greatest("word_chars", F.lit(1)))
    return {
        "log_word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "log_symbol_percent": percent("n_symbols"),
        "log_upper_percent": percent("n_upper"),
        "log_mark_percent": percent("n_marks"),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def _with_whitening(moments: DataFrame, spreads: list[float]) -> DataFrame:
    """Add w{i}{j}, the inverse Cholesky factor of the covariance in v{i}{j}.

    It turns a Mahalanobis distance into a sum of squares.  Each entry is a
    column of its own, so that later entries refer to it instead of repeating it.
    """
    out, size = moments, len(spreads)
    total = lambda terms: sum(terms, F.lit(0.0))
    for i in range(size):
        for j in range(i):
            dot = total(F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))
            out = out.withColumn(f"l{i}{j}", (F.col(f"v{i}{j}") - dot) / F.col(f"l{j}{j}"))
        rest = F.col(f"v{i}{i}") + spreads[i] ** 2 - total(F.col(f"l{i}{k}") * F.col(f"l{i}{k}") for k in range(i))
        out = out.withColumn(f"l{i}{i}", F.sqrt(F.greatest(rest, F.lit(1e-6))))
    for i in range(size):
        for j in range(i):
            dot = total(F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i))
            out = out.withColumn(f"w{i}{j}", -dot / F.col(f"l{i}{i}"))
        out = out.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
    return out


def _distance(size: int) -> Column:
    centred = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(size)]
    rotated = [sum((F.col(f"w{i}{j}") * centred[j] for j in range(i + 1)), F.lit(0.0)) for i in range(size)]
    return sum((y * y for y in rotated), F.lit(0.0))


def robust_distances(rows: DataFrame, group_cols: list[str], features: dict[str, Column], spreads: list[float]) -> DataFrame:
    """Squared Mahalanobis distance of each row from its group's MCD estimate.

    Returns ``rows`` with ``distance``; it is null where the row's group, joined
    with all other small groups, has too few rows for an estimate.  ``rows``
    should be a stored table, as it is read several times.
    """
    size = len(features)
    key = F.concat_ws("\x01", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in group_cols])
    keyed = rows.withColumns({"_own": key} | {f"x{i}": x for i, x in enumerate(features.values())})
    counts = keyed.groupBy("_own").count()
    groups = store(
        counts.select("_own", F.when(F.col("count") >= MIN_GROUP_ROWS, F.col("_own")).otherwise("\x02").alias("_group")),
        "groups",
    )
    keyed = keyed.join(groups, "_own").drop("_own")

    xs = [F.col(f"x{i}") for i in range(size)]
    centres = store(
        keyed.groupBy("_group").agg(
            F.count("*").alias("n"), *[F.percentile_approx(x, 0.5).cast("double").alias(f"m{i}") for i, x in enumerate(xs)]
        ),
        "centres",
    )
    spread = keyed.join(centres, "_group").groupBy("_group").agg(
        F.first("n").alias("n"),
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(size)],
        *[F.percentile_approx(F.abs(x - F.col(f"m{i}")), 0.5).alias(f"d{i}") for i, x in enumerate(xs)],
    )
    flat = {
        f"w{i}{j}": 1 / F.greatest(1.4826 * F.col(f"d{i}"), F.lit(spreads[i])) if i == j else F.lit(0.0)
        for i in range(size)
        for j in range(i + 1)
    }
    estimate = store(spread.withColumns(flat).drop(*[f"d{i}" for i in range(size)]), "start")
    for _ in range(REFITS):
        near = keyed.join(estimate, "_group").withColumn("distance", _distance(size))
        limits = near.groupBy("_group").agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        limited = store(estimate.join(limits, "_group"), "limits")
        core = keyed.join(limited, "_group").where(_distance(size) <= F.col("limit"))
        moments = core.groupBy("_group").agg(
            F.first("n").alias("n"),
            *[F.avg(x).alias(f"c{i}") for i, x in enumerate(xs)],
            *[F.covar_pop(xs[i], xs[j]).alias(f"v{i}{j}") for i in range(size) for j in range(i + 1)],
        )
        whitened = _with_whitening(moments, spreads)
        factors = [f"w{i}{j}" for i in range(size) for j in range(i + 1)]
        estimate = store(
            whitened.select("_group", "n", *[F.col(f"c{i}").alias(f"m{i}") for i in range(size)], *factors), "estimate"
        )
    measured = keyed.join(estimate, "_group").withColumn("distance", _distance(size))
    # The core's covariance is too small for the whole group: scale by the median distance.
    scale = store(measured.groupBy("_group").agg((F.percentile_approx("distance", 0.5) / CHI2_MEDIAN).alias("scale")), "scale")
    return measured.join(scale, "_group").select(
        *rows.columns,
        F.when(F.col("n") >= MIN_GROUP_ROWS, F.col("distance") / F.greatest("scale", F.lit(1.0))).alias("distance"),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict per row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the statistics, ``base_failed``, ``distance`` and ``kept``.
    Null text counts as empty and fails; null languages and sources form groups
    of their own; repeated rows are judged alike; other columns are ignored.
    An empty table gives an empty result.
    """
    stats = store(text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    judged = robust_distances(stats.where(~F.col("base_failed")), ["lang", "source"], _features(), list(FEATURES.values()))
    rejected = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.unionByName(rejected).withColumn("kept", kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every stored document by the base rules and its group's usual statistics."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.round("distance", 3).alias("distance"),
    )
