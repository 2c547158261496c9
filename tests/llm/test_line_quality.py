"""The line field against sums over all labellings, and its verdicts on held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cohortkit.llm import line_quality as Q


def test_marginals_equal_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    sizes, steps = np.array([3, 1, 6, 2]), rng.normal(size=(2, 2))
    rates = rng.normal(size=sizes.sum()) * 3
    good, moves, logs = Q.marginals(rates, sizes, steps)
    expected, pairs, at = [], np.zeros((2, 2)), 0
    for size, log in zip(sizes, logs):
        labellings = list(product((0, 1), repeat=int(size)))
        weights = [np.exp(sum(rates[at + i] * y for i, y in enumerate(ys)) + sum(steps[a, b] for a, b in zip(ys, ys[1:]))) for ys in labellings]
        assert np.isclose(log, np.log(sum(weights)))
        for ys, w in zip(labellings, weights):
            for a, b in zip(ys, ys[1:]):
                pairs[a, b] += w / sum(weights)
        expected += [sum(w for ys, w in zip(labellings, weights) if ys[i]) / sum(weights) for i in range(size)]
        at += size
    assert np.allclose(good, expected) and np.allclose(moves, pairs)


def test_long_chains_and_extreme_rates_stay_finite():
    rates = np.concatenate((np.full(50_000, 800.0), np.full(50_000, -800.0)))
    good, moves, logs = Q.marginals(rates, np.array([100_000]), np.array([[2.0, -2.0], [-2.0, 2.0]]))
    assert np.isfinite(logs).all() and good[0] > 0.999 and good[-1] < 0.001 and np.isclose(moves.sum(), 99_999)


def test_figures_of_lines():
    figures = Q.line_figures("Ab 12 12\n\n###")
    assert figures[:, 0].tolist() == [8, 0, 3] and figures[:, 1].tolist() == [3, 0, 1]
    assert figures[0, 3] == 0.5 and np.isclose(figures[0, 9], 1 / 3) and figures[2, 6] == 1
    assert len(Q.line_figures(None)) == len(Q.line_figures("")) == 1
    assert len(Q.line_figures("😀 \U0001f600\n")) == 2


def test_scores_do_not_depend_on_neighbouring_texts():
    texts = [None, "", "clean words here\nand there", "### $$$\n### $$$\n" * 50, "x" * 300_000, "a\n" * 40_000]
    field = Q.fit_field([Q.line_figures(t) for t in texts[2:4]], [True, False], rounds=50)
    together = Q.score_texts(texts, field)
    assert np.allclose(together, [Q.score_texts([t], field)[0] for t in texts])
    assert ((together >= 0) & (together <= 1)).all() and together[2] > 0.9 > 0.1 > together[3]


def test_held_out_documents(spark, mid_dir):
    scored = Q.document_line_quality(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality is not null")
    rows = scored.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows) > 0


def test_without_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (9, 1), (None, 0)], "doc_id long, quality int")
    field = Q.learn(docs, labels)
    assert [r["score"] for r in Q.score_documents(docs, field).collect()] == [0.5] * 3
    assert Q.score_documents(docs.where(F.lit(False)), field).collect() == []
    twice = spark.createDataFrame([(1, 0), (1, 1)], "doc_id long, quality int")
    assert Q.score_documents(docs, Q.learn(docs, twice)).first()["score"] > 0.5
