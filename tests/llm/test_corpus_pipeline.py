"""The whole pipeline on small invented documents: what each stage takes out, and odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cohortkit.llm import common, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "the of and river stone light walks under old house near green water runs every morning with small boats".split()


def documents(spark, rows, extra=()):
    frame = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    return frame.selectExpr("*", *[f"'mine' as {c}" for c in extra])


def prose(rng, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    clean = {i: prose(rng, 150) for i in range(1, 120)}
    item = prose(rng, 40)
    boilerplate = "\n".join(prose(rng, 8) for _ in range(4))
    rows = dict(clean)
    rows[200] = clean[5]
    rows[201] = f"{prose(rng, 60)} {item} {prose(rng, 60)}"
    rows[202], rows[203] = f"{prose(rng, 100)}\n{boilerplate}", f"{boilerplate}\n{prose(rng, 100)}"
    rows[204] = "too short"
    return rows, item


@pytest.mark.parametrize("limit", [common.BROADCAST_BYTES, -1])
def test_each_stage_takes_effect(spark, corpus, tmp_path, monkeypatch, limit):
    """With any table small enough to send around, and with none."""
    monkeypatch.setattr(common, "BROADCAST_BYTES", limit)
    rows, item = corpus
    extra = [(None, None), (None, rows[7]), (6, rows[6]), (300, ""), (301, None)]
    documents(spark, [*rows.items(), *extra]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r["doc_id"] for r in result]
    assert not {200, 201, 204, 300, 301} & set(ids)
    assert sorted(i for i in ids if i is not None) == sorted(set(range(1, 120)) | {202, 203})
    # Of the rows without an id, one has no text; the other repeats a document but has no id to go by.
    assert ids.count(None) == 1


def test_empty_corpus_and_clashing_columns(spark, corpus, tmp_path):
    rows, item = corpus
    names = ["_id", "_key", "_digest", "_lines", "_removed", "removed", "component_id", "fp", "kept"]
    docs = documents(spark, rows.items(), names)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), str(tmp_path)).collect() == [], name
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert {tuple(r[c] for c in names) for r in kept.collect()} == {("mine",) * len(names)}, name


def test_ids_with_several_texts_lose_no_group(spark):
    """An id stands for all its rows: it goes only if none of them leads its group."""
    rng = random.Random(3)
    a, b, c = (prose(rng, 80) for _ in range(3))
    docs = documents(spark, [(1, a), (2, a), (2, b), (3, b), (4, c), (4, c)])
    assert sorted(r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()) == [1, 2, 4]


def test_texts_are_shuffled_once_at_most(spark, corpus, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_BYTES", -1)
    docs = documents(spark, corpus[0].items())
    plan = simhash.keep_one_per_group(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "LeftAnti" in plan
