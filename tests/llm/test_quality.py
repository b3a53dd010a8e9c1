"""The quality classifier on held-out documents and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeroom.llm import quality

SCHEMA = "doc_id long, text string, n_chars long, score string"  # the last one clashes on purpose
ODD_TEXTS = [None, "", " \n ", "\x00", "é" * 5, "word " * 400_000, "!!!!"]


def test_pairs_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    used, values = np.array([1, 4, 5, 8]), rng.normal(size=4)
    total = 0.3 + values @ machine.weights[used]
    for i in range(4):
        for j in range(i):
            total += values[i] * values[j] * (machine.vectors[used[i]] @ machine.vectors[used[j]])
    assert machine.score(used, values) == pytest.approx(1 / (1 + np.exp(-total)))


def test_fit_learns_a_rule_that_only_pairs_express():
    rows = np.array([[a, 1 - a, b, 1 - b] for a in (0, 1) for b in (0, 1)] * 50, np.float32)
    labels = (rows[:, 0] == rows[:, 2]).astype(float)
    machine = quality.fit_machine(rows, labels, np.ones(len(rows)))
    scores = np.array([machine.score(np.flatnonzero(r), r[r > 0]) for r in rows])
    assert ((scores >= 0.5) == labels).all()


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = F.xxhash64("doc_id") % 3 == 0
    machine = quality.learn_quality(docs, labels.where(~held), ("n_chars",))
    rows = (quality.score_quality(docs, machine, ("n_chars",))
            .join(labels.where(held), "doc_id").toPandas())
    right = (rows["score"] >= 0.5) == (rows["quality"] == 1)
    assert right.mean() > 0.97
    assert right[rows["quality"] == 0].mean() > 0.85


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, text, None if i % 2 else 5, "s") for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([*rows, rows[1], (None, "a b", 3, "s")], SCHEMA)
    for labels in ([], [(1, 1)], [(1, 1), (1, 1), (2, 0), (3, None), (99, 1), (None, 0)]):
        machine = quality.learn_quality(docs, spark.createDataFrame(
            labels, "doc_id long, quality int"), ("n_chars",))
        found = quality.score_quality(docs, machine, ("n_chars",)).collect()
        assert len(found) == len(rows) + 2
        assert all(0 <= r["score"] <= 1 for r in found)
        assert labels or {r["score"] for r in found} == {0.5}
    assert quality.score_quality(docs.where("false"), machine, ("n_chars",)).collect() == []
