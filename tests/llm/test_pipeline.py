"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which river of the northern plain carries the most water in early spring? The river Amble."


def prose(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfgl')}{rng.choice('aeiou')}{rng.randrange(500)}x"
                    for _ in range(count))


@pytest.fixture()
def folder(spark, scratch) -> str:
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    return scratch


def docs_of(spark, texts: list[tuple], lang: str | None = "en"):
    return spark.createDataFrame([(doc, text, lang, "s", None if text is None else len(text))
                                  for doc, text in texts], SCHEMA)


def kept(df) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_languages(spark, folder):
    rows = [(1, prose(1)), (None, prose(2)), (3, None), (4, "123 !"), (4, ""), (5, prose(5))]
    expected = sorted([rows[0], rows[1], rows[5]], key=str)
    for lang in ("en", None):
        assert kept(corpus_pipeline.keep_languages(
            spark, docs_of(spark, rows, lang), folder)) == expected


def test_near_copies(spark, folder):
    rows = [(7, prose(1)), (2, prose(1)), (3, prose(1) + " more"), (None, prose(1)), (5, None),
            (6, prose(6))]
    # The copy without an id stays for its group; without it, the one of smallest id does.
    assert kept(corpus_pipeline.drop_near_copies(spark, docs_of(spark, rows), folder)) == sorted(
        rows[3:], key=str)
    del rows[3]
    assert kept(corpus_pipeline.drop_near_copies(spark, docs_of(spark, rows), folder)) == sorted(
        rows[1:2] + rows[3:], key=str)


def test_repeats(spark, folder):
    rows = [(1, prose(1)), (2, f"first {prose(1)}"), (3, prose(1)), (None, prose(4)),
            (None, prose(5, 90)), (6, None), (6, "")]
    assert kept(corpus_pipeline.cut_repeats(spark, docs_of(spark, rows), folder)) == sorted(
        [rows[0], (2, "first"), *rows[3:]], key=str)


def test_leaks(spark, folder):
    rows = [(1, f"{prose(1)} {ITEM} {prose(2)}"), (None, f"{prose(3)} {ITEM}"), (None, prose(4)),
            (5, None), (5, prose(5))]
    assert kept(corpus_pipeline.drop_leaks(spark, docs_of(spark, rows), folder)) == sorted(
        rows[2:], key=str)


def test_tokens(spark, folder):
    rows = [(1, prose(1)), (None, "é\n"), (3, None), (3, "")]
    found = corpus_pipeline.encode_tokens(spark, docs_of(spark, rows), folder).collect()
    assert all(r["exact"] for r in found)
    assert sorted(r["n_tokens"] == 0 for r in found) == [False, False, True, True]


def test_all_stages_on_an_empty_table(spark, folder):
    docs_of(spark, []).write.parquet(os.path.join(folder, "documents.parquet"))
    assert corpus_pipeline.run(spark, folder).collect() == []
