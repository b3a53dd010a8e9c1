"""Phrases against a count of all word sequences. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from storeroom.llm import collocations

SCHEMA = "doc_id long, text string, lang string, code string, n int"  # the last two clash
COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def expected(rows: list[tuple], least: int) -> list[tuple]:
    lower = {c: chr(c + 32) for c in range(65, 91)}
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3)
                                         for i in range(len(words) - k + 1))
    result = []
    for lang, of in counts.items():
        found = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:])
                  if 100 * a >= 50 * of[q]}
        ranked = []
        for phrase in found.keys() - inside:
            a = of[phrase]
            score, _, l, r = min((1_000_000 * a * a // (of[phrase[:k]] * of[phrase[k:]]), k,
                                  of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s)
                   for i, (s, a, p, l, r) in enumerate(sorted(ranked), 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    names = ["New", "york", "city", "of", "the", "é", "a b", "x" * 300, "-", "the"]
    texts = [("".join(rng.choice(names) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " \x0b"])
                      for _ in range(rng.randrange(60)))) for _ in range(150)]
    texts += [None, "", " ", ".,;", "one", "new york " * 2000]
    made = [(i, text, rng.choice(["en", "fr", None]), "k", 1) for i, text in enumerate(texts)]
    return [*made, made[3], made[3], (3, "the city of the", "en", "k", 1),
            (None, "new york city", "en", "k", 1), (None, "of the city", "fr", "k", 1)]


def found(spark, rows, least):
    return sorted(tuple(r[c] for c in COLUMNS) for r in collocations.mine_collocations(
        spark.createDataFrame(rows, SCHEMA), least, 10_000).collect())


def test_phrases_equal_a_plain_count(spark, rows):
    assert found(spark, rows, 3) == expected(rows, 3)


@pytest.mark.parametrize(("chunk", "bits"), [(1, 64), (collocations.CHUNK, 3), (500, 0)])
def test_chunks_and_shared_fingerprints_change_nothing(spark, rows, chunk, bits):
    docs = spark.createDataFrame(rows, SCHEMA)
    usual = collocations.frequent_phrases(docs, 3).collect()
    assert len(usual) > 100
    assert sorted(usual) == sorted(collocations.frequent_phrases(docs, 3, chunk, bits).collect())


def test_phrases_carry_one_byte_of_the_second_fingerprint():
    texts = pd.DataFrame({"doc": [1], "lang": ["en"], "text": [b"new york city, new york"]})
    rows = next(collocations._count(collocations.CHUNK, 64, False, iter([texts])))
    assert rows["check"].dtype.itemsize == 1
    assert rows["n"].sum() == 5 + 3 + 1


def test_no_documents(spark):
    assert found(spark, [], 3) == []


def test_products_beyond_64_bits(spark):
    many = 10 ** 12
    phrases = spark.createDataFrame(
        [("en", "", 9 * many), ("en", "a", 3 * many), ("en", "b", 2 * many), ("en", "a b", many)],
        "lang string, phrase string, n long")
    assert collocations.score_phrases(phrases).first()["score"] == 166666
