"""Importance resampling against a plain computation. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from storeroom.llm import resampling

SCHEMA = "doc_id long, text string, score string, able int"  # the last two clash on purpose


def features(text: str | None) -> list[str]:
    lower = (text or "").translate({c: chr(c + 32) for c in range(65, 91)})
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def expected(rows: list[tuple], target: list[str], percent: int) -> list[tuple]:
    corpus = Counter(crc32(f.encode()) % 10000 for r in rows for f in features(r[1]))
    wanted = Counter(crc32(f.encode()) % 10000 for t in target for f in features(t))
    gain = [math.floor(1000 * math.log((wanted[i] + 1) * (corpus.total() + 10000)
                                       / ((corpus[i] + 1) * (wanted.total() + 10000))))
            for i in range(10000)]
    scored = []
    for doc, text, *_ in rows:
        own = features(text)
        weight = sum(gain[crc32(f.encode()) % 10000] for f in own) // max(len(own), 1)
        share = (int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        noise = math.floor(-1000 * math.log(-math.log(share)))
        scored.append((doc, len(own), weight, None if doc is None else weight + noise))
    able = sorted((r for r in scored if r[1] >= 39 and r[3] is not None),
                  key=lambda r: (-r[3], r[0]))
    drawn = able[:percent * len(able) // 100]
    return sorted(((*r, drawn.index(r) + 1 if r in drawn else None) for r in scored), key=str)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    texts = [" ".join(f"W{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.randrange(1, 90)))
             for _ in range(300)]
    texts += [None, "", "!?", "one", "É é a b a-b", "w1 " * 20, "w1 " * 19, "w2 w3 " * 30_000]
    return [*[(i, text, "s", 1) for i, text in enumerate(texts)], (None, "w1 w2 " * 20, "s", 1)]


def test_draw_equals_plain_computation(spark, rows):
    target = ["w1 w2 w3 w5 w8", "w2 w3", "", None]
    found = resampling.resample(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame([(t,) for t in target], "text string"), 25)
    assert sorted((tuple(r)[:5] for r in found.collect()), key=str) == expected(rows, target, 25)


def test_size_of_the_head_changes_no_total(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    totals = [resampling.bucket_totals(docs, resampling.frequent_features(docs, most)).tolist()
              for most in (0, 3, resampling.HEAD)]
    assert totals[0] == totals[1] == totals[2]
    assert sum(totals[0]) == sum(len(features(row[1])) for row in rows)


def test_chunks_keep_texts_whole():
    texts = [b"a b c", None, b"", b"d", b"e f"]
    for size in (1, 6, 100):
        parts = list(resampling._chunks(iter(texts), size))
        assert [w for words, _ in parts for w in words] == [b"a", b"b", b"c", b"d", b"e", b"f"]
        assert [n for _, sizes in parts for n in sizes.tolist()] == [3, 0, 0, 1, 2]


def test_frequent_and_direct_checksums_agree():
    words, sizes = [b"a", b"b", b"a", b"b", b"zz", b"a"], np.array([4, 0, 2])
    known = resampling.FrequentFeatures.of([b"a", b"b"], [b"a b", b"zz a"])
    for head in (known, resampling.FrequentFeatures.of([], [])):
        single, pair, starts = head.buckets(words, sizes)
        assert single.tolist() == [crc32(w) % 10000 for w in words]
        assert starts.tolist() == [0, 1, 2, 4]
        assert pair.tolist() == [crc32(p) % 10000 for p in (b"a b", b"b a", b"a b", b"zz a")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).collect() == []


def test_repeated_rows_have_ranks_of_their_own(spark, rows):
    docs = spark.createDataFrame([rows[5]] * 8 + [rows[7]] * 8, SCHEMA)
    drawn = resampling.resample(docs, docs, percent=100).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, len(drawn) + 1))
