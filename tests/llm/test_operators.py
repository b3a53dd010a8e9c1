"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from zlib import compress

import numpy as np
import pandas as pd
import pytest
import tiktoken

from storeroom.llm import (
    byte_bpe,
    components,
    decontaminate,
    jaccard_join,
    language,
    licenses,
    neighbours,
    substrings,
    suffixes,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, key string, found int"  # the last two clash on purpose


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Copies, near copies, a shared passage, odd rows, and a text that repeats itself."""
    rng = random.Random(5)
    texts: list[str | None] = [words(rng, rng.randrange(1, 120)) for _ in range(40)]
    base = words(rng, 100)
    texts += [base] * 5
    for _ in range(12):
        near = base.split()
        near[rng.randrange(100)] = "changed"
        texts.append(" ".join(near))
    passage = words(rng, 30)
    texts += [f"{words(rng, 40)} {passage} {words(rng, 20)}" for _ in range(6)]
    texts += [None, "", "  \n ", "One", "one", "a b c d", "A  b\tc d", "a b c d e f", "é x y",
              f"{passage} {passage}", words(rng, 3000), "x" * 300, "x" * 400]
    rows = [(i * 3, text, "k", 1) for i, text in enumerate(texts)]
    return [*rows, rows[2]]


def test_near_copies_match_all_pairs(spark, corpus):
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()

    sets = {row[0]: shingles(row[1]) for row in corpus}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.near_copies(spark.createDataFrame(corpus, SCHEMA)).collect()
    assert len(found) == len(corpus)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_equal_sets_are_linked_without_their_texts(spark, monkeypatch):
    """Of forty copies each of two similar texts, one pair of texts is compared."""
    compared, similar = [], jaccard_join._similar_pairs

    def count(pairs, texts):
        compared.append(pairs.distinct().count())
        return similar(pairs, texts)

    monkeypatch.setattr(jaccard_join, "_similar_pairs", count)
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, text + " end" * (i % 2)) for i in range(80)],
                                 "doc_id long, text string")
    assert {row["component_id"] for row in jaccard_join.near_copies(docs).collect()} == {0}
    assert sum(compared) == 1


def test_texts_are_profiled_a_few_at_once():
    texts = pd.DataFrame({"key": range(1201), "text": [b"one two"] * 1201})
    found = list(jaccard_join._profile(iter([texts, texts[:0]])))[:-1]
    assert max(map(len, found)) <= 500
    assert [key for part in found for key in part["key"]] == list(range(1201))


def test_frequent_shingles_stand_out_in_crowded_counters(spark):
    counts = np.full(1 << 15, 70, np.uint32)
    counts[::1000] += 30
    profile = spark.createDataFrame([(0, compress(counts.tobytes()))], "slice int, counts binary")
    rarity = jaccard_join._rarity(profile)
    assert rarity[::1000].min() > np.delete(rarity, np.s_[::1000]).max()


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    random.Random(1).shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_repeated_words_match_brute_force(spark, corpus):
    first: dict[tuple, tuple] = {}
    for doc, text, *_ in sorted(corpus, key=lambda r: r[0]):
        split = (text or "").encode().split()
        for at in range(len(split) - 19):
            first.setdefault(tuple(split[at:at + 20]), (doc, at))
    found = substrings.remove_repeats(spark.createDataFrame(corpus, SCHEMA))
    assert found.columns[:4] == ["doc_id", "text", "key", "found"]
    rows = found.collect()
    assert len(rows) == len(corpus)
    for row in rows:
        split = (row["text"] or "").encode().split()
        gone = set()
        for at in range(len(split) - 19):
            if first[tuple(split[at:at + 20])] != (row["doc_id"], at):
                gone.update(range(at, at + 20))
        assert row["n_removed"] == len(gone)
        assert bytes(row["kept"]) == b" ".join(w for i, w in enumerate(split) if i not in gone)


def test_repeated_bytes_match_brute_force(spark, corpus):
    first: dict[bytes, int] = {}
    texts = {row[0]: (row[1] or "").encode() for row in corpus}
    for doc, text in sorted(texts.items()):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], doc)
    for row in suffixes.remove_shared_bytes(spark.createDataFrame(corpus, SCHEMA)).collect():
        text, gone = texts[row["doc_id"]], set()
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < row["doc_id"]:
                gone.update(range(at, at + 50))
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(gone))
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_texts_that_share_an_id_or_have_none_are_cut_each_by_itself(spark):
    rng = random.Random(12)
    shared, long, short = words(rng, 60), words(rng, 90), words(rng, 25)
    rows = [(None, long, "k", 1), (None, short, "k", 1), (1, shared, "k", 1),
            (4, long[::-1], "k", 1), (4, shared, "k", 1), (4, short[::-1], "k", 1),
            (9, f"{short} {shared}", "k", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = {text: len(text.split()) for _, text, *_ in rows}
    found = {(r["doc_id"], r["text"]): r["n_removed"]
             for r in substrings.remove_repeats(docs).collect()}
    assert found == {(doc, text): whole[text] if text == shared and doc == 4 or doc == 9 else 0
                     for doc, text, *_ in rows}
    removed = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"])
                     for r in suffixes.remove_shared_bytes(docs).collect())
    assert removed == sorted(
        (doc or 0, len(text), len(text) if text == shared and doc == 4 else
         len(text) - 1 if doc == 9 else 0) for doc, text, *_ in rows)


def test_strings_of_frequent_anchors_spread_and_stay_exact(spark, corpus, monkeypatch):
    monkeypatch.setattr(suffixes, "MOST_PLACES", 3)
    contexts = spark.createDataFrame([(i, 7, bytes([i]) + b"x" * 50) for i in range(40)],
                                     "key long, anchor long, context binary")
    places = spark.createDataFrame([(7, 40, 39, 1)], "anchor long, n long, key long, at int")
    spread = suffixes.spread_contexts(contexts, places).collect()
    assert len({r["anchor"] for r in spread}) == len(spread) == 41
    assert [r["key"] for r in spread if bytes(r["context"]) == b"x" * 50] == [0]
    test_repeated_bytes_match_brute_force(spark, corpus)


def test_only_different_contexts_of_an_anchor_are_compared():
    # Made-up texts: 40 copies, one with another end, and one that shares nothing.
    rng = random.Random(5)
    text, other = words(rng, 80).encode(), words(rng, 80).encode()
    texts = [text] * 40 + [text[:-1] + b"#", other]
    rows = pd.DataFrame({"key": range(42), "text": texts})
    deals = [rows[rows["key"] % 3 == part] for part in range(3)]
    sent = pd.concat([suffixes._announce(3, (part,), deal) for part, deal in enumerate(deals)])
    answers = pd.concat([suffixes._answer(table) for _, table in sent.groupby("table")])
    compared = pd.concat([suffixes._around(3, deal, answers[answers["part"] == part])
                          for part, deal in enumerate(deals)])
    assert set(compared["key"]) == {0, 40}
    assert compared["context"].str.len().sum() < 4 * suffixes.SPAN


@pytest.mark.parametrize("alphabet", [2, 3, 256])
def test_suffix_order_brings_equal_strings_together(alphabet):
    rng = np.random.RandomState(alphabet)
    text = np.append(rng.randint(1, alphabet + 1, 400), 0)
    order = suffixes.suffix_order(text, 7)
    assert sorted(order) == list(range(len(text)))
    groups = [tuple(text[i:i + 7]) for i in order]
    changes = sum(a != b for a, b in zip(groups, groups[1:], strict=False))
    assert changes == len(set(groups)) - 1


def test_byte_bpe_equals_the_reference_library_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    rng = random.Random(2)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(500)))
             for letters in ("ab", "the rion ", " \t\n\x0b\x85x", "漢字かなé ", "0,'s.l")
             for _ in range(30)]
    texts += [None, "", "a" * 20_000, "<|endoftext|>", "👩‍💻 ok"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)],
                                 "doc_id long, text string, tokens string")
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path).collect()
    for row in rows:
        assert row["tokens"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    both = byte_bpe.encode_and_decode(docs, path)
    assert both.columns == ["doc_id", "text", "tokens", "decoded"]
    assert both.orderBy("doc_id").collect() == sorted(rows, key=lambda row: row["doc_id"])


def test_neighbours_find_nine_of_ten(spark):
    rng = np.random.RandomState(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0),
           (2003, [None] * 16, 0), (2004, [1.0, 2.0], 0), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    usable = neighbours.usable_vectors(table)
    found = neighbours.search_vectors(neighbours.index_vectors(usable, 10),
                                      usable.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        assert sorted(part["rank"]) == list(range(1, 11))
        np.testing.assert_allclose(part["score"], scores[part["vec_id"]])
    assert hits >= 0.9 * 10 * 75
    copies = found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist()
    assert copies == list(range(101, 111))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": "ka lo mi ten sor", "bb": "xu vry zhe qwo plk", "cc": "éto ñai üll øre çan"}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(parts[lang].split(), k=3)) for _ in range(40))

    known = [(text(lang), lang) for lang in parts for _ in range(30)] + [(None, "aa"), ("x", None)]
    model = language.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    asked = [(text(lang), lang) for lang in parts for _ in range(10)]
    asked += [(None, "und"), ("", "und"), ("12 !? \n", "und")]
    rows = language.identify_languages(
        spark.createDataFrame(asked, "text string, languages string"), model)
    assert rows.columns == ["text", "lang_pred", "lang_score", "languages"]
    assert [r["lang_pred"] for r in rows.collect()] == [lang for _, lang in asked]
    mixed = model.identify(f"{text('aa')} {text('bb')}")
    assert set(mixed[2]) == {"aa", "bb"}
    nothing = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert nothing.identify("words") == ("und", 0.0, [])


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 30, 300) + (" nasty Vile!" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(3, None)],
                                   "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        docs, toxicity.learn_examples(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert scores[900] == scores[901] < 0.5


def test_leaked_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(8)
    items = [(i, f"{words(rng, 30)}. {words(rng, 8)}.") for i in range(50)] + [(60, None), (61, "")]
    docs = [(i, f"{words(rng, 200)} {items[i][1] if i % 2 else ''} {words(rng, 90)}")
            for i in range(50)] + [(70, None), (71, "")]
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), decontaminate.split_answer(
            spark.createDataFrame(items, "item_id long, text string"))).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(1, 50, 2)}


@pytest.mark.parametrize("table", [1, 1 << 18])
def test_key_words_lose_no_passage_above_the_threshold(monkeypatch, table):
    """Every passage against every part, by all weights; some passages hold most of an item."""
    monkeypatch.setattr(decontaminate, "TABLE", table)
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{i}" for i in range(300)])
    items = [vocabulary[rng.zipf(1.3, n) % 300] for n in rng.integers(1, 150, 60)]
    index = decontaminate.ItemIndex.build(
        list(range(60)), [" ".join(item) for item in items], [""] * 60, [True] * 60)
    hits = 0
    for item in items:
        words = np.concatenate([vocabulary[rng.integers(0, 300, rng.integers(0, 200))],
                                item[rng.random(len(item)) < 0.7], ["unknown"]])
        terms = np.array([index.words.get(w, -1) for w in words])
        known = np.flatnonzero(terms >= 0)
        got = set(index.possible_blocks(known // decontaminate.CELL, terms[known]))
        for at in range(len(words) // decontaminate.CELL + 1):
            here = terms[at * decontaminate.CELL:(at + 2) * decontaminate.CELL]
            for block, (listed, weights) in enumerate(
                    zip(index.block_terms, index.block_weights, strict=True)):
                if (weights[np.isin(listed, here)].sum(axis=0) >= decontaminate.THRESHOLD).any():
                    hits += 1
                    assert (at, block) in got
    assert hits > 30


def test_leaks_with_an_edited_or_missing_end_are_found(spark):
    rng = random.Random(9)
    question, answer = words(rng, 30), words(rng, 5).split()
    ends = [answer, [*answer[:2], "changed", *answer[3:]], [], ["another", "end", "stands", "here"]]
    docs = [(i, f"{words(rng, 80)} {question}. {' '.join(end)}. {words(rng, 80)}")
            for i, end in enumerate(ends)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = decontaminate.split_answer(spark.createDataFrame(
        [(1, f"{question}. {' '.join(answer)}.")], "item_id long, text string"))
    assert {r["doc_id"] for r in decontaminate.find_leaks(docs, items).collect()} == {0, 1, 2, 3}
    known = decontaminate.find_leaks(docs, items.drop("guessed"))
    assert {r["doc_id"] for r in known.collect()} == {0}


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/de/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://a.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/17#x": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/de": ("x.com", "/de", None, "allow"),
        "http://x.com?/de/": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*cases, *cases])],
                                  "page_id long, url string, host string")
    rows = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert rows == {i: v for i, v in enumerate([*cases.values(), *cases.values()])}
    none = url_filter.judge_urls(pages, rules.limit(0), "block")
    assert {r["verdict"] for r in none.collect()} == {"block"}


def test_licences_by_sentence_sequences(spark):
    apache = ('Licensed under the Apache License, Version 2.0 (the "License");\n you may not use'
              " this file except in compliance with the License.")
    docs = [(1, f"Some text. {apache} More."), (2, "released under the mit license.\nAnd so on"),
            (3, "you may not use this file except in compliance with the License."),
            (4, "nothing here"), (5, None), (6, ""), (2, "released under the mit license.\nAnd so on")]
    rows = licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"),
                                  licenses.sentence_table(spark)).collect()
    assert {r["doc_id"]: (r["licenses"], r["unmatched"]) for r in rows} == {
        1: (["Apache-2.0"], []), 2: (["MIT"], []), 3: ([], ["apache2-compliance"])}
    assert len(rows) == 3


def test_licences_in_wrapped_headers_and_full_texts(spark):
    gpl = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
import os"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    apache = """-- Copyright 2020 Somebody
-- Licensed under the Apache License, Version 2.0
-- (the "License"); you may not use this file except in
-- compliance with the License. You may obtain a copy of the License at
--
--     http://www.apache.org/licenses/LICENSE-2.0
--"""
    mit = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
    bsd = """Copyright (c) 2020 Somebody. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer."""
    short = ("This program is free software: you can redistribute it and/or modify it under the"
             " terms of the GNU General Public License.")
    texts = {"GPL-3.0": gpl, "MPL-2.0": mpl, "Apache-2.0": apache, "MIT": mit, "BSD": bsd,
             "GPL": short, "LGPL-2.1": "// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;"}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    rows = licenses.scan_licenses(docs, licenses.sentence_table(spark)).collect()
    assert {r["doc_id"]: r["licenses"] for r in rows} == {i: [n] for i, n in enumerate(texts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_copies(docs).count() == 0
    assert substrings.remove_repeats(docs).count() == 0
    assert suffixes.remove_shared_bytes(docs).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels)).count() == 0
    items = spark.createDataFrame([], "item_id long, question string, answer string")
    assert decontaminate.find_leaks(docs, items).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search_vectors(neighbours.index_vectors(vectors, 5), vectors, 5).count() == 0
