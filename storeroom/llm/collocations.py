"""Phrases whose words stand together far more often than apart.

Every run of one to three words gets a Rabin-Karp fingerprint from prefix sums of a polynomial
over the bytes of a chunk of texts. Tasks count equal fingerprints before the shuffle and send each
with one document that holds it. Only fingerprints that turn out frequent are looked up in such a
document and become text. A second, independent fingerprint tells when different phrases share the
first one. Its first bits are enough to notice that; such phrases are then counted once more by both
fingerprints in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeroom.llm.words import scramble
from storeroom.session import work_folder

LONGEST = 3  # words
LEAST = 10  # occurrences of a candidate
INSIDE = 50  # percent of a phrase's occurrences within one longer candidate that rule it out
BEST = 2000  # phrases reported for each language
CHUNK = 1 << 19  # bytes of text hashed at once, or one text if that is longer
GROUPED = 5_000_000  # fingerprints sorted at once before they are sent
ROWS = 100_000  # rows handed to Spark at once

#: Lower-cases A-Z; 10 ends a piece, 32 ends a word, and every other byte belongs to a word.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b
             for b in range(256))
_RANDOM = np.random.default_rng(20)
#: For each of the two fingerprints, random values of the bytes and an odd base.
VALUES = _RANDOM.integers(0, 1 << 64, (2, 256), np.uint64)
BASES = _RANDOM.integers(0, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)


class Phrases:
    """Fingerprints of all phrases of neighbouring texts.

    ``first`` and ``last`` are the words where each phrase begins and ends.
    """

    def __init__(self, texts: list[bytes], salts: np.ndarray, bits: int = 64):
        raw = np.frombuffer(b"\n".join(texts).translate(FOLD) + b"\n", np.uint8)
        inner = (raw != 32) & (raw != 10)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inner]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        # One space stays behind each word, so that a phrase has the same bytes everywhere.
        kept = inner.copy()
        kept[ends] = True
        self.bytes = np.where(inner, raw, 32)[kept].astype(np.uint8)
        self.ends = np.cumsum(ends - starts + 1)
        self.starts = self.ends - (ends - starts + 1)
        self.text_of = np.searchsorted(
            np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        piece = np.cumsum(raw == 10)[starts]
        self.first, self.last = (np.concatenate(places) for places in zip(*[
            (begin, begin + size - 1) for size in range(1, LONGEST + 1)
            for begin in [np.flatnonzero(piece[:len(piece) - size + 1] == piece[size - 1:])
                          if len(piece) >= size else np.empty(0, np.int64)]], strict=True))
        salt = salts[self.text_of[self.first]]
        self.codes, checks = (scramble(self._hash(i) ^ salt) for i in range(2))
        self.codes &= np.uint64((1 << bits) - 1)
        self.checks = (checks | np.uint64(1)).view(np.int64)  # never 0, which stands for any

    def _hash(self, which: int) -> np.ndarray:
        """The polynomial of each phrase, whatever its place: prefix sums less the part before."""
        powers, inverse = _powers(which, len(self.bytes) + 1)
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(VALUES[which][self.bytes] * powers[:-1], out=sums[1:])
        begin = self.starts[self.first]
        return (sums[self.ends[self.last]] - sums[begin]) * inverse[begin]

    def text(self, phrase: int) -> bytes:
        begin, end = self.starts[self.first[phrase]], self.ends[self.last[phrase]] - 1
        return self.bytes[begin:end].tobytes()


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo 2 ** 64, kept for the next chunk."""
    if which not in _POWERS or len(_POWERS[which][0]) < size:
        base = int(BASES[which])
        steps = np.full((2, max(size, CHUNK + (CHUNK >> 3))), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 1 << 64)
        _POWERS[which] = tuple(np.multiply.accumulate(steps, axis=1))
    powers, inverse = _POWERS[which]
    return powers[:size], inverse[:size]


def _salt(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode("utf-8", "replace"))


def _empty_code(lang: str) -> int:
    """Fingerprint of the empty phrase, which stands once before each word of a language."""
    return int(scramble(np.array([_salt(lang)], np.uint64)).view(np.int64)[0])


def _grouped(columns: list[np.ndarray]) -> pd.DataFrame:
    """Equal fingerprints as one row with their number and a document that holds them.

    Takes the columns out of the list, so that each is freed as soon as it has been sorted.
    """
    codes, checks, docs = columns
    columns.clear()
    order = np.argsort(codes)
    codes, checks = codes[order], checks[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (checks[1:] != checks[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(at, append=len(codes))
    codes, checks, place = codes[at], checks[at], order[at]
    del order, at, new
    back = np.argsort(place)  # in the order of the texts, which packs well
    return pd.DataFrame({"code": codes.view(np.int64)[back], "check": checks[back],
                         "doc": docs[place[back]], "n": counts[back]})


def _count(chunk: int, bits: int, in_full: bool,
           batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts: tuple[list[np.ndarray], ...] = ([], [], [])  # fingerprints, second ones, documents
    words: dict[str, list[int]] = {}  # a document of each language, and the number of its words

    def add(texts: list[bytes], langs: list[str], docs: list[int]) -> Iterator[pd.DataFrame]:
        salts = np.array([_salt(lang) for lang in langs], np.uint64)
        found = Phrases(texts, salts, bits)
        for i, n in enumerate(np.bincount(found.text_of, minlength=len(texts)).tolist()):
            words.setdefault(langs[i], [docs[i], 0])[1] += n
        checks = found.checks if in_full else (found.checks >> 56).astype(np.int8)
        parts[0].append(found.codes)
        parts[1].append(checks)
        parts[2].append(np.array(docs, np.int64)[found.text_of[found.first]])
        if sum(map(len, parts[0])) >= GROUPED:
            yield from flush()

    def flush() -> Iterator[pd.DataFrame]:
        if parts[0]:
            columns = []
            for part in parts:
                columns.append(np.concatenate(part))
                part.clear()
            rows = _grouped(columns)
            for start in range(0, len(rows), ROWS):
                yield rows.iloc[start:start + ROWS]

    for batch in batches:
        texts, langs, docs, held = [], [], [], 0
        for doc, lang, text in zip(batch["doc"], batch["lang"], batch["text"], strict=True):
            texts.append(text), langs.append(lang), docs.append(doc)
            held += len(text)
            if held >= chunk:
                yield from add(texts, langs, docs)
                texts, langs, docs, held = [], [], [], 0
        if texts:
            yield from add(texts, langs, docs)
    yield from flush()
    yield pd.DataFrame([(_empty_code(lang), 0, doc, n) for lang, (doc, n) in words.items()],
                       columns=["code", "check", "doc", "n"])


def _read(bits: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of the fingerprints that are looked for in each document."""
    for batch in batches:
        rows = []
        for lang, text, codes, checks in zip(batch["lang"], batch["text"], batch["codes"],
                                             batch["checks"], strict=True):
            found = Phrases([text], np.array([_salt(lang)], np.uint64), bits)
            wanted = set(zip(codes.tolist(), checks.tolist(), strict=True))
            if (_empty_code(lang), 0) in wanted:
                wanted.remove((_empty_code(lang), 0))
                rows.append((_empty_code(lang), 0, lang, b""))
            for i in np.flatnonzero(np.isin(found.codes.view(np.int64), codes)).tolist():
                for check in (0, int(found.checks[i])):
                    key = (int(found.codes[i].view(np.int64)), check)
                    if key in wanted:
                        wanted.remove(key)
                        rows.append((*key, lang, found.text(i)))
        yield pd.DataFrame(rows, columns=["code", "check", "lang", "phrase"])


def frequent_phrases(docs: DataFrame, least: int = LEAST, chunk: int = CHUNK,
                     bits: int = 64) -> DataFrame:
    """lang, phrase and n: all phrases of up to three words that a language has ``least`` times.

    The empty phrase has the number of all words of the language.
    Takes doc_id, text and lang. NULL texts are empty, and a NULL lang is 'und'. Missing and
    repeated ids do no harm: a document only has to be found again by its id and text.
    ``bits`` is the width of the first fingerprint; a narrow one costs time but changes nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", "lang")).alias("doc"))
    def rows(in_full: bool) -> DataFrame:
        # Counted before this exchange, so grouping needs no second count behind it.
        return texts.mapInPandas(
            partial(_count, chunk, bits, in_full),
            f"code long, check {'long' if in_full else 'byte'}, doc long, n long",
        ).repartition("code")

    path = work_folder(spark, "phrases")
    (rows(False).groupBy("code")
     .agg(F.sum("n").alias("n"), F.min("doc").alias("doc"),
          (F.min("check") != F.max("check")).alias("shared"))
     .where(F.col("n") >= least).write.parquet(path))
    frequent = spark.read.parquet(path)
    places = frequent.where("not shared").select("code", F.lit(0).cast("long").alias("check"),
                                                 "n", "doc")
    if not frequent.where("shared").isEmpty():
        places = places.union(rows(True).join(frequent.where("shared").select("code"), "code")
                              .groupBy("code", "check").agg(F.sum("n"), F.min("doc")))
    wanted = places.groupBy("doc").agg(F.collect_list("code").alias("codes"),
                                       F.collect_list("check").alias("checks"))
    read = (texts.join(wanted, "doc").select("lang", "text", "codes", "checks")
            .mapInPandas(partial(_read, bits),
                         "code long, check long, lang string, phrase binary").distinct())
    return (places.join(read, ["code", "check"])
            .groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _joined(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def score_phrases(phrases: DataFrame, inside: int = INSIDE) -> DataFrame:
    """lang, phrase, a, l, r, n and score of the phrases of two words or more.

    ``phrases`` is the result of :func:`frequent_phrases`. The score is a million times a * a /
    (l * r), floored, for the cut that makes it lowest, where a, l and r count the phrase and its
    parts before and behind the cut. A phrase goes if a longer one holds ``inside`` percent of it.
    """
    words = F.split("phrase", " ")
    rows = phrases.where("phrase like '% %'").select("lang", "phrase", words.alias("words"),
                                                     F.col("n").alias("a"))
    part = phrases.select("lang", F.col("phrase").alias("part"), "n")
    size = F.size("words")
    cut = F.col("cut")
    cuts = (rows.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"before": _joined("words", F.lit(1), cut),
                          "behind": _joined("words", cut + 1, size - cut)})
            .join(part.select("lang", F.col("part").alias("before"), F.col("n").alias("l")),
                  ["lang", "before"])
            .join(part.select("lang", F.col("part").alias("behind"), F.col("n").alias("r")),
                  ["lang", "behind"]))
    # Decimals of 38 digits hold the products exactly; the score itself is a million at most.
    cuts = cuts.withColumn("score", F.expr(
        "cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))"
        " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
    lowest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r"))
                                                      .alias("low")))
    within = (rows.where(size > 2)
              .withColumn("width", F.explode(F.sequence(F.lit(2), size - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("width") + 1)))
              .groupBy("lang", _joined("words", F.col("start"), F.col("width")).alias("phrase"))
              .agg(F.max("a").alias("longer")))
    total = phrases.where("phrase = ''").select("lang", "n")
    return (lowest.join(within, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
            .join(total, "lang")
            .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score"))


def mine_collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Best is the highest score, then the most frequent phrase, then the first in byte order.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(frequent_phrases(docs, least).checkpoint())
            .withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
