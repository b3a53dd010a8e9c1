"""Importance resampling towards the texts of a target distribution.

Words and pairs of neighbouring words fall into hashed buckets. Buckets that the target uses more
than the corpus have a positive gain, and a document's weight is the mean gain of its features.
Noise with a Gumbel distribution turns the highest sums into a draw without replacement, in which
documents like the target are likelier.

Words follow a steep distribution, so a small head covers most of every text. The head is
broadcast: the checksum state after each frequent word, from which the checksum of a pair goes on,
and the finished bucket of each frequent pair. Features of the tail have their checksum taken
directly. Both ways give the same buckets, so the head only saves time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000
HEAD = 1 << 14  # frequent words, and as many frequent pairs, that are broadcast
SLOTS = 1 << 17  # places of the table of frequent pairs; of pairs that share one, a single one stays
CHUNK = 4 << 20  # bytes of text looked at together, or one text if that is longer
LEAST_WORDS = 20  # shorter documents aren't drawn
SEED = 7

#: Lower-cases A-Z; all other ASCII characters but digits and letters separate words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
             for b in range(256))


def _chunks(texts: Iterator[bytes | None], chunk: int = CHUNK
            ) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of neighbouring texts, and how many of them belong to each text."""
    words: list[bytes] = []
    sizes: list[int] = []
    held = 0
    for text in texts:
        found = (text or b"").translate(FOLD).split()
        words += found
        sizes.append(len(found))
        held += len(text or b"")
        if held >= chunk:
            yield words, np.array(sizes, np.int64)
            words, sizes, held = [], [], 0
    if sizes:
        yield words, np.array(sizes, np.int64)


def _pair_starts(sizes: np.ndarray) -> np.ndarray:
    """Places of the words that another word of the same text follows."""
    follows = np.ones(int(sizes.sum()), bool)
    follows[np.cumsum(sizes[sizes > 0]) - 1] = False
    return np.flatnonzero(follows)


@dataclass
class FrequentFeatures:
    """Checksum states of frequent words and buckets of frequent pairs."""

    places: dict[bytes, int]
    word_bucket: np.ndarray
    state: np.ndarray  # checksum of the word and one space
    pair_code: np.ndarray
    pair_bucket: np.ndarray

    @classmethod
    def of(cls, words: list[bytes], pairs: list[bytes]) -> FrequentFeatures:
        places = {word: i for i, word in enumerate(words)}
        codes, buckets = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, np.int64)
        for pair in reversed(pairs):  # the most frequent one of a slot comes last and stays
            first, second = pair.split(b" ")
            if first in places and second in places:
                code = places[first] * HEAD + places[second]
                codes[cls.slot(code)], buckets[cls.slot(code)] = code, crc32(pair) % BUCKETS
        # The last entry stands for all words of the tail.
        return cls(places, np.array([crc32(w) % BUCKETS for w in words] + [0], np.int64),
                   np.array([crc32(w + b" ") for w in words] + [0], np.int64), codes, buckets)

    @staticmethod
    def slot(code: int | np.ndarray) -> int | np.ndarray:
        return (code * 40503 >> 7) % SLOTS

    def buckets(self, words: list[bytes], sizes: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets of all words and of all pairs, and the places where the pairs start."""
        place = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        single, state = self.word_bucket[place], self.state[place]
        tail = np.flatnonzero(place < 0)
        sums = [crc32(words[i]) for i in tail.tolist()]
        single[tail] = np.array(sums, np.int64) % BUCKETS
        state[tail] = np.fromiter(map(crc32, repeat(b" "), sums), np.int64, len(sums))

        starts = _pair_starts(sizes)
        first, second = place[starts], place[starts + 1]
        code = np.where((first >= 0) & (second >= 0), first * HEAD + second, -2)
        slot = self.slot(code)
        pair = self.pair_bucket[slot]
        rare = np.flatnonzero(self.pair_code[slot] != code)
        following = [words[i] for i in (starts[rare] + 1).tolist()]
        pair[rare] = np.fromiter(map(crc32, following, state[starts[rare]].tolist()),
                                 np.int64, len(rare)) % BUCKETS
        return single, pair, starts


def frequent_features(docs: DataFrame, most: int = HEAD) -> FrequentFeatures:
    """The ``most`` frequent words, and as many pairs, of all texts; not above ``HEAD``.

    Each chunk of texts names those that make up at least one in ``HEAD`` of its words, so it sends
    ``HEAD`` of each kind at most.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, sizes in _chunks(t for batch in batches for t in batch["text"]):
            least = max(2, len(words) // HEAD)
            often = {w: n for w, n in Counter(words).items() if n >= least}
            names = list(often)
            place = dict(zip(names, range(len(names)), strict=True))
            at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
            starts = _pair_starts(sizes)
            starts = starts[(at[starts] >= 0) & (at[starts + 1] >= 0)]
            codes, counts = np.unique(at[starts] * len(names) + at[starts + 1], return_counts=True)
            codes, counts = codes[counts >= least], counts[counts >= least]
            pairs = [names[c // len(names)] + b" " + names[c % len(names)] for c in codes.tolist()]
            yield pd.DataFrame({"feature": names + pairs, "pair": [False] * len(names) +
                                [True] * len(pairs), "n": [*often.values(), *counts.tolist()]})

    counted = (docs.select(F.col("text").cast("binary").alias("text"))
               .mapInPandas(count, "feature binary, pair boolean, n long")
               .groupBy("pair", "feature").agg(F.sum("n").alias("n")))
    words, pairs = ([bytes(r["feature"]) for r in counted.where(F.col("pair") == kind)
                     .orderBy(F.desc("n"), "feature").limit(most).collect()]
                    for kind in (False, True))
    return FrequentFeatures.of(words, pairs)


def bucket_totals(docs: DataFrame, head: FrequentFeatures) -> np.ndarray:
    """How many features of all texts fall into each bucket, exactly."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, np.int64)
        for words, sizes in _chunks(t for batch in batches for t in batch["text"]):
            single, pair, _ = shared.value.buckets(words, sizes)
            totals += np.bincount(single, minlength=BUCKETS) + np.bincount(pair, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(totals), "n": totals[totals > 0]})

    rows = (docs.select(F.col("text").cast("binary").alias("text"))
            .mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(BUCKETS, np.int64)
    totals[rows["bucket"].to_numpy(int)] = rows["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which the target uses each bucket more than the corpus."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS)
                                  / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh_documents(docs: DataFrame, head: FrequentFeatures, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast((head, gains))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        frequent, gain = shared.value
        for texts in batches:
            parts = []
            for words, sizes in _chunks(iter(texts)):
                single, pair, starts = frequent.buckets(words, sizes)
                each = gain[single]
                each[starts] += gain[pair]
                ends = np.cumsum(sizes)
                sums = np.concatenate([[0], np.cumsum(each)])
                n = sizes + np.maximum(sizes - 1, 0)
                parts.append(pd.DataFrame({
                    "n_words": sizes, "n_features": n,
                    "weight": (sums[ends] - sums[ends - sizes]) // np.maximum(n, 1)}))
            yield pd.concat(parts) if parts else pd.DataFrame(
                {"n_words": [], "n_features": [], "weight": []}, dtype=np.int64)

    return (docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("found"))
            .select("doc_id", "found.*"))


def draw_highest(scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the highest scores: ``percent`` of the rows of at least 20 words, floored.

    Ties go to the smaller doc_id. Scores are whole thousandths of logarithms, so they take some
    ten thousand values at most, whatever the size of the corpus. Ranks go on from the number of
    rows with higher scores, so that no task has to order more than the rows of one score.
    """
    able = (F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull()
    each = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = each.select("score", F.coalesce(F.sum("n").over(
        Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    drawn = F.floor(F.col("all") * percent / 100)
    # Rows that can't be drawn need no order; their own hash spreads them over all tasks.
    apart = F.when(~F.col("able") | F.col("above").isNull(), F.xxhash64("doc_id", "n_features"))
    place = F.col("above") + F.row_number().over(
        Window.partitionBy("score", apart).orderBy("doc_id", "n_features"))
    return (scored.withColumn("able", able)
            .join(F.broadcast(above.where(F.col("above") < drawn)), "score", "left")
            .withColumn("place", F.when(F.col("able"), place))
            .withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")).cast("long"))
            .drop("able", "above", "all", "place"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score, rank and n_words of every document.

    ``target`` is any table with texts like those wanted. ``rank`` counts the drawn documents from
    1, best first, and is NULL for all others. NULL texts have no words and weigh 0. Documents
    without an id have no noise, hence no score, and aren't drawn. The noise depends on seed and
    id only, so repeated runs draw the same documents, and repeated rows are drawn together.
    """
    head = frequent_features(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weigh_documents(docs, head, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).checkpoint()
    return draw_highest(scored, percent).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")
