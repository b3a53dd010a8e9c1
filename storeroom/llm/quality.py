"""Quality scores from a factorisation machine.

A text becomes a sparse vector of hashed words, levels of structure statistics (shares of
capitals, digits, symbols and repeated lines, length of words and lines), and levels of numeric
metadata columns. The model has a weight for every feature and one for every pair of features.
The weight of a pair is the product of two short vectors, so all pairs together cost as much as a
single pass over the features: half of the squared sum of the vectors less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = 2000  # labelled texts learned from, for each label
WORD_BINS = 4096  # hashed words share these features
LEVELS = 24  # features of each statistic and each metadata column
STATISTICS = 10
RANK = 8  # length of a feature's vector
STEPS = 100
RATE = 0.05
DECAY = 1e-4

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
LETTER = UPPER | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)
POINT = np.isin(BYTES, list(b".,;:!?'\"()-"))
SYMBOL = ~(LETTER | DIGIT | SPACE | POINT)


def _statistics(text: bytes, words: list[bytes], distinct: int) -> np.ndarray:
    """Level of each structure statistic of a text, below ``LEVELS``."""
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, letters, lines = max(len(text), 1), max(int(seen[LETTER].sum()), 1), text.split(b"\n")
    shares = np.array([
        seen[UPPER].sum() / letters, seen[DIGIT].sum() / size, seen[POINT].sum() / size,
        seen[SYMBOL].sum() / size, seen[SPACE].sum() / size,
        distinct / max(len(words), 1), len(set(lines)) / len(lines)])
    sizes = np.array([len(words), size / max(len(words), 1), size / len(lines)])
    return np.concatenate([np.sqrt(np.minimum(shares, 1)) * (LEVELS - 1),
                           np.minimum(2 * np.log2(1 + sizes), LEVELS - 1)]).astype(np.int64)


def text_features(text: bytes | None, numbers: tuple[float, ...] = ()
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and its metadata: which, and their values."""
    text = text or b""
    words = text.lower().split()
    bins = np.fromiter(map(crc32, words), np.uint32, len(words)) % np.uint32(WORD_BINS)
    counts = np.bincount(bins, minlength=WORD_BINS)
    used = np.flatnonzero(counts)
    weights = 1 + np.log(counts[used])
    extra = np.array([0.0 if n is None or not np.isfinite(n) else 1 + np.log2(1 + abs(n))
                      for n in numbers])
    levels = np.concatenate([_statistics(text, words, len(used)),
                             np.minimum(extra, LEVELS - 1).astype(np.int64)])
    return (np.concatenate([used, WORD_BINS + LEVELS * np.arange(len(levels)) + levels]),
            np.concatenate([weights / max(np.linalg.norm(weights), 1), np.ones(len(levels))]))


@dataclass
class FactorisationMachine:
    """Weights of the features, and the vectors whose products are the weights of their pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, used: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1, in time proportional to the number of features."""
        scaled = self.vectors[used] * values[:, None]
        pairs = (scaled.sum(axis=0) ** 2 - (scaled ** 2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-(self.bias + values @ self.weights[used] + pairs))))


def fit_machine(rows: np.ndarray, labels: np.ndarray, shares: np.ndarray,
                rank: int = RANK) -> FactorisationMachine:
    """Fit to dense ``rows`` by gradient steps on the logistic loss; ``shares`` weigh the rows."""
    rng = np.random.default_rng(1)
    rows, labels = rows.astype(np.float32), labels.astype(np.float32)
    squares, shares = rows ** 2, (shares / shares.sum()).astype(np.float32)
    rate = float(np.clip(shares @ labels, 1e-3, 1 - 1e-3))
    width = rows.shape[1]
    # One matrix holds the weights in its first column and the vectors in the others.
    table = np.hstack([np.zeros((width, 1)), rng.normal(0, 0.02, (width, rank))]).astype(np.float32)
    bias = np.float32(np.log(rate / (1 - rate)))
    mean, spread = np.zeros_like(table), np.zeros_like(table)
    for step in range(1, STEPS + 1):
        sums = rows @ table
        guess = bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares @ table[:, 1:] ** 2).sum(axis=1) / 2
        error = shares * (1 / (1 + np.exp(-np.clip(guess, -30, 30))) - labels)
        sums[:, 0] = 1
        slope = rows.T @ (error[:, None] * sums)
        slope[:, 1:] -= table[:, 1:] * (squares.T @ error)[:, None]
        slope += DECAY * table
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        table -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        bias -= RATE * error.sum()
    return FactorisationMachine(float(bias), table[:, 0].astype(float), table[:, 1:].astype(float))


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                  examples: int = EXAMPLES) -> FactorisationMachine:
    """Learn from up to ``examples`` labelled texts of each label.

    ``docs`` has doc_id, text and the numeric ``metadata`` columns; ``labels`` has doc_id and
    quality (0 or 1; rows with NULL are left out). The examples are those whose ids have the
    smallest hashes, weighed by how common their label is. Only their features reach the driver.
    Without any example every text scores 0.5.
    """
    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    chosen = chosen.distinct()
    sizes = {r["quality"]: r["count"] for r in chosen.groupBy("quality").count().collect()}
    order = (F.xxhash64("doc_id"), "doc_id")
    sample = chosen.where("quality = 0").orderBy(*order).limit(examples).union(
        chosen.where("quality = 1").orderBy(*order).limit(examples))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(row[2], row[3:]) for row in batch.itertuples(index=False)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "used": [u for u, _ in found], "value": [v for _, v in found]})

    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        *[F.col(c).cast("double") for c in metadata])
            .join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text", *metadata)
            .mapInPandas(features, "doc_id long, quality int, used array<int>,"
                                   " value array<double>").toPandas())
    width = WORD_BINS + LEVELS * (STATISTICS + len(metadata))
    if rows.empty:
        return FactorisationMachine(0.0, np.zeros(width), np.zeros((width, RANK)))
    rows = rows.sort_values(["doc_id", "quality"], ignore_index=True)
    dense = np.zeros((len(rows), width), np.float32)
    for i, (used, value) in enumerate(zip(rows["used"], rows["value"], strict=True)):
        dense[i, used] = value
    quality = rows["quality"].to_numpy(np.float32)
    taken = rows.groupby("quality").size()
    return fit_machine(dense, quality, rows["quality"].map(
        lambda label: sizes[label] / taken[label]).to_numpy(float))


def score_quality(docs: DataFrame, machine: FactorisationMachine,
                  metadata: tuple[str, ...] = ()) -> DataFrame:
    """doc_id and score, between 0 and 1, of each row's whole text.

    NULL texts count as empty, and missing metadata has a level of its own. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(*text_features(text, numbers))
                             for text, *numbers in zip(*batch, strict=True)], dtype=float)

    return docs.select("doc_id", score(F.col("text").cast("binary"), *[
        F.col(c).cast("double") for c in metadata]).alias("score"))
