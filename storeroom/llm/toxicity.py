"""Toxicity scores from the nearest labelled examples.

Labelled texts become TF-IDF vectors over the words that set toxic and clean examples apart. An
inverted index keeps the largest weight of each word in every block of examples. For each text, the
exact nearest examples by cosine are found by visiting blocks in the order of their upper bounds
and stopping when no block can hold a nearer one. Their votes, weighted by similarity and by how
common each label is, give the score, and the examples themselves are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES = 2000  # labelled texts learned from, for each label
TERMS = 2000  # words kept at most
SIGNIFICANCE = 5.0  # standard errors by which a word's shares must differ between the labels
NEIGHBOURS = 25
BLOCK = 64

WORDS = re.compile(r"[^\W\d_]+").findall
WORD_BREAK = r"[^\p{L}\p{M}]+"


@dataclass
class ExampleIndex:
    """TF-IDF vectors of the examples as posting lists with the largest weight in each block."""

    terms: dict[str, int]
    idf: np.ndarray
    weights: np.ndarray  # terms x examples, rows are the posting lists
    block_most: np.ndarray  # terms x blocks
    ids: np.ndarray
    toxic: np.ndarray
    vote: np.ndarray  # how much one example of this label stands for
    prior: float  # share of toxic among texts with none of the words

    def nearest(self, query: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of a unit vector, and their cosines, nearest first."""
        bounds = query @ self.block_most[used]
        found, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (
                    len(scores) == NEIGHBOURS and bounds[block] <= scores[-1] + 1e-12):
                break
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            found = np.concatenate([found, np.arange(len(self.ids))[part]])
            scores = np.concatenate([scores, query @ self.weights[used, part]])
            order = np.lexsort((found, -scores))[:NEIGHBOURS]
            found, scores = found[order], scores[order]
        return found[scores > 0], scores[scores > 0]

    def score(self, text: str | None) -> tuple[float, list[tuple[int, float, int]]]:
        """Score of a text, and the three nearest examples: id, cosine, label."""
        get = self.terms.get
        counts = Counter(filter(None, map(get, WORDS((text or "").lower()))))
        if not counts:
            return self.prior, []
        used = np.fromiter(counts, np.int64)
        query = (1 + np.log(np.fromiter(counts.values(), float))) * self.idf[used]
        found, cosines = self.nearest(query / np.linalg.norm(query), used)
        votes = cosines ** 2 * self.vote[found]
        score = (votes @ self.toxic[found] + 0.1 * self.prior) / (votes.sum() + 0.1)
        return float(score), [(int(self.ids[i]), float(c), int(self.toxic[i]))
                              for i, c in zip(found[:3], cosines[:3], strict=True)]


def learn_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES,
                   terms: int = TERMS) -> ExampleIndex:
    """Index up to ``examples`` labelled texts of each label.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; rows with NULL are left
    out). The examples are those whose ids have the smallest hashes. Word counts are taken in
    Spark; the driver receives at most ``terms`` words and their counts in the examples.
    """
    chosen = labels.select("doc_id", "toxic").dropna().distinct()
    sizes = {int(r["toxic"]): r["count"] for r in chosen.groupBy("toxic").count().collect()}
    sample = chosen.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    sample = sample.union(chosen.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id")
                          .limit(examples))
    texts = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("text").alias("text"))
             .withColumn("words", F.split(F.lower("text"), WORD_BREAK))).checkpoint()
    totals = {int(r["toxic"]): r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic_n, clean_n = max(totals.get(1, 0), 1), max(totals.get(0, 0), 1)
    counted = (texts.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
               .where("word <> ''").groupBy("word")
               .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")))
    share = F.col("n") / (toxic_n + clean_n)
    apart = F.abs(F.col("bad") / toxic_n - (F.col("n") - F.col("bad")) / clean_n) / F.sqrt(
        share * (1 - share) * (1 / toxic_n + 1 / clean_n) + F.lit(1e-12))
    words = (counted.withColumn("apart", apart).where(F.col("apart") >= SIGNIFICANCE)
             .orderBy(F.desc("apart"), "word").limit(terms))
    vocabulary = words.select("word", "n").toPandas()
    place = {word: i + 1 for i, word in enumerate(vocabulary["word"])}  # 0 isn't used
    idf = np.concatenate([[0.0], 1 + np.log((toxic_n + clean_n) / vocabulary["n"].to_numpy(float))])
    counts = (texts.select("doc_id", F.explode("words").alias("word"))
              .join(F.broadcast(words.select("word")), "word")
              .groupBy("doc_id", "word").count().toPandas())
    rows = texts.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()

    weights = np.zeros((len(idf), len(rows)))
    column = {doc: i for i, doc in enumerate(rows["doc_id"])}
    at = (counts["word"].map(place).to_numpy(int), counts["doc_id"].map(column).to_numpy(int))
    weights[at] = (1 + np.log(counts["count"].to_numpy(float))) * idf[at[0]]
    norms = np.linalg.norm(weights, axis=0)
    weights /= np.where(norms > 0, norms, 1)
    toxic = rows["toxic"].to_numpy(float)
    vote = np.where(toxic == 1, sizes.get(1, 0) / toxic_n, sizes.get(0, 0) / clean_n)
    blank = norms == 0
    prior = float((vote[blank] @ toxic[blank] + 0.5) / (vote[blank].sum() + 2))
    padded = np.pad(weights, ((0, 0), (0, -len(rows) % BLOCK)))
    return ExampleIndex(place, idf, weights,
                        padded.reshape(len(idf), padded.shape[1] // BLOCK, BLOCK).max(axis=2),
                        rows["doc_id"].to_numpy(np.int64), toxic, vote, prior)


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """doc_id, score and evidence of each row's whole text.

    The score lies between 0 and 1. Texts with none of the index's words, NULL and empty ones
    included, get the share of toxic examples among such texts. ``evidence`` holds the ids,
    cosines and labels of the three nearest examples. Repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<struct<doc_id:long,cosine:double,toxic:int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [shared.value.score(t) for t in texts]
            yield pd.DataFrame({"score": [s for s, _ in rows], "evidence": [
                [{"doc_id": i, "cosine": c, "toxic": t} for i, c, t in near] for _, near in rows]})

    return docs.select("doc_id", score("text").alias("found")).select("doc_id", "found.*")
