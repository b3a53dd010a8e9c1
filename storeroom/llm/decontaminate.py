"""Benchmark items that leaked into training documents.

Every passage of every document queries an inverted index of the benchmark items. BM25 scores are
taken as a share of what an item scores against itself, and all items above a threshold are
retrieved. Each item has key words, its heaviest, without enough of which no passage can reach the
threshold; only their posting lists are read for every passage. Where they suffice, the block of items
is scored if the largest weights of all the passage's words can reach the threshold in it. Retrieved
items are verified by the word sequences that question and answer share with the document. Where the
answer is only a guess, question and answer may also reach the share together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.words import WordCodes, window_codes

CELL = 64  # a passage is two cells of this many words, so it holds each part of an item whole
THRESHOLD = 0.5  # of the score that an item's part has against itself; below OVERLAP, which decides
OVERLAP = 0.6  # of the question's, and of the answer's, word sequences
LIGHT = 0.25  # of an item part's own score, at most, is left to words that aren't its key words
SEQUENCE = 3
ITEMS_PER_INDEX = 1024
BLOCK = 8
TABLE = 1 << 18  # weights of cells and item parts held at once
K1, B = 1.2, 0.75

WORDS = re.compile(r"\w+").findall


def sequences(codes: np.ndarray) -> np.ndarray:
    """Distinct sequences of three words; none if the text is shorter."""
    return np.unique(window_codes(codes, SEQUENCE))


@dataclass
class ItemIndex:
    """Posting lists of item parts, with each word's largest weight in every block of parts."""

    words: dict[str, int]
    block_terms: list[np.ndarray]  # words of each block of parts
    block_weights: list[np.ndarray]  # their weights in each of its parts
    block_most: np.ndarray  # words x blocks
    key_lists: np.ndarray  # where each word's list of the parts that it is a key word of begins
    key_parts: np.ndarray
    key_weights: np.ndarray
    needed: np.ndarray  # weight of key words without which a part can't reach the threshold
    item_of: np.ndarray
    ids: list[int]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    wholes: list[np.ndarray]  # of question and answer together; empty where the answer is known

    @classmethod
    def build(cls, ids: list[int], questions: list[str], answers: list[str],
              guessed: list[bool]) -> ItemIndex:
        codes = WordCodes()

        def coded(text: str) -> np.ndarray:
            return codes.of([w.encode() for w in WORDS(text.lower())])

        parts, item_of = [], []
        for i, (question, answer) in enumerate(zip(questions, answers, strict=True)):
            words = WORDS(f"{question} {answer}".lower())
            for at in range(0, len(words), CELL):
                # The last part reaches back, so that it is as long as the others.
                parts.append(words[max(0, min(at, len(words) - CELL)):at + CELL])
                item_of.append(i)
        words = {w: i for i, w in enumerate(dict.fromkeys(w for p in parts for w in p))}
        rows = []
        average = np.mean([len(p) for p in parts]) if parts else 1.0
        for number, part in enumerate(parts):
            used, counts = np.unique([words[w] for w in part], return_counts=True)
            length = K1 * (1 - B + B * len(part) / average)
            rows.append((used, np.full(len(used), number), counts * (K1 + 1) / (counts + length)))
        term, part, weight = (np.concatenate(x) if rows else np.empty(0, int)
                              for x in (zip(*rows, strict=True) if rows else [()] * 3))
        frequency = np.bincount(term.astype(int), minlength=len(words))
        idf = np.log(1 + (len(parts) - frequency + 0.5) / (frequency + 0.5))
        weight = weight * idf[term.astype(int)]
        own = np.bincount(part.astype(int), weights=weight, minlength=len(parts))
        weight = weight / own[part.astype(int)]
        term, part = term.astype(int), part.astype(int)
        block_most = np.zeros((len(words), len(parts) // BLOCK + 1), np.float32)
        np.maximum.at(block_most, (term, part // BLOCK), weight)
        block_terms, block_weights = [], []
        for block in range(block_most.shape[1]):
            here = part // BLOCK == block
            listed, row = np.unique(term[here], return_inverse=True)
            weights = np.zeros((len(listed), BLOCK))
            weights[row, part[here] % BLOCK] = weight[here]
            block_terms.append(listed)
            block_weights.append(weights)
        # Lightest words first, as long as they stay light together; the others are key words.
        order = np.lexsort((weight, part))
        sums = np.cumsum(weight[order])
        firsts = np.searchsorted(part[order], part[order])
        sums -= (sums - weight[order])[firsts] if len(order) else 0.0
        key = np.zeros(len(order), bool)
        key[order] = sums > LIGHT
        rest = np.bincount(part[~key], weights=weight[~key], minlength=len(parts))
        by_term = np.flatnonzero(key)[np.argsort(term[key], kind="stable")]
        return cls(words, block_terms, block_weights, block_most,
                   np.searchsorted(term[by_term], np.arange(len(words) + 1)), part[by_term],
                   weight[by_term], THRESHOLD - rest - 1e-6, np.array(item_of, int), ids,
                   [sequences(coded(q)) for q in questions],
                   [sequences(coded(a)) for a in answers],
                   [sequences(coded(f"{q} {a}" if guess else ""))
                    for q, a, guess in zip(questions, answers, guessed, strict=True)])

    def leaks(self, text: str | None, codes: WordCodes) -> Iterator[tuple]:
        """Verified items of a text: id, best score, overlap of question and of answer."""
        words = WORDS((text or "").lower())
        if not words or not self.words:
            return
        terms = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(terms >= 0)
        best: dict[int, float] = {}
        for at, block in self.possible_blocks(known // CELL, terms[known]):
            low, high = np.searchsorted(known, [at * CELL, (at + 2) * CELL])
            for part, score in self.scored(np.unique(terms[known[low:high]]), block):
                item = self.item_of[part]
                best[item] = max(score, best.get(item, 0.0))
        if not best:
            return
        here = sequences(codes.of([w.encode() for w in words]))
        for item, score in sorted(best.items()):
            shares = [float(np.isin(part[item], here).mean()) if len(part[item]) else 1.0
                      for part in (self.questions, self.answers)]
            whole = self.wholes[item]
            if min(shares) >= OVERLAP or len(whole) and np.isin(whole, here).mean() >= OVERLAP:
                yield self.ids[item], min(score, 1.0), *shares

    def possible_blocks(self, cell: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages, by their first cell, and blocks that hold a part with enough key words.

        Repeated words count each time, which may only add passages.
        """
        begin, end = self.key_lists[term], self.key_lists[term + 1]
        keys = np.flatnonzero(end > begin)
        cell, begin, sizes = cell[keys], begin[keys], (end - begin)[keys]
        parts = len(self.needed)
        step = max(1, TABLE // parts)  # cells looked at together; the last is also the next first
        for first in range(0, int(cell[-1]) + 1 if len(cell) else 0, step):
            low, high = np.searchsorted(cell, [first, first + step + 1])
            size = sizes[low:high]
            ends = np.cumsum(size)
            listed = np.arange(ends[-1] if len(ends) else 0) + np.repeat(
                begin[low:high] - ends + size, size)
            rows = min(step, int(cell[-1]) + 1 - first) + 1
            weights = np.bincount(
                np.repeat(cell[low:high] - first, size) * parts + self.key_parts[listed],
                weights=self.key_weights[listed], minlength=rows * parts).reshape(rows, parts)
            at, part = np.nonzero(weights[:-1] + weights[1:] >= self.needed)
            yield from sorted(set(zip((at + first).tolist(), (part // BLOCK).tolist(),
                                      strict=True)))

    def scored(self, terms: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Parts of a block that these words give a score above the threshold."""
        terms = terms[self.block_most[terms, block] > 0]
        if self.block_most[terms, block].sum() < THRESHOLD:
            return
        scores = self.block_weights[block][np.searchsorted(self.block_terms[block], terms)].sum(
            axis=0)
        for i in np.flatnonzero(scores >= THRESHOLD):
            yield int(block * BLOCK + i), float(scores[i])


def split_answer(items: DataFrame, text: str = "text") -> DataFrame:
    """item_id, question, answer and guessed (true) from running text.

    The last sentence is the answer; a text of one sentence is a question without an answer.
    """
    answer = F.coalesce(F.regexp_extract(text, r"[.!?:\n]\s+([^.!?:\n]+[.!?]*)\s*$", 1), F.lit(""))
    return items.withColumn("answer", answer).select(
        "item_id", F.substring(F.rtrim(text), F.lit(1), F.length(F.rtrim(text)) - F.length("answer"))
        .alias("question"), "answer", F.lit(True).alias("guessed"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, item_id, score, overlaps.

    ``items`` has item_id, question and answer; NULL parts count as empty, and items without any
    word are never found. Both parts must be in the document, or, where the column ``guessed`` is there
    and true, most of the item as a whole. Every passage of every whole text is compared with every item. Items are
    indexed in groups of about 1,024, one scan of the documents for each group, so what is
    broadcast doesn't grow with the number of items; word weights are those of the group. Rows that
    repeat a document repeat its pairs. NULL and empty texts hold nothing.
    """
    guessed = F.coalesce("guessed", F.lit(False)) if "guessed" in items.columns else F.lit(False)
    items = items.select("item_id", *[F.coalesce(c, F.lit("")).alias(c)
                                      for c in ("question", "answer")],
                         guessed.alias("guessed")).dropna()
    groups = max(1, -(-items.count() // ITEMS_PER_INDEX))
    found = None
    for group in range(groups):
        rows = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
                .orderBy("item_id").toPandas())
        index = ItemIndex.build(*[rows[c].tolist()
                                  for c in ("item_id", "question", "answer", "guessed")])
        part = _scan(docs, index)
        found = part if found is None else found.unionByName(part)
    return found


def _scan(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            rows = [(doc, *leak) for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for leak in shared.value.leaks(text, codes)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap",
                                              "answer_overlap"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, item_id long, score double, question_overlap double,"
              " answer_overlap double")
