"""Language identification by a mixture of languages in each document.

Every language has a likelihood for each letter n-gram, learned from labelled documents. For each
text, expectation-maximisation estimates in which proportions the languages produced its n-grams.
The set of languages grows while that raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16  # n-grams share 65,536 counters, whatever the size of the corpus
ROUNDS = 10
PENALTY = 8.0  # times half the logarithm of the n-grams, for each language more

LETTER = regex.compile(r"\p{L}").search
#: ASCII characters that aren't letters all count as a space; other bytes count as they are.
FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Counters of a text's three-byte letter sequences: which, and how often."""
    raw = FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    code = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    code = code[(raw[:-2] != 32) | (raw[1:-1] != 32)]  # not the middle of white space
    bins = (code * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    counts = np.bincount(bins, minlength=1)
    used = np.flatnonzero(counts)
    return used, counts[used].astype(np.float64)


@dataclass
class LanguageModel:
    """Languages, and the likelihood of each n-gram counter under each of them."""

    languages: list[str]
    likelihood: np.ndarray  # counters x languages

    def proportions(self, given: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the given languages that make a text likeliest, and its log-likelihood."""
        share = np.full(given.shape[1], 1 / given.shape[1])
        for _ in range(ROUNDS if given.shape[1] > 1 else 0):
            total = given @ share
            share = share * ((counts / total) @ given) / counts.sum()
        return share, float(counts @ np.log(given @ share))

    def identify(self, text: str | None) -> tuple[str, float, list[str]]:
        """Main language, its share of the text, and all languages found, main one first."""
        if not text or not LETTER(text) or not self.languages:
            return "und", 0.0, []
        used, counts = ngram_counts(text)
        given = self.likelihood[used]
        share, _ = self.proportions(given, counts)
        order = np.argsort(-share, kind="stable")
        fee = PENALTY * 0.5 * np.log(counts.sum() + 1)
        kept, best = order[:1], self.proportions(given[:, order[:1]], counts)[1]
        final = np.ones(1)
        for size in range(2, len(order) + 1):
            part, fit = self.proportions(given[:, order[:size]], counts)
            if fit - best <= fee:
                break
            kept, best, final = order[:size], fit, part
        ranked = kept[np.argsort(-final, kind="stable")]
        return (self.languages[ranked[0]], float(min(1.0, share[ranked[0]])),
                [self.languages[i] for i in ranked])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` with a text and a language.

    The n-grams are counted in Spark. What comes to the driver is at most 65,536 counters for each
    language, so its size depends on the number of languages only. Without labelled rows the model
    knows no language and every text is undetermined.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, content in zip(batch["lang"], batch["text"], strict=True):
                used, counts = ngram_counts(content)
                sums = totals.setdefault(language, np.zeros(1 << FEATURE_BITS))
                sums[used] += counts
        for language, sums in totals.items():
            used = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": language, "ngram": used.astype(np.int32),
                                "n": sums[used].astype(np.int64)})

    rows = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
            .mapInPandas(count, "lang string, ngram int, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((1 << FEATURE_BITS, len(languages)), 0.1)
    place = {language: i for i, language in enumerate(languages)}
    counts[rows["ngram"], rows["lang"].map(place).astype(int)] += rows["n"]
    return LanguageModel(languages, counts / counts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, lang_score and languages to each row.

    ``lang_pred`` is the main language, or 'und' for texts that are NULL or have no letter;
    ``lang_score`` is its share of the text (0 for 'und'), and ``languages`` lists every language
    of the selected set, main one first. Columns of these names are replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double, languages array<string>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.identify(t) for t in texts],
                               columns=["lang_pred", "lang_score", "languages"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "languages", "_found")]
    return (docs.withColumn("_found", identify(F.col(text)))
            .select(*[F.col(f"`{c}`") for c in kept], "_found.*"))
