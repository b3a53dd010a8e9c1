"""Removal of long word sequences that stand earlier in the corpus.

Runs of ``SPAN`` words are the edges of a de Bruijn graph over the whole corpus. Only edges that
can repeat are written: each edge has an anchor, its word group of smallest hash, and an edge whose
anchor stands once in the corpus is unique. An aggregate gives every other edge its number of
copies and the document where it comes first. Joined with that document by these source
coordinates, neighbouring edges with the same copies and source compact into paths, and every
other pass over a path is a repeat.

Texts are shuffled once, by document; the joins reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.words import (
    WordCodes,
    anchor_places,
    covered,
    own_places,
    tag_places,
    window_codes,
)

SPAN = 20  # words
ANCHOR = 6  # words
NO_ID = -(1 << 63)  # stands for a NULL id, which comes before all others


def _anchored(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all word groups, and for each span the place of its anchor among them."""
    groups = window_codes(codes, ANCHOR)
    return groups, anchor_places(groups, SPAN - ANCHOR + 1)


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    coder = WordCodes()
    for batch in batches:
        ids, anchors, places = [], [], []
        for key, text in zip(batch["_key"], batch["_text"], strict=True):
            groups, at = _anchored(coder.of((text or b"").split()))
            at = np.unique(at)
            ids.append(np.full(len(at), key, np.int64))
            anchors.append(groups[at].view(np.int64))
            places.append(tag_places(at, text or b""))
        if ids:
            yield pd.DataFrame({"key": np.concatenate(ids), "anchor": np.concatenate(anchors),
                                "at": np.concatenate(places)})


def _may_repeat(codes: np.ndarray, unique: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and codes of a document's spans but those whose anchor stands nowhere else."""
    spans = window_codes(codes, SPAN)
    alone = np.zeros(len(codes) + 1, bool)
    alone[unique] = True
    starts = np.flatnonzero(~alone[_anchored(codes)[1]])
    return starts, spans[starts].view(np.int64)


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    coder = WordCodes()
    for batch in batches:
        ids, edges = [], []
        for key, text, unique in zip(batch["_key"], batch["_text"], batch["_found"],
                                     strict=True):
            edge = np.unique(_may_repeat(coder.of((text or b"").split()),
                                         own_places(unique, text or b""))[1])
            ids.append(np.full(len(edge), key, np.int64))
            edges.append(edge)
        if ids:
            yield pd.DataFrame({"key": np.concatenate(ids), "edge": np.concatenate(edges)})


def repeated_starts(codes: np.ndarray, unique: np.ndarray,
                    own: np.ndarray | None) -> np.ndarray:
    """Starts of the spans that stand earlier, given the edges that come first in this document."""
    starts, edges = _may_repeat(codes, unique)
    first = np.zeros(len(edges), bool)
    first[np.unique(edges, return_index=True)[1]] = True
    mine = np.isin(edges, np.empty(0, np.int64) if own is None else own)
    return starts[~(first & mine)]


def _cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    coder = WordCodes()
    for batch in batches:
        rows = []
        for text, unique, own in zip(*batch, strict=True):
            words = (text or b"").split()
            starts = repeated_starts(coder.of(words), own_places(unique, text or b""), own)
            gone = covered(starts, SPAN, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
            rows.append((len(words), int(gone.sum()), edges[::2], edges[1::2] - edges[::2],
                         b" ".join(words[i] for i in np.flatnonzero(~gone).tolist())))
        yield pd.DataFrame(rows, columns=["n_words", "n_removed", "starts", "lengths", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with n_words, n_removed, starts, lengths and kept.

    A word goes if it lies in a span of 20 words of its document that also begins earlier: in a
    document with a smaller id, or in the same one further ahead. Spans are judged on the input.
    ``starts`` and ``lengths`` are the removed runs, in words, and ``kept`` the remaining words
    joined by one space, as UTF-8 bytes. Words are runs of bytes other than ASCII white space.

    NULL texts count as empty. NULL ids count as one document that comes first. Rows that share an
    id are versions of one document: none is a repeat of another, and each is cut by itself.
    Columns named like the new ones are replaced, all others stay.
    """
    new = ("n_words", "n_removed", "starts", "lengths", "kept")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", *new)]
    # Every branch below reads all columns, so that they share one exchange.
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("_key"),
                        F.col("text").cast("binary").alias("_text"), *others).repartition("_key")
    single = (texts.mapInPandas(_anchors, "key long, anchor long, at long")
              .groupBy("anchor").agg(F.count("*").alias("n"), F.max("key").alias("_key"),
                                     F.max("at").alias("at"))
              .where("n = 1").groupBy("_key").agg(F.collect_list("at").alias("_found")))
    marked = texts.join(single, "_key", "left")
    own = (marked.mapInPandas(_edges, "key long, edge long")
           .groupBy("edge").agg(F.min("key").alias("_key"))
           .groupBy("_key").agg(F.collect_list("edge").alias("_own")))
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, starts array<long>,"
                             " lengths array<long>, kept binary")
    return marked.join(own, "_key", "left").withColumns({
        "doc_id": F.when(F.col("_key") != NO_ID, F.col("_key")),
        "text": F.col("_text").cast("string"), "_cut": cut("_text", "_found", "_own"),
    }).select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], "_cut.*")
