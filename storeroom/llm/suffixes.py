"""Removal of byte sequences that also stand in a document with a smaller id.

Equal strings share their anchor, the 16-byte group of smallest hash in them. The bytes around an
anchor that can belong to a string with it are its context. Every context is first announced by
hashes of its anchor and its bytes, without its text: documents are dealt into parts, and each part
sends one packed message to each of as many tables of anchors. Strings whose anchor has only one
context in the corpus need no comparison, and of equal contexts only the one of smallest id does.

The remaining contexts of an anchor go to one place, where a suffix array over all contexts of a
chunk brings equal strings together. It is sorted in two stages: only suffixes smaller than their
successor are sorted directly, and scans over the buckets of first bytes induce the order of the
rest. Neighbours whose common prefix is long enough are copies, and the smallest id among them
keeps the string.

An anchor that stands in very many contexts would fill more than one chunk. Its strings are grouped
one by one instead, each with its smallest id, so they spread over all tasks and equal ones still
meet.

Texts are shuffled once, by part; all steps reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.llm.words import (
    ODD,
    anchor_places,
    covered,
    scramble,
    window_codes,
)

SPAN = 50  # bytes
ANCHOR = 16  # bytes
CHUNK = 2_000_000  # bytes of contexts in one suffix array
MOST_PLACES = CHUNK // (2 * SPAN - ANCHOR)  # of one anchor; their contexts fit in one chunk
MESSAGE = 1 << 14  # bytes of text that a message from a part to a table of anchors stands for
TOGETHER = 1 << 16  # bytes of short texts hashed at once
KEPT, GONE, ASKED = range(3)  # what is known of a context before texts are compared
NO_ID = -(1 << 63)  # stands for a NULL id, which comes before all others
NOWHERE = np.empty(0, np.int64)
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of each context: text, first string, number of strings, anchor code and own code."""
    ends = np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]])
    codes = BYTE_CODES[np.frombuffer(b"".join(texts), np.uint8)]
    groups = window_codes(codes, ANCHOR)
    at = anchor_places(groups, SPAN - ANCHOR + 1)
    inside = np.ones(len(codes), bool)  # strings that don't run into the next text
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        inside[max(begin, end - SPAN + 1):end] = False
    inside = np.flatnonzero(inside[:len(at)])
    new = np.flatnonzero(np.diff(at[inside], prepend=-1))
    first, count = inside[new], np.diff(new, append=len(inside))
    # The first and the last string cover the whole context.
    strings = window_codes(codes, SPAN)
    own = scramble(strings[first] * np.uint64(ODD) + strings[first + count - 1]
                   + count.astype(np.uint64))
    text = np.searchsorted(begins, first, side="right") - 1
    return text, first - begins[text], count, groups[at[first]], own


class Part:
    """The documents of one part in a fixed order, and their contexts.

    ``lead`` is the first of the contexts equal to each one here, which has the smallest key.
    ``sent`` are these first ones in the order of their tables. Every step finds the same order.
    """

    def __init__(self, rows: pd.DataFrame, parts: int):
        docs = sorted(zip(rows["key"].tolist(), rows["text"].tolist(), strict=True))
        self.docs = docs
        found, held = [], 0
        for i, (_, text) in enumerate(docs):
            held += len(text)
            if held >= TOGETHER or i == len(docs) - 1:
                start = found[-1][0] if found else 0
                found.append((i + 1, start, _contexts([text for _, text in docs[start:i + 1]])))
                held = 0
        self.doc = np.concatenate([start + columns[0] for _, start, columns in found])
        self.first, self.count, anchor, self.code = (
            np.concatenate(column) for column in zip(*(f[2][1:] for f in found), strict=True))
        self.key = np.array([key for key, _ in docs], np.int64)[self.doc]
        self.table = (anchor >> np.uint64(32)).astype(np.int64) % parts
        self.anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
        order = np.argsort(self.code, kind="stable")
        new = np.flatnonzero(np.diff(self.code[order]) != 0) + 1
        new = np.concatenate([[0], new]) if len(order) else new
        self.lead = np.empty(len(order), np.int64)
        self.lead[order] = np.repeat(order[new], np.diff(new, append=len(order)))
        sent = np.flatnonzero(self.lead == np.arange(len(order)))
        self.sent = sent[np.argsort(self.table[sent], kind="stable")]

    def states(self, found: pd.DataFrame) -> np.ndarray:
        """What the tables answered for each context."""
        found = found[found["answer"].notna()].sort_values("table")
        state = np.zeros(len(self.lead), np.int8)
        if len(found):
            state[self.sent] = np.concatenate([_unpacked(a) for a in found["answer"]])
        return np.where(self.key > self.key[self.lead], GONE, state[self.lead])


def _planes(values: np.ndarray) -> bytes:
    """Integers by place of their bytes, so that the zeros of small ones stand together."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(body: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(body, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]


def _packed_states(states: np.ndarray) -> bytes:
    return bytes([len(states) % 4]) + np.packbits(
        np.stack([states & 1, states >> 1], axis=1).astype(np.uint8).ravel()).tobytes()


def _unpacked(answer: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(answer, np.uint8, offset=1)).reshape(-1, 2)
    bits = bits[:len(bits) - (-answer[0] % 4)]
    return (bits[:, 0] | bits[:, 1] << 1).astype(np.int8)


def _announce(parts: int, key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One message to each table: anchors, codes and keys of the contexts that belong there."""
    part = Part(rows, parts)
    tables = part.table[part.sent]
    cuts = np.flatnonzero(np.diff(tables)) + 1
    return pd.DataFrame([
        (int(key[0]), int(part.table[at[0]]), part.anchor[at].astype(np.uint32).tobytes(),
         part.code[at].tobytes(), _planes(np.diff(part.key[at], prepend=0)))
        for at in np.split(part.sent, cuts) if len(at)],
        columns=["part", "table", "anchors", "codes", "keys"])


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """For each context of a table whether it is kept, gone, or has to be compared with others."""
    anchor = np.concatenate([np.frombuffer(a, np.uint32) for a in rows["anchors"]])
    code = np.concatenate([np.frombuffer(c, np.uint64) for c in rows["codes"]])
    key = np.concatenate([np.cumsum(_from_planes(k)) for k in rows["keys"]])
    order = np.argsort(anchor, kind="stable")
    same = anchor[order][1:] == anchor[order][:-1]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    order = order[np.lexsort((key[order], code[order], anchor[order]))]
    states = np.full(len(anchor), KEPT, np.int8)
    if len(order):
        other = np.concatenate([[True], np.diff(anchor[order].astype(np.int64)) != 0])
        new = other | np.concatenate([[True], code[order][1:] != code[order][:-1]])
        at = np.flatnonzero(new)
        lowest = np.repeat(key[order[at]], np.diff(at, append=len(order)))
        at = np.flatnonzero(other)
        contexts = np.repeat(np.add.reduceat(new.astype(np.int64), at),
                             np.diff(at, append=len(order)))
        states[order] = np.where(key[order] > lowest, GONE, np.where(contexts > 1, ASKED, KEPT))
    sizes = [len(a) // 4 for a in rows["anchors"]]
    return pd.DataFrame({
        "part": rows["part"], "table": rows["table"],
        "answer": [_packed_states(s) for s in np.split(states, np.cumsum(sizes)[:-1])]})


def _around(parts: int, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The texts of the contexts that have to be compared."""
    if not len(rows):
        return pd.DataFrame({"key": [], "anchor": [], "context": []})
    part = Part(rows, parts)
    asked = np.sort(part.sent)
    asked = asked[part.states(found)[asked] == ASKED]
    ends = part.first + part.count + SPAN - 1
    return pd.DataFrame({
        "key": part.key[asked], "anchor": part.table[asked] << 32 | part.anchor[asked],
        "context": [part.docs[doc][1][a:b] for doc, a, b in zip(
            part.doc[asked].tolist(), part.first[asked].tolist(), ends[asked].tolist(),
            strict=True)]})


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` (small integers, 0 last) in the order of the ``depth`` items from there.

    Suffixes that agree that far stand together, in any order.
    """
    size = len(text)
    after = np.append(text[1:], 0)
    # An item equal to its successor is smaller or larger as the next unequal one is.
    step = np.where(text != after, np.arange(size), size - 1)
    step = np.minimum.accumulate(step[::-1])[::-1]
    rises = text[step] < after[step]

    direct = np.flatnonzero(rises)
    direct = direct[_sorted_prefixes(text, direct, depth)]
    buckets = np.searchsorted(text[direct], np.arange(258))
    induced: list[list[np.ndarray]] = [[] for _ in range(258)]
    out = []
    ends = np.array([size - 1]) if not rises[size - 1] else np.empty(0, np.int64)
    if len(ends):
        induced[text[size - 1]].append(ends)
    for first in range(257):
        if not induced[first] and buckets[first] == buckets[first + 1]:
            continue
        wave = np.concatenate(induced[first] or [np.empty(0, np.int64)])
        while len(wave):  # runs of one item induce each other inside their own bucket
            out.append(wave)
            before = wave[wave > 0] - 1
            before = before[~rises[before]]
            _deal(text, before[text[before] > first], induced)
            wave = before[text[before] == first]
        part = direct[buckets[first]:buckets[first + 1]]
        out.append(part)
        before = part[part > 0] - 1
        _deal(text, before[~rises[before]], induced)
    return np.concatenate(out) if out else np.empty(0, np.int64)


def _deal(text: np.ndarray, places: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append places to the buckets of their first items, keeping their order."""
    items = text[places].astype(np.uint16)
    order = np.argsort(items, kind="stable")
    items, places = items[order], places[order]
    cuts = np.flatnonzero(np.diff(items)) + 1
    for part in np.split(places, cuts) if len(places) else []:
        buckets[text[part[0]]].append(part)


def _packed(text: np.ndarray) -> np.ndarray:
    """Seven items from each place on as one integer that sorts like them."""
    padded = np.concatenate([text, np.zeros(7, text.dtype)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(7):
        out = (out << np.uint64(9)) | padded[i:i + len(text)]
    return out


def _sorted_prefixes(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes at ``places`` by ``depth`` items; only ties are looked at further."""
    packed = np.append(_packed(text), np.uint64(0))
    order = np.argsort(packed[places], kind="stable")
    group = np.concatenate([[0], np.cumsum(np.diff(packed[places[order]]) != 0)]) if len(
        places) else np.empty(0, np.int64)
    for offset in range(7, depth, 7):
        same = np.zeros(len(order), bool)
        equal = group[1:] == group[:-1]
        same[1:] |= equal
        same[:-1] |= equal
        tied = np.flatnonzero(same)
        if not len(tied):
            break
        key = packed[np.minimum(places[order[tied]] + offset, len(text))]
        again = np.lexsort((key, group[tied]))
        order[tied] = order[tied[again]]
        key, old = key[again], group[tied]
        fresh = np.zeros(len(order), np.int64)
        fresh[tied[1:]] = (key[1:] != key[:-1]) & (old[1:] == old[:-1])
        group = group + np.cumsum(fresh)
    return order


def kept_spans(contexts: list[bytes], keys: np.ndarray) -> np.ndarray:
    """For each context, bit i says that its i-th span stands in no context with a smaller key."""
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    owner = np.repeat(np.arange(len(contexts)), sizes + 1)
    order = suffix_order(text, SPAN)
    order = order[order + SPAN <= ends[owner[order]]]
    packed = _packed(text)
    differs = np.zeros(max(len(order) - 1, 0), bool)
    for offset in (*range(0, SPAN - 7, 7), SPAN - 7):
        part = packed[order + offset]
        differs |= part[1:] != part[:-1]
    starts = np.flatnonzero(np.concatenate([[True], differs]))
    lowest = np.repeat(np.minimum.reduceat(keys[owner[order]], starts),
                       np.diff(starts, append=len(order)))
    stays = order[keys[owner[order]] == lowest]
    bit = stays - (ends - sizes)[owner[stays]]
    out = np.zeros(len(contexts), np.int64)
    np.bitwise_or.at(out, owner[stays], np.int64(1) << bit)
    return out


def _keepers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reads contexts sorted by anchor and handles whole anchors in chunks of bounded size."""
    held: list[pd.DataFrame] = []
    size = 0

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        contexts = rows["context"].tolist()
        return pd.DataFrame({
            "key": rows["key"].to_numpy(),
            "context": np.array([xxhash.xxh3_64_intdigest(c) for c in contexts], np.uint64)
            .view(np.int64), "mask": kept_spans(contexts, rows["key"].to_numpy())})

    for batch in batches:
        held.append(batch)
        size += int(batch["context"].str.len().sum())
        if size < CHUNK:
            continue
        rows = pd.concat(held)
        last = rows["anchor"].iloc[-1]
        whole = (rows["anchor"] != last).to_numpy()
        if whole.any():
            yield solved(rows[whole])
        held = [rows[~whole]]
        size = int(held[0]["context"].str.len().sum())
    if held and len(rows := pd.concat(held)):
        yield solved(rows)


def _stays(text: bytes, count: int, kept: dict[int, int]) -> int:
    """Bit i says that this document keeps the i-th string of a context that was compared."""
    def code(part: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(part)
        return value - (1 << 64) if value >> 63 else value

    mask = kept.get(code(text))
    if mask is None:  # the strings of frequent anchors are kept one by one
        mask = sum((kept.get(code(text[i:i + SPAN]), 0) & 1) << i for i in range(count))
    return mask


def _cut(parts: int, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """What is left of each document of a part."""
    out = []
    if len(rows):
        part = Part(rows, parts)
        states = part.states(found)
        masks = found[found["answer"].isna()]
        kept: dict[int, dict[int, int]] = {}
        for key, context, mask in zip(masks["key"].tolist(), masks["context"].tolist(),
                                      masks["mask"].tolist(), strict=True):
            kept.setdefault(key, {})[context] = mask
        edges = np.searchsorted(part.doc, np.arange(len(part.docs) + 1)).tolist()
        for (key, text), low, high in zip(part.docs, edges, edges[1:], strict=False):
            first, count, state = (a[low:high] for a in (part.first, part.count, states))
            if not state.any():
                out.append((key, len(text), 0, NOWHERE, NOWHERE, text))
                continue
            gone = state == GONE
            # The strings of these contexts follow each other without a gap.
            starts = [np.repeat(first[gone] - np.cumsum(count[gone]) + count[gone], count[gone])
                      + np.arange(count[gone].sum())]
            for at in np.flatnonzero(state == ASKED).tolist():
                a, n = int(first[at]), int(count[at])
                mask = _stays(text[a:a + n + SPAN - 1], n, kept.get(key, {}))
                if mask != (1 << n) - 1:
                    starts.append(np.array([a + i for i in range(n) if not mask >> i & 1]))
            cut = covered(np.concatenate(starts), SPAN, len(text))
            runs = np.flatnonzero(np.diff(np.concatenate([[0], cut.astype(np.int8), [0]])))
            left = np.frombuffer(text, np.uint8)[~cut].tobytes()
            out.append((key, len(text), int(cut.sum()), runs[::2], runs[1::2] - runs[::2], left))
    return pd.DataFrame(out, columns=["key", "n_bytes", "n_removed", "starts", "lengths", "kept"])


def spread_contexts(contexts: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct contexts with their smallest key: anchor, context, key.

    ``places`` counts the contexts of each anchor (anchor, n, key, at). Those of anchors with more
    than MOST_PLACES are cut into their strings of 50 bytes, each under an anchor of its own. The
    result is partitioned by anchor.
    """
    # Key and place are read too, so that Spark reuses the exchange of the contexts.
    frequent = (places.where((F.col("n") > MOST_PLACES) & F.col("key").isNotNull()
                             & F.col("at").isNotNull())
                .select("anchor", F.lit(True).alias("frequent")))
    strings = F.transform(F.sequence(F.lit(1), F.length("context") - SPAN + 1),
                          lambda i: F.substring("context", i, F.lit(SPAN)))
    return (contexts.join(F.broadcast(frequent), "anchor", "left")
            .select("key", "anchor", "frequent", F.explode_outer(
                F.when(F.col("frequent"), strings).otherwise(F.array("context"))).alias("context"))
            .withColumn("anchor", F.when(F.col("frequent"), F.xxhash64("anchor", "context"))
                        .otherwise(F.col("anchor")))
            .repartition("anchor").groupBy("anchor", "context").agg(F.min("key").alias("key")))


def remove_shared_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, starts, lengths and kept for each row of ``docs``.

    A byte goes if it lies in a string of 50 bytes that also begins in a document with a smaller
    id. Strings are judged on the input and don't cross documents. ``starts`` and ``lengths`` are
    the removed runs, and ``kept`` holds the remaining bytes.

    NULL texts count as empty. NULL ids count as one document that comes first. Rows that share an
    id never cost each other anything. Other columns are not read.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("key"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Parts and tables both grow with the root of the corpus, so messages keep their size.
    parts = max(ceil((size / MESSAGE) ** 0.5), 1)

    def part(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    texts = texts.withColumn("part", part("key")).repartition("part")
    answers = (texts.groupBy("part").applyInPandas(
        lambda key, rows: _announce(parts, key, rows),
        "part int, table int, anchors binary, codes binary, keys binary")
        .groupBy("table").applyInPandas(_answer, "part int, table int, answer binary"))
    # The join on frequent anchors would add this filter on its side only, and the exchange would
    # not be reused.
    around = (texts.groupBy("part").cogroup(answers.groupBy("part"))
              .applyInPandas(lambda rows, found: _around(parts, rows, found),
                             "key long, anchor long, context binary")
              .where("anchor is not null").repartition("anchor"))
    places = around.groupBy("anchor").agg(F.count("*").alias("n"), F.max("key").alias("key"),
                                          F.max(F.length("context")).alias("at"))
    # Only contexts that are cut into strings move again; the others are already in place.
    frequent = places.where((F.col("n") > MOST_PLACES) & F.col("key").isNotNull()
                            & F.col("at").isNotNull())
    marked = around.join(F.broadcast(frequent.select("anchor", F.lit(True).alias("frequent"))),
                         "anchor", "left")
    columns = ["anchor", "context", "key"]
    masks = reduce(DataFrame.union, [
        rows.select(columns).sortWithinPartitions("anchor")
        .mapInPandas(_keepers, "key long, context long, mask long")
        for rows in (marked.where("frequent is null"),
                     spread_contexts(marked.where("frequent").select(columns), places))])
    # Numbers are never NULL here, as pandas would make them floats and round the codes.
    none = F.lit(0).cast("long")
    found = (answers.select("*", none.alias("key"), none.alias("context"), none.alias("mask"))
             .union(masks.select(part("key"), F.lit(0), F.lit(None).cast("binary"), "key",
                                 "context", "mask")))
    cut = texts.groupBy("part").cogroup(found.groupBy("part")).applyInPandas(
        lambda rows, found: _cut(parts, rows, found),
        "key long, n_bytes long, n_removed long, starts array<long>, lengths array<long>,"
        " kept binary")
    return cut.withColumn("doc_id", F.when(F.col("key") != NO_ID, F.col("key"))).select(
        "doc_id", "n_bytes", "n_removed", "starts", "lengths", "kept")
