"""Groups of near copies: an exact similarity join of documents by their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
``SIMILAR`` percent. The join is size-aware. Small sets are joined on subsets: two similar sets of
which the larger has n shingles have a subset of ceil(0.8 n) in common. Large sets are joined
through inverted lists of their rarest shingles, one of which any similar set must hold. The size
at which the join changes over is the one of least cost, counted from the data.

Documents of equal sets are linked by a hash of the set, and only the one of smallest id is compared
with others. A list of near copies isn't expanded into all pairs. Its members are first compared
with one of them. Members that this puts into one component need no further comparison, so only
pairs between components follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb
from zlib import compress, decompress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeroom.llm.components import connected_components
from storeroom.llm.words import ODD, WordCodes, few_at_once, scramble, window_codes

SHINGLE = 5  # words
SIMILAR = 80  # percent
CELL_BITS = 21  # shingles share this many counters, whatever the size of the corpus
SLICES = 64
STEPS = 16  # in which counters are told apart, per octave
LARGEST_SMALL = 16  # sizes above this have too many subsets at any cost
BITMAP = 1024  # bits; a shingle flips one of them
FILTER_BITS = 23  # of the filter of ids whose texts are compared, 1 MB
NO_ID = -(1 << 63)  # stands for a NULL id


def shingles(text: bytes, coder: WordCodes) -> np.ndarray:
    """Sorted codes of a text's distinct shingles; a shorter text is one shingle, '' is none."""
    codes = coder.of(text.lower().split())  # bytes: only A-Z change
    return np.unique(window_codes(codes, min(SHINGLE, max(len(codes), 1))))


def needed(size: int) -> int:
    """Shingles that a set has in common with any similar set that isn't larger."""
    return -(-SIMILAR * size // 100)


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set sizes, bitmaps and the small sets themselves; at the end, counters of all shingles."""
    coder, counts = WordCodes(), np.zeros(1 << CELL_BITS, np.uint32)
    for batch in few_at_once(batches):
        sets = [shingles(text, coder) for text in batch["text"]]
        for codes in sets:  # in place, as a table of new counts would take 16 MB for each batch
            np.add.at(counts, (codes >> np.uint64(64 - CELL_BITS)).view(np.int64), np.uint32(1))
        yield pd.DataFrame({
            "key": batch["key"], "n": [len(s) for s in sets], "slice": None, "counts": None,
            "equal": [xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in sets],
            "bits": [np.packbits(np.bincount(s & np.uint64(BITMAP - 1), minlength=BITMAP)
                                 .astype(np.uint8) & 1).view(np.int64) for s in sets],
            "small": [s.view(np.int64) if 0 < len(s) <= LARGEST_SMALL else None for s in sets]})
    yield pd.DataFrame({
        "key": None, "n": None, "equal": None, "small": None, "bits": None,
        "slice": range(SLICES),
        "counts": [compress(part.tobytes(), 1) for part in np.split(counts, SLICES)]})


def _rarity(profile: DataFrame) -> np.ndarray:
    """Every counter's total in steps of a sixteenth of an octave: 2 MB at any size of the corpus.

    Rare shingles that share a counter add up to much the same total everywhere, so coarse steps
    would hide the frequent ones among them.
    """
    def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(decompress(c), np.uint32).astype(np.int64)
                     for c in rows["counts"])
        steps = np.minimum(np.round(STEPS * np.log2(counts + 1)), 255).astype(np.uint8)
        return pd.DataFrame([{"slice": key[0], "counts": steps.tobytes()}])

    rows = (profile.where("slice is not null").select("slice", "counts").groupBy("slice")
            .applyInPandas(total, "slice int, counts binary").orderBy("slice").collect())
    return np.frombuffer(b"".join(bytes(r["counts"]) for r in rows), np.uint8) if rows else (
        np.zeros(1 << CELL_BITS, np.uint8))


def rare_first(codes: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The codes in one order for all sets, by counter and then by code."""
    level = rarity[codes >> np.uint64(64 - CELL_BITS)].astype(np.uint64)
    return codes[np.argsort(level << np.uint64(56) | codes >> np.uint64(8), kind="stable")]


def subset_keys(codes: np.ndarray) -> list[int]:
    """A key for each subset that a similar set of any size from this one up could share."""
    size, keys = len(codes), []
    for part in sorted({needed(n) for n in range(size, 100 * size // SIMILAR + 1)} | {size}):
        if needed(size) <= part <= size:
            picked = np.array(list(combinations(range(size), part)))
            keys.append(scramble(codes[picked].sum(axis=1) * np.uint64(ODD) + np.uint64(part)))
    return np.concatenate(keys)


def _boundary(profile: DataFrame, rarity: np.ndarray) -> int:
    """Largest size of small sets: where subsets cost less than reading the inverted lists."""
    def costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for small in batch["small"]:
                codes, size = small.view(np.uint64), len(small)
                lists = rare_first(codes, rarity)[:size - needed(size) + 1]
                level = rarity[lists >> np.uint64(64 - CELL_BITS)].astype(float)
                rows.append((size, float(sum(comb(size, k) for k in range(needed(size), size + 1))),
                             float((2.0 ** (level / STEPS)).sum())))
            yield pd.DataFrame(rows, columns=["n", "subsets", "lists"])

    found = (profile.where("small is not null").select("small")
             .mapInPandas(costs, "n int, subsets double, lists double")
             .groupBy("n").agg(F.sum("subsets").alias("subsets"), F.sum("lists").alias("lists"))
             .orderBy("n").collect())
    saved, best, boundary = 0.0, 0.0, 0
    for row in found:
        saved += row["lists"] - row["subsets"]
        if saved > best:
            best, boundary = saved, row["n"]
    return boundary


def _may_link() -> Column:
    """Whether sizes and bitmaps of two sets, (n, bits_a) and (m, bits_b), allow a link.

    Sets of n and m shingles that link differ in at most (n + m) / 9 of them, and their bitmaps
    differ in no more bits than the sets in shingles.
    """
    flips = sum(F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i]))
                for i in range(BITMAP // 64))
    return (F.expr(f"100 * least(n, m) >= {SIMILAR} * greatest(n, m)")
            & ((100 + SIMILAR) * flips <= (100 - SIMILAR) * (F.col("n") + F.col("m"))))


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most rows whose key isn't among the ids.

    A filter of fixed size keeps rows from the shuffle of the join that follows. It passes every id
    asked for, and more of the others the more ids there are.
    """
    def cell(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS))

    rows = (ids.select(cell("id").alias("cell")).groupBy(F.expr("cell div 32768").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("cell") % 32768).alias("bits")).collect())
    table = np.zeros((1 << FILTER_BITS) // 32768 * 4096, np.uint8)
    for row in rows:
        table[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def wanted(cells: pd.Series) -> pd.Series:
        at = cells.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return texts.where(wanted(cell("key")))


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose documents link."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, last, one = WordCodes(), None, np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, one = a, shingles(a, coder)
                two = shingles(b, coder)
                both = len(np.intersect1d(one, two, assume_unique=True))
                links.append(100 * both >= SIMILAR * (len(one) + len(two) - both) > 0)
            yield batch.loc[links, ["a", "b"]]

    pairs = pairs.distinct().checkpoint()
    texts = _with_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    with_b = pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return (with_b.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own included. Texts are
    lower-cased (A-Z only) and cut into words at ASCII white space; fewer than five words are one
    shingle. NULL texts and texts without words have no shingle and link with nothing. Rows that
    share an id are versions of one document: it has the links of all of them. NULL ids count as
    one document, whose row has a NULL component unless it is linked. Other columns are not read.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("key"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    profile = texts.mapInPandas(
        _profile, "key long, n int, equal long, small array<long>, bits array<long>, slice int,"
                  " counts binary").checkpoint()
    rarity = _rarity(profile)
    boundary = _boundary(profile, rarity)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = WordCodes()
        for batch in few_at_once(batches):
            keys, ids = [], []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                codes = shingles(text, coder)
                size, parts = len(codes), []
                if 0 < size <= boundary:
                    parts.append(subset_keys(codes))
                if size and size >= needed(boundary + 1):  # a larger set may be similar
                    parts.append(rare_first(codes, shared.value)[:size - needed(size) + 1])
                for part in parts:
                    keys.append(part.view(np.int64))
                    ids.append(np.full(len(part), key, np.int64))
            if keys:
                yield pd.DataFrame({"list": np.concatenate(keys), "doc": np.concatenate(ids)})

    members = Window.partitionBy("list")
    lists = (texts.mapInPandas(postings, "list long, doc long")
             .select("list", "doc", F.min("doc").over(members).alias("head"),
                     F.count("*").over(members).alias("docs"))
             .where("docs > 1").select("list", "doc", "head").checkpoint())
    # An id has a set for each of its different texts. Equal sets are in the same lists, so the
    # smallest id of each stands for all, and the head of a list is one of these.
    alike = (profile.where("n > 0").select("key", "n", "equal", "bits")
             .withColumn("first", F.min("key").over(Window.partitionBy("equal", "n"))))
    copies = alike.where("key <> first").select(F.col("key").alias("a"), F.col("first").alias("b"))
    sets = alike.where("key = first").select("key", "n", "bits").repartition("key").distinct()
    first = (lists.where("doc <> head").select(F.col("head").alias("a"), F.col("doc").alias("b"))
             .distinct().join(sets.toDF("b", "m", "bits_b"), "b")
             .join(sets.toDF("a", "n", "bits_a"), "a").where(_may_link()).select("a", "b"))
    links = copies.union(_similar_pairs(first, texts)).checkpoint()
    groups = connected_components(links)

    # Lists whose members are in several components still hold pairs to compare. Bitmaps go with
    # the members, so that pairs which can't link are never written.
    named = (lists.join(sets.select(F.col("key").alias("doc")), "doc", "left_semi")
             .join(groups, F.col("doc") == F.col("node"), "left")
             .select("list", "doc", "head", F.coalesce("component", "doc").alias("part")))
    open_ = (named.groupBy("list").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low <> high").select("list"))
    rest = (named.join(open_, "list").where("doc <> head")
            .join(sets.toDF("doc", "n", "bits"), "doc")
            .select("list", F.struct("doc", "part", "n", "bits").alias("member")))
    # Both sides only rename the same struct, so Spark writes the members once.
    pairs = (rest.toDF("list", "one").join(rest.toDF("list", "two"), "list")
             .where("one.doc < two.doc and one.part <> two.part")
             .select(F.col("one.doc").alias("a"), F.col("one.n").alias("n"),
                     F.col("one.bits").alias("bits_a"), F.col("two.doc").alias("b"),
                     F.col("two.n").alias("m"), F.col("two.bits").alias("bits_b"))
             .where(_may_link()).select("a", "b"))
    links = links.union(_similar_pairs(pairs, texts))
    groups = connected_components(links)
    return (profile.where("n is not null").join(groups, F.col("key") == F.col("node"), "left")
            .select(F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"),
                    F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "key").alias("component_id"))
            .withColumn("component_id", F.when(F.col("component_id") != NO_ID,
                                               F.col("component_id"))))
