"""Words of texts as 64-bit codes, for operators that compare word sequences in numpy.

Texts come as UTF-8 bytes, so a word is a run of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

MOST_CACHED = 100_000  # words whose codes one Python worker keeps
ODD = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


class WordCodes(dict):
    """Code of each word; forgets all when full, so that memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_CACHED:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def few_at_once(batches: Iterator[pd.DataFrame], most: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at most ``most``, so that what is made of them stays small."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), most):
            yield batch.iloc[start:start + most]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of each run of ``size`` neighbouring items; none if there are fewer items."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Powers of two are combined, so a window of 20 takes 6 passes instead of 19.
    out, done, block, width, factor = None, 0, codes, 1, ODD
    while True:
        if size & width:
            piece = block[done:done + n]
            out = piece.copy() if out is None else out * np.uint64(factor) + piece
            done += width
        if width * 2 > size:
            return scramble(out)
        block = block[:-width] * np.uint64(factor) + block[width:]
        width, factor = width * 2, factor * factor & MASK


def anchor_places(codes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring codes, the place of its smallest, leftmost if tied.

    Equal runs have their anchor at the same place within the run, wherever they stand, so two
    texts can share a run only if they share its anchor.
    """
    if len(codes) < width:
        return np.empty(0, np.int64)
    low = (codes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(codes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[:size - width], low[width - size:])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def tag_places(places: np.ndarray, text: bytes) -> np.ndarray:
    """Places in a text, marked with its hash, for rows that may share their id with other texts."""
    return places.astype(np.int64) | (xxhash.xxh32_intdigest(text) >> 1) << 32


def own_places(tagged: np.ndarray | None, text: bytes) -> np.ndarray:
    """The places that were tagged for this text."""
    if tagged is None:
        return np.empty(0, np.int64)
    return tagged[tagged >> 32 == xxhash.xxh32_intdigest(text) >> 1] & 0xFFFFFFFF


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a window of ``size`` places that begins at a start."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:-1]) > 0
