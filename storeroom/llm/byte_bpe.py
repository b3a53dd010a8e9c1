"""Byte-level BPE encoding and decoding by tree reduction.

Encoding a text is a reduction over a tree: halves are encoded on their own and neighbours are
joined. A join encodes a window around the boundary anew and widens it until the tokens on both
sides of the window are stable. Two neighbouring tokens are stable if their bytes together encode
to just these two. In a vocabulary where every token's bytes encode to that token, a sequence of
pairwise stable tokens is the encoding of its bytes, so tokens outside the window can't change any
more. Long runs without a split point so cost little more than short ones. Decoding concatenates
the tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts split before merging; no token crosses a split.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LEAF_BYTES = 48
NO_RANK = 1 << 40
MOST_CACHED = 400_000  # short pieces, and as many pairs of tokens, that a worker keeps
ROWS = 250  # texts encoded and decoded at once, so that few results are held
LONGEST_CACHED = 64


class Encoder(dict):
    """Tokens of pieces of text; as a mapping, keeps those of short pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.longest: dict[bytes, int] = {}  # length of the longest token by first four bytes
        for token in ranks:
            if len(token) > 3:
                self.longest[token[:4]] = max(len(token), self.longest.get(token[:4], 3))
        self.stable: dict[int, bool] = {}  # by both tokens in one number

    def merged(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank, leftmost first, while any merge; for a few bytes."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        rank = self.ranks.get
        pairs = [rank(piece[i:i + 2], NO_RANK) for i in range(len(piece) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == NO_RANK:
                break
            at = pairs.index(lowest)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], NO_RANK)
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], NO_RANK)
        return [self.ranks[part] for part in parts]

    def window(self, piece: bytes) -> list[int]:
        """The one sequence of pairwise stable tokens: longest token first, else step back.

        A place from which no sequence reaches the end is tried once only, so this takes time in
        proportion to the piece.
        """
        out: list[int] = []
        ends: list[int] = []
        dead: set[int] = set()
        at, size, rank = 0, len(piece), self.ranks.get
        end = min(size, self.longest.get(piece[:4], 3))
        while at < size:
            while end > at:
                token = rank(piece[at:end])
                if token is not None and end not in dead and (
                        not out or self.is_stable(out[-1], token)):
                    break
                end -= 1
            if end > at:
                out.append(token)
                ends.append(at)
                at = end
                end = min(size, at + self.longest.get(piece[at:at + 4], 3))
            else:
                dead.add(at)
                out.pop()
                at, end = ends.pop(), at - 1
        return out

    def is_stable(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        known = self.stable.get(pair)
        if known is None:
            if len(self.stable) >= MOST_CACHED:
                self.stable.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self.stable[pair] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the joined bytes from the encodings of both sides."""
        if not left or not right:
            return left or right
        if self.is_stable(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            window = left[-before:] + right[:after]
            middle = self.window(b"".join(map(self.tokens.__getitem__, window)))
            ok_left = before >= len(left) or self.is_stable(left[-before - 1], middle[0])
            ok_right = after >= len(right) or self.is_stable(middle[-1], right[after])
            if ok_left and ok_right:
                return left[:len(left) - min(before, len(left))] + middle + right[after:]
            before += 0 if ok_left else before
            after += 0 if ok_right else after

    def reduced(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self.merged(piece)
        half = len(piece) // 2
        return self.join(self.reduced(piece[:half]), self.reduced(piece[half:]))

    def __missing__(self, piece: str) -> bytes:
        """The piece's tokens as packed 32-bit integers."""
        raw = piece.encode("utf-8", "replace")
        out = np.array([self.ranks[raw]] if raw in self.ranks else self.reduced(raw),
                       np.int32).tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= MOST_CACHED:
                self.clear()
            self[piece] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text",
                 tokens: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text as array<int>; NULL and empty texts have none.

    Special tokens are plain text here. The vocabulary file is read once on the driver and
    broadcast; its size doesn't depend on the data. A column named like ``tokens`` is replaced,
    all others stay, repeated rows included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn(tokens, encode(F.col(text)))


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text",
                      tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """Add both the token ids of each whole text and the bytes that they stand for.

    The columns are those of ``encode_texts`` and ``decode_tokens``. One Python worker makes both,
    so the ids cross to Python and back once and the vocabulary is held once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("tokens array<int>, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for texts in batches:
            for start in range(0, len(texts), ROWS):
                ids = [encoder.encode(t or "") for t in texts.iloc[start:start + ROWS]]
                yield pd.DataFrame({"tokens": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series(map(encoder.decode, ids), dtype=object)})

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (tokens, decoded)]
    return (docs.select(*others, both(F.col(text)).alias("_both"))
            .select(*others, F.col("_both.tokens").alias(tokens),
                    F.col("_both.decoded").alias(decoded)))


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens: str = "tokens",
                  decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, as binary; NULL gives empty bytes.

    An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            table[rank] = token
        for rows in batches:
            yield pd.Series([b"" if ids is None else b"".join(map(table.__getitem__, ids.tolist()))
                             for ids in rows], dtype=object)

    return encoded.withColumn(decoded, decode(F.col(tokens)))
