"""Byte-level BPE encoding and decoding.

The split pattern cuts a text into pieces; in each, neighbouring parts are
merged by lowest rank, leftmost first. Waiting merges lie in buckets, one per
rank, and a two-level bitmap of the ranks finds the next one. The parts form a
linked list, and entries whose parts have changed since are skipped, so a piece
of any length takes time in proportion to its merges.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space, which \s means in the pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Letters that the pattern never parts.
LATIN_WORD = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"
CACHED = 1_000_000
LONGEST_KEPT = 32  # characters of a chunk; with that bound, full caches take under 400 MB
WORD_BITS = 8


class RankQueue:
    """Positions waiting to be merged, by rank."""

    def __init__(self) -> None:
        self.words = 0  # bit w is set if some rank in word w has entries
        self.ranks: dict[int, int] = {}
        self.buckets: dict[int, list[tuple[int, int, int]]] = {}

    def push(self, rank: int, entry: tuple[int, int, int]) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, entry)
            return
        self.buckets[rank] = [entry]
        word = rank >> WORD_BITS
        self.ranks[word] = self.ranks.get(word, 0) | 1 << (rank & (1 << WORD_BITS) - 1)
        self.words |= 1 << word

    def pop(self) -> tuple[int, int, int]:
        """The leftmost entry of the lowest rank."""
        word = (self.words & -self.words).bit_length() - 1
        bits = self.ranks[word]
        bucket = self.buckets[(word << WORD_BITS) + (bits & -bits).bit_length() - 1]
        entry = heappop(bucket)
        if not bucket:
            self.ranks[word] = bits = bits & (bits - 1)
            if not bits:
                self.words ^= 1 << word
        return entry


class ByteBPE(dict):
    """Encoder and decoder for one table of ranks; as a dict, it keeps the ids of short chunks it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import re

        import regex

        super().__init__()
        self.ids = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.digits = {i: str(i) for i in self.tokens}
        self.split = regex.compile(pattern).findall
        # Where the pattern is the usual one, no match crosses from text into white space, so chunks stand alone.
        self.chunks = re.compile(CHUNK).findall if pattern == PATTERN else lambda text: [text]
        self.latin = re.compile(LATIN_WORD if pattern == PATTERN else r"(?!)").fullmatch

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece."""
        ids = self.ids
        if piece in ids:
            return (ids[piece],)
        n = len(piece)
        end = list(range(1, n + 1))  # where the part that begins here ends; 0: merged away
        before = list(range(-1, n))
        queue = RankQueue()
        for i in range(n - 1):
            if (rank := ids.get(piece[i : i + 2])) is not None:
                queue.push(rank, (i, i + 1, i + 2))
        while queue.words:
            left, middle, right = queue.pop()
            if end[left] != middle or end[middle] != right:
                continue
            end[left], end[middle] = right, 0
            if right < n:
                before[right] = left
                if (rank := ids.get(piece[left : end[right]])) is not None:
                    queue.push(rank, (left, right, end[right]))
            if left and (rank := ids.get(piece[before[left] : right])) is not None:
                queue.push(rank, (before[left], left, right))
        parts, at = [], 0
        while at < n:
            parts.append(ids[piece[at : end[at]]])
            at = end[at]
        return tuple(parts)

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        if self.latin(chunk):  # one piece
            ids = self.merge(chunk.encode("utf-8"))
        else:
            ids = tuple(chain.from_iterable(map(self.piece, self.split(chunk))))
        if len(chunk) <= LONGEST_KEPT and len(self) < CACHED:
            self[chunk] = ids
        return ids

    def piece(self, piece: str) -> tuple[int, ...]:
        """The ids of one match of the pattern; those of Latin words are kept under the chunk they are."""
        return self[piece] if self.latin(piece) else self.merge(piece.encode("utf-8"))

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.chunks(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def load(path: str) -> ByteBPE:
    """The codec of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return ByteBPE({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(text: Column | str, ranks: str | None = None) -> Column:
    """The token ids of a text column, ``array<int>``; a null or empty text has none."""
    path = ranks or default_ranks()

    @pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        codec = load(path)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column | str, ranks: str | None = None) -> Column:
    """The bytes that token ids stand for; null ids give none."""
    path = ranks or default_ranks()

    @pandas_udf("binary")
    def decoded(arrays: pd.Series) -> pd.Series:
        codec = load(path)
        return pd.Series([b"" if a is None else codec.decode(a) for a in arrays], dtype=object)

    return decoded(ids)


def ids_and_text_digests(ids: Column | str, ranks: str | None = None) -> Column:
    """Of token ids: their number, the SHA-256 of them as text, and that of the bytes they decode to."""
    path = ranks or default_ranks()

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(arrays: pd.Series) -> pd.DataFrame:
        codec, sha = load(path), hashlib.sha256
        rows = [
            (len(a), sha(",".join(map(codec.digits.__getitem__, a.tolist())).encode()).hexdigest(), sha(codec.decode(a)).hexdigest())
            for a in arrays
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(ids)


def encoding_round_trip(documents: DataFrame) -> DataFrame:
    """Encode every document and decode it again; digests of both, one row per document."""
    found = documents.select("doc_id", ids_and_text_digests(encode("text")).alias("found"))
    return found.select("doc_id", F.col("found.n_tokens"), F.col("found.ids_sha256"), F.col("found.decoded_sha256"))
