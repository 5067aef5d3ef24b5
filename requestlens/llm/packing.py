"""Packing tokenized documents into training sequences of a fixed length.

Bounded-space best fit: documents are placed as they stream by, each into the
open sequence with the least room that still holds it. Only so many sequences
are open at a time; when one more is needed, the fullest closes. Each task packs
the documents it reads, so tokens never pass through a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_CACHE = 400_000
LONGEST_KEPT = 64  # bytes
LAST_LATIN = "\u017f"
SEQUENCES_PER_TASK = 33  # bits

PACKED_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, tokens binary, sequence_id bigint, offset bigint"
)


class OpenSequences:
    """The open sequences, found by their free space through a bitset."""

    def __init__(self, capacity: int, most_open: int, first_id: int = 0):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.free_sizes = 0  # bit f is set if an open sequence has f places left
        self.by_free: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        waiting = self.by_free[free]
        sequence = waiting.pop()
        if not waiting:
            self.free_sizes ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and the piece's offset there."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.open == self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free.setdefault(left, []).append(sequence)
            self.free_sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokens(dict):
    """Token ids of white-space-free chunks, as little-endian 32-bit integers; the first short ones seen are kept."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()

    def whole(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word(self, letters: str) -> bytes:
        """The ids of one word. Latin letters are one pre-token, so only the merges are left to do."""
        lower = letters.lower()
        if not lower.isalpha() or max(lower) > LAST_LATIN:
            return self.whole(letters)
        if not lower.isascii():
            lower = lower.encode("utf-8").decode("latin-1").translate(self.letters)
        return b"".join(token.id.to_bytes(4, "little") for token in self.merge(lower))

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8")
        letters = text.rstrip(".,;:!?&$#%*|")
        if letters.isalpha():
            found = self.word(letters)
            if len(letters) < len(text):
                found += self[text[len(letters) :].encode()]
        else:
            found = self.whole(text)
        if len(chunk) <= LONGEST_KEPT and len(self) < WORD_CACHE:
            self[chunk] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a text. The tokenizer drops white space and never joins what it parts,
        so chunks can be looked up one by one; only its special tokens need the text as it is."""
        if b"<|" in text:
            return self.whole(text.decode("utf-8"))
        return b"".join(map(self.__getitem__, (text.lower() if text.isascii() else text).split()))


@cache
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    most_open: int = 64,
) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack it into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose pre-tokens are lower-cased and free of white space; by
    default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``. Only documents longer than a sequence are cut, into full
    pieces and a last shorter one. One row per piece: its place in the document and in its sequence, and its
    ``tokens`` as little-endian unsigned 32-bit integers. A null text counts as empty and gives its end token
    alone; repeated rows are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        + [("tokens", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(path)
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << SEQUENCES_PER_TASK)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = words.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, part, *sequences.place(length)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(pack, PACKED_SCHEMA)


def packed_sequences(documents: DataFrame) -> DataFrame:
    """The packing of all documents, with a checksum in place of the tokens."""
    return pack_documents(documents).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
