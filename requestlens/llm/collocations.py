"""Phrases whose words belong together, mined from whole documents per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.llm.tables import stored

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
SLICE_BYTES = 4_000_000  # text handled at once in a task
RANGE_BITS = 16  # hashes are counted in ranges of this size


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts of a batch, in slices of bounded text (a longer text comes alone)."""
    langs, texts = batch.column("lang"), batch.column("text")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        reached = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right"))
        stop = max(reached, start + 1)
        yield langs.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def _hashes(values: pa.Array) -> np.ndarray:
    texts = values.to_numpy(zero_copy_only=False).astype(object)
    return pd.util.hash_array(texts, categorize=False) if len(texts) else np.zeros(0, np.uint64)


class _Words:
    """The words of some texts in order, as codes into a vocabulary, and which of them go on in the same piece."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        pieces = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]+", " \n ")
        lists = pc.split_pattern(pc.replace_substring(pieces, "\t", " "), " ")
        words, text = lists.flatten(), pc.list_parent_indices(lists)
        filled = pc.not_equal(words, "")
        words, text = words.filter(filled).dictionary_encode(), text.filter(filled).to_numpy()
        known = langs.dictionary_encode()
        self.langs, self.vocabulary = known.dictionary, words.dictionary
        codes = words.indices.to_numpy()
        cut = codes == pc.index(self.vocabulary, "\n").as_py()
        goes_on = np.zeros(len(codes), bool)
        goes_on[:-1] = ~cut[1:] & (text[1:] == text[:-1])
        self.codes, self.goes_on = codes[~cut], goes_on[~cut]
        self.lang = known.indices.to_numpy()[text[~cut]]

    def runs(self, frequent: np.ndarray | None, bits: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts and hashes of the runs of 2, 3, ... ``longest`` words whose shorter runs may all be frequent.

        ``frequent`` is a bitmap over the hashes; without one, runs of two words are as far as it goes.
        """
        words = _hashes(self.vocabulary)
        mixed, follows = _hashes(self.langs)[self.lang] + words[self.codes], self.goes_on
        for size in range(2, longest + 1):
            starts = np.flatnonzero(follows)
            mixed[starts] = mixed[starts] * np.uint64(0x9E3779B97F4A7C15) + words[self.codes[starts + size - 1]]
            bucket = ((mixed[starts] ^ (mixed[starts] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(np.int64)
            yield starts, bucket
            if frequent is not None:
                kept = np.zeros(len(follows) + 1, bool)
                kept[starts] = frequent[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1
                follows = kept[:-1] & kept[1:]


def _run_counts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None, bits: int, size: int) -> Iterator[pa.RecordBatch]:
    """How often each hash of a run of ``size`` words occurs: places in a range of hashes, and counts up to 255."""
    for batch in batches:
        for langs, texts in _slices(batch):
            *_, (_, bucket) = _Words(langs, texts).runs(frequent, bits, size)
            bucket, count = np.unique(bucket, return_counts=True)
            number, first = np.unique(bucket >> RANGE_BITS, return_index=True)
            ends = np.append(first, len(bucket)).astype(np.int32)
            places = pa.py_buffer((bucket & (1 << RANGE_BITS) - 1).astype(np.uint16)), pa.py_buffer(np.minimum(count, 255).astype(np.uint8))
            yield pa.RecordBatch.from_arrays([
                pa.array(number.astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(number), [None, pa.py_buffer(2 * ends), places[0]]),
                pa.Array.from_buffers(pa.binary(), len(number), [None, pa.py_buffer(ends), places[1]]),
            ], ["number", "places", "counts"])


def _frequent_places(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """A bitmap of each range of hashes, telling which occur ``least`` times or more (above 255: 255 times)."""
    enough, totals = min(least, 255), {}
    for batch in batches:
        for number, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
            total = totals.setdefault(number, np.zeros(1 << RANGE_BITS, np.uint8))
            at = np.frombuffer(places, np.uint16)
            total[at] = np.minimum(total[at].astype(np.uint16) + np.frombuffer(counts, np.uint8), enough)
    for number, total in totals.items():
        if (total == enough).any():
            bits = np.packbits(total == enough, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits])], ["number", "bits"])


def _frequent_runs(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bitmap of the hashes of runs of two and three words that may occur ``least`` times or more."""
    context, frequent = texts.sparkSession.sparkContext, np.zeros(1 << bits - 3, np.uint8)
    for size in (2, 3):
        known = context.broadcast(frequent) if size > 2 else None
        counts = texts.mapInArrow(
            lambda batches: _run_counts(batches, known and known.value, bits, size), "number int, places binary, counts binary"
        )
        found = counts.repartition("number").mapInArrow(lambda batches: _frequent_places(batches, least), "number int, bits binary")
        more = frequent.copy()
        for row in found.toLocalIterator():
            start = row.number << RANGE_BITS - 3
            more[start : start + (1 << RANGE_BITS - 3)] |= np.frombuffer(row.bits, np.uint8)
        frequent = more
        if known:
            known.destroy()
    return frequent


def _window_counts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of the windows of up to four words that start at each word, padded with nulls.

    A window ends with its piece, and before a word that makes it too rare.
    """
    for batch in batches:
        for langs, texts in _slices(batch):
            found = _Words(langs, texts)
            size = len(found.vocabulary) + 1
            columns, key = [found.codes], found.lang.astype(np.int64) * size + found.codes + 1
            for lead, (starts, bucket) in enumerate(found.runs(frequent, bits, LONGEST), 1):
                if lead < LONGEST - 1:
                    starts = starts[(frequent[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)]
                column = np.full(len(found.codes), -1, np.int32)
                column[starts] = found.codes[starts + lead]  # the word that many places ahead
                key = np.unique(key, return_inverse=True)[1] * size + column + 1
                columns.append(column)
            _, first, count = np.unique(key, return_index=True, return_counts=True)
            words = [found.vocabulary.take(pa.array(c[first], mask=c[first] < 0)) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [found.langs.take(pa.array(found.lang[first])), *words, pa.array(count.astype(np.int64))], ["lang", *WORDS, "n"]
            )


def phrase_counts(documents: DataFrame, least: int = 30, filter_bits: int = 28) -> DataFrame:
    """``lang``, ``words`` and ``n`` of every phrase of up to four words found at least ``least`` times; all words for an empty phrase.

    Only the longest window at each word is counted, padded at the end of its
    piece. ROLLUP then sums the windows to the counts of their first three, two
    and one words. Windows are cut before two or three words that are too rare
    together for any phrase to hold; a bitmap of fixed size, 32 MB by default, tells
    which. Runs that share a bit only leave some windows longer, and change no count.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_runs(texts, least, filter_bits))
    schema = f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long"
    windows = texts.mapInArrow(lambda batches: _window_counts(batches, frequent.value, filter_bits), schema)
    longest = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), *[F.grouping(w).alias(f"no_{w}") for w in ("lang", *WORDS)])
    size = sum((1 - F.col(f"no_{w}") for w in WORDS), F.lit(0))
    phrase = F.array_compact(F.array(*WORDS))
    whole = (F.col("no_lang") == 0) & (F.size(phrase) == size) & ((F.col("n") >= least) | (size == 0))
    return sums.where(whole).select("lang", phrase.alias("words"), "n")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def mine_collocations(
    documents: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80, filter_bits: int = 28
) -> DataFrame:
    """The phrases of two to four words, per language, whose parts are found together most of the time.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and ``r``
    times, fit least; its score is 2,000,000 a / (l + r), rounded down. Phrases
    found mostly inside one longer phrase are dropped. The best ``top`` of each
    language are returned. Null texts are empty and null languages ``und``;
    repeated rows count each; an empty table gives no rows.
    """
    counts = stored(phrase_counts(documents, least, filter_bits), "phrase_counts")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cut, size = F.col("k"), F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"head": F.slice("words", F.lit(1), cut), "tail": F.slice("words", cut + 1, size - cut)})
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("n").alias(name)).hint("merge"), ["lang", part])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("words"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer.hint("merge"), ["lang", "words"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered_percent)
    ).select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.*")

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # most fall out before a language meets in one task
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    words = counts.where(F.size("words") == 0).select("lang", "n")
    return kept.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
