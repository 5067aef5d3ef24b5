"""Dealing documents into shards of near-equal size.

Documents of equal text form a group that stays together. The groups, in the
order of their text's hash, are cut into contiguous shards whose largest is as
small as possible: a binary search finds the smallest capacity at which filling
shard after shard needs no more than the shards there are, and the cuts follow
from that filling.

The driver never holds the groups. It starts from sums over ranges of the hash
and asks Spark for finer sums only where a cut can fall.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.llm.tables import stored

COARSE_BITS = 14
FINER_BITS = 8
HASH_BITS = 64
ROWS_PER_LANE = 50_000


def fill(ends: np.ndarray, solid: np.ndarray, capacity: int, shards: int, free: bool) -> list[int]:
    """Where each shard ends if each takes all it can hold, in bytes from the start.

    ``ends`` are the running sums of the ranges. With ``free``, ranges that are
    not ``solid`` may be cut at any byte; else no range is cut.
    """
    at, cuts = 0, []
    for _ in range(shards):
        limit = at + capacity
        i = int(np.searchsorted(ends, limit, side="right"))
        whole = int(ends[i - 1]) if i else 0
        at = limit if free and i < len(ends) and not solid[i] else max(at, whole)
        cuts.append(min(at, int(ends[-1])))
    return cuts


def smallest_capacity(ends: np.ndarray, solid: np.ndarray, shards: int, free: bool) -> int:
    """Binary search for the smallest capacity that lets ``shards`` shards hold everything."""
    low, high = 0, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fill(ends, solid, middle, shards, free)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def range_sums(groups: DataFrame, bits: int) -> dict[int, tuple[int, int]]:
    """Bytes and number of groups for each value of the hash's leading ``bits``."""
    lead = F.shiftright("text_hash", HASH_BITS - bits) if bits < HASH_BITS else F.col("text_hash")
    rows = groups.groupBy(lead.alias("lead")).agg(F.sum("bytes").alias("b"), F.count(F.lit(1)).alias("n")).collect()
    return {r.lead: (r.b, r.n) for r in rows}


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The last hash value of each shard but the last, so that the largest shard is as small as possible."""
    cells = [(lead, COARSE_BITS, b, n) for lead, (b, n) in sorted(range_sums(groups, COARSE_BITS).items())]
    while cells:
        ends = np.cumsum([c[2] for c in cells], dtype=np.int64)
        solid = np.array([c[3] == 1 or c[1] == HASH_BITS for c in cells])
        high = smallest_capacity(ends, solid, shards, free=False)
        low = smallest_capacity(ends, solid, shards, free=True)
        earliest = fill(ends, solid, low, shards, free=False)
        latest = fill(ends, solid, high, shards, free=True)
        open_cells: dict[int, set[int]] = {}
        if low < high:
            for a, b in zip(earliest, latest, strict=True):
                first, last = np.searchsorted(ends, a, side="right"), np.searchsorted(ends, b, side="left")
                for i in range(int(first), min(int(last), len(cells) - 1) + 1):
                    if not solid[i]:
                        open_cells.setdefault(cells[i][1], set()).add(cells[i][0])
        if not open_cells:
            filled = fill(ends, solid, high, shards, free=False)
            return [_last_hash(cells[bisect_right(ends.tolist(), end) - 1]) for end in filled[:-1] if end < ends[-1]]
        finer = []
        for bits, leads in open_cells.items():
            chosen = groups.where(F.shiftright("text_hash", HASH_BITS - bits).isin(sorted(leads)))
            more = min(HASH_BITS, bits + FINER_BITS)
            finer += [(lead, more, b, n) for lead, (b, n) in range_sums(chosen, more).items()]
        kept = [c for c in cells if c[0] not in open_cells.get(c[1], ())]
        cells = sorted(kept + finer, key=_last_hash)
    return []


def _last_hash(cell: tuple[int, int, int, int]) -> int:
    lead, bits = cell[:2]
    return ((lead + 1) << (HASH_BITS - bits)) - 1


def shard_of(groups: DataFrame, shards: int) -> Column:
    """The shard of each ``text_hash``.

    A group heavier than an even share of what is left fills a shard alone, so
    that it does not widen the others; there are fewer of those than shards.
    """
    heaviest = groups.orderBy(F.desc("bytes"), "text_hash").limit(shards).collect()
    rest = groups.agg(F.sum("bytes")).first()[0] or 0
    alone: list[int] = []
    for row in heaviest:
        if shards - len(alone) > 1 and row.bytes * (shards - len(alone)) > rest:
            alone.append(row.text_hash)
            rest -= row.bytes
    others = groups.where(~F.col("text_hash").isin(alone)) if alone else groups
    shard = F.lit(len(alone))
    for cut in minimax_cuts(others, shards - len(alone)):
        shard = shard + (F.col("text_hash") > cut).cast("int")
    for i, text_hash in enumerate(alone):
        shard = F.when(F.col("text_hash") == text_hash, i).otherwise(shard)
    return shard


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Give every document a shard and a slot in it (0, 1, ... without gaps).

    A document's size is its text's UTF-8 bytes plus 8; a null text has none and
    is grouped with the empty ones. Repeated ids and rows each get a slot.
    Slots are numbered in lanes of each shard, so that no task orders a shard.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "document_sizes",
    )
    groups = stored(sized.groupBy("text_hash").agg(F.sum("size").alias("bytes")), "text_groups")
    lanes = max(16, sized.count() // ROWS_PER_LANE)
    dealt = sized.withColumn("shard", shard_of(groups, shards)).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(lanes))
    )
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "lane")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc_id", "text_hash"))
    return (
        dealt.withColumn("place", place)
        .join(starts, ["shard", "lane"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            F.col("shard").cast("int").alias("shard"),
            (F.col("start") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
