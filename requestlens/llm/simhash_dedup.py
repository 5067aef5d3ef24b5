"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Each fingerprint bit is given a non-zero vector of ``radius + 1`` bits. For each
non-zero vector v there is a table that keeps the fingerprint bits whose vector
has an odd product with v. Up to ``radius`` differing bits always leave some v
that is orthogonal to all of theirs; in that table both fingerprints are equal.
So every pair within the radius meets in some table, without exception.

The fingerprints of a bucket are compared exactly, and each is linked to the
smallest one of its group there, so a bucket costs rows in proportion to its
size, not to its pairs. In a crowded bucket, two members are linked where their
surroundings of half the radius share a point. Only the bits that the table
leaves out can differ there, so the rows of each member stay bounded.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from requestlens.llm.tables import local_groups, stored
from requestlens.operators.components import connected_components

BITS = 64
SEED = 42
CROWD = 64


def signed(value: int) -> int:
    """A 64-bit pattern as Spark's signed long."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text, as a signed long."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), parts), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, shingle: int) -> Column:
    """The 64-bit SimHash of a text column over runs of ``shingle`` words, as a long.

    A-Z are lower-cased and words are parted by ASCII white space. Fewer words
    than a run count as one; a null text or one without words gives 0.
    """

    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or b"", shingle) for t in texts], dtype="int64")

    return hashed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """The bits each table keeps."""
    vectors = (1 << (radius + 1)) - 1
    of_bit = [1 + i % vectors for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in range(1, vectors + 1)]


def bucket_meetings(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``mask``, ``key``, ``fingerprint`` and the bucket's size ``n``, for each bucket of each table that holds several.

    The join deals a bucket over up to 64 salts, so that a crowded one is spread over many tasks.
    """
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])
    keyed = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "*",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        F.pmod(F.xxhash64("fingerprint"), F.lit(64)).cast("int").alias("salt"),
    )
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n"), F.expr("bit_or(shiftleft(1L, salt))").alias("salts"))
    used = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda salt: F.getbit("salts", salt) == 1)
    shared = sizes.where("n > 1").select("mask", "key", "n", F.explode(used).alias("salt"))
    return keyed.join(shared.hint("merge"), ["mask", "key", "salt"]).drop("salt")


def compared_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` from comparing all members of each bucket, which must be small."""

    @pandas_udf("array<long>")
    def hubs(members: pd.Series) -> pd.Series:
        """For each member, the first one of the bucket that it reaches."""
        values = np.concatenate(members.to_numpy())
        sizes = members.str.len().to_numpy()
        bucket = np.repeat(np.arange(len(sizes)), sizes)
        near = [np.empty((2, 0), np.int64)]
        for lag in range(1, sizes.max()):
            close = np.bitwise_count((values[lag:] ^ values[:-lag]).view(np.uint64)) <= radius
            i = np.flatnonzero(close & (bucket[lag:] == bucket[:-lag]))
            near.append(np.stack([i, i + lag]))
        i, j = np.concatenate(near, axis=1)
        return pd.Series(np.split(values[local_groups(len(values), i, j)], np.cumsum(sizes)[:-1]))

    members = buckets.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("a"))
    return members.select("a", hubs("a").alias("b")).select(F.inline(F.arrays_zip("a", "b")))


def surrounding_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` from the points around each member that lie in its bucket.

    For a radius of 1 or 2 at most 65 fingerprints share a point, for 3 or 4 at most 2081.
    """
    near, far = radius // 2, (radius + 1) // 2
    flips = [signed(sum(1 << i for i in c)) for size in range(far + 1) for c in combinations(range(BITS), size)]
    around = buckets.select("mask", "fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    points = around.where(F.col("flip").bitwiseAND(F.col("mask")) == 0).groupBy(
        "mask", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    closest = F.min(F.when(F.bit_count("flip") <= near, F.col("fingerprint")))
    shared = points.agg(closest.alias("b"), F.collect_list("fingerprint").alias("members")).where("b is not null and size(members) > 1")
    return shared.select(F.explode("members").alias("a"), "b")


def links_within(fingerprints: DataFrame, radius: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` among distinct ``fingerprint`` values that connect exactly those reachable in steps of
    ``radius`` or fewer differing bits. Buckets of more than ``crowd`` fingerprints aren't compared member by member."""
    met = stored(bucket_meetings(fingerprints, radius), "bucket_meetings")
    links = compared_links(met.where(F.col("n") <= crowd), radius).union(surrounding_links(met.where(F.col("n") > crowd), radius))
    return links.where("a <> b")


def near_duplicate_groups(signed_rows: DataFrame, radius: int) -> DataFrame:
    """``fingerprint`` and ``component`` (some fingerprint of its group) for every distinct fingerprint."""
    distinct = signed_rows.select("fingerprint").distinct()
    found = connected_components(links_within(distinct, radius)).hint("merge")
    joined = distinct.join(found, distinct.fingerprint == found.node, "left")
    return joined.select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def simhash_components(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every document's fingerprint and the smallest ``doc_id`` of its group of near duplicates.

    Groups are connected by steps of at most ``radius`` differing bits. Null and
    wordless texts have fingerprint zero and are linked like any other; repeated
    ids and rows keep a row each.
    """
    rows = stored(documents.select("doc_id", fingerprint("text", shingle).alias("fingerprint")), "simhashes")
    groups = near_duplicate_groups(rows, radius)
    lowest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")).join(groups.hint("merge"), "fingerprint")
    lowest = stored(lowest, "simhash_groups")
    smallest = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    members = lowest.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return rows.join(members.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one of the smallest ``doc_id`` stays (nulls last); of rows that repeat
    it, one.
    """
    kept = documents.select(
        F.struct("*").alias("document"), fingerprint("text", shingle).alias("fingerprint"), F.monotonically_increasing_id().alias("row")
    )
    kept = stored(kept, "signed_documents")
    rows = kept.select("fingerprint", F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row").alias("rank"))
    firsts = rows.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    groups = near_duplicate_groups(rows, radius).hint("merge")
    firsts = firsts.join(groups, "fingerprint").groupBy("component").agg(F.min("rank").alias("rank"))
    return kept.join(firsts.select("rank.row").hint("merge"), "row", "left_semi").select("document.*")
