"""Seeded hash buckets that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, seed: int | str, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer, mod buckets."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")
