"""Per-ZIP complaint counts: sparse pairs, the dense grid and fixed-order profiles.

All of these are one aggregation keyed by ZIP. Dense rows come from
counting each listed type inside that aggregation, so no grid is joined
and no cross product is formed; partial aggregation before the shuffle
keeps the hot ZIP from overloading a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_type_counts(cleaned: DataFrame) -> DataFrame:
    """Requests per observed (ZIP, complaint type) pair."""
    return cleaned.groupBy(F.col("incident_zip").alias("zip_code"), "complaint_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests")
    )


def _type_literals(types: Sequence[str]):
    return F.array(*[F.lit(t) for t in sorted(types)])


def zip_type_grid(cleaned: DataFrame, listed_types: Sequence[str]) -> DataFrame:
    """Every observed ZIP paired with every listed type, with a zero count."""
    zips = cleaned.select(F.col("incident_zip").alias("zip_code")).where(F.col("zip_code").isNotNull()).distinct()
    return zips.select(
        "zip_code",
        F.explode(_type_literals(listed_types)).alias("complaint_type"),
        F.lit(0).cast("bigint").alias("requests"),
    )


def _per_type_counts(cleaned: DataFrame, listed_types: Sequence[str]) -> DataFrame:
    types = sorted(listed_types)
    return cleaned.where(F.col("incident_zip").isNotNull()).groupBy(F.col("incident_zip").alias("zip_code")).agg(
        F.array(*[F.count_if(F.col("complaint_type") == F.lit(t)).cast("bigint") for t in types]).alias("counts")
    )


def dense_zip_type_counts(
    cleaned: DataFrame, listed_types: Sequence[str], month: int | None = None
) -> DataFrame:
    """Counts for every (ZIP, listed type) pair, zero where the pair never occurs.

    With ``month``, only rows created in that month count, and only ZIP
    codes occurring in them appear.
    """
    rows = cleaned if month is None else cleaned.where(F.col("creation_month") == F.lit(month))
    per_zip = _per_type_counts(rows, listed_types)
    pairs = F.arrays_zip(_type_literals(listed_types).alias("complaint_type"), F.col("counts").alias("requests"))
    return per_zip.select("zip_code", F.inline(pairs))


def zip_profiles(cleaned: DataFrame, listed_types: Sequence[str]) -> DataFrame:
    """One row per ZIP: counts of the listed types in code-point order, and their total."""
    per_zip = _per_type_counts(cleaned, listed_types)
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return per_zip.select("zip_code", "counts", total.alias("total"))


def zip_count_maps(cleaned: DataFrame) -> DataFrame:
    """Per ZIP, a map from each observed type to its count, and the counts in type order.

    The collected entries per ZIP are bounded by the number of distinct
    complaint types, not by the number of requests.
    """
    pairs = zip_type_counts(cleaned)
    entries = F.array_sort(F.collect_list(F.struct("complaint_type", "requests")))
    per_zip = pairs.groupBy("zip_code").agg(entries.alias("__entries"))
    return per_zip.select(
        "zip_code",
        F.map_from_entries("__entries").alias("type_counts"),
        F.transform("__entries", lambda e: e["requests"]).alias("counts"),
    )


def largest_zip_type_count(pairs: DataFrame) -> DataFrame:
    """The (ZIP, type) pair with most requests; ties to the smallest ZIP, then type."""
    return pairs.orderBy(F.col("requests").desc(), F.col("zip_code").asc(), F.col("complaint_type").asc()).limit(1)
