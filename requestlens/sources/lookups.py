"""Small lookup tables compiled into column expressions.

The complaint-type taxonomy and the ZIP ranges describe a city's services and
do not grow with its requests. They are read once, validated, and turned into CASE
expressions so the request table is filtered and tagged in a single scan,
with the type filter pushed into the file reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.config import DEFAULT_TAXONOMY, DEFAULT_ZIP_RANGES


@dataclass(frozen=True)
class Taxonomy:
    """Listed complaint types and the issue category of each."""

    category_of: Mapping[str, str]

    @staticmethod
    def from_pairs(pairs: Iterable[tuple[str, str]]) -> "Taxonomy":
        mapping: dict[str, str] = {}
        for ctype, category in pairs:
            if ctype is None or category is None:
                continue
            if ctype in mapping and mapping[ctype] != category:
                raise ValueError(
                    f"complaint type {ctype!r} carries two categories: "
                    f"{mapping[ctype]!r} and {category!r}"
                )
            mapping[ctype] = category
        return Taxonomy(mapping)

    @staticmethod
    def default() -> "Taxonomy":
        return Taxonomy.from_pairs(
            (t, cat) for cat, types in DEFAULT_TAXONOMY.items() for t in types
        )

    @staticmethod
    def from_table(complaint_types: DataFrame) -> "Taxonomy":
        """Listed types are rows whose issue_category is not null."""
        listed = complaint_types.where(F.col("issue_category").isNotNull())
        rows = listed.select("complaint_type", "issue_category").distinct().collect()
        return Taxonomy.from_pairs((r[0], r[1]) for r in rows)

    @property
    def listed_types(self) -> list[str]:
        """Listed types in ascending code-point order."""
        return sorted(self.category_of)

    def is_listed(self, ctype: Column) -> Column:
        return ctype.isin(self.listed_types)

    def category(self, ctype: Column) -> Column:
        """Issue category of a listed type; null for any other text."""
        by_category: dict[str, list[str]] = {}
        for t, cat in sorted(self.category_of.items()):
            by_category.setdefault(cat, []).append(t)
        expr = None
        for cat, types in sorted(by_category.items()):
            cond = ctype.isin(types)
            expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
        return expr if expr is not None else F.lit(None).cast("string")


@dataclass(frozen=True)
class ZipRanges:
    """Boroughs and the open ZIP interval (low, high) each one covers."""

    ranges: Sequence[tuple[str, int, int]]

    def __post_init__(self):
        spans = sorted(self.ranges, key=lambda r: (r[1], r[2]))
        for (b1, lo1, hi1), (b2, lo2, hi2) in zip(spans, spans[1:]):
            # Integers z with lo < z < hi; two spans overlap if one such z lies in both.
            if min(hi1, hi2) - max(lo1, lo2) >= 2:
                raise ValueError(f"ZIP ranges of {b1!r} and {b2!r} overlap")
        boroughs = [r[0] for r in self.ranges]
        if len(set(boroughs)) != len(boroughs):
            raise ValueError("a borough appears twice in the ZIP ranges")

    @staticmethod
    def default() -> "ZipRanges":
        return ZipRanges(tuple(DEFAULT_ZIP_RANGES))

    @staticmethod
    def from_table(zip_ranges: DataFrame) -> "ZipRanges":
        rows = zip_ranges.select("borough", "zip_low", "zip_high").collect()
        return ZipRanges(tuple((r[0], int(r[1]), int(r[2])) for r in rows))

    def borough(self, zip_number: Column) -> Column:
        """Borough whose open interval holds an integer ZIP; null if none does."""
        expr = None
        for name, low, high in self.ranges:
            cond = (zip_number > low) & (zip_number < high)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr if expr is not None else F.lit(None).cast("string")
