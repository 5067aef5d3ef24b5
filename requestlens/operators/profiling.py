"""Data-quality profiles of the raw export: missing values, sparse columns,
row counts per cleaning stage and the rows cleaning rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.config import CleaningRules
from requestlens.operators import cleaning
from requestlens.sources.lookups import Taxonomy, ZipRanges


def _is_missing(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, T.StringType):
        return col.isNull() | (col == "")
    return col.isNull()


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, values that are null or exactly '' (blanks and 'N/A' are not
    missing), and the rest. One pass over the table; one row per column."""
    columns = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(_is_missing(df, c)).alias(c) for c in columns],
    )
    long = agg.unpivot(["__total"], columns, "column_name", "missing")
    return long.select(
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        (F.col("__total") - F.col("missing")).cast("bigint").alias("present"),
    )


def sparse_column_report(
    df: DataFrame, threshold: float = 0.25, columns: Sequence[str] | None = None
) -> DataFrame:
    """Columns missing in at least ``threshold`` of all rows (equal counts).

    One row per column: missing, total and dropped. An empty table drops
    nothing.
    """
    columns = list(columns or df.columns)
    counts = missing_counts(df, columns)
    total = F.col("missing") + F.col("present")
    return counts.select(
        "column_name",
        "missing",
        total.alias("total"),
        ((total > 0) & (F.col("missing") / total >= F.lit(threshold))).alias("dropped"),
    )


def drop_sparse_columns(
    df: DataFrame,
    threshold: float = 0.25,
    protect: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Drop columns missing in at least ``threshold`` of rows, except protected ones.

    Runs one aggregation; the per-column result (one small row per column)
    decides what to drop. Returns the pruned table and the dropped names.
    """
    report = sparse_column_report(df, threshold).where("dropped").select("column_name")
    dropped = [r[0] for r in report.collect() if r[0] not in set(protect)]
    return (df.drop(*dropped) if dropped else df), dropped


STAGES = ("raw", "listed_type", "complete", "positive_duration")


def row_counts(
    raw: DataFrame,
    taxonomy: Taxonomy,
    ranges: ZipRanges,
    rules: CleaningRules = cleaning.DEFAULT_RULES,
) -> DataFrame:
    """Rows before cleaning and after each cleaning filter, in one pass."""
    annotated = cleaning.annotate_rejections(raw, taxonomy, ranges, rules)
    reason = F.col("reject_reason")
    agg = annotated.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(reason.isNull() | (reason != "type")).alias("listed_type"),
        F.count_if(reason.isNull() | (reason == "duration")).alias("complete"),
        F.count_if(reason.isNull()).alias("positive_duration"),
    )
    order = F.create_map(*[x for i, s in enumerate(STAGES, 1) for x in (F.lit(s), F.lit(i))])
    long = agg.unpivot([], list(STAGES), "stage", "rows")
    return long.select(
        F.element_at(order, F.col("stage")).cast("int").alias("stage_order"),
        "stage",
        F.col("rows").cast("bigint").alias("rows"),
    )


def rejected_requests(
    raw: DataFrame,
    taxonomy: Taxonomy,
    ranges: ZipRanges,
    rules: CleaningRules = cleaning.DEFAULT_RULES,
) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it fails and its raw texts."""
    annotated = cleaning.annotate_rejections(raw, taxonomy, ranges, rules)
    return annotated.where(F.col("reject_reason").isNotNull()).select(
        "unique_key",
        F.col("reject_reason").alias("reason"),
        "created_date",
        "closed_date",
        "complaint_type",
        F.col("raw_incident_zip").alias("incident_zip"),
    )
