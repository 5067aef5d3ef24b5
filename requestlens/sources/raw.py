"""Reading the raw request export with every column as nullable text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.config import RAW_COLUMNS, REQUIRED_RAW_COLUMNS
from requestlens.functions.names import normalized_names


class MissingColumnsError(ValueError):
    """The input lacks columns the job needs."""


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _csv_groups(spark: SparkSession, path: str, multiline: bool | None) -> list[tuple[list[str], list[str], bool]]:
    """Header names, paths and whether fields hold line breaks, for each group of CSV files that can be read together.

    One pass over the lines, split like any text, finds each file's first line and
    whether a field goes on over a line's end: only then a line has an odd number
    of quotes. ``multiline`` settles that question beforehand.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy("path").agg(
        F.min_by("value", "place").alias("header"), F.max(quotes % 2 == 1 if multiline is None else F.lit(multiline)).alias("breaks")
    )
    groups = files.groupBy("header", "breaks").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header", "breaks").collect()
    read = spark.read.option("header", True).option("escape", '"')
    found = [([unquote(path) for path in g.paths], g.breaks) for g in groups]
    return [(read.option("multiLine", breaks).csv(paths[0]).columns, paths, breaks) for paths, breaks in found]


def _read_csv(spark: SparkSession, names: Sequence[str], paths: Sequence[str], breaks: bool) -> DataFrame:
    df = (
        spark.read.schema(text_schema(names))
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", breaks)
        .csv(list(paths))
    )
    return df.hint("rebalance") if breaks else df


def _canonical(names: Sequence[str], required: Sequence[str]) -> list[str]:
    canonical = normalized_names(names)
    missing = [c for c in required if c not in canonical]
    if missing:
        raise MissingColumnsError(f"export lacks required columns: {', '.join(missing)}")
    return canonical


def read_raw_requests(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: Sequence[str] = RAW_COLUMNS,
    required: Sequence[str] = REQUIRED_RAW_COLUMNS,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a raw export with an explicit all-text schema.

    Header names are normalized to lower snake case (collisions fail). The
    job fails before reading any rows if a required column is missing.
    Values pass through unchanged: no trimming, case change or inference.
    Columns of ``columns`` absent from the file come back as null text.

    CSV files may order their columns differently. Files whose fields hold line
    breaks (free-text descriptions) are read by one task each, and their rows
    are then dealt over many; all others are split when read. ``multiline`` says
    whether there are such fields; by default the files are searched for them.
    """
    if fmt == "csv":
        parts = [(names, _read_csv(spark, names, paths, breaks)) for names, paths, breaks in _csv_groups(spark, path, multiline)]
        if not parts:
            _canonical([], required)
            return spark.createDataFrame([], text_schema(columns))
    else:
        names = spark.read.format(fmt).load(path).columns
        parts = [(names, spark.read.schema(text_schema(names)).format(fmt).load(path))]
    found = []
    for names, df in parts:
        canonical = _canonical(names, required)
        df = df.toDF(*canonical)
        found.append(df.select(*[(F.col(c) if c in canonical else F.lit(None)).cast("string").alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, found)
