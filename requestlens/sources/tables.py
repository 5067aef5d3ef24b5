"""Writing and reading cleaned and encoded request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.config import CLEANED_COLUMNS, CLEANED_SCHEMA
from requestlens.functions import dates
from requestlens.functions.zips import zip_label
from requestlens.operators.cleaning import cast_columns
from requestlens.sources.raw import MissingColumnsError, text_schema

# CSV text is kept exactly: quotes escaped by doubling, no trimming on either side,
# and \\N for null, so that empty text stays empty. Text that reads like the null
# marker gets one more backslash when written and loses it when read.
CSV_TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
}

WRITE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    return mode


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "error",
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> str:
    """Write a table with an explicit mode; CSV gets a header. Partitioned
    tables are rebalanced first, so that each partition gets few files and large ones several."""
    if fmt == "csv":
        texts = [c for c, kind in df.dtypes if kind == "string"]
        df = df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(_check_mode(mode)).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_TEXT_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def with_creation_year(df: DataFrame) -> DataFrame:
    """Add creation_year, the calendar year of creation_timestamp as wall-clock time."""
    return df.withColumn("creation_year", dates.year_of("creation_timestamp"))


def write_cleaned_table(df: DataFrame, path: str, mode: str = "error", fmt: str = "parquet") -> str:
    """Write cleaned requests to a folder partitioned by creation year."""
    return write_table(with_creation_year(df), path, mode, fmt, ("creation_year",))


def read_partitioned_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned table written by :func:`write_cleaned_table` (Parquet)."""
    schema = ", ".join(f"{c} {t}" for c, t in (*CLEANED_SCHEMA, ("creation_year", "int")))
    return spark.read.schema(schema).parquet(path)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table written by :func:`write_table`, every column as text."""
    header = spark.read.option("header", True).csv(path).columns
    df = spark.read.schema(text_schema(header)).options(**CSV_TEXT_OPTIONS).option("multiLine", True).csv(path)
    return df.select(*[F.when(F.col(c).rlike(r"^\\\\+N$"), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)).alias(c) for c in header])


def load_cleaned_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a cleaned table and restore every column to its cleaned type.

    Parquet tables keep their types; CSV tables are read as text with a
    header and cast back. A ZIP written as a number ('10001.0') reads as
    five-digit text and leading zeros survive. All 25 columns must be there.
    """
    if fmt == "csv":
        df = read_text_table(spark, path)
    else:
        df = spark.read.format(fmt).load(path)
    return restore_types(df)


def restore_types(df: DataFrame) -> DataFrame:
    """The 25 columns of a cleaned table with their types, whether they come as text or typed."""
    missing = [c for c in CLEANED_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"cleaned table lacks columns: {', '.join(missing)}")
    types = dict(CLEANED_SCHEMA)
    text_like = [c for c in CLEANED_COLUMNS if isinstance(df.schema[c].dataType, T.StringType)]
    numeric_text = [c for c in text_like if types[c] != "string"]
    if numeric_text:
        df = cast_columns(df.select(*CLEANED_COLUMNS))
    df = df.withColumn(
        "incident_zip",
        F.coalesce(
            F.when(F.col("incident_zip").cast("string").rlike("^[0-9]{5}$"), F.col("incident_zip").cast("string")),
            zip_label(F.col("incident_zip").cast("string")),
        ),
    )
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in CLEANED_SCHEMA])


def read_feature_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an encoded request table with its numeric and list types."""
    df = spark.read.format(fmt).load(path)
    return df.select(
        F.col("unique_key").cast("string"),
        F.col("creation_month").cast("int"),
        F.col("creation_day").cast("int"),
        F.col("creation_hour").cast("int"),
        F.col("label").cast("double"),
        F.col("active_features").cast("array<string>"),
    )
