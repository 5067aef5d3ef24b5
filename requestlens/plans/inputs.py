"""Loading the request tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.operators.cleaning import clean_requests
from requestlens.sources.lookups import Taxonomy, ZipRanges
from requestlens.sources.raw import read_raw_requests


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_requests(spark, table_path(folder, "service_requests"))


def status_updates(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "request_updates"))


def taxonomy(spark: SparkSession, folder: str) -> Taxonomy:
    return Taxonomy.from_table(spark.read.parquet(table_path(folder, "complaint_types")))


def zip_ranges(spark: SparkSession, folder: str) -> ZipRanges:
    return ZipRanges.from_table(spark.read.parquet(table_path(folder, "zip_ranges")))


def cleaned_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table of a folder's export, computed lazily from the raw rows."""
    return clean_requests(
        raw_requests(spark, folder), taxonomy(spark, folder), zip_ranges(spark, folder)
    )
