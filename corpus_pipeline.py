"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor costs
at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.llm import language_id, packing, quality, simhash_dedup
from requestlens.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, radius=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
