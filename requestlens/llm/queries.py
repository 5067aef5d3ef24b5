"""Each operator over its whole table in a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.llm import (
    byte_bpe,
    collocations,
    fingerprints,
    language_id,
    language_model,
    packing,
    quality,
    sharding,
    simhash_dedup,
    toxicity,
    vector_dedup,
    whitening,
)
from requestlens.llm.tables import read_table


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Syncmer fingerprints of all documents and of half-replaced copies, with their likeness."""
    return fingerprints.edit_sensitivity(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), shards=24)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is at least 0.93 within a label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), least_cosine=0.93)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learnt from four fifths of the labels."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens."""
    return packing.packed_sequences(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability by a language model learnt from six sevenths of them."""
    return language_model.score_held_out_fold(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learnt from four fifths of the labels."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    return byte_bpe.encoding_round_trip(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    return language_id.identify_languages(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints over three words of all documents, and the groups within two bits."""
    return simhash_dedup.simhash_components(read_table(spark, folder, "documents"), shingle=3, radius=2)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 strongest components, scaled to unit variance."""
    return whitening.whiten_embeddings(read_table(spark, folder, "embeddings"), components=32)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of each language in all documents."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"), least=30, top=2000)
