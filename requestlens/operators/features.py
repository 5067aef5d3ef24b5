"""Features for the resolution-time models.

The split and the cross-validation folds come from seeded hashes of the
request key, so they do not depend on partitioning and rows sharing a key
stay together. Categorical columns are encoded by a Spark ML pipeline
fitted on training rows only: indexed in ascending code-point order, with
null and unseen values in an extra bucket that one-hot encoding drops, so
they encode as all zeros. Values are indexed with a leading '=', which lets
empty text be a value like any other; a column without any value in the
training rows has no slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.config import ModelParams
from requestlens.functions.hashing import hash_bucket

DEFAULT_PARAMS = ModelParams()


def train_test_split(cleaned: DataFrame, seed: int = 12345, train_share: float = 0.8) -> DataFrame:
    """Add bucket (md5 of '<seed>:<key>', mod 100) and split ('train' below the share, else 'test')."""
    bucket = hash_bucket("unique_key", seed)
    return cleaned.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < F.lit(round(train_share * 100)), "train").otherwise("test")
    )


def with_folds(df: DataFrame, seed: int = DEFAULT_PARAMS.fold_seed, folds: int = 3) -> DataFrame:
    """Add fold, 0 to folds-1, from a seeded hash of the request key."""
    return df.withColumn("fold", hash_bucket("unique_key", seed, folds))


def one_hot_encode(cleaned: DataFrame, columns=DEFAULT_PARAMS.categorical_columns) -> DataFrame:
    """Calendar parts, the label, and the indicators that are 1 for each row.

    Every observed non-null value of each column is an indicator named
    'column=value'; a row's active indicators are listed in code-point order.
    """
    indicators = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c))) for c in columns])
    )
    return cleaned.select(
        "unique_key", "creation_month", "creation_day", "creation_hour",
        F.col("time_to_resolve_in_hrs").alias("label"),
        F.array_sort(indicators).alias("active_features"),
    )


def with_marked_values(df: DataFrame, params: ModelParams = DEFAULT_PARAMS) -> DataFrame:
    """Add each categorical column's values as the encoder reads them."""
    return df.withColumns({f"{c}__value": F.concat(F.lit("="), F.col(c)) for c in params.categorical_columns})


def encoder_pipeline(params: ModelParams = DEFAULT_PARAMS, columns: Sequence[str] | None = None) -> Pipeline:
    """Index, encode and assemble ``columns``, by default all categorical ones."""
    cats = list(params.categorical_columns if columns is None else columns)
    if not cats:
        return Pipeline(stages=[VectorAssembler(inputCols=list(params.calendar_columns), outputCol="features")])
    indexer = StringIndexer(
        inputCols=[f"{c}__value" for c in cats], outputCols=[f"{c}__idx" for c in cats],
        stringOrderType="alphabetAsc", handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats], dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=list(params.calendar_columns) + [f"{c}__vec" for c in cats], outputCol="features",
    )
    return Pipeline(stages=[indexer, encoder, assembler])


def fit_encoder(train_rows: DataFrame, params: ModelParams = DEFAULT_PARAMS) -> PipelineModel:
    """Learn the vocabulary of each categorical column from training rows."""
    cats = params.categorical_columns
    # The vocabulary follows from the distinct values alone, which are few.
    values = train_rows.select(*params.calendar_columns, *cats).dropDuplicates(list(cats)).cache()
    try:
        counts = values.agg(*[F.count(c).alias(c) for c in cats]).first()
        return encoder_pipeline(params, [c for c in cats if counts[c]]).fit(with_marked_values(values, params))
    finally:
        values.unpersist()


def slot_names(encoder: PipelineModel, params: ModelParams = DEFAULT_PARAMS) -> list[str]:
    """Names of the feature slots: calendar parts, then 'column=value' per block."""
    names = list(params.calendar_columns)
    if len(encoder.stages) > 1:
        indexer = encoder.stages[0]
        for column, labels in zip(indexer.getInputCols(), indexer.labelsArray):
            names.extend(f"{column.removesuffix('__value')}{v}" for v in labels)
    return names


def encode(df: DataFrame, encoder: PipelineModel) -> DataFrame:
    """Add the ``features`` vector and ``label`` to cleaned rows."""
    return encoder.transform(with_marked_values(df)).withColumn("label", F.col("time_to_resolve_in_hrs").cast("double"))


def training_vectors(split_rows: DataFrame, encoder: PipelineModel, params: ModelParams = DEFAULT_PARAMS) -> DataFrame:
    """Each request as a feature array with slot names and its label."""
    names = slot_names(encoder, params)
    encoded = encode(split_rows, encoder)
    return encoded.select(
        "unique_key", "split", vector_to_array("features").alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("slot_names"), "label",
    )
