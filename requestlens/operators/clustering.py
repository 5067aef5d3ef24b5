"""Grouping ZIP codes by their complaint mix with k-means.

Profiles are scaled with Spark ML's MinMaxScaler and clustered with its
KMeans (k-means|| initialisation, Lloyd iterations run to convergence).
Distances and costs are plain column expressions over the centres, which
are small: k points of one slot per listed type.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.functions.hashing import hash_bucket


def profile_vectors(profiles: DataFrame) -> DataFrame:
    """Each ZIP profile's counts as a numeric feature array."""
    return profiles.select("zip_code", F.col("counts").cast("array<double>").alias("features"))


def scale_profiles(vectors: DataFrame) -> DataFrame:
    """Min-max scale each slot to [0, 1] across ZIP codes; a constant slot becomes 0.5."""
    if vectors.isEmpty():
        return vectors.select("zip_code", "features")
    as_vectors = vectors.select("zip_code", array_to_vector("features").alias("raw"))
    model = MinMaxScaler(inputCol="raw", outputCol="scaled").fit(as_vectors)
    return model.transform(as_vectors).select("zip_code", vector_to_array("scaled").alias("features"))


def sample_rows(scaled: DataFrame, fraction: float = 0.10, seed: int = 123) -> DataFrame:
    """A repeatable sample: ZIP codes whose seeded hash bucket is below fraction x 100."""
    return scaled.where(hash_bucket("zip_code", seed) < F.lit(fraction * 100))


def _centre_array(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def _squared_distance(features: Column, centre: Column) -> Column:
    squares = F.zip_with(features, centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v)


def nearest(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Struct (d2, cluster) of the nearest centre; ties go to the lower number.

    Written with higher-order functions over one array of centres, so the
    expression stays the same size whatever k is.
    """
    candidates = F.transform(
        _centre_array(centres),
        lambda c, i: F.struct(_squared_distance(features, c).alias("d2"), i.alias("cluster")),
    )
    return F.array_min(candidates)


def assign_clusters(scaled: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Each ZIP's nearest centre and its Euclidean distance."""
    if not centres:
        return scaled.select(
            "zip_code", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")
        ).where(F.lit(False))
    best = nearest(F.col("features"), centres)
    return scaled.select(
        "zip_code",
        best["cluster"].cast("int").alias("cluster"),
        F.sqrt(best["d2"]).alias("distance"),
    )


def fit_kmeans(scaled: DataFrame, k: int, seed: int, max_iter: int = 300) -> KMeansModel:
    """Fit Euclidean k-means, iterating until no centre moves; fails if that takes ``max_iter`` rounds."""
    data = scaled.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(data)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means with k={k} still moves after {max_iter} rounds")
    return model


def centres_of(model: KMeansModel | None) -> list[list[float]]:
    """The centres of a fitted model; none for no model (no profiles to fit)."""
    if model is None:
        return []
    return [[float(x) for x in c] for c in model.clusterCenters()]


def fit_if_any(scaled: DataFrame, k: int, seed: int, max_iter: int = 300) -> KMeansModel | None:
    """Fit k-means, or return None when there is no profile to fit."""
    return None if scaled.isEmpty() else fit_kmeans(scaled, k, seed, max_iter)


def cluster_centres(spark: SparkSession, scaled: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """One row per centre with its coordinates and member count."""
    members = assign_clusters(scaled, centres).groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("members"))
    table = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    return table.join(members, "cluster", "left").select(
        "cluster", "centre", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )


def elbow_costs(
    spark: SparkSession,
    scaled: DataFrame,
    sample: DataFrame,
    ks: Sequence[int] = tuple(range(2, 20)),
    seed: int = 123,
    max_iter: int = 300,
    parallelism: int = 4,
) -> DataFrame:
    """For each k, fit on the sample (all profiles if the sample has fewer rows
    than the largest k) and measure the cost over all profiles.

    The costs of every k come from one aggregation over all profiles. With no
    profiles there is nothing to fit and no row is returned.
    """
    schema = "k int, cost double, centres array<array<double>>"
    if scaled.isEmpty():
        return spark.createDataFrame([], schema)
    fitting = sample if sample.count() >= max(ks) else scaled
    fitting = fitting.cache()
    try:
        # The fits are independent small jobs; running them side by side keeps executors busy.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = list(pool.map(lambda k: centres_of(fit_kmeans(fitting, k, seed, max_iter)), ks))
    finally:
        fitting.unpersist()
    solutions = list(zip(ks, fitted))
    costs = scaled.agg(
        *[F.sum(nearest(F.col("features"), c)["d2"]).alias(f"k{k}") for k, c in solutions]
    ).first()
    rows = [(k, float(costs[f"k{k}"] or 0.0), c) for k, c in solutions]
    return spark.createDataFrame(rows, schema)


def cluster_members(assignment: DataFrame) -> DataFrame:
    """Each cluster's ZIP codes, once each in ascending text order, and their count.

    A list holds at most the number of distinct five-digit codes (100,000),
    whatever the number of requests.
    """
    return assignment.groupBy("cluster").agg(
        F.array_sort(F.collect_set("zip_code")).alias("zip_codes"),
        F.count_distinct("zip_code").cast("bigint").alias("members"),
    )


def cluster_report(assignment: DataFrame) -> DataFrame:
    """One record per cluster with its ZIP codes joined by ', '."""
    members = cluster_members(assignment)
    return members.select("cluster", F.array_join("zip_codes", ", ").alias("zip_codes"), "members")


def cluster_top_types(assignment: DataFrame, pairs: DataFrame, top_n: int = 5) -> DataFrame:
    """Per cluster, how many member ZIPs have each type among their top ``top_n``.

    A ZIP's top types are its types with most requests (at least one), ties
    to the smaller type; ranking is a window over each ZIP's few types.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("zip_code").orderBy(F.col("requests").desc(), F.col("complaint_type").asc())
    top = pairs.where(F.col("requests") > 0).withColumn("__rank", F.row_number().over(order)).where(
        F.col("__rank") <= top_n
    )
    sizes = assignment.groupBy("cluster").agg(F.count_distinct("zip_code").cast("bigint").alias("members"))
    per_cluster = top.join(assignment.select("zip_code", "cluster"), "zip_code").groupBy("cluster", "complaint_type").agg(
        F.count_distinct("zip_code").cast("bigint").alias("zips")
    )
    return per_cluster.join(sizes, "cluster").select("cluster", "complaint_type", "zips", "members")
