"""ZIP-code profiles and their k-means clustering, over a folder's cleaned requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession

from requestlens.config import ClusteringParams
from requestlens.operators import clustering, zips
from requestlens.plans import inputs
from requestlens.session import ensure_checkpoint_dir, output_path
from requestlens.sources import tables


def _listed(spark: SparkSession, folder: str) -> list[str]:
    return inputs.taxonomy(spark, folder).listed_types


def _scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled profiles, checkpointed: every later fit reads these few rows, not the export."""
    cleaned = inputs.cleaned_requests(spark, folder)
    vectors = clustering.profile_vectors(zips.zip_profiles(cleaned, _listed(spark, folder)))
    ensure_checkpoint_dir(spark)
    return clustering.scale_profiles(vectors).checkpoint(eager=True)


def zip_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per observed ZIP and complaint type."""
    return zips.zip_type_counts(inputs.cleaned_requests(spark, folder))


def zip_type_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed ZIP with each listed type, count zero."""
    return zips.zip_type_grid(inputs.cleaned_requests(spark, folder), _listed(spark, folder))


def dense_zip_type_counts(spark: SparkSession, folder: str, month: int | None = None) -> DataFrame:
    """Counts for every ZIP and listed type, zero where the pair never occurs."""
    return zips.dense_zip_type_counts(inputs.cleaned_requests(spark, folder), _listed(spark, folder), month)


def zip_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each ZIP's counts of the listed types in sorted type order."""
    return zips.zip_profiles(inputs.cleaned_requests(spark, folder), _listed(spark, folder))


def zip_count_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Per ZIP, a type-to-count map and its counts in type order."""
    return zips.zip_count_maps(inputs.cleaned_requests(spark, folder))


def largest_zip_type_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP and type pair with the most cleaned requests."""
    return zips.largest_zip_type_count(zips.zip_type_counts(inputs.cleaned_requests(spark, folder)))


def profile_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each ZIP profile as a 13-slot numeric feature array."""
    return clustering.profile_vectors(zip_profiles(spark, folder))


def scale_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP profiles min-max scaled per slot across ZIP codes."""
    return _scaled(spark, folder)


def sample_rows(spark: SparkSession, folder: str, fraction: float = 0.10, seed: int = 123) -> DataFrame:
    """A repeatable 10% sample of scaled ZIP profiles."""
    return clustering.sample_rows(_scaled(spark, folder), fraction, seed)


def elbow_costs(spark: SparkSession, folder: str, params: ClusteringParams = ClusteringParams()) -> DataFrame:
    """k-means cost over all ZIP profiles for each k of the sweep."""
    scaled = _scaled(spark, folder)
    sample = clustering.sample_rows(scaled, params.sample_fraction, params.sample_seed)
    return clustering.elbow_costs(spark, scaled, sample, params.sweep_ks, params.seed, params.max_iter)


def _fitted(spark: SparkSession, folder: str, params: ClusteringParams) -> tuple[DataFrame, KMeansModel]:
    scaled = _scaled(spark, folder)
    return scaled, clustering.fit_if_any(scaled, params.k, params.seed, params.max_iter)


def fit_clusters(spark: SparkSession, folder: str, params: ClusteringParams = ClusteringParams()) -> DataFrame:
    """Centres of k-means (k = 8, seed 123) on all scaled profiles, with member counts."""
    scaled, model = _fitted(spark, folder, params)
    return clustering.cluster_centres(spark, scaled, clustering.centres_of(model))


def assign_clusters(spark: SparkSession, folder: str, params: ClusteringParams = ClusteringParams()) -> DataFrame:
    """Each ZIP's nearest fitted centre and its distance."""
    scaled, model = _fitted(spark, folder, params)
    return clustering.assign_clusters(scaled, clustering.centres_of(model))


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP codes of each fitted cluster."""
    return clustering.cluster_members(assign_clusters(spark, folder))


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write, replacing any earlier one, and return one record per cluster."""
    report = clustering.cluster_report(assign_clusters(spark, folder))
    path = output_path(spark, "reports", "cluster_report")
    tables.write_table(report, path, "overwrite")
    return spark.read.parquet(path)


def cluster_top_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster, how many members have each type among their five commonest."""
    assignment = assign_clusters(spark, folder)
    pairs = zips.zip_type_counts(inputs.cleaned_requests(spark, folder))
    return clustering.cluster_top_types(assignment, pairs)


@dataclass
class ClusteringRun:
    assignment: DataFrame
    elbow: DataFrame
    centres: list[list[float]]
    report_path: str
    model_path: str | None


def cluster_zip_codes(
    spark: SparkSession,
    cleaned: DataFrame,
    listed_types: list[str],
    out_dir: str,
    params: ClusteringParams = ClusteringParams(),
) -> ClusteringRun:
    """The clustering job: profiles, elbow sweep, final fit, report and saved model.

    The report is written in overwrite mode and the model saved with
    overwrite, so a repeated run replaces its own outputs.
    """
    vectors = clustering.profile_vectors(zips.zip_profiles(cleaned, listed_types))
    ensure_checkpoint_dir(spark)
    scaled = clustering.scale_profiles(vectors).checkpoint(eager=True)
    sample = clustering.sample_rows(scaled, params.sample_fraction, params.sample_seed)
    elbow = clustering.elbow_costs(spark, scaled, sample, params.sweep_ks, params.seed, params.max_iter)
    tables.write_table(elbow, f"{out_dir}/elbow_costs", "overwrite")
    model = clustering.fit_if_any(scaled, params.k, params.seed, params.max_iter)
    model_path = f"{out_dir}/kmeans_model"
    if model is not None:
        model.write().overwrite().save(model_path)
    centres = clustering.centres_of(model)
    assignment = clustering.assign_clusters(scaled, centres)
    tables.write_table(assignment, f"{out_dir}/zip_clusters", "overwrite")
    report_path = f"{out_dir}/cluster_report"
    assignment = spark.read.parquet(f"{out_dir}/zip_clusters")
    tables.write_table(clustering.cluster_report(assignment), report_path, "overwrite")
    return ClusteringRun(
        assignment, spark.read.parquet(f"{out_dir}/elbow_costs"), centres, report_path,
        model_path if model is not None else None,
    )


def zip_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ZIP codes by their listed-type counts (k = 8) and return each ZIP's cluster."""
    run = cluster_zip_codes(
        spark, inputs.cleaned_requests(spark, folder), _listed(spark, folder),
        output_path(spark, "clustering", fresh=True),
    )
    return run.assignment.select("zip_code", "cluster")
