"""The full analysis: cleaning, trend reports, ZIP clustering and the three
regressors over one cleaned table, every result written under one run folder.

The run is restartable. Each stage is marked in the run's ledger once its
output is committed, and marked stages are skipped on a rerun; reports are written in overwrite mode, models are
saved with overwrite, and model report rows replace their own run's
partition, so repeating a run never duplicates rows or refuses a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.config import CLEANED_COLUMNS, CleaningRules, ClusteringParams, ModelParams
from requestlens.operators import trends
from requestlens.plans import clusters, inputs, models
from requestlens.plans.cleaning import run_cleaning
from requestlens.plans.ledger import RunLedger
from requestlens.session import output_path
from requestlens.sources import tables
from requestlens.sources.lookups import Taxonomy, ZipRanges

REPORTS = {
    "complaint_type_report": lambda df, n: trends.complaint_type_report(df, n).drop("scope_kind"),
    "calendar_volume_report": lambda df, n: trends.calendar_volume_report(df),
    "resolution_time_report": lambda df, n: trends.resolution_time_report(df).drop("scope_kind"),
}


def run_full_analysis(
    spark: SparkSession,
    raw: DataFrame,
    taxonomy: Taxonomy,
    ranges: ZipRanges,
    run_dir: str,
    run_id: str,
    report_path: str,
    min_count: int = trends.MAJOR_BOROUGH_MIN,
    clustering_params: ClusteringParams = ClusteringParams(),
    model_params: ModelParams = ModelParams(),
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Clean a raw export, then run (or resume) every analysis stage; return a manifest of what each wrote."""
    ledger = RunLedger(spark, run_dir)
    status = "reused" if "cleaned" in ledger.done() else "written"
    if status == "written":
        run_cleaning(spark, raw, taxonomy, ranges, f"{run_dir}/cleaned", mode="overwrite", rules=rules)
        ledger.mark("cleaned")
    return analyze_cleaned(
        spark, taxonomy, run_dir, run_id, report_path, min_count, clustering_params, model_params, status
    )


def analyze_cleaned(
    spark: SparkSession,
    taxonomy: Taxonomy,
    run_dir: str,
    run_id: str,
    report_path: str,
    min_count: int = trends.MAJOR_BOROUGH_MIN,
    clustering_params: ClusteringParams = ClusteringParams(),
    model_params: ModelParams = ModelParams(),
    cleaned_status: str = "reused",
) -> DataFrame:
    """Every stage after cleaning, over the cleaned table that the run folder holds."""
    ledger = RunLedger(spark, run_dir)
    done = ledger.done()
    manifest = [("cleaned", f"{run_dir}/cleaned", cleaned_status)]
    cleaned = tables.read_partitioned_cleaned(spark, f"{run_dir}/cleaned").select(*CLEANED_COLUMNS)

    for name, build in REPORTS.items():
        path = f"{run_dir}/reports/{name}"
        status = "reused" if f"report:{name}" in done else "written"
        if status == "written":
            tables.write_table(build(cleaned, min_count), path, "overwrite")
            ledger.mark(f"report:{name}")
        manifest.append((name, path, status))

    cluster_dir = f"{run_dir}/clustering"
    if "clustering" in done:
        status = "reused"
    else:
        clusters.cluster_zip_codes(spark, cleaned, taxonomy.listed_types, cluster_dir, clustering_params)
        ledger.mark("clustering")
        status = "written"
    for name in ("elbow_costs", "zip_clusters", "cluster_report"):
        manifest.append((name, f"{cluster_dir}/{name}", status))

    model_dir = f"{run_dir}/models"
    status = "reused" if "models" in done else "written"
    models.train_resolution_models(spark, cleaned, model_dir, run_id, report_path, model_params)
    ledger.mark("models")
    manifest.append(("model_metrics", f"{model_dir}/metrics", status))
    manifest.append(("model_report", report_path, "written"))

    rows = [(name, path, status, spark.read.parquet(path).count()) for name, path, status in manifest]
    return spark.createDataFrame(rows, "table string, path string, status string, rows bigint")


def full_analysis(spark: SparkSession, folder: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Run the whole analysis of a folder's export in a fresh run folder."""
    run_dir = output_path(spark, "analysis", fresh=True)
    return run_full_analysis(
        spark, inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder),
        run_dir, run_dir.rsplit("/", 1)[-1], output_path(spark, "analysis_model_report"), rules=rules,
    )


def restart_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis under a stable run id, then repeat it: the repeat reuses
    every finished stage and leaves one copy of each report row and model."""
    run_id = "restart-" + models.run_fingerprint(spark, folder, ModelParams())
    run_dir = output_path(spark, "analysis", run_id)
    args = (
        spark, inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder),
        run_dir, run_id, output_path(spark, "analysis_model_report"),
    )
    run_full_analysis(*args)
    return run_full_analysis(*args)
