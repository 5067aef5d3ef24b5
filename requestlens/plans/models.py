"""Resolution-time models: a resumable training run and the queries over it.

A run writes everything it makes under one folder: the model input (the
cleaned rows' features with their split and fold), the fitted encoder, one
tuned model per kind with its cross-validation grid, the linear model's
training summary and the metrics. Each stage is marked in the run's ledger
once its output is committed and is skipped when marked, so a stopped run
resumes where it stopped, and a finished one is reused by every query that
needs its models. Report rows go to a table partitioned by run
id; rewriting a run replaces only its own partition.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens import __version__
from requestlens.config import ModelParams
from requestlens.functions import dates
from requestlens.operators import cleaning, features, regression, survival
from requestlens.plans import inputs
from requestlens.plans.ledger import RunLedger
from requestlens.session import output_path
from requestlens.sources import tables

DEFAULT_PARAMS = ModelParams()
# Bumped whenever the layout of a run folder changes, so older runs are never reused.
RUN_FORMAT = "run-format-4"
MODEL_INPUT_COLUMNS = (
    "unique_key", "creation_month", "creation_day", "creation_hour", "agency", "borough",
    "complaint_type", "open_data_channel_type", "time_to_resolve_in_hrs", "bucket", "split", "fold",
)


@dataclass
class ModelRun:
    spark: SparkSession
    run_id: str
    run_dir: str
    params: ModelParams
    encoder: PipelineModel = None
    names: list = field(default_factory=list)
    tuned: dict = field(default_factory=dict)
    ledger: RunLedger = None

    @property
    def model_input(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_dir}/model_input")

    def vectors(self) -> DataFrame:
        """Encoded rows: features vector, label, split and fold."""
        return features.encode(self.model_input, self.encoder)

    def train(self) -> DataFrame:
        return self.vectors().where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.vectors().where(F.col("split") == "test")

    def learning_rows(self, split: str, enough: int = regression.ENOUGH_ROWS) -> DataFrame:
        """A split's encoded rows, cached. More than twice ``enough`` are merged where they are equal, before they are encoded."""
        rows = self.model_input.where(F.col("split") == split)
        if rows.count() <= 2 * enough:
            encoded = features.encode(rows, self.encoder)
            return regression.spread(encoded.select("unique_key", "features", "label", "fold")).cache()
        columns = [*self.params.calendar_columns, *self.params.categorical_columns]
        labelled = rows.withColumn("label", F.col("time_to_resolve_in_hrs").cast("double"))
        merged = regression.merge_many(labelled, enough, columns)
        encoded = self.encoder.transform(features.with_marked_values(merged, self.params))
        return encoded.select("features", "fold", "group", "total", "weight", "scatter", "label").cache()

    def metrics(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_dir}/metrics")

    def training_summary(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_dir}/training_summary")


def run_fingerprint(spark: SparkSession, folder: str, params: ModelParams) -> str:
    """An id for a run over a folder's tables as they are now: it changes with any file's path, size or time."""
    states = []
    for name in ("service_requests", "complaint_types", "zip_ranges"):
        files = spark.read.parquet(inputs.table_path(folder, name)).select(
            F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
        )
        states.append(str(files.distinct().agg(F.count(F.lit(1)), F.expr("bit_xor(file)")).first()))
    text = "|".join([__version__, RUN_FORMAT, folder.rstrip("/"), *states, repr(params)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def prepare(spark: SparkSession, cleaned: DataFrame, run_dir: str, run_id: str,
            params: ModelParams = DEFAULT_PARAMS) -> ModelRun:
    """Write the model input and fit the encoder, unless the run already did."""
    run = ModelRun(spark, run_id, run_dir, params, ledger=RunLedger(spark, run_dir))
    done = run.ledger.done()
    if "model_input" not in done:
        split = features.train_test_split(cleaned, params.split_seed, params.train_share)
        split = features.with_folds(split, params.fold_seed, params.num_folds)
        tables.write_table(split.select(*MODEL_INPUT_COLUMNS), f"{run_dir}/model_input", "overwrite")
        run.ledger.mark("model_input")
    encoder_path = f"{run_dir}/encoder"
    if "encoder" in done:
        run.encoder = PipelineModel.load(encoder_path)
    else:
        run.encoder = features.fit_encoder(run.model_input.where(F.col("split") == "train"), params)
        run.encoder.write().overwrite().save(encoder_path)
        run.ledger.mark("encoder")
    run.names = features.slot_names(run.encoder, params)
    return run


def tune(run: ModelRun, kinds=regression.MODEL_NAMES) -> ModelRun:
    """Tune each model kind by cross-validation and save it, skipping saved ones."""
    spark, params = run.spark, run.params
    done = run.ledger.done()
    pending = []
    for kind in kinds:
        if f"model:{kind}" in done:
            run.tuned[kind] = regression.TunedModel.load(spark, f"{run.run_dir}/models/{kind}", kind)
        else:
            pending.append(kind)
    if pending:
        train = run.learning_rows("train")
        try:
            for kind in pending:
                model = regression.tune_model(train, kind, params)
                if kind == "linear":
                    summary = regression.regression_metrics(model.best_model.transform(train), "linear")
                    chosen = model.chosen
                    tables.write_table(
                        summary.select(F.lit(chosen["regParam"]).alias("reg_param"), "rmse", "r2", "rows"),
                        f"{run.run_dir}/training_summary", "overwrite",
                    )
                model.save(spark, f"{run.run_dir}/models/{kind}")
                run.ledger.mark(f"model:{kind}")
                run.tuned[kind] = model
        finally:
            train.unpersist()
    return run


def evaluate(run: ModelRun) -> DataFrame:
    """Test metrics of every tuned model and training metrics of the linear one."""
    path = f"{run.run_dir}/metrics"
    if "metrics" not in run.ledger.done():
        test = run.learning_rows("test")
        try:
            parts = [
                regression.regression_metrics(run.tuned[k].best_model.transform(test), k).withColumn("split", F.lit("test"))
                for k in regression.MODEL_NAMES
            ]
            parts.append(run.training_summary().select(
                F.lit("linear").alias("model"), "rmse", "r2", "rows", F.lit("train").alias("split")
            ))
            wide = parts[0]
            for p in parts[1:]:
                wide = wide.unionByName(p)
            long = wide.unpivot(["model", "split"], ["rmse", "r2"], "metric", "value")
            tables.write_table(long, path, "overwrite")
            run.ledger.mark("metrics")
        finally:
            test.unpersist()
    return run.metrics()


def report_rows(run: ModelRun) -> DataFrame:
    """The run's report rows: metrics per split, and the chosen parameters."""
    metrics = run.metrics().select(
        F.lit(run.run_id).alias("run_id"), "model", "split", F.col("metric").alias("item"), "value"
    )
    params = [
        (run.run_id, kind, "params", name, value)
        for kind in regression.MODEL_NAMES
        for name, value in run.tuned[kind].chosen.items()
    ]
    chosen = run.spark.createDataFrame(params, "run_id string, model string, split string, item string, value double")
    return metrics.unionByName(chosen)


def append_report(run: ModelRun, report_path: str) -> None:
    """Add the run's rows to the report table; a repeated run id replaces its own rows."""
    (
        report_rows(run).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id").parquet(report_path)
    )


def train_resolution_models(
    spark: SparkSession, cleaned: DataFrame, run_dir: str, run_id: str, report_path: str,
    params: ModelParams = DEFAULT_PARAMS,
) -> ModelRun:
    """The whole modelling job: encode, split, tune, save, evaluate, report."""
    run = tune(prepare(spark, cleaned, run_dir, run_id, params))
    evaluate(run)
    append_report(run, report_path)
    return run


def _report_path(spark: SparkSession) -> str:
    return output_path(spark, "model_report")


def _run_dir(spark: SparkSession, folder: str, params: ModelParams = DEFAULT_PARAMS) -> tuple[str, str]:
    run_id = run_fingerprint(spark, folder, params)
    return output_path(spark, "runs", run_id), run_id


def prepared_run(spark: SparkSession, folder: str) -> ModelRun:
    run_dir, run_id = _run_dir(spark, folder)
    return prepare(spark, inputs.cleaned_requests(spark, folder), run_dir, run_id)


def model_run(spark: SparkSession, folder: str) -> ModelRun:
    """The folder's finished modelling run, training it first if needed."""
    run_dir, run_id = _run_dir(spark, folder)
    return train_resolution_models(spark, inputs.cleaned_requests(spark, folder), run_dir, run_id, _report_path(spark))


def tuned_run(spark: SparkSession, folder: str, *kinds: str) -> ModelRun:
    """The folder's modelling run with only these kinds tuned; a finished run's models are reused."""
    return tune(prepared_run(spark, folder), kinds)


# ---------------------------------------------------------------- queries


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned request's calendar parts, label and active indicators."""
    return features.one_hot_encode(inputs.cleaned_requests(spark, folder))


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the encoded requests as files and read them back typed."""
    path = output_path(spark, "encoded", fresh=True)
    tables.write_table(one_hot_encode(spark, folder), path, "error")
    return tables.read_feature_table(spark, path)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned request's hash bucket and side of the 80/20 split."""
    df = features.train_test_split(inputs.cleaned_requests(spark, folder), 12345, 0.8)
    return df.select("unique_key", "bucket", "split")


def training_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned request as a feature array with slot names and label."""
    run = prepared_run(spark, folder)
    return features.training_vectors(run.model_input, run.encoder)


def _fit_linear(run: ModelRun, reg_param: float = 0.1):
    return regression.linear_estimator(reg_param).fit(run.train())


def fit_linear(spark: SparkSession, folder: str, reg_param: float = 0.1) -> DataFrame:
    """Ridge coefficients per named slot, and the intercept, on the training rows."""
    run = prepared_run(spark, folder)
    return regression.linear_coefficients(spark, _fit_linear(run, reg_param), run.names)


def _tree_grid_fits(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    run = prepared_run(spark, folder)
    train, test = run.learning_rows("train"), run.learning_rows("test")
    rows = train if "total" in train.columns else regression.TREE_ROWS[kind](train)
    fit_rows = regression.fitting_rows(rows, kind)
    try:
        results = []
        for point in regression.grid_points(kind, run.params):
            ((name, value),) = point.items()
            model = regression.estimator_for(kind, point, run.params).fit(fit_rows)
            m = regression.regression_metrics(model.transform(test), kind).first()
            results.append((kind, name, float(value), len(model.trees), float(m["rmse"]), float(m["r2"]), int(m["rows"])))
    finally:
        for cached in (fit_rows, rows, train, test):
            cached.unpersist()
    return spark.createDataFrame(
        results, "model string, param string, value double, trees int, test_rmse double, test_r2 double, test_rows bigint"
    )


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (depth 5, squared loss, step 0.1) for 10 and 20 rounds, with held-out metrics."""
    return _tree_grid_fits(spark, folder, "boosted_trees")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forests of 70 and 120 depth-5 trees, with held-out metrics."""
    return _tree_grid_fits(spark, folder, "random_forest")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold RMSE of each linear grid point and the chosen one."""
    run = tuned_run(spark, folder, "linear")
    table = run.tuned["linear"].grid_table(spark)
    return table.select(
        F.col("regParam").alias("reg_param"), F.col("maxIter").cast("int").alias("max_iter"), "mean_rmse", "chosen"
    )


def resolution_time_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, tune, evaluate, save and report all three models; return their metrics."""
    return model_run(spark, folder).metrics().select("model", "split", "metric", "value")


def predict_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted hours of the held-out requests from the tuned linear model."""
    run = tuned_run(spark, folder, "linear")
    return run.tuned["linear"].best_model.transform(run.test()).select("unique_key", "label", "prediction")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE and R-squared of ridge regression (regParam 0.1)."""
    run = prepared_run(spark, folder)
    return regression.regression_metrics(_fit_linear(run).transform(run.test()), "linear")


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Training RMSE and R-squared of the chosen linear model, as captured at fit time."""
    return tuned_run(spark, folder, "linear").training_summary()


def best_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """The grid values cross-validation chose for each model."""
    run = tuned_run(spark, folder, *regression.MODEL_NAMES)
    rows = [
        (kind, name, value)
        for kind in regression.MODEL_NAMES
        for name, value in run.tuned[kind].chosen.items()
    ]
    return spark.createDataFrame(rows, "model string, param string, value double")


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each named slot in the tuned boosted-tree model."""
    run = tuned_run(spark, folder, "boosted_trees")
    return regression.feature_importances(spark, run.tuned["boosted_trees"].best_model, run.names)


def top_features(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The tuned boosted-tree model's most important features."""
    return regression.top_features(feature_importances(spark, folder), n)


def ensemble_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Depth, node count and weight of every tree of the tuned ensembles."""
    run = tuned_run(spark, folder, "boosted_trees", "random_forest")
    return regression.ensemble_summary(
        spark, {k: run.tuned[k].best_model for k in ("boosted_trees", "random_forest")}
    )


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The three tuned models ranked by test RMSE and R-squared."""
    metrics = model_run(spark, folder).metrics().where(F.col("split") == "test")
    wide = metrics.groupBy("model").pivot("metric", ["rmse", "r2"]).agg(F.first("value"))
    return regression.leaderboard(wide)


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The model report rows of this folder's run."""
    run = model_run(spark, folder)
    report = spark.read.parquet(_report_path(spark))
    return report.where(F.col("run_id") == run.run_id).select("run_id", "model", "split", "item", "value")


def prediction_sample(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The test rows with the smallest keys, with features, label and ridge prediction."""
    run = prepared_run(spark, folder)
    predictions = _fit_linear(run).transform(run.test())
    sample = regression.prediction_sample(predictions, n)
    return sample.select("unique_key", vector_to_array("features").alias("features"), "label", "prediction")


def save_and_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the tuned linear model, load it back, and score the test rows with both."""
    run = tuned_run(spark, folder, "linear")
    model = run.tuned["linear"].best_model
    path = output_path(spark, "saved_models", fresh=True)
    model.write().save(path)
    reloaded = LinearRegressionModel.load(path).setPredictionCol("reloaded_prediction")
    scored = reloaded.transform(model.transform(run.test()))
    return scored.select("unique_key", "prediction", "reloaded_prediction")


def open_requests(raw: DataFrame, taxonomy, ranges) -> DataFrame:
    """Still-open requests of listed types that cleaning would otherwise keep.

    A row qualifies when its type is listed, city, ZIP and latitude are
    present after upper-casing, normalization and imputation, its creation
    date parses and its closing date is null or empty. A key is open when it
    has a qualifying row and no row with a closing date; repeated rows of a
    key collapse to one. Both facts come from one aggregation per key.
    """
    df = cleaning.normalize_zip_column(cleaning.uppercase_columns(raw))
    df = cleaning.impute_area_from_zip(df, ranges)
    df = cleaning.add_timestamps(df)
    city, closed = F.col("city"), F.col("closed_date")
    has_closing = closed.isNotNull() & (closed != "")
    qualifies = (
        taxonomy.is_listed(F.col("complaint_type")) & city.isNotNull() & (city != "")
        & F.col("incident_zip").isNotNull() & F.col("latitude").isNotNull()
        & F.col("creation_timestamp").isNotNull() & ~has_closing
    )
    fields = ["creation_timestamp", "agency", "borough", "complaint_type", "open_data_channel_type"]
    per_key = df.groupBy("unique_key").agg(
        F.max(has_closing).alias("__closed"),
        F.max(F.when(qualifies, F.struct(*fields))).alias("__r"),
    )
    out = per_key.where(~F.col("__closed") & F.col("__r").isNotNull())
    out = out.select("unique_key", *[F.col("__r")[f].alias(f) for f in fields])
    return out.withColumns({
        "creation_month": dates.month_of("creation_timestamp"),
        "creation_day": dates.day_of_month("creation_timestamp"),
        "creation_hour": dates.hour_of_day("creation_timestamp"),
    })


def score_open_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Predict how long each still-open listed request will take, with the saved model."""
    run = tuned_run(spark, folder, "linear")
    encoder = PipelineModel.load(f"{run.run_dir}/encoder")
    model = LinearRegressionModel.load(f"{run.run_dir}/models/linear/best")
    pending = open_requests(inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder))
    scored = model.transform(encoder.transform(features.with_marked_values(pending)))
    out = scored.select(
        "unique_key", "creation_timestamp", F.col("prediction").alias("predicted_hours"),
        (F.col("creation_timestamp") + F.round(F.col("prediction") * 3600)).cast("bigint").alias("expected_close_timestamp"),
    )
    path = output_path(spark, "open_request_scores", fresh=True)
    tables.write_table(out, path, "error")
    return spark.read.parquet(path)


def next_year_backtest(
    spark: SparkSession, folder: str, train_year: int = 2018, test_year: int = 2019, reg_param: float = 0.1
) -> DataFrame:
    """How well a ridge model of one year's requests predicts the next year's, per month.

    ``baseline_rmse`` is the error of always answering the first year's mean.
    Without requests in the first year, nothing is predicted and the errors are null.
    """
    years = tables.with_creation_year(inputs.cleaned_requests(spark, folder))
    columns = [c for c in MODEL_INPUT_COLUMNS if c in years.columns]
    rows = years.where(F.col("creation_year").isin(train_year, test_year)).select(*columns, "creation_year")
    path = output_path(spark, "backtest_input", fresh=True)
    tables.write_table(rows, path)
    rows = spark.read.schema(rows.schema).parquet(path)
    train, test = rows.where(F.col("creation_year") == train_year), rows.where(F.col("creation_year") == test_year)
    mean = train.agg(F.avg("time_to_resolve_in_hrs")).first()[0]
    if mean is None:
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        encoder = features.fit_encoder(train)
        scored = regression.linear_estimator(reg_param).fit(features.encode(train, encoder)).transform(features.encode(test, encoder))
    hours = F.col("time_to_resolve_in_hrs")
    return scored.groupBy("creation_month").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(hours).alias("mean_hours"),
        F.avg("prediction").alias("mean_predicted_hours"),
        F.sqrt(F.avg((F.col("prediction") - hours) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean).cast("double") - hours) ** 2)).alias("baseline_rmse"),
    )


def late_closure_risk(spark: SparkSession, folder: str, hours: int = 168) -> DataFrame:
    """How likely each held-out request was, at its creation, to stay open for more than ``hours``.

    The model also learns from requests that are still open. It is saved with
    its encoder beside the input. Without training requests the risk is null.
    """
    path = output_path(spark, "late_closures", fresh=True)
    known = survival.late_closures(
        inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder), hours
    )
    columns = [*DEFAULT_PARAMS.calendar_columns, *DEFAULT_PARAMS.categorical_columns]
    rows = features.train_test_split(known).select("unique_key", *columns, "split", "late", F.col("late").cast("double").alias("label"))
    tables.write_table(rows, f"{path}/input")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/input")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    size = train.count()
    if not size:
        return test.select("unique_key", "late", F.lit(None).cast("double").alias("risk"))
    encoder = features.fit_encoder(train)
    model = regression.late_closure_estimator(size).fit(encoder.transform(features.with_marked_values(train)))
    encoder.write().save(f"{path}/encoder")
    model.write().save(f"{path}/model")
    # A model just fitted takes its session along into every task, which fails once that session has observed a write.
    model = LogisticRegressionModel.load(f"{path}/model")
    scored = model.transform(encoder.transform(features.with_marked_values(test)))
    return scored.select("unique_key", "late", vector_to_array("probability")[1].alias("risk"))
