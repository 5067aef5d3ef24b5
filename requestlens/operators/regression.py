"""Resolution-time regressors, their tuning and their evaluation.

Ridge regression is solved by Spark's normal-equation solver (one pass to
build a small Gram matrix), boosted trees and forests by Spark ML's
distributed tree learners. Tuning is k-fold cross-validation on a fold
column fixed by request key, with the folds fitted side by side; grid
points that cannot differ share one fit. Metrics are one aggregation over
the predictions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel,
    RandomForestRegressionModel, RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlens.config import ModelParams

DEFAULT_PARAMS = ModelParams()
MODEL_NAMES = ("linear", "boosted_trees", "random_forest")
# Forests draw from about this many rows at least; training sets of up to twice as many are never merged for them.
ENOUGH_ROWS = 500_000


def spread(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """Deal a training set by request key into ordered partitions, as many as its rows call for, at least 8.

    Forests draw their samples per partition. The layout follows from the rows
    alone, so every cluster gives the same models.
    """
    partitions = max(8, math.ceil(df.count() / rows_per_partition))
    return df.repartition(partitions, "unique_key").sortWithinPartitions("unique_key")


def spread_merged(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """Deal merged rows for forests like :func:`spread`, but into a multiple of 24 partitions, which keeps most numbers of cores evenly busy.

    Within a partition, similar rows lie side by side: they mostly fall into the
    same tree nodes, which makes growing trees faster.
    """
    partitions = 24 * max(1, math.ceil(df.count() / (24 * rows_per_partition)))
    return df.repartition(partitions, "unique_key").sortWithinPartitions(vector_to_array("features"), "unique_key")


def merge_alike(rows: DataFrame, groups: int = 1, by: Sequence[str] = ("features",)) -> DataFrame:
    """Training rows with equal features (the columns ``by``) and fold as one row: their mean label, its ``total``, their number as ``weight`` and their label variance as ``scatter``.

    Trees with squared loss come out the same, since within such a row nothing can be
    split. There are at most as many rows as combinations of feature values, however
    many requests. Labels are added as decimals, so their order doesn't matter.
    With several ``groups``, only rows whose keys fall into the same one are merged.
    """
    group = F.pmod(F.xxhash64("unique_key"), F.lit(groups)).alias("group")
    merged = rows.groupBy(*by, "fold", group).agg(
        F.sum(F.col("label").cast("decimal(28,10)")).alias("total"),
        F.count(F.lit(1)).cast("double").alias("weight"), F.var_pop("label").alias("scatter"),
    )
    return merged.withColumn("label", F.col("total").cast("double") / F.col("weight"))


def merge_many(rows: DataFrame, enough: int = ENOUGH_ROWS, by: Sequence[str] = ("features",)) -> DataFrame:
    """Merge rows with equal features, but only as far as about ``enough`` stay for forests to draw from."""
    alike = rows.agg(F.approx_count_distinct(F.xxhash64(*by))).first()[0]
    return merge_alike(rows, math.ceil(enough / alike), by)


def label_pairs(merged: DataFrame) -> DataFrame:
    """Each merged row as two of half its weight, whose labels lie one deviation below and above its mean.

    Sums of labels, of their squares and of their products with features stay those
    of the single rows, and a least-squares fit depends on nothing else.
    """
    deviation = F.sqrt("scatter")
    labels = F.explode(F.array(F.col("label") - deviation, F.col("label") + deviation))
    return merged.select("features", (F.col("weight") / 2).alias("weight"), labels.alias("label"))


def fitting_rows(rows: DataFrame, kind: str = "random_forest") -> DataFrame:
    """Rows to fit one model on: merged ones are merged once more for trees, over their folds, and cached; others stay as they are."""
    if "total" not in rows.columns:
        return rows
    if kind == "linear":
        return label_pairs(rows)
    if kind == "boosted_trees":
        # Boosting draws no samples, so nothing needs to stay apart.
        rows = rows.withColumn("group", F.lit(0).cast("bigint"))
    merged = rows.groupBy("features", "group").agg(F.sum("total").alias("total"), F.sum("weight").alias("weight"))
    deal = spread if kind == "boosted_trees" else spread_merged
    return deal(merged.select(
        F.xxhash64("features", "group").alias("unique_key"), "features", "weight", (F.col("total").cast("double") / F.col("weight")).alias("label"),
    )).cache()


def _single_rows(train: DataFrame) -> DataFrame:
    return train.withColumns({"weight": F.lit(1.0), "scatter": F.lit(0.0)})


def boosting_rows(train: DataFrame) -> DataFrame:
    """Weighted rows to boost on: merged ones, cached, if that at least halves a training set; else its own."""
    merged = merge_alike(train).cache()
    if 2 * merged.count() <= train.count():
        return merged
    merged.unpersist()
    return _single_rows(train)


def forest_rows(train: DataFrame, enough: int = ENOUGH_ROWS) -> DataFrame:
    """Weighted rows to grow forests on: a training set's own up to twice ``enough``, else merged ones, cached.

    A forest draws a sample of its rows for every tree, and merged rows are drawn
    together. So rows are merged only as far as about ``enough`` stay to draw from.
    Every request counts in them, and there are hardly more than that or than
    combinations of feature values, whichever is larger.
    """
    if train.count() <= 2 * enough:
        return _single_rows(train)
    return merge_many(train, enough).cache()


TREE_ROWS = {"boosted_trees": boosting_rows, "random_forest": forest_rows}


def linear_estimator(reg_param: float = 0.1, max_iter: int = 100, weight: str | None = None) -> LinearRegression:
    """Ridge: intercept, standardized features, pure L2 penalty, normal equations."""
    estimator = LinearRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
        elasticNetParam=0.0, standardization=True, fitIntercept=True, solver="normal",
    )
    return estimator.setWeightCol(weight) if weight else estimator


def boosted_estimator(params: ModelParams = DEFAULT_PARAMS, max_iter: int = 20, weight: str | None = None) -> GBTRegressor:
    estimator = GBTRegressor(
        featuresCol="features", labelCol="label", maxDepth=params.max_depth, maxIter=max_iter,
        stepSize=params.step_size, lossType="squared", seed=params.tree_seed,
    )
    return estimator.setWeightCol(weight) if weight else estimator


def forest_estimator(params: ModelParams = DEFAULT_PARAMS, num_trees: int = 120, weight: str | None = None) -> RandomForestRegressor:
    estimator = RandomForestRegressor(
        featuresCol="features", labelCol="label", maxDepth=params.max_depth, numTrees=num_trees,
        seed=params.tree_seed,
    )
    return estimator.setWeightCol(weight) if weight else estimator


def late_closure_estimator(rows: int, penalty: float = 0.005) -> LogisticRegression:
    """Logistic regression whose loss adds ``penalty`` times the sum of the squared standardized weights.

    Spark halves the penalty and standardizes by the sample deviation, which is
    larger than the one over all ``rows``.
    """
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=2 * penalty * (rows - 1) / max(rows, 1), elasticNetParam=0.0,
        standardization=True, fitIntercept=True, maxIter=1000, tol=1e-12,
    )


def linear_coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """One row per slot with its coefficient, and a row 'intercept' with slot null."""
    rows = [(i, n, float(c)) for i, (n, c) in enumerate(zip(names, model.coefficients.toArray()))]
    rows.append((None, "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


GRID_PARAMS = {"linear": ("regParam", "maxIter"), "boosted_trees": ("maxIter",), "random_forest": ("numTrees",)}
MODEL_CLASSES = {
    "linear": LinearRegressionModel,
    "boosted_trees": GBTRegressionModel,
    "random_forest": RandomForestRegressionModel,
}


def grid_points(kind: str, params: ModelParams = DEFAULT_PARAMS) -> list[dict[str, float]]:
    """The grid of a model kind, in order: earlier points win ties."""
    if kind == "linear":
        return [{"regParam": float(r), "maxIter": float(m)}
                for r in params.linear_reg_params for m in params.linear_max_iters]
    if kind == "boosted_trees":
        return [{"maxIter": float(m)} for m in params.boosted_max_iters]
    if kind == "random_forest":
        return [{"numTrees": float(n)} for n in params.forest_num_trees]
    raise ValueError(f"unknown model {kind!r}")


def estimator_for(kind: str, point: dict[str, float], params: ModelParams = DEFAULT_PARAMS, merged: bool = False):
    """The estimator of a grid point; a linear one weighs its rows only if they are ``merged``."""
    if kind == "linear":
        return linear_estimator(point["regParam"], int(point["maxIter"]), "weight" if merged else None)
    if kind == "boosted_trees":
        return boosted_estimator(params, int(point["maxIter"]), "weight")
    return forest_estimator(params, int(point["numTrees"]), "weight")


@dataclass
class TunedModel:
    """A model kind's best grid point refitted on all training rows, with the
    mean cross-validated RMSE of every grid point."""

    kind: str
    best_model: object
    points: list
    mean_rmse: list

    @property
    def chosen_index(self) -> int:
        return min(range(len(self.mean_rmse)), key=lambda i: (self.mean_rmse[i], i))

    @property
    def chosen(self) -> dict[str, float]:
        return dict(self.points[self.chosen_index])

    def grid_table(self, spark: SparkSession) -> DataFrame:
        names = GRID_PARAMS[self.kind]
        rows = [
            tuple(float(p[n]) for n in names) + (float(m), i == self.chosen_index)
            for i, (p, m) in enumerate(zip(self.points, self.mean_rmse))
        ]
        schema = ", ".join(f"{n} double" for n in names) + ", mean_rmse double, chosen boolean"
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        self.best_model.write().overwrite().save(f"{path}/best")
        rows = [(i, {k: float(v) for k, v in p.items()}, float(m))
                for i, (p, m) in enumerate(zip(self.points, self.mean_rmse))]
        grid = spark.createDataFrame(rows, "point int, params map<string,double>, mean_rmse double")
        grid.coalesce(1).write.mode("overwrite").parquet(f"{path}/grid")

    @staticmethod
    def load(spark: SparkSession, path: str, kind: str) -> "TunedModel":
        best = MODEL_CLASSES[kind].load(f"{path}/best")
        rows = spark.read.parquet(f"{path}/grid").orderBy("point").collect()
        return TunedModel(kind, best, [dict(r.params) for r in rows], [r.mean_rmse for r in rows])


def _rmse(model, rows: DataFrame) -> float:
    return float(regression_metrics(model.transform(rows), "fold").first()["rmse"])


def _weighted_rmse(model, rows: DataFrame) -> float:
    """RMSE over the requests behind merged rows: the scatter of their labels comes on top of the mean's error."""
    error = (F.col("label") - F.col("prediction")) ** 2 + F.col("scatter")
    return math.sqrt(model.transform(rows).agg(F.sum(error * F.col("weight")) / F.sum("weight")).first()[0])


def _forest_scores(fit_rows: DataFrame, held_out: DataFrame, points, params: ModelParams) -> list[float]:
    """RMSE of a forest of every size over the requests behind merged rows.

    The trees of a forest are independent and their predictions are averaged. So
    each forest takes over the trees of the next smaller one and grows only those it lacks.
    """
    scored, grown, errors = held_out.withColumn("votes", F.lit(0.0)), 0, {}
    for size in sorted({int(p["numTrees"]) for p in points}):
        # Every partition draws with its own seed, counted from the forest's: these lie too far apart to meet.
        more = forest_estimator(params, size - grown, "weight").setSeed(params.tree_seed + 1_000_000 * grown).fit(fit_rows)
        votes = F.col("votes") + F.col("prediction") * (size - grown)
        scored = more.transform(scored).withColumn("votes", votes).drop("prediction")
        grown = size
        scored = scored.withColumn(f"error_{size}", (F.col("label") - F.col("votes") / size) ** 2 + F.col("scatter"))
        errors[size] = F.sum(F.col(f"error_{size}") * F.col("weight")) / F.sum("weight")
    found = dict(zip(errors, scored.agg(*errors.values()).first()))
    return [math.sqrt(found[int(p["numTrees"])]) for p in points]


def _fold_scores(kind: str, fit_rows: DataFrame, held_out: DataFrame, points, params: ModelParams) -> list[float]:
    """RMSE on the held-out fold of every grid point, fitted on the other folds."""
    if kind == "linear":
        # The normal-equation solver does not iterate, so maxIter cannot change
        # the fit: one fit per regParam serves all its maxIter points.
        by_reg = {}
        for reg in dict.fromkeys(p["regParam"] for p in points):
            weight = "weight" if "weight" in fit_rows.columns else None
            by_reg[reg] = _rmse(linear_estimator(reg, weight=weight).fit(fit_rows), held_out)
        return [by_reg[p["regParam"]] for p in points]
    if kind == "boosted_trees":
        # One fit with the most rounds; its loss after each round is the loss
        # of the model boosted for that many rounds. It is measured from the mean
        # labels of merged rows, so their scatter comes on top.
        rounds = max(int(p["maxIter"]) for p in points)
        model = boosted_estimator(params, rounds, "weight").fit(fit_rows)
        losses = model.evaluateEachIteration(held_out, "squared")
        scatter = held_out.agg(F.sum(F.col("scatter") * F.col("weight")) / F.sum("weight")).first()[0]
        return [math.sqrt(losses[int(p["maxIter"]) - 1] + scatter) for p in points]
    if "total" in held_out.columns:
        return _forest_scores(fit_rows, held_out, points, params)
    return [_weighted_rmse(estimator_for(kind, p, params).fit(fit_rows), held_out) for p in points]


def tune_model(train: DataFrame, kind: str, params: ModelParams = DEFAULT_PARAMS) -> TunedModel:
    """k-fold cross-validation over the folds of column ``fold``, then a refit.

    The grid point with the lowest mean held-out RMSE wins, ties to the
    earlier point; it is refitted on all training rows. Folds run side by side.
    Trees learn from merged rows where these are much fewer. ``train`` may itself
    hold merged rows; every kind learns from them.
    """
    if kind not in TREE_ROWS or "total" in train.columns:
        return _tune(train, kind, params)
    rows = TREE_ROWS[kind](train)
    try:
        return _tune(rows, kind, params)
    finally:
        rows.unpersist()


def _tune(train: DataFrame, kind: str, params: ModelParams) -> TunedModel:
    points = grid_points(kind, params)
    folds = list(range(params.num_folds))

    def score(f: int) -> list[float]:
        fit_rows = fitting_rows(train.where(F.col("fold") != f), kind)
        try:
            return _fold_scores(kind, fit_rows, train.where(F.col("fold") == f), points, params)
        finally:
            fit_rows.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, min(params.parallelism, len(folds)))) as pool:
        per_fold = list(pool.map(score, folds))
    mean_rmse = [sum(s[i] for s in per_fold) / len(per_fold) for i in range(len(points))]
    best = min(range(len(points)), key=lambda i: (mean_rmse[i], i))
    fit_rows = fitting_rows(train, kind)
    model = estimator_for(kind, points[best], params, "total" in train.columns).fit(fit_rows)
    if fit_rows is not train:
        fit_rows.unpersist()
    return TunedModel(kind, model, points, mean_rmse)


def regression_metrics(predictions: DataFrame, model: str) -> DataFrame:
    """RMSE and R-squared of predictions against labels, in one aggregation; a merged row counts as all its requests."""
    label, err = F.col("label"), F.col("label") - F.col("prediction")
    if "total" in predictions.columns:
        weight, scatter = F.col("weight"), F.col("scatter")
        stats = predictions.agg(
            F.sum("weight").alias("rows"),
            F.sum(weight * (err * err + scatter)).alias("sse"),
            F.sum(weight * label).alias("sy"),
            F.sum(weight * (label * label + scatter)).alias("syy"),
        )
    else:
        stats = predictions.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(err * err).alias("sse"),
            F.sum("label").alias("sy"),
            F.sum(label * label).alias("syy"),
        )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("rows")
    return stats.select(
        F.lit(model).alias("model"),
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def feature_importances(spark: SparkSession, tree_model, names: Sequence[str]) -> DataFrame:
    """Normalised split-gain importance of each slot, named by slot."""
    values = tree_model.featureImportances.toArray()
    rows = [(i, names[i], float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def top_features(importances: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most important features, ties to the smaller name."""
    order = [F.col("importance").desc(), F.col("feature").asc()]
    top = importances.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "importance")


def ensemble_summary(spark: SparkSession, models: dict[str, object]) -> DataFrame:
    """Per tree of each ensemble: depth, node count and weight."""
    rows = []
    for name, model in models.items():
        for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
            rows.append((name, i, int(tree.depth), int(tree.numNodes), float(weight)))
    return spark.createDataFrame(rows, "model string, tree int, depth int, nodes int, weight double")


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank models by test RMSE (lowest first) and by R-squared (highest first)."""
    return metrics.select(
        "model", "rmse", "r2",
        F.rank().over(Window.orderBy(F.col("rmse").asc())).cast("int").alias("rmse_rank"),
        F.rank().over(Window.orderBy(F.col("r2").desc())).cast("int").alias("r2_rank"),
    )


def prediction_sample(test_predictions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` test rows with the numerically smallest keys (a distributed take-ordered)."""
    key = F.col("unique_key").try_cast("decimal(38,0)")
    return test_predictions.orderBy(key.asc_nulls_last(), F.col("unique_key").asc()).limit(n)
