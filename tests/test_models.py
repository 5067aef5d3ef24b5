"""Model laws: ridge against its closed form, metric formulas, tuned models
against the mean predictor, tree summaries, reloads and the split."""

import subprocess
import sys
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from requestlens.config import ModelParams
from requestlens.operators import features, regression
from requestlens.plans import inputs, models
from requestlens.sources import tables


def _train_arrays(run):
    rows = run.train().select(F.col("label"), F.col("features")).collect()
    return np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows])


def test_ridge_matches_closed_form(spark, small):
    run = models.prepared_run(spark, small)
    x, y = _train_arrays(run)
    coef = {r.feature: r.coefficient for r in models.fit_linear(spark, small).collect()}
    lam, n = 0.1, len(y)
    sx, sy = x.std(axis=0), y.std()
    keep = sx > 0
    xc = x[:, keep] - x[:, keep].mean(axis=0)
    yc = y - y.mean()
    penalty = np.diag(lam / sy * sx[keep] ** 2)
    w = np.linalg.solve(xc.T @ xc / n + penalty, xc.T @ yc / n)
    full = np.zeros(x.shape[1])
    full[keep] = w
    got = np.array([coef[name] for name in run.names])
    assert np.allclose(got, full, rtol=1e-4, atol=1e-6)
    assert np.isclose(coef["intercept"], y.mean() - x.mean(axis=0) @ full, rtol=1e-4)
    assert all(coef[name] == 0.0 for name, k in zip(run.names, keep) if not k)


def test_metrics_formula(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "label double, prediction double")
    (row,) = regression.regression_metrics(df, "m").collect()
    y, p = np.array([1.0, 3.0, 5.0]), np.array([2.0, 3.0, 4.0])
    assert np.isclose(row.rmse, np.sqrt(((y - p) ** 2).mean()))
    assert np.isclose(row.r2, 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_tuned_models(spark, small):
    run = models.model_run(spark, small)
    metrics = {(r.model, r.split, r.metric): r.value for r in run.metrics().collect()}
    train_mean = run.train().agg(F.avg("label")).first()[0]
    baseline = run.test().agg(F.sqrt(F.avg((F.col("label") - F.lit(train_mean)) ** 2))).first()[0]
    for kind in regression.MODEL_NAMES:
        assert metrics[(kind, "test", "rmse")] < baseline
        assert metrics[(kind, "test", "r2")] <= 1
    grid = models.cross_validate(spark, small).collect()
    assert sum(r.chosen for r in grid) == 1
    by_reg = {}
    for r in grid:
        by_reg.setdefault(r.reg_param, set()).add(round(r.mean_rmse, 9))
    assert all(len(v) == 1 for v in by_reg.values())
    best = {(r.model, r.param): r.value for r in models.best_parameters(spark, small).collect()}
    chosen = [r for r in grid if r.chosen][0]
    assert best[("linear", "regParam")] == chosen.reg_param
    summary = models.training_summary(spark, small).first()
    assert summary.reg_param == chosen.reg_param and summary.rows == run.train().count()


def test_tree_summaries(spark, small):
    importances = models.feature_importances(spark, small).collect()
    assert np.isclose(sum(r.importance for r in importances), 1.0)
    assert all(r.importance >= 0 for r in importances)
    trees = models.ensemble_summary(spark, small).collect()
    best = {(r.model, r.param): r.value for r in models.best_parameters(spark, small).collect()}
    boosted = [r for r in trees if r.model == "boosted_trees"]
    forest = [r for r in trees if r.model == "random_forest"]
    assert len(boosted) == best[("boosted_trees", "maxIter")]
    assert len(forest) == best[("random_forest", "numTrees")]
    assert [r.weight for r in sorted(boosted, key=lambda r: r.tree)][:2] == [1.0, 0.1]
    assert all(r.weight == 1.0 for r in forest)
    assert all(r.depth <= 5 and r.nodes % 2 == 1 and r.nodes <= 63 for r in trees)
    top = models.top_features(spark, small).collect()
    ordered = sorted(importances, key=lambda r: (-r.importance, r.feature))[:5]
    assert [(r.feature, r.importance) for r in top] == [(r.feature, r.importance) for r in ordered]


def test_reloaded_model_scores_the_same(spark, small):
    rows = models.save_and_load_model(spark, small).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)


def test_leaderboard_and_report(spark, small):
    board = models.model_leaderboard(spark, small).collect()
    assert sorted(r.model for r in board) == sorted(regression.MODEL_NAMES)
    best_rmse = min(board, key=lambda r: r.rmse)
    assert best_rmse.rmse_rank == 1
    report = models.model_report(spark, small).collect()
    items = {(r.model, r.split, r.item) for r in report}
    assert len(items) == len(report)
    assert ("linear", "params", "regParam") in items and ("random_forest", "params", "numTrees") in items


def test_report_rows_are_replaced_not_duplicated(spark, small, scratch):
    run = models.model_run(spark, small)
    path = f"{scratch}/report"
    models.append_report(run, path)
    models.append_report(run, path)
    first = spark.read.parquet(path).count()
    run.run_id = "another-run"
    models.append_report(run, path)
    assert spark.read.parquet(path).count() == 2 * first


def test_split_is_independent_of_partitioning(spark, small):
    cleaned = inputs.cleaned_requests(spark, small)
    a = features.train_test_split(cleaned).select("unique_key", "split").collect()
    b = features.train_test_split(cleaned.repartition(5)).select("unique_key", "split").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sides = {}
    for k, s in a:
        sides.setdefault(k, set()).add(s)
    assert all(len(v) == 1 for v in sides.values())


def test_linear_prediction_is_the_linear_form(spark, small):
    run = models.model_run(spark, small)
    model = run.tuned["linear"].best_model
    w, b = model.coefficients.toArray(), model.intercept
    for r in model.transform(run.test()).limit(20).collect():
        assert np.isclose(r.prediction, b + r.features.toArray() @ w)


def test_one_hot_indicators(spark):
    # A made-up cleaned row with a null borough.
    df = spark.createDataFrame(
        [("1", 1, 2, 3, 4.0, "HPD", None, "Noise", "PHONE")],
        "unique_key string, creation_month int, creation_day int, creation_hour int, time_to_resolve_in_hrs double,"
        " agency string, borough string, complaint_type string, open_data_channel_type string",
    )
    (row,) = features.one_hot_encode(df).collect()
    assert row.active_features == ["agency=HPD", "complaint_type=Noise", "open_data_channel_type=PHONE"]


def test_open_requests_match_sql(spark, data_root):
    from requestlens.plans import trends_sql
    from tests.compare import assert_same_rows

    for scale in ("odd", "sf0.001"):
        folder = f"{data_root}/{scale}"
        pending = models.open_requests(
            inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder)
        ).select("unique_key")
        assert_same_rows(pending, folder, trends_sql.OPEN_REQUESTS_SQL)


def test_scores_are_the_saved_linear_model(spark, small):
    scores = models.score_open_requests(spark, small).collect()
    assert scores
    for r in scores:
        seconds = Decimal(repr(r.predicted_hours * 3600)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert r.expected_close_timestamp == r.creation_timestamp + int(seconds)


def test_unseen_and_null_values_encode_as_zeros(spark):
    # Made-up cleaned rows: the encoder learns two agencies and one borough.
    schema = ("unique_key string, creation_month int, creation_day int, creation_hour int,"
              " time_to_resolve_in_hrs double, agency string, borough string, complaint_type string,"
              " open_data_channel_type string")
    train = spark.createDataFrame(
        [("1", 1, 1, 1, 1.0, "A", "X", "T", "PHONE"), ("2", 2, 2, 2, 2.0, "B", "X", "T", "PHONE")], schema
    )
    encoder = features.fit_encoder(train)
    names = features.slot_names(encoder)
    assert names == ["creation_month", "creation_day", "creation_hour", "agency=A", "agency=B",
                     "borough=X", "complaint_type=T", "open_data_channel_type=PHONE"]
    other = spark.createDataFrame([("3", 3, 3, 3, 3.0, "Z", None, "T", "PHONE")], schema)
    (row,) = features.encode(other, encoder).collect()
    assert row.features.toArray().tolist() == [3.0, 3.0, 3.0, 0.0, 0.0, 0.0, 1.0, 1.0]


def test_saving_over_a_model_needs_overwrite(spark, small, scratch):
    model = models.model_run(spark, small).tuned["linear"].best_model
    path = f"{scratch}/model"
    model.write().save(path)
    with pytest.raises(Exception):
        model.write().save(path)
    model.write().overwrite().save(path)


def test_tree_grids_report_every_size(spark, small):
    held_out = models.prepared_run(spark, small).test().count()
    for query, sizes in ((models.fit_boosted_trees, [10, 20]), (models.fit_random_forest, [70, 120])):
        rows = sorted(query(spark, small).collect(), key=lambda r: r.value)
        assert [r.value for r in rows] == sizes and [r.trees for r in rows] == sizes
        assert all(r.test_rows == held_out and r.test_rmse > 0 and r.test_r2 <= 1 for r in rows)


def test_predictions_cover_the_held_out_rows(spark, small):
    test = models.prepared_run(spark, small).test().select("unique_key", "label").collect()
    found = models.predict_resolution(spark, small).collect()
    assert sorted((r.unique_key, r.label) for r in found) == sorted(map(tuple, test))
    sample = models.prediction_sample(spark, small, 20).collect()
    assert sorted(int(r.unique_key) for r in sample) == sorted(int(r.unique_key) for r in test)[:20]


def test_linear_queries_train_no_trees(spark, small, scratch):
    run = models.prepare(spark, inputs.cleaned_requests(spark, small), scratch, "linear-only")
    assert set(models.tune(run, ["linear"]).tuned) == {"linear"}
    assert {d for d in run.ledger.done() if d.startswith("model:")} == {"model:linear"}


def test_next_year_is_predicted_from_the_first_alone(spark, small):
    cleaned = tables.with_creation_year(inputs.cleaned_requests(spark, small)).toPandas()
    columns = ["agency", "borough", "complaint_type", "open_data_channel_type"]
    train, test = cleaned[cleaned.creation_year == 2018], cleaned[cleaned.creation_year == 2019]
    calendar = ["creation_month", "creation_day", "creation_hour"]
    values = [(c, v) for c in columns for v in sorted(train[c].dropna().unique())]

    def encoded(rows):
        return np.column_stack([rows[calendar].to_numpy(float), *[(rows[c] == v).to_numpy(float) for c, v in values]])

    x, y = encoded(train), train.time_to_resolve_in_hrs.to_numpy()
    centred = x - x.mean(axis=0)
    penalty = np.diag(0.1 / y.std() * x.var(axis=0))
    weights = np.linalg.lstsq(centred.T @ centred / len(y) + penalty, centred.T @ (y - y.mean()) / len(y), rcond=None)[0]
    predicted = (encoded(test) - x.mean(axis=0)) @ weights + y.mean()
    found = {r.creation_month: r for r in models.next_year_backtest(spark, small).collect()}
    assert found.keys() == set(test.creation_month)
    for month, r in found.items():
        mine = (test.creation_month == month).to_numpy()
        hours = test.time_to_resolve_in_hrs.to_numpy()[mine]
        assert r.requests == mine.sum() and np.isclose(r.mean_hours, hours.mean())
        assert np.isclose(r.mean_predicted_hours, predicted[mine].mean(), rtol=1e-3)
        assert np.isclose(r.rmse, np.sqrt(((predicted[mine] - hours) ** 2).mean()), rtol=1e-3)
        assert np.isclose(r.baseline_rmse, np.sqrt(((y.mean() - hours) ** 2).mean()))


FOREST_ON_CORES = """
import sys
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession, functions as F
from requestlens.operators import regression
spark = SparkSession.builder.master(f"local[{sys.argv[1]}]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.range(3000, numPartitions=int(sys.argv[1])).select(
    F.col("id").cast("string").alias("unique_key"), (F.col("id") % 24).alias("hour"), (F.col("id") % 7).alias("day"),
    (F.xxhash64("id") % 50 + F.col("id") % 24).cast("double").alias("label"))
train = regression.spread(VectorAssembler(inputCols=["hour", "day"], outputCol="features").transform(rows))
model = regression.forest_estimator(num_trees=5).fit(train)
print("metrics", *regression.regression_metrics(model.transform(train), "forest").select(F.round("rmse", 9), F.round("r2", 9)).first())
"""


def test_forests_are_equal_on_every_number_of_cores():
    found = []
    for cores in ("2", "4"):
        run = subprocess.run([sys.executable, "-c", FOREST_ON_CORES, cores], capture_output=True, text=True, check=True)
        found += [line for line in run.stdout.splitlines() if line.startswith("metrics")]
    assert len(found) == 2 and found[0] == found[1]


def test_more_rows_are_dealt_into_more_partitions(spark):
    keys = spark.range(1000).select(F.col("id").cast("string").alias("unique_key"))
    sizes = [regression.spread(keys.limit(n), rows_per_partition=50).rdd.getNumPartitions() for n in (100, 500, 1000)]
    assert sizes == [8, 10, 20]


def test_boosted_trees_from_merged_rows_equal_those_from_single_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 4, (900, 2)).astype(float)
    y = 3 * x[:, 0] + x[:, 1] ** 2 + rng.random(900)
    rows = spark.createDataFrame([(str(i), Vectors.dense(v), float(t), i % 3) for i, (v, t) in enumerate(zip(x, y))], ["unique_key", "features", "label", "fold"])
    assert regression.merge_alike(rows).count() == 4 * 4 * 3
    tuned = regression.tune_model(rows, "boosted_trees")
    plain = regression.boosted_estimator(max_iter=int(tuned.chosen["maxIter"])).fit(rows)
    assert np.allclose(tuned.best_model.featureImportances.toArray(), plain.featureImportances.toArray())
    errors = [regression.boosted_estimator(max_iter=10).fit(rows.where(f"fold <> {f}")).evaluateEachIteration(rows.where(f"fold = {f}"), "squared")[9] for f in range(3)]
    assert np.isclose(tuned.mean_rmse[0], np.mean(np.sqrt(errors)))


def test_forests_of_large_training_sets_grow_on_merged_rows(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 4, (900, 2)).astype(float)
    y = 3 * x[:, 0] + x[:, 1] ** 2 + rng.random(900)
    rows = spark.createDataFrame([(str(i), Vectors.dense(v), float(t), i % 3) for i, (v, t) in enumerate(zip(x, y))], ["unique_key", "features", "label", "fold"])
    assert regression.fitting_rows(regression.forest_rows(rows)).count() == 900
    merged = regression.forest_rows(rows, enough=100)
    fit_rows = regression.fitting_rows(merged)
    total = fit_rows.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    assert 80 <= fit_rows.count() <= 130 and total[0] == 900 and np.isclose(total[1], y.sum())
    model = regression.forest_estimator(num_trees=40, weight="weight").fit(fit_rows)
    plain = regression.forest_estimator(num_trees=40).fit(rows)
    error = regression.regression_metrics(model.transform(rows), "forest").first().rmse
    assert np.isclose(regression._weighted_rmse(model, merged), error)
    assert np.isclose(error, regression.regression_metrics(plain.transform(rows), "forest").first().rmse, rtol=0.1)


def test_larger_forests_take_over_the_trees_of_smaller_ones(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 4, (900, 2)).astype(float)
    y = 3 * x[:, 0] + x[:, 1] ** 2 + rng.random(900)
    rows = spark.createDataFrame([(str(i), Vectors.dense(v), float(t), i % 3) for i, (v, t) in enumerate(zip(x, y))], ["unique_key", "features", "label", "fold"])
    merged = regression.merge_alike(rows, groups=10).cache()
    params = ModelParams(forest_num_trees=(30, 50))
    held_out, fit_rows = merged.where("fold = 0"), regression.fitting_rows(merged.where("fold <> 0"))
    first, more = (regression.forest_estimator(params, n, "weight").setSeed(seed).fit(fit_rows)
                   for n, seed in ((30, params.tree_seed), (20, params.tree_seed + 30_000_000)))
    held = held_out.toPandas()
    votes = np.array([[first.predict(v), more.predict(v)] for v in held.features])
    errors = [(held.label - p) ** 2 + held.scatter for p in (votes[:, 0], votes @ [0.6, 0.4])]
    grown, estimator = [], regression.forest_estimator
    monkeypatch.setattr(regression, "forest_estimator", lambda p, n, weight: grown.append(n) or estimator(p, n, weight))
    scores = regression._fold_scores("random_forest", fit_rows, held_out, regression.grid_points("random_forest", params), params)
    assert grown == [30, 20]
    assert np.allclose(scores, [np.sqrt(np.average(e, weights=held.weight)) for e in errors])


def test_linear_models_and_metrics_from_merged_rows_equal_those_from_single_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 3, (900, 2)).astype(float)
    y = 3 * x[:, 0] + x[:, 1] ** 2 + rng.random(900)
    rows = spark.createDataFrame([(str(i), Vectors.dense(v), float(t), i % 3) for i, (v, t) in enumerate(zip(x, y))], ["unique_key", "features", "label", "fold"])
    merged = regression.merge_alike(rows).cache()
    assert merged.count() == 3 * 3 * 3
    plain, tuned = regression.tune_model(rows, "linear"), regression.tune_model(merged, "linear")
    assert np.allclose(tuned.best_model.coefficients.toArray(), plain.best_model.coefficients.toArray())
    assert np.isclose(tuned.best_model.intercept, plain.best_model.intercept)
    assert np.allclose(tuned.mean_rmse, plain.mean_rmse)
    expected, found = (regression.regression_metrics(plain.best_model.transform(r), "linear").first() for r in (rows, merged))
    assert np.isclose(found.rmse, expected.rmse) and np.isclose(found.r2, expected.r2) and found.rows == expected.rows == 900


def test_large_splits_are_merged_before_they_are_encoded(spark, small, scratch):
    cleaned = inputs.cleaned_requests(spark, small)
    # The same requests a second time, under made-up keys.
    twice = cleaned.unionByName(cleaned.withColumn("unique_key", F.concat(F.lit("9"), "unique_key")))
    run = models.prepare(spark, twice, scratch, "merged")
    single, merged = run.learning_rows("train"), run.learning_rows("train", enough=50)
    assert merged.count() < single.count()
    model = regression.linear_estimator().fit(single)
    expected, found = (regression.regression_metrics(model.transform(r), "linear").first() for r in (single, merged))
    assert np.isclose(found.rmse, expected.rmse) and np.isclose(found.r2, expected.r2) and found.rows == expected.rows
    assert {kind: len(regression.tune_model(merged, kind).points) for kind in regression.MODEL_NAMES} == {"linear": 6, "boosted_trees": 2, "random_forest": 2}
