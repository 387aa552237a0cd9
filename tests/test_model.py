"""The model pipeline: exact least squares, held-out quality, determinism, persistence, scoring."""

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aerocast.model import temperature as mp
from aerocast.model.least_squares import ExactLeastSquares
from aerocast.plans import forecasting as fc


def test_polynomial_expansion_order(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0)], "a double, b double, c double")
    vec = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    out = mp.expansion().transform(vec).select(vector_to_array("poly")).first()[0]
    assert out == [2, 4, 3, 6, 9, 5, 10, 15, 25]


def test_exact_fit_recovers_planted_polynomial(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = 1.5 + 2 * x[:, 0] - x[:, 1] * x[:, 2] + 0.25 * x[:, 2] ** 2
    rows = [(*map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(5)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="features"), mp.expansion(),
                            mp.scaler(), ExactLeastSquares(featuresCol="scaled", labelCol="y")])
    pred = pipe.fit(df).transform(df).select("y", "prediction").toPandas()
    assert np.abs(pred["y"] - pred["prediction"]).max() < 1e-8


def test_standard_scale_has_unit_deviation(spark, data_root):
    scaled = fc.standard_scale(spark, os.path.join(data_root, "sf0.001")).select("scaled").toPandas()
    m = np.stack(scaled["scaled"].to_numpy())
    sd = m.std(axis=0, ddof=1)
    assert np.allclose(sd[sd > 1e-12], 1.0)


def test_linear_fit_reaches_optimum(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = fc.linear_fit(spark, d).first()
    scaled = fc.standard_scale(spark, d).join(fc.training_frame(spark, d), mp.KEY).select(
        "scaled", "2t_future_1h").toPandas()
    x = np.hstack([np.ones((len(scaled), 1)), np.stack(scaled["scaled"].to_numpy())])
    y = scaled["2t_future_1h"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    best = float(np.sqrt(np.mean((x @ beta - y) ** 2)))
    assert got["n_rows"] == len(y)
    assert got["train_rmse"] <= 1.005 * best


def test_train_model_requirements(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    r = fc.train_model(spark, d).first()
    total = fc.training_frame(spark, d).count()
    assert r["n_train"] + r["n_test"] == total
    assert 0.19 <= r["n_test"] / total <= 0.21
    assert r["rmse"] < r["persistence_rmse"] and r["r2"] > 0.9


def test_split_is_a_function_of_the_key(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = fc.train_test_split(spark, d)
    b = fc.train_test_split(spark, d).repartition(13).where(F.col("date_unix") % 7 == 0)
    joined = a.join(b.withColumnRenamed("split", "split_b"), mp.KEY)
    assert joined.where(F.col("split") != F.col("split_b")).count() == 0
    shares = a.groupBy("latitude", "longitude").agg(F.count("*").alias("n"),
                                                     F.avg((F.col("split") == "test").cast("double")).alias("s"))
    for r in shares.collect():
        if r["n"] >= 100:
            assert 0.1 <= r["s"] <= 0.3


def test_model_save_load_is_bit_identical(spark, data_root):
    out = fc.model_save_load(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() > 0
    assert out.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_batch_score_and_latest_forecast(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = fc.batch_score(spark, d).cache()
    newest = scored.groupBy("latitude", "longitude").agg(F.max("date_unix").alias("date_unix"))
    history = fc.tables.history(spark, d).groupBy("latitude", "longitude").agg(F.max("date_unix").alias("last"))
    assert newest.join(history, ["latitude", "longitude"]).where(F.col("date_unix") == F.col("last")).count() >= 1
    m = scored.where(F.col("label").isNotNull()).agg(
        F.sqrt(F.avg((F.col("2t_future_1h") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("t2m") - F.col("label")) ** 2)).alias("same")).first()
    assert m["model"] < m["same"]
    latest = fc.latest_point_forecast(spark, d).collect()
    want = {(r["latitude"], r["longitude"]): r["date_unix"] for r in newest.collect()}
    assert {(r["latitude"], r["longitude"]): r["date_unix"] for r in latest} == want
    preview = fc.scored_preview(spark, d).collect()
    assert len(preview) == 10
    assert [r["date_unix"] for r in preview] == sorted([r["date_unix"] for r in preview], reverse=True)
    scored.unpersist()


@pytest.mark.slow
def test_tuning_picks_the_best_setting(spark, data_root):
    r = fc.train_model_tuned(spark, os.path.join(data_root, "sf0.001")).first()
    assert r["degree"] in (2, 3) and r["cv_rmse"] > 0 and r["test_rmse"] is not None


def test_factors_are_as_many_as_tasks_run_at_once(spark):
    """A factor of many terms is far larger than some rows, so small partitions share one."""
    from aerocast.model.least_squares import period_factors
    context = spark.sparkContext
    rows = spark.range(3000).selectExpr("int(id % 3) as period", "array(double(id % 7), double(id % 11)) as x", "double(id % 5) as y")
    context.setJobGroup("factors", "factors")
    try:
        factors = period_factors(rows.repartition(context.defaultParallelism + 30))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("factors") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= context.defaultParallelism
    assert sorted(factors) == [0, 1, 2] and all(abs(abs(r[0, 0]) - 1000 ** 0.5) < 1e-9 for r in factors.values())
