"""Jobs that keep the forecast model good: how it does on times it has never seen, and renewing it as the history grows."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.model import temperature as mp
from aerocast.model import validation
from aerocast.model.least_squares import ExactLeastSquaresModel, _stack_factor, period_factors, solve_scaled
from aerocast.model.store import load_model, save_version
from aerocast.model.trees import add_trees
from aerocast.operators import grids
from aerocast.operators import timeseries as ts
from aerocast.plans.forecasting import holdout_errors
from aerocast.session import run_folder
from aerocast.sources import history_store, tables

PARTS = 5


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def backtest(frame: DataFrame, parts: int = PARTS) -> DataFrame:
    """Forecast each part of the time that ``frame`` (labelled rows) spans from what was known before it.

    Returns per part from the second on: part, n_train, n_test, rmse, and persistence_rmse of forecasting no change. The
    rows between two parts' starts are factored once; a part's model is solved from the factors of all before it, so
    the models for all parts take one pass over the rows.
    """
    spark = frame.sparkSession
    first, last = frame.agg(F.min("date_unix"), F.max("date_unix")).first()
    if first is None:
        return _report(spark, {}, {}, parts)
    span = last - first
    # In whole numbers: a row is in part p if (p - 1) * span <= parts * (time - first) < p * span.
    since = parts * (F.col("date_unix") - F.lit(first))
    part = F.when(F.col("date_unix") == last, parts).otherwise(F.floor(since / F.lit(max(span, 1))) + 1).cast("int")
    known_from = (F.floor((since + parts * ts.HOUR_SECONDS) / F.lit(max(span, 1))) + 2).cast("int")
    expanded = Pipeline(stages=[mp.assembler(), mp.expansion()]).fit(frame).transform(frame).select(
        "t2m", F.col(ts.LABEL).cast("double").alias("y"), "poly", part.alias("part"), known_from.alias("period"))

    past = expanded.where((F.col("period") <= parts) & (F.lit(span) > 0))
    n_train = dict(past.groupBy("period").count().collect())
    factors = period_factors(past.select("period", vector_to_array("poly").alias("x"), "y"))
    forecast, before = F.lit(None).cast("double"), []
    for p in range(2, parts + 1):
        before += [factors[p]] if p in factors else []
        if before:
            intercept, slopes = solve_scaled(_stack_factor(before, before[0].shape[1]), mp.MODEL_RCOND)
            model = ExactLeastSquaresModel(featuresCol="poly", coefficients=slopes.tolist(), intercept=intercept)
            forecast = F.when(F.col("part") == p, model.prediction_column(F.col("poly"))).otherwise(forecast)
    scores = expanded.where("part > 1").withColumn("forecast", forecast).groupBy("part").agg(
        F.count("*").alias("n_test"), _root_mean_square(F.col("forecast") - F.col("y")).alias("rmse"),
        _root_mean_square(F.col("t2m") - F.col("y")).alias("persistence_rmse"))
    return _report(spark, n_train, {r["part"]: r for r in scores.collect()}, parts)


def _report(spark: SparkSession, n_train: dict, scores: dict, parts: int) -> DataFrame:
    rows = []
    for p in range(2, parts + 1):
        score = scores.get(p)
        rows.append((p, sum(n for k, n in n_train.items() if k <= p), *(score[1:] if score else (0, None, None))))
    return spark.createDataFrame(rows, "part int, n_train bigint, n_test bigint, rmse double, persistence_rmse double")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model forecasts periods it has never seen, trained on the past only."""
    frame = ts.training_frame(tables.history(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return backtest(frame)
    finally:
        frame.unpersist()


def compare_models(frame: DataFrame, model_dir: str) -> DataFrame:
    """Judge the polynomial model ('polynomial') and the one with trees ('other') on labelled rows, and save the better one.

    Both are cross-validated over the same folds of the train rows, which alone decides; then both are fitted to all train rows
    and scored on the test rows. Returns a row for each: cv_rmse, test_rmse, test_r2, persistence_rmse and saved.
    """
    spark = frame.sparkSession
    train, test = mp.split(frame)
    folds = mp.fold_factors(train)
    cv = {"polynomial": [], "other": []}
    for k, known in validation.training_factors(folds).items():
        polynomial = mp.linear_model(2, *solve_scaled(known, mp.MODEL_RCOND))
        inside, outside = train.where(mp.fold_column() != k), train.where(mp.fold_column() == k)
        cv["polynomial"].append(validation.rmse(folds[k], *solve_scaled(known, mp.MODEL_RCOND)))
        cv["other"].append(holdout_errors(add_trees(polynomial, inside), outside)["rmse"])
    polynomial = mp.fit(train)
    models = {"polynomial": polynomial, "other": add_trees(polynomial, train)}
    errors = {name: sum(e) / len(e) for name, e in cv.items()}
    better = min(errors, key=errors.get)
    models[better].write().overwrite().save(model_dir)
    rows = []
    for name, model in models.items():
        r = holdout_errors(model, test)
        rows.append((name, errors[name], r["rmse"], r["r2"], r["persistence_rmse"], name == better))
    return spark.createDataFrame(rows, "model string, cv_rmse double, test_rmse double, test_r2 double, persistence_rmse double, saved boolean")


def train_stronger_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Whether trees on top of the polynomial forecast better than it alone; the better model is saved for scoring."""
    frame = ts.training_frame(tables.history(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return compare_models(frame, model_dir or os.path.join(run_folder(spark, "stronger_model"), "model"))
    finally:
        frame.unpersist()


def refresh_model(spark: SparkSession, messages: DataFrame, history: str, models: str) -> DataFrame:
    """Merge new grid ``messages`` into the stored ``history``, retrain on all of it, and make the result the newest of ``models``.

    Returns what this gained: both models' errors on the new hours that neither was fitted on. Running it again leaves
    the history as it is.
    """
    old, old_frame = load_model(spark, models), ts.training_frame(history_store.read_history(spark, history))
    old_end = history_store.read_history(spark, history).agg(F.max("date_unix")).first()[0]
    old_rows = mp.split(old_frame)[0].count()
    new_hours = grids.build_history(messages)
    history_store.merge_history(spark, history, new_hours)
    merged = history_store.read_history(spark, history)
    frame = ts.training_frame(merged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = mp.split(frame)
        new = mp.fit(train)
        save_version(spark, new, models)
        tested = test.join(new_hours.select(*mp.KEY).distinct(), mp.KEY, "left_semi").withColumnRenamed(ts.LABEL, "label")
        both = mp.predict(new, mp.predict(old, tested, out="old"), out="new")
        errors = [_root_mean_square(F.col(c) - F.col("label")).alias(c) for c in ("old", "new", "t2m")]
        score = both.agg(F.count("*").alias("n"), *errors).first()
        end = merged.agg(F.max("date_unix")).first()[0]
        rows = [("old", old_end, old_rows, score["n"], score["old"], score["t2m"]),
                ("new", end, train.count(), score["n"], score["new"], score["t2m"])]
        return spark.createDataFrame(rows, "model string, history_end bigint, n_train bigint, n_test bigint, rmse double, "
                                           "persistence_rmse double")
    finally:
        frame.unpersist()


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renew a model trained on the history with the hours that the grid messages add."""
    folder = run_folder(spark, "model_refresh")
    history, models = os.path.join(folder, "history"), os.path.join(folder, "models")
    history_store.write_history(tables.read_table(spark, data_dir, "reanalysis_hourly"), history)
    save_version(spark, mp.fit(mp.split(ts.training_frame(history_store.read_history(spark, history)))[0]), models)
    return refresh_model(spark, tables.grid_messages(spark, data_dir), history, models)
