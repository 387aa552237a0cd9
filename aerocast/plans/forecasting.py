"""Jobs over the hourly history: training rows, baselines, model training, tuning and scoring."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.model import temperature as mp
from aerocast.operators import metrics, timeseries as ts
from aerocast.operators.serving import latest_by_key
from aerocast.session import run_folder
from aerocast.sources import tables


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with exact-hour lags (label one hour ahead, three lags)."""
    return ts.training_frame(tables.history(spark, data_dir))


def training_frame_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with row-offset lags and the export's wind direction."""
    return ts.training_frame_compat(tables.history(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str, subset: list[str] | None = None) -> DataFrame:
    """History rows with no null or NaN (in every column, or only in ``subset``)."""
    return ts.drop_incomplete(tables.history(spark, data_dir), subset)


def wind_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.wind_features(tables.history(spark, data_dir))


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid point, the error of forecasting next hour's temperature as this hour's."""
    return metrics.persistence_by_place(training_frame(spark, data_dir))


def history_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid point, the missing, repeated and revised hours of the history, and the training rows that gaps cost."""
    return ts.gap_report(tables.read_table(spark, data_dir, "reanalysis_hourly"))


def regression_metrics(spark: SparkSession, data_dir: str, prediction: str = "t2m") -> DataFrame:
    """RMSE and R squared of a prediction column (default: the same-as-now forecast) over the training rows."""
    return metrics.regression_metrics(training_frame(spark, data_dir), prediction=prediction)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = training_frame(spark, data_dir)
    return frame.select(*mp.KEY, mp.split_column().alias("split"))


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = training_frame(spark, data_dir)
    return mp.assembled_features(frame.where(mp.features_complete(frame)))


def polynomial_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.polynomial_terms(training_frame(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return mp.scaled_terms(training_frame(spark, data_dir))


def _one_row(spark: SparkSession, values: dict, ddl: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], ddl)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on every training row and report the training RMSE."""
    frame = training_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = mp.fit(frame, rcond=mp.EXACT_RCOND)
        scored = mp.predict(model, frame.withColumnRenamed(ts.LABEL, "label"))
        row = metrics.regression_metrics(scored, prediction=ts.LABEL, label="label").first()
        return _one_row(spark, {"n_rows": row["n"], "train_rmse": row["rmse"]}, "n_rows bigint, train_rmse double")
    finally:
        frame.unpersist()


def holdout_report(model: PipelineModel, frame: DataFrame) -> dict:
    """n_train, n_test, and the test rows' RMSE and R squared for the model and for persistence.

    One pass: every row is scored and the sums are split by the key-based split rule.
    """
    scored = mp.predict(model, frame.withColumnRenamed(ts.LABEL, "label"), out="forecast")
    test = F.col("_split") == "test"
    e_model = F.col("label") - F.col("forecast")
    e_same = F.col("label") - F.col("t2m")
    r = scored.withColumn("_split", mp.split_column()).agg(
        F.count_if(~test).alias("n_train"), F.count_if(test).alias("n"),
        F.sum(F.when(test, e_model * e_model)).alias("sse"), F.sum(F.when(test, e_same * e_same)).alias("sse_same"),
        F.var_pop(F.when(test, F.col("label"))).alias("yvar")).first()
    n = r["n"]
    rmse = (r["sse"] / n) ** 0.5 if n else None
    r2 = 1.0 - r["sse"] / (r["yvar"] * n) if n and r["yvar"] else None
    return {"n_train": r["n_train"], "n": n, "rmse": rmse, "r2": r2,
            "persistence_rmse": (r["sse_same"] / n) ** 0.5 if n else None}


def holdout_errors(model: PipelineModel, test: DataFrame) -> dict:
    """n, RMSE and R squared of the model's forecasts for labelled rows, and the RMSE of forecasting no change."""
    scored = mp.predict(model, test.withColumnRenamed(ts.LABEL, "label"), out="forecast")
    model_m = metrics.regression_metrics(scored, prediction="forecast", label="label").first()
    same_m = metrics.regression_metrics(scored, prediction="t2m", label="label").first()
    return {"n": model_m["n"], "rmse": model_m["rmse"], "r2": model_m["r2"], "persistence_rmse": same_m["rmse"]}


def fit_and_save(spark: SparkSession, frame: DataFrame, model_dir: str | None = None):
    """Split, fit on the train rows, save (overwriting) and report held-out errors."""
    train, _ = mp.split(frame)
    model = mp.fit(train)
    model_dir = model_dir or os.path.join(run_folder(spark, "model"), "model")
    model.write().overwrite().save(model_dir)
    return model, model_dir, holdout_report(model, frame)


def train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the history, save the model, and report held-out RMSE and R squared against persistence."""
    frame = training_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, _, rep = fit_and_save(spark, frame, model_dir)
        return _one_row(spark, {"n_train": rep["n_train"], "n_test": rep["n"], "rmse": rep["rmse"], "r2": rep["r2"],
                                "persistence_rmse": rep["persistence_rmse"]},
                        "n_train bigint, n_test bigint, rmse double, r2 double, persistence_rmse double")
    finally:
        frame.unpersist()


def train_model_tuned(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Three-fold cross-validation of degree and penalty on the train rows; refit, save and report."""
    frame = training_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = mp.split(frame)
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        best, rep = mp.tune(train)
        model_dir = model_dir or os.path.join(run_folder(spark, "tuned_model"), "model")
        best.write().overwrite().save(model_dir)
        on_train = holdout_errors(best, train)
        on_test = holdout_errors(best, test)
        train.unpersist()
        values = {**rep, "train_rmse": on_train["rmse"], "train_r2": on_train["r2"],
                  "test_rmse": on_test["rmse"], "test_r2": on_test["r2"]}
        return _one_row(spark, values, "degree int, reg_param double, elastic_net_param double, cv_rmse double, "
                                       "train_rmse double, train_r2 double, test_rmse double, test_r2 double")
    finally:
        frame.unpersist()


def trained_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit the model on the train split of the history (the model train_model saves)."""
    frame = training_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, _ = mp.split(frame)
        return mp.fit(train)
    finally:
        frame.unpersist()


def model_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the model twice to one folder, reload it, and score every training row with both copies."""
    model = trained_model(spark, data_dir)
    model_dir = model_dir or os.path.join(run_folder(spark, "save_load"), "model")
    model.write().overwrite().save(model_dir)
    model.write().overwrite().save(model_dir)
    reloaded = PipelineModel.load(model_dir)
    frame = training_frame(spark, data_dir).drop(ts.LABEL)
    before = mp.predict(model, frame, out="prediction_before")
    both = mp.predict(reloaded, before, out="prediction_after")
    return both.select(*mp.KEY, "prediction_before", "prediction_after")


def scoring_frame(history: DataFrame) -> DataFrame:
    """Every place-hour whose exact-hour lags exist and whose 18 inputs are complete; label may be null."""
    lagged = ts.add_model_columns(ts.exact_hour_lags(history))
    return lagged.where(mp.features_complete(lagged)).withColumnRenamed(ts.LABEL, "label")


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Forecasts for rows of a ``scoring_frame``."""
    return mp.predict(model, rows).select(*mp.KEY, "t2m", ts.LABEL, "label")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour for every scorable history hour, including each place's newest."""
    return score_rows(trained_model(spark, data_dir), scoring_frame(tables.history(spark, data_dir)))


def scored_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent scored rows (a top-k; ties by latitude then longitude)."""
    newest = scoring_frame(tables.history(spark, data_dir)).orderBy(F.col("date_unix").desc(), "latitude", "longitude").limit(n)
    return score_rows(trained_model(spark, data_dir), newest)


def latest_point_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each grid point, the forecast from its newest scorable hour, valid one hour later."""
    newest = latest_by_key(scoring_frame(tables.history(spark, data_dir)), ts.PLACE, "date_unix")
    return score_rows(trained_model(spark, data_dir), newest).select(
        *ts.PLACE, "date_unix", F.timestamp_seconds(F.col("date_unix") + F.lit(3600)).alias("valid_time"),
        "t2m", F.col(f"`{ts.LABEL}`"))


def batch_score_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-offset training rows, fitted on their train split and scored all; the label is required."""
    frame = training_frame_compat(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, _ = mp.split(frame)
        model = mp.fit(train)
    finally:
        frame.unpersist()
    scored = mp.predict(model, training_frame_compat(spark, data_dir).withColumnRenamed(ts.LABEL, "label"),
                        out="prediction")
    return scored.select(*mp.KEY, "t2m", "label", "prediction")


# DuckDB statements of the same results, over the tables registered as views; tests compare them.
HISTORY_GAP_REPORT_SQL = """
WITH h AS (SELECT latitude, longitude, date_unix, count(*) AS n,
                  count(DISTINCT (u10, v10, t2m, msl, sp, ssrd, tcc)::VARCHAR) > 1 AS revised
           FROM reanalysis_hourly GROUP BY ALL),
p AS (SELECT latitude, longitude, min(date_unix) AS first_hour, max(date_unix) AS last_hour, sum(n)::BIGINT AS n_rows,
             count(*) AS n_hours, count_if(revised)::BIGINT AS revised_hours FROM h GROUP BY ALL),
missing AS (SELECT latitude, longitude, count(*) AS missing_hours
            FROM (SELECT latitude, longitude, unnest(range(first_hour, last_hour + 1, 3600)) AS date_unix FROM p)
            ANTI JOIN h USING (latitude, longitude, date_unix) GROUP BY ALL),
lost AS (SELECT h.latitude, h.longitude, count(DISTINCT h.date_unix) AS lost_to_gaps
         FROM h JOIN p USING (latitude, longitude), unnest([-10800, -7200, -3600, 3600]) AS s(shift)
         WHERE h.date_unix BETWEEN first_hour + 10800 AND last_hour - 3600 AND NOT EXISTS (
           SELECT 1 FROM h o WHERE o.latitude = h.latitude AND o.longitude = h.longitude AND o.date_unix = h.date_unix + shift)
         GROUP BY ALL)
SELECT latitude, longitude, first_hour, last_hour, n_rows, n_hours, coalesce(missing_hours, 0) AS missing_hours,
       n_rows - n_hours AS repeated_rows, revised_hours, coalesce(lost_to_gaps, 0) AS lost_to_gaps
FROM p LEFT JOIN missing USING (latitude, longitude) LEFT JOIN lost USING (latitude, longitude)"""

_PREF_SQL = """CASE WHEN t2m IS NULL OR isnan(t2m) THEN -1e300
       ELSE t2m + CASE WHEN u10 IS NOT NULL AND v10 IS NOT NULL AND msl IS NOT NULL AND sp IS NOT NULL
                        AND ssrd IS NOT NULL AND tcc IS NOT NULL AND NOT (isnan(u10) OR isnan(v10) OR isnan(t2m)
                        OR isnan(msl) OR isnan(sp) OR isnan(ssrd) OR isnan(tcc)) THEN 10000 ELSE 0 END END"""

_EXACT_LAGS_SQL = """
WITH r AS (SELECT *, """ + _PREF_SQL + """ AS pref FROM reanalysis_hourly),
h AS (
  SELECT date_unix, latitude, longitude, arg_max_null(u10, pref) AS u10, arg_max_null(v10, pref) AS v10,
         arg_max_null(t2m, pref) AS t2m, arg_max_null(msl, pref) AS msl, arg_max_null(sp, pref) AS sp,
         arg_max_null(ssrd, pref) AS ssrd, arg_max_null(tcc, pref) AS tcc
  FROM r GROUP BY ALL
), lagged AS (
  SELECT h.*, f.t2m AS "2t_future_1h", l1.t2m AS "2t_lag_1h", l2.t2m AS "2t_lag_2h", l3.t2m AS "2t_lag_3h"
  FROM h
  LEFT JOIN h f ON f.latitude = h.latitude AND f.longitude = h.longitude AND f.date_unix = h.date_unix + 3600
  LEFT JOIN h l1 ON l1.latitude = h.latitude AND l1.longitude = h.longitude AND l1.date_unix = h.date_unix - 3600
  LEFT JOIN h l2 ON l2.latitude = h.latitude AND l2.longitude = h.longitude AND l2.date_unix = h.date_unix - 7200
  LEFT JOIN h l3 ON l3.latitude = h.latitude AND l3.longitude = h.longitude AND l3.date_unix = h.date_unix - 10800
)"""

_FEATURES_SQL = """
  SELECT date_unix, latitude, longitude, u10, v10, t2m, msl, sp, ssrd, tcc, "2t_future_1h", "2t_lag_1h",
         "2t_lag_2h", "2t_lag_3h",
         date_unix % 86400 AS time_of_day, sin(2 * pi() * (date_unix % 86400) / 86400) AS sine_day,
         cos(2 * pi() * (date_unix % 86400) / 86400) AS cosine_day,
         date_unix % 31536000 AS time_of_year, sin(2 * pi() * (date_unix % 31536000) / 31536000) AS sine_year,
         cos(2 * pi() * (date_unix % 31536000) / 31536000) AS cosine_year,
         sqrt(u10 * u10 + v10 * v10) AS wind_speed, {direction} AS wind_deg
  FROM lagged"""

_COMPLETE_SQL = """
SELECT * FROM features
WHERE NOT (isnan(u10) OR isnan(v10) OR isnan(t2m) OR isnan(msl) OR isnan(sp) OR isnan(ssrd) OR isnan(tcc)
        OR isnan("2t_future_1h") OR isnan("2t_lag_1h") OR isnan("2t_lag_2h") OR isnan("2t_lag_3h")
        OR isnan(wind_speed) OR isnan(wind_deg))
  AND u10 IS NOT NULL AND v10 IS NOT NULL AND t2m IS NOT NULL AND msl IS NOT NULL AND sp IS NOT NULL
  AND ssrd IS NOT NULL AND tcc IS NOT NULL AND "2t_future_1h" IS NOT NULL AND "2t_lag_1h" IS NOT NULL
  AND "2t_lag_2h" IS NOT NULL AND "2t_lag_3h" IS NOT NULL"""

TRAINING_FRAME_SQL = (_EXACT_LAGS_SQL + ", features AS (" + _FEATURES_SQL.format(
    direction="((270 - degrees(atan2(v10, u10))) % 360 + 360) % 360") + ")" + _COMPLETE_SQL)

DROP_INCOMPLETE_SQL = """
SELECT * FROM reanalysis_hourly
WHERE date_unix IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND u10 IS NOT NULL
  AND v10 IS NOT NULL AND t2m IS NOT NULL AND msl IS NOT NULL AND sp IS NOT NULL AND ssrd IS NOT NULL
  AND tcc IS NOT NULL AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(u10) OR isnan(v10) OR isnan(t2m)
  OR isnan(msl) OR isnan(sp) OR isnan(ssrd) OR isnan(tcc))"""

WIND_FEATURES_SQL = """
SELECT date_unix, latitude, longitude, sqrt(u10 * u10 + v10 * v10) AS wind_speed,
       ((270 - degrees(atan2(v10, u10))) % 360 + 360) % 360 AS wind_deg,
       ((degrees(atan2(v10, u10)) + 180) % 360 + 360) % 360 AS wind_deg_compat
FROM reanalysis_hourly"""

PERSISTENCE_BASELINE_SQL = "WITH tf AS (" + TRAINING_FRAME_SQL + """)
SELECT latitude, longitude, count(*) AS n, sqrt(avg(("2t_future_1h" - t2m) ^ 2)) AS rmse,
       avg(abs("2t_future_1h" - t2m)) AS mae,
       CASE WHEN var_pop("2t_future_1h") * count(*) <> 0
            THEN 1 - sum(("2t_future_1h" - t2m) ^ 2) / (var_pop("2t_future_1h") * count(*)) END AS r2
FROM tf GROUP BY latitude, longitude"""

REGRESSION_METRICS_SQL = "WITH tf AS (" + TRAINING_FRAME_SQL + """)
SELECT count(*) AS n, CASE WHEN count(*) > 0 THEN sqrt(avg(("2t_future_1h" - t2m) ^ 2)) END AS rmse,
       CASE WHEN var_pop("2t_future_1h") * count(*) <> 0
            THEN 1 - sum(("2t_future_1h" - t2m) ^ 2) / (var_pop("2t_future_1h") * count(*)) END AS r2
FROM tf WHERE t2m IS NOT NULL AND "2t_future_1h" IS NOT NULL"""

# The 18 model inputs, then every monomial of degree 1 and 2 in the order the expansion uses
# (for k = 1..18: x_k, x_1*x_k, ..., x_k*x_k), and each term over its sample standard deviation.
_X = [f'CAST("{c}" AS DOUBLE)' for c in mp.FEATURES]
_TERMS = [t for k in range(len(_X)) for t in [_X[k], *[f"({_X[j]}) * ({_X[k]})" for j in range(k + 1)]]]

FEATURE_ASSEMBLE_SQL = (f"SELECT date_unix, latitude, longitude, [{', '.join(_X)}] AS features "
                        f"FROM ({TRAINING_FRAME_SQL})")

POLYNOMIAL_EXPAND_SQL = (f"SELECT date_unix, latitude, longitude, [{', '.join(_TERMS)}] AS poly "
                         f"FROM ({TRAINING_FRAME_SQL})")

STANDARD_SCALE_SQL = (
    f"WITH p AS ({POLYNOMIAL_EXPAND_SQL}), "
    f"s AS (SELECT {', '.join(f'stddev_samp(poly[{i + 1}]) AS s{i}' for i in range(len(_TERMS)))} FROM p) "
    f"SELECT date_unix, latitude, longitude, ["
    + ", ".join(f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE poly[{i + 1}] / s{i} END" for i in range(len(_TERMS)))
    + "] AS scaled FROM p, s")
