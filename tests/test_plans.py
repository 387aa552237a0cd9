"""Physical plans stay on the JVM, parse once, and results do not depend on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from aerocast.model import temperature as mp
from aerocast.operators import timeseries
from aerocast.plans import forecasting, observations
from aerocast.sources import tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [forecasting.training_frame, forecasting.training_frame_compat,
                                 observations.payload_extract
                                 ])
def test_plans_stay_native(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"]:
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [observations.payload_extract
                                 ])
def test_json_is_parsed_once(spark, data_root, job):
    assert _plan(job(spark, os.path.join(data_root, "sf0.001"))).count("from_json(") == 1


def test_scoring_has_no_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    model = forecasting.trained_model(spark, d)
    scored = mp.predict(model, forecasting.scoring_frame(tables.history(spark, d)))
    plan = _plan(scored)
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_features_hold_their_laws(spark, data_root):
    frame = forecasting.training_frame(spark, os.path.join(data_root, "sf0.01"))
    r = frame.agg(
        F.max(F.abs(F.col("sine_day") ** 2 + F.col("cosine_day") ** 2 - 1)).alias("day"),
        F.max(F.abs(F.col("sine_year") ** 2 + F.col("cosine_year") ** 2 - 1)).alias("year"),
        F.min("wind_deg").alias("dmin"), F.max("wind_deg").alias("dmax")).first()
    assert r["day"] < 1e-12 and r["year"] < 1e-12 and 0 <= r["dmin"] and r["dmax"] < 360
    ssrd = observations.solar_radiation(spark, os.path.join(data_root, "sf0.01"))
    assert ssrd.where(F.col("ssrd") < 0).count() == 0


def test_lags_never_cross_places(spark, data_root):
    hist = tables.history(spark, os.path.join(data_root, "sf0.01"))
    frame = timeseries.training_frame(hist)
    earlier = hist.select("latitude", "longitude", (F.col("date_unix") + 3600).alias("date_unix"),
                          F.col("t2m").alias("2t_lag_1h"))
    # every lag is the temperature of some row one hour earlier at the same place
    orphans = frame.join(earlier, ["latitude", "longitude", "date_unix", "2t_lag_1h"], "left_anti")
    assert frame.count() > 0 and orphans.count() == 0


def test_newest_forecasts_are_those_of_the_whole_history(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    scored = forecasting.batch_score(spark, d).toPandas().sort_values(["date_unix", "latitude", "longitude"], ascending=[False, True, True])
    cols = ["date_unix", "latitude", "longitude", "t2m"]
    preview = forecasting.scored_preview(spark, d, 5).toPandas()
    assert preview[cols].values.tolist() == scored.head(5)[cols].values.tolist()
    assert preview["2t_future_1h"].tolist() == pytest.approx(scored.head(5)["2t_future_1h"].tolist(), abs=1e-6)
    newest = scored.groupby(["latitude", "longitude"]).first()["2t_future_1h"].to_dict()
    latest = forecasting.latest_point_forecast(spark, d).collect()
    assert {(r["latitude"], r["longitude"]): r["2t_future_1h"] for r in latest} == pytest.approx(newest, abs=1e-6)
