"""Backtests use the past only; a refreshed model replaces the old one as a whole."""

import os

import pytest
from pyspark.sql import functions as F

from aerocast.model import store, temperature
from aerocast.operators import grids, timeseries
from aerocast.plans import forecasting, history_build, upkeep
from aerocast.sources import tables


def test_gap_report_example(spark):
    hours = [h for h in range(10) if h != 5]
    rows = [(3600 * h, 45.0, 9.0, 280.0 + h) for h in hours] + [(0, 45.0, 9.0, 280.0), (3600, 45.0, 9.0, None), (7200, 45.0, 9.0, float("nan"))]
    rows += [(100 * 3600, 1.0, 1.0, float("nan"))] * 2
    got = timeseries.gap_report(spark.createDataFrame(rows, "date_unix long, latitude double, longitude double, t2m double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1.0, 1.0, 360_000, 360_000, 2, 1, 0, 1, 0, 0), (45.0, 9.0, 0, 9 * 3600, 12, 9, 1, 3, 2, 4)]


def test_lags_reach_over_the_edges_of_time_blocks(spark, monkeypatch):
    monkeypatch.setattr(timeseries, "BLOCK_STEPS", 5)
    hours = [h for h in range(-20, 40) if h % 11]
    history = spark.createDataFrame([(3600 * h, float(h)) for h in hours], "date_unix long, t2m double").selectExpr(
        "*", "1D latitude", "2D longitude", *[f"0D {c}" for c in timeseries.VARIABLES if c != "t2m"])
    got = timeseries.exact_hour_lags(history).select("date_unix", *timeseries.LAG_NAMES, timeseries.LABEL).collect()
    there = {h: float(h) for h in hours}
    assert sorted(tuple(r) for r in got) == [(3600 * h, *(there.get(h + k) for k in (-1, -2, -3, 1))) for h in hours]


def test_undated_messages_are_reported(spark, tmp_path):
    """The headers are made up for the test: a day that doesn't exist, and a step that is no number."""
    headers = [(1, 20240229, "0"), (2, 20240231, "0"), (3, 20240301, "x"), (4, None, "0"), (5, 20240301, "0-6")]
    messages = spark.createDataFrame(headers, "message_no int, dataDate int, stepRange string").selectExpr(
        "'a.grib' path", "message_no", "'2t' shortName", "0 level", "dataDate", "600 dataTime", "stepRange", "array(45D) latitudes",
        "array(9D) longitudes", "array(280D) values", "cast(null as string) decode_error")
    history = history_build.build_history_from(spark, messages, str(tmp_path))
    assert {r["date_unix"] for r in history.collect()} == {None, 1_709_186_400, 1_709_294_400}
    assert sorted(r["message_no"] for r in spark.read.parquet(str(tmp_path / "undated_messages")).collect()) == [2, 3, 4]


def test_backtest_fits_on_the_past(spark, data_root):
    """The models of all parts equal those fitted one by one, and later values change none of them."""
    frame = forecasting.training_frame(spark, os.path.join(data_root, "sf0.01")).persist()
    first, last = frame.agg(F.min("date_unix"), F.max("date_unix")).first()
    got = upkeep.backtest(frame).collect()
    assert [r["part"] for r in got] == [2, 3, 4, 5]
    for row in got[1:]:
        p = row["part"]
        time = F.lit(5) * (F.col("date_unix") - first)
        past = frame.where(time + 5 * 3600 < (p - 1) * (last - first))
        part = frame.where((time >= (p - 1) * (last - first)) & ((time < p * (last - first)) | F.lit(p == 5)))
        assert (row["n_train"], row["n_test"]) == (past.count(), part.count())
        one = temperature.predict(temperature.fit(past), part.withColumnRenamed(timeseries.LABEL, "label"), out="forecast")
        rmse = one.agg(F.sqrt(F.avg((F.col("forecast") - F.col("label")) ** 2))).first()[0]
        assert row["rmse"] == pytest.approx(rmse, rel=1e-3)
    start = first + 3 * (last - first) / 5
    later = F.when(F.col("date_unix") < start, F.col(f"`{timeseries.LABEL}`")).otherwise(0.0)
    changed = upkeep.backtest(frame.withColumn(timeseries.LABEL, later)).collect()
    assert [r["rmse"] for r in changed][:2] == pytest.approx([r["rmse"] for r in got][:2], rel=1e-6)
    assert upkeep.backtest(frame.limit(0)).collect() == [(p, 0, 0, None, None) for p in range(2, 6)]
    assert [r["n_test"] for r in upkeep.backtest(frame.limit(1)).collect()] == [0, 0, 0, 1]


def test_refresh_replaces_the_model_and_is_idempotent(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    old, new = sorted(upkeep.model_refresh(spark, d).collect(), key=lambda r: r["model"] == "new")
    assert (old["n_test"], old["persistence_rmse"]) == (new["n_test"], new["persistence_rmse"]) and new["history_end"] >= old["history_end"]
    assert new["rmse"] < new["persistence_rmse"]

    history, models = str(tmp_path / "history"), str(tmp_path / "models")
    upkeep.history_store.write_history(tables.read_table(spark, d, "reanalysis_hourly"), history)
    store.save_version(spark, forecasting.trained_model(spark, d), models)
    stored = []
    for version in (2, 3):
        upkeep.refresh_model(spark, tables.grid_messages(spark, d), history, models)
        assert store.versions(spark, models)[-1] == version
        table = upkeep.history_store.read_history(spark, history)
        stored.append(sorted(map(str, table.collect())))
    assert stored[0] == stored[1]
    os.makedirs(os.path.join(models, "unfinished"))  # what a broken run may leave is not a version
    assert store.versions(spark, models) == [1, 2, 3] and store.load_model(spark, models).stages
    assert grids.undated_messages(tables.grid_messages(spark, d)).count() == 0
