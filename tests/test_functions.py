"""Formulas and row-level rules, checked on small rows built here (including nulls, NaN and repeats)."""

import math

import pytest
from pyspark.sql import functions as F

from aerocast.functions.calendar import calendar_columns, format_epoch, local_day_of_year, local_decimal_hour, parse_iso_instant
from aerocast.functions.weather import solar_radiation, wind_direction, wind_direction_compat, wind_speed
from aerocast.operators import grids, timeseries


def test_wind(spark):
    df = spark.createDataFrame([(3.0, 4.0), (1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (None, 1.0), (float("nan"), 1.0)],
                               "u10 double, v10 double")
    rows = df.select(wind_speed().alias("s"), wind_direction().alias("d"), wind_direction_compat().alias("c")).collect()
    assert rows[0]["s"] == 5.0
    assert rows[0]["d"] == pytest.approx(216.869898, abs=1e-6) and rows[0]["c"] == pytest.approx(233.130102, abs=1e-6)
    assert [r["d"] for r in rows[1:4]] == pytest.approx([270, 180, 90])
    assert [r["c"] for r in rows[1:4]] == pytest.approx([180, 270, 0])
    assert rows[4]["s"] is None and rows[4]["d"] is None and rows[4]["c"] is None
    assert math.isnan(rows[5]["s"]) and math.isnan(rows[5]["d"])
    for r in rows[:4]:
        assert 0 <= r["d"] < 360 and 0 <= r["c"] < 360


def test_calendar_cycles_example(spark):
    df = spark.createDataFrame([(1704088800,)], "date_unix long").withColumns(calendar_columns("date_unix"))
    r = df.first()
    assert r["time_of_day"] == 21600 and r["time_of_year"] == 1144800
    assert r["sine_day"] == pytest.approx(1.0) and r["cosine_day"] == pytest.approx(0.0, abs=1e-12)
    assert r["sine_year"] ** 2 + r["cosine_year"] ** 2 == pytest.approx(1.0)


def test_local_time_examples(spark):
    df = spark.createDataFrame([(1718965800, 7200), (1704067200, -3600)], "t long, z int")
    rows = df.select(local_day_of_year("t", "z").alias("d"), local_decimal_hour("t", "z").alias("h")).collect()
    assert (rows[0]["d"], rows[0]["h"]) == (173, 12.5)
    assert (rows[1]["d"], rows[1]["h"]) == (365, 23.0)


def test_solar_examples(spark):
    df = spark.createDataFrame([(0.0, 0.0, 81, 12.0), (100.0, 0.0, 81, 12.0), (40.0, 37.5, 173, 12.5),
                                (40.0, 37.5, 173, 0.5), (None, 37.5, 173, 12.0)], "c double, lat double, n int, h double")
    rows = [r[0] for r in df.select(solar_radiation("c", "lat", "n", "h")).collect()]
    assert rows[0] == pytest.approx(4920840, rel=1e-9)
    assert rows[1] == pytest.approx(1230210, rel=1e-9)
    assert rows[2] == pytest.approx(4515286.176, abs=1e-3)
    assert rows[3] == 0.0
    assert rows[4] is None


def test_epoch_format_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704067199,)], "t long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(format_epoch(F.col("t")).alias("iso"), format_epoch(F.col("t"), "HH:mm:ss").alias("clock")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["iso"], r["clock"]) == ("2023-12-31T23:59:59", "23:59:59")


def test_iso_instant(spark):
    texts = ["2024-12-02T08:30:08.450Z", "2024-12-02T08:30:08", "2024-12-02T09:30:08+01:00", "2024-12-02 08:30:08",
             "garbage", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_iso_instant("t").alias("ts")).collect()
    got = [r["ts"] for r in rows]
    assert got[0].isoformat() == "2024-12-02T08:30:08.450000"
    assert got[1] == got[2] and got[1].isoformat() == "2024-12-02T08:30:08"
    assert got[3:] == [None, None, None]
    back = df.limit(1).select(F.date_format(parse_iso_instant("t"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")).first()[0]
    assert back == texts[0]


def test_grid_valid_time_and_names(spark):
    df = spark.createDataFrame([(20240101, 600, "0", "2t", 0), (20240101, 0, "5-6", "ssrd", None),
                                (20250201, 1200, "0", "q", 1000)],
                               "dataDate int, dataTime int, stepRange string, shortName string, level int")
    rows = df.select(grids.valid_time().alias("t"), grids.valid_time(shift_hours=1).alias("c"),
                     grids.variable_name().alias("v")).collect()
    assert [r["t"] for r in rows[:2]] == [1704088800, 1704088800]
    assert [r["c"] for r in rows[:2]] == [1704092400, 1704092400]
    assert [r["v"] for r in rows] == ["t2m", "ssrd", "q_level_1000"]


HISTORY_DDL = ("date_unix long, latitude double, longitude double, u10 double, v10 double, t2m double, msl double, "
               "sp double, ssrd double, tcc double")


def _hours(spark, t2ms, start=1704067200, lat=45.0, lon=6.0, extra=()):
    rows = [(start + 3600 * i, lat, lon, 1.0, 1.0, v, 1e5, 9e4, 0.0, 0.5) for i, v in enumerate(t2ms)]
    return spark.createDataFrame(rows + list(extra), HISTORY_DDL)


def test_training_frame_example(spark):
    frame = timeseries.training_frame(_hours(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]))
    rows = sorted((r["t2m"], r["2t_lag_1h"], r["2t_lag_2h"], r["2t_lag_3h"], r["2t_future_1h"]) for r in frame.collect())
    assert rows == [(4.0, 3.0, 2.0, 1.0, 5.0), (5.0, 4.0, 3.0, 2.0, 6.0)]


def test_lags_respect_gaps_and_places(spark):
    base = 1704067200
    # hour 3 missing at the first place; a second place with its own hours; a repeated hour.
    extra = [(base + 3600 * h, 46.0, 6.0, 1.0, 1.0, 100.0 + h, 1e5, 9e4, 0.0, 0.5) for h in range(6)]
    extra.append((base, 46.0, 6.0, 1.0, 1.0, 100.0, 1e5, 9e4, 0.0, 0.5))
    hist = _hours(spark, [1.0, 2.0, 3.0], extra=extra).unionByName(
        _hours(spark, [5.0, 6.0, 7.0, 8.0, 9.0], start=base + 4 * 3600))
    frame = timeseries.training_frame(hist).collect()
    for r in frame:
        assert r["2t_lag_1h"] == r["t2m"] - 1 and r["2t_future_1h"] == r["t2m"] + 1
    assert sorted(r["t2m"] for r in frame if r["latitude"] == 45.0) == [8.0]
    assert sorted(r["t2m"] for r in frame if r["latitude"] == 46.0) == [103.0, 104.0]


def test_repeated_hour_prefers_complete_copy(spark):
    base = 1704067200
    nan_copy = [(base + 3 * 3600, 45.0, 6.0, 1.0, 1.0, 4.0, 1e5, float("nan"), 0.0, 0.5)]
    frame = timeseries.training_frame(_hours(spark, [1.0, 2.0, 3.0, 4.0, 5.0], extra=nan_copy)).collect()
    assert [r["t2m"] for r in frame] == [4.0] and frame[0]["sp"] == 9e4


def test_compat_uses_row_offsets(spark):
    hist = _hours(spark, [1.0, 2.0, 3.0]).unionByName(_hours(spark, [10.0, 11.0], start=1704067200 + 10 * 3600))
    frame = timeseries.training_frame_compat(hist).collect()
    assert sorted((r["t2m"], r["2t_lag_3h"], r["2t_future_1h"]) for r in frame) == [(10.0, 1.0, 11.0)]
    assert frame[0]["wind_deg"] == pytest.approx(225.0)


def test_drop_incomplete_is_idempotent(spark):
    hist = _hours(spark, [1.0, None, float("nan"), 4.0])
    once = timeseries.drop_incomplete(hist)
    assert once.count() == 2 and timeseries.drop_incomplete(once).count() == 2
    assert timeseries.drop_incomplete(hist, ["u10"]).count() == 4


TOPIC_DDL = "offset long, partition int, timestamp timestamp, key string, value string"


def _readings(spark, hours, city="Town", start=1704067200):
    import datetime
    # Observation messages made up for the test: one reading per listed hour.
    rows = []
    for i, h in enumerate(hours):
        t = start + 3600 * h + 600
        value = f'{{"city":"{city}","date_unix":{t},"2t":{270 + h},"latitude":45.0,"longitude":6.0}}'
        rows.append((i, 0, datetime.datetime(2024, 1, 1), None, value))
    return spark.createDataFrame(rows, TOPIC_DDL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_offset_lags_match_a_window(spark, data_root, folder):
    import duckdb
    import os
    from tests.compare import assert_same_rows
    hist = spark.read.parquet(os.path.join(data_root, folder, "reanalysis_hourly.parquet"))
    unique = hist.dropDuplicates(["date_unix", "latitude", "longitude"]).repartition(5)
    got = timeseries.row_offset_lags(unique)
    con = duckdb.connect()
    con.register("h", unique.toPandas())
    sql = """SELECT *, lead(t2m) OVER w AS "2t_future_1h", lag(t2m, 1) OVER w AS "2t_lag_1h",
                    lag(t2m, 2) OVER w AS "2t_lag_2h", lag(t2m, 3) OVER w AS "2t_lag_3h"
             FROM h WINDOW w AS (PARTITION BY latitude, longitude ORDER BY date_unix)"""
    assert_same_rows(got, con, sql, 0.0)


def test_row_offset_lags_keep_repeats(spark, data_root):
    import os
    hist = spark.read.parquet(os.path.join(data_root, "odd", "reanalysis_hourly.parquet"))
    assert timeseries.row_offset_lags(hist).count() == hist.count()


def test_odd_payloads_are_classified_and_stop_nothing(spark):
    """The payloads are made up for the test."""
    from aerocast.operators import observations
    from aerocast.sources.payloads import parsed_payloads

    good = ('{"coord":{"lon":14.5,"lat":37.5},"wind":{"speed":1,"deg":2},"main":{"temp":280,"sea_level":1,"grnd_level":1,"humidity":3},'
            '"clouds":{"all":5},"dt":1700000000,"timezone":3600}')
    bodies = {good: "ok", good + " x": "malformed", good + good: "malformed", good + "," + good: "malformed",
              good.replace('"', "'"): "malformed", good.replace("280", '"NaN"'): "missing", "": "empty", "[1]": "malformed",
              good.replace("1700000000", "1700000000000"): "ok", good.replace("1700000000", "1e30"): "ok"}
    rows = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(bodies)],
                                 "payload_id long, station_id long, received_at timestamp, body string")
    got = {r["payload_id"]: r["status"] for r in parsed_payloads(rows).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())
    assert observations.payload_times(rows).count() == 3
    assert len(observations.payload_times(rows).collect()) == 3
