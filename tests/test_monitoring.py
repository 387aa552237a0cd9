"""Monitoring jobs against plain Python over small rows made up for the test."""

import datetime
import os

import pytest

from aerocast.operators import monitoring
from aerocast.plans import monitoring as jobs

HOUR = 3600


def test_heating_follows_each_change(spark):
    far = 5000 * HOUR  # some blocks of time later
    series = {"Rome": [(0, 11.0), (1 * HOUR, 9.0), (2 * HOUR, 8.0), (3 * HOUR, 10.0), (4 * HOUR, 12.0), (far, 15.0), (2 * far, 1.0),
                       (3 * far, 2.0), (3 * far + 60, 30.0)],
              " rome": [(far, 5.0)], None: [(0, 3.0), (far, float("nan")), (2 * far, 4.0)]}
    rows = [(c, t, datetime.datetime(2024, 1, 1), v) for c, s in series.items() for t, v in s]
    df = spark.createDataFrame(rows, "city string, date_unix long, valid_time timestamp, 2t_future_1h float")
    found = {(r["city"], r["date_unix"], r["switch"]) for r in monitoring.heating_changes(df.repartition(5)).collect()}
    expected = set()
    for city, s in series.items():
        last = None
        for t, v in sorted(s):
            now = "on" if v < 10 else "off"
            if now != last:
                expected.add((city, t, now))
            last = now
    assert found == expected
    assert monitoring.heating_changes(df.limit(0)).count() == 0


def test_skill_trend_takes_the_closest_outcome(spark):
    def row(offset, t, temp, forecast, city="Rome"):
        return offset, city, 1.0, 2.0, t, temp, forecast

    edge = 1024 * HOUR  # where a block of time ends
    rows = [row(1, edge - 1800, 280.0, 283.0), row(2, edge + 900, 281.0, 0.0), row(3, edge + 1900, 282.0, 0.0),
            row(4, edge + 1700, 284.0, 0.0),  # as close as the one before, and earlier
            row(0, edge - 1800, 999.0, 999.0),  # replaced by a higher offset
            row(5, 0, 280.0, 281.0, None), row(6, 2699, 290.0, 0.0, None), row(7, 4501, 290.0, 0.0, None)]
    df = spark.createDataFrame(rows, "offset long, city string, latitude double, longitude double, date_unix long, t2m double, "
                                     "2t_future_1h double")
    got = {(r["city"], r["day"]): r for r in monitoring.skill_trend(df).collect()}
    first = got["Rome", datetime.date(1970, 2, 12)]
    assert (first["n"], first["rmse"], first["persistence_rmse"], first["skill"]) == (1, 1.0, 4.0, 0.75)
    assert set(got) == {("Rome", datetime.date(1970, 2, 12))}


def test_live_bias_rounds_halves_up(spark):
    readings = spark.createDataFrame(
        [(1, 1800, 0.125, -0.125, 281.0, 5.0, 1.0, 2.0, 3.0, 0.5), (1, 1799, 0.1, 0.0, 280.0, 5.0, 1.0, 2.0, 3.0, 0.5)],
        "station_id long, date_unix long, latitude double, longitude double, 2t double, wind_speed double, msl double, sp double, "
        "ssrd double, tcc double")
    grid = spark.createDataFrame(
        [(3600, 0.25, 0.0, 3.0, 4.0, 280.0, None, 2.0, 3.0, float("nan")), (3600, 0.25, 0.0, 3.0, 4.0, 278.0, None, 2.0, 3.0, 0.25)],
        "date_unix long, latitude double, longitude double, u10 double, v10 double, t2m double, msl double, sp double, ssrd double, "
        "tcc double")
    got = {r["variable"]: (r["n"], r["bias"], r["rmse"]) for r in monitoring.live_bias(readings, grid).collect()}
    assert got == {"2t": (1, 2.0, 2.0), "wind_speed": (1, 0.0, 0.0), "sp": (1, 0.0, 0.0), "ssrd": (1, 0.0, 0.0), "tcc": (1, 0.25, 0.25)}
