"""Jobs that watch the live path and act on its forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocast.model import temperature as mp
from aerocast.operators import monitoring, scoring
from aerocast.operators import observations as obs
from aerocast.plans.observations import INGEST_OBSERVATIONS_SQL, PAYLOAD_EXTRACT_SQL
from aerocast.plans.serving import saved_model, serve_forecast
from aerocast.sources import tables
from aerocast.sources.topics import decode_lag_records


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather at each station per local day, and how much of the day was observed."""
    days = monitoring.daily_summary(obs.extracted(tables.payloads(spark, data_dir)))
    return obs.attach_city(days, tables.stations(spark, data_dir)).select(
        "station_id", "city", "local_date", "n", "hours_observed", "2t_min", "2t_mean", "2t_max", "wind_speed_max", "tp_max")


def live_vs_reanalysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's live readings are from the reanalysis the model is trained on, per model input."""
    readings = obs.normalize(obs.extracted(tables.payloads(spark, data_dir)))
    errors = monitoring.live_bias(readings, tables.history(spark, data_dir))
    return obs.attach_city(errors, tables.stations(spark, data_dir)).select("station_id", "city", "variable", "n", "bias", "rmse")


def forecast_skill_trend(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Forecast errors per station and day, to see a model degrade between retrainings."""
    model, _ = saved_model(spark, data_dir, model_dir)
    scorable, _ = scoring.split_scorable(decode_lag_records(tables.lag_topic(spark, data_dir)))
    return monitoring.skill_trend(mp.predict(model, scorable))


def heating_switches(spark: SparkSession, data_dir: str, threshold: float = 10.0, model_dir: str | None = None) -> DataFrame:
    """Notices to switch a city's heating on or off an hour ahead, one per change of its forecasts."""
    return monitoring.heating_changes(serve_forecast(spark, data_dir, model_dir), threshold)


# DuckDB statements of the same results, over the tables registered as views; tests compare them.
STATION_DAILY_SUMMARY_SQL = f"""
WITH e AS (SELECT *, time_unix_format + timezone AS local FROM ({PAYLOAD_EXTRACT_SQL}))
SELECT e.station_id, any_value(s.name) AS city, CAST(make_timestamp(local * 1000000) AS DATE) AS local_date, count(*) AS n,
       count(DISTINCT local % 86400 // 3600) AS hours_observed, min(temperature - 273.15) AS "2t_min",
       avg(temperature - 273.15) AS "2t_mean", max(temperature - 273.15) AS "2t_max", max(wind_speed) AS wind_speed_max,
       max(rain + snow) AS tp_max
FROM e LEFT JOIN (SELECT station_id, any_value(name) AS name FROM stations GROUP BY station_id) s ON s.station_id = e.station_id
WHERE local BETWEEN 0 AND 253402300799
GROUP BY e.station_id, local_date"""

_GRID_MEANS = ", ".join(f"avg({c}) FILTER (WHERE NOT isnan({c})) AS {c}" for c in ["u10", "v10", "t2m", "msl", "sp", "ssrd", "tcc"])
_GRID_VALUES = {"2t": "t2m", "wind_speed": "sqrt(u10 * u10 + v10 * v10)", "msl": "g.msl", "sp": "g.sp", "ssrd": "g.ssrd", "tcc": "g.tcc"}

_ERRORS = ", ".join(f"""{{'variable': '{v}', 'e': o."{v}" - {e}}}""" for v, e in _GRID_VALUES.items())

LIVE_VS_REANALYSIS_SQL = f"""
WITH g AS (SELECT date_unix, latitude, longitude, {_GRID_MEANS} FROM reanalysis_hourly GROUP BY ALL),
pairs AS (
  SELECT o.station_id, o.city, unnest([{_ERRORS}],
         recursive := true)
  FROM ({INGEST_OBSERVATIONS_SQL}) o JOIN g
    ON g.date_unix = (o.date_unix + 1800) // 3600 * 3600 AND g.latitude = floor(o.latitude * 4 + 0.5) / 4
   AND g.longitude = floor(o.longitude * 4 + 0.5) / 4)
SELECT station_id, city, variable, count(*) AS n, avg(e) AS bias, sqrt(avg(e * e)) AS rmse
FROM pairs WHERE e IS NOT NULL GROUP BY ALL"""
