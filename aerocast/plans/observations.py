"""Jobs over raw payloads: validation, extraction, normalization, station labels and ingest."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import observations as obs
from aerocast.session import ensure_checkpoint_dir, run_folder
from aerocast.sources import tables
from aerocast.sources.payloads import append_new, typed_body_columns


def payload_validate(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Each payload's status ('ok', 'empty', 'malformed', 'missing') and first missing field.

    Non-ok payloads are written, with body and reason, to a rejects table; the payloads are read and
    parsed once for both.
    """
    ensure_checkpoint_dir(spark)
    flat = obs.screened(tables.payloads(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects_dir = rejects_dir or os.path.join(run_folder(spark, "payload_rejects"), "rejects")
        obs.rejects_of(flat).write.mode("errorifexists").parquet(rejects_dir)
        report = obs.validated_of(flat.drop("_body")).select("payload_id", "station_id", "status", "field").checkpoint()
    finally:
        flat.unpersist()
    return report


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable payloads with body and reason: the quarantine table."""
    return obs.rejects(tables.payloads(spark, data_dir))


def payload_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.reject_report(tables.payloads(spark, data_dir))


def payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    e = obs.extracted(tables.payloads(spark, data_dir))
    return e.select("payload_id", *obs.EXTRACT_COLUMNS)


def payload_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    n = obs.normalize(obs.extracted(tables.payloads(spark, data_dir)))
    return n.select("payload_id", *[F.col(f"`{c}`") for c in obs.OBSERVATION_COLUMNS], "acquisition_timestamp")


def local_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    e = obs.extracted(tables.payloads(spark, data_dir))
    return e.select("payload_id", *[c.alias(n) for n, c in obs.local_time_columns().items()])


def solar_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    e = obs.extracted(tables.payloads(spark, data_dir))
    return e.select("payload_id", obs.ssrd_column().alias("ssrd"))


def epoch_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.payload_times(tables.payloads(spark, data_dir))


def calendar_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.payload_calendar(tables.payloads(spark, data_dir))


def attach_city(spark: SparkSession, data_dir: str) -> DataFrame:
    e = obs.extracted(tables.payloads(spark, data_dir)).select("payload_id", "station_id")
    return obs.attach_city(e, tables.stations(spark, data_dir)).select("payload_id", "station_id", "city", "country")


def ingest_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid payloads as observations named by station, published to a table; invalid ones quarantined.

    The payloads are read and parsed once; the rejects (with body and reason) and the observations
    are both written from that result. A run with the ``out_dir`` of an earlier one, finished or stopped,
    adds what is missing there. Returns the published observations.
    """
    out_dir = out_dir or run_folder(spark, "ingest_observations")
    flat = obs.screened(tables.payloads(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_new(obs.rejects_of(flat), os.path.join(out_dir, "rejects"))
        checked = obs.validated_of(flat.drop("_body"))
        valid = checked.where(F.col("status") == "ok").drop("status", "field")
        observed = obs.labelled_observations(valid, tables.stations(spark, data_dir))
        append_new(observed, os.path.join(out_dir, "observations"))
    finally:
        flat.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "observations"))


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the payload source: envelope plus the body parsed against the API schema."""
    from aerocast.sources.payloads import parsed_payloads
    parsed = parsed_payloads(tables.payloads(spark, data_dir))
    usable = F.col("status").isin("ok", "missing")
    cols = parsed.select("payload_id", "station_id", "received_at",
                         *[F.when(usable, c).alias(n) for n, c in typed_body_columns("p").items()])
    return cols.distinct()


# DuckDB statements of the same results, over the tables registered as views; tests compare them.
_NUMBER = "coalesce(json_type(body, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"
_REQUIRED = ["coord.lon", "coord.lat", "wind.speed", "wind.deg", "main.temp", "main.sea_level", "main.grnd_level",
             "main.humidity", "clouds.all", "dt", "timezone"]

PAYLOAD_STATUS_SQL = """
WITH p AS (SELECT DISTINCT payload_id, station_id, received_at, body FROM payloads),
v AS (
  SELECT *, regexp_matches(body, '^\\s*(\\{\\s*\\})?\\s*$') AS is_empty,
         coalesce(json_valid(body), false) AS is_json
  FROM p
), o AS (
  SELECT *, CASE WHEN is_json THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM v
), c AS (
  SELECT *, CASE WHEN is_object THEN CASE """ + " ".join(
      f"WHEN NOT {_NUMBER.format(path='$.' + f)} THEN '{f}'" for f in _REQUIRED) + """ END END AS first_missing
  FROM o
)
SELECT payload_id, station_id, received_at, body,
       CASE WHEN is_empty THEN 'empty' WHEN NOT is_object THEN 'malformed'
            WHEN first_missing IS NOT NULL THEN 'missing' ELSE 'ok' END AS status,
       CASE WHEN NOT is_empty AND is_object THEN first_missing END AS field
FROM c"""

PAYLOAD_VALIDATE_SQL = "SELECT payload_id, station_id, status, field FROM (" + PAYLOAD_STATUS_SQL + ")"

PAYLOAD_REJECT_REPORT_SQL = """
SELECT station_id, status, field, count(*) AS n, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM (""" + PAYLOAD_STATUS_SQL + ") GROUP BY station_id, status, field"

PAYLOAD_EXTRACT_SQL = """
SELECT payload_id, station_id,
       CAST(json_extract(body, '$.coord.lon') AS DOUBLE) AS lon, CAST(json_extract(body, '$.coord.lat') AS DOUBLE) AS lat,
       CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       CAST(json_extract(body, '$.wind.deg') AS DOUBLE) AS wind_deg,
       CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS temperature,
       CAST(json_extract(body, '$.main.sea_level') AS DOUBLE) AS sea_level_pressure,
       CAST(json_extract(body, '$.main.grnd_level') AS DOUBLE) AS suface_pressure,
       CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS humidity,
       CAST(json_extract(body, '$.clouds.all') AS DOUBLE) AS cloudiness,
       coalesce(CASE WHEN json_type(body, '$.rain."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN CAST(json_extract(body, '$.rain."1h"') AS DOUBLE) END, 0.0) AS rain,
       coalesce(CASE WHEN json_type(body, '$.snow."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN CAST(json_extract(body, '$.snow."1h"') AS DOUBLE) END, 0.0) AS snow,
       CAST(CAST(json_extract(body, '$.dt') AS DOUBLE) AS BIGINT) AS time_unix_format,
       CAST(CAST(json_extract(body, '$.timezone') AS DOUBLE) AS INTEGER) AS timezone
FROM (""" + PAYLOAD_STATUS_SQL + ") WHERE status = 'ok'"

_LOCAL = "(time_unix_format + timezone)"
_DAY = f"dayofyear(make_timestamp({_LOCAL} * 1000000))"
_HOUR = f"((({_LOCAL} % 86400) + 86400) % 86400) / 3600.0"
_DECL = f"23.45 * sin(radians(360.0 / 365.0 * (284 + {_DAY})))"
_SSRD = (f"1366.9 * (1 - 0.75 * pow(cloudiness / 100.0, 3)) * (sin(radians(lat)) * sin(radians({_DECL})) "
         f"+ cos(radians(lat)) * cos(radians({_DECL})) * cos(radians(15 * ({_HOUR} - 12)))) * 3600")

LOCAL_TIME_FIELDS_SQL = (f"SELECT payload_id, CAST({_DAY} AS INTEGER) AS day_of_year, {_HOUR} AS local_hour "
                         f"FROM ({PAYLOAD_EXTRACT_SQL})")

SOLAR_RADIATION_SQL = (f"SELECT payload_id, CASE WHEN {_SSRD} < 0 THEN 0.0 ELSE {_SSRD} END AS ssrd "
                       f"FROM ({PAYLOAD_EXTRACT_SQL})")

EPOCH_FORMAT_SQL = f"""
SELECT payload_id, strftime(make_timestamp(time_unix_format * 1000000), '%Y-%m-%dT%H:%M:%S') AS iso_utc,
       strftime(make_timestamp(time_unix_format * 1000000), '%H:%M:%S') AS clock_utc,
       strftime(make_timestamp({_LOCAL} * 1000000), '%Y-%m-%dT%H:%M:%S') AS iso_local
FROM ({PAYLOAD_EXTRACT_SQL})"""

CALENDAR_CYCLES_SQL = f"""
SELECT payload_id, time_unix_format AS date_unix, time_unix_format % 86400 AS time_of_day,
       sin(2 * pi() * (time_unix_format % 86400) / 86400) AS sine_day,
       cos(2 * pi() * (time_unix_format % 86400) / 86400) AS cosine_day,
       time_unix_format % 31536000 AS time_of_year,
       sin(2 * pi() * (time_unix_format % 31536000) / 31536000) AS sine_year,
       cos(2 * pi() * (time_unix_format % 31536000) / 31536000) AS cosine_year
FROM ({PAYLOAD_EXTRACT_SQL})"""

PAYLOAD_NORMALIZE_SQL = f"""
SELECT payload_id, lon AS longitude, lat AS latitude, wind_speed, wind_deg, temperature AS "2t",
       sea_level_pressure * 100 AS msl, suface_pressure * 100 AS sp, humidity, cloudiness / 100 AS tcc,
       rain + snow AS tp, CASE WHEN {_SSRD} < 0 THEN 0.0 ELSE {_SSRD} END AS ssrd, time_unix_format AS date_unix,
       strftime(make_timestamp(time_unix_format * 1000000), '%Y-%m-%dT%H:%M:%S') AS acquisition_timestamp
FROM ({PAYLOAD_EXTRACT_SQL})"""

ATTACH_CITY_SQL = f"""
SELECT e.payload_id, e.station_id, s.name AS city, s.country
FROM ({PAYLOAD_EXTRACT_SQL}) e
LEFT JOIN (SELECT station_id, any_value(name) AS name, any_value(country) AS country FROM stations GROUP BY station_id) s
  ON s.station_id = e.station_id"""

INGEST_OBSERVATIONS_SQL = f"""
SELECT n.payload_id, e.station_id, s.name AS city, n.longitude, n.latitude, n.wind_speed, n.wind_deg, n."2t", n.msl,
       n.sp, n.humidity, n.tcc, n.tp, n.ssrd, n.date_unix, make_timestamp(n.date_unix * 1000000) AS "timestamp"
FROM ({PAYLOAD_NORMALIZE_SQL}) n
JOIN ({PAYLOAD_EXTRACT_SQL}) e USING (payload_id)
LEFT JOIN (SELECT station_id, any_value(name) AS name FROM stations GROUP BY station_id) s ON s.station_id = e.station_id"""

PAYLOAD_REJECTS_SQL = ("SELECT payload_id, station_id, received_at, body, status, field FROM ("
                       + PAYLOAD_STATUS_SQL + ") WHERE status <> 'ok'")
