"""Jobs over the station registry and the geocoding and elevation lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import stations as st
from aerocast.session import run_folder
from aerocast.sources import tables
from aerocast.sources.registry import load_registry, save_registry


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.list_stations(tables.stations(spark, data_dir))


def station_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.bounds(tables.stations(spark, data_dir))


def station_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.enrich(tables.read_table(spark, data_dir, "geocode_responses"),
                     tables.read_table(spark, data_dir, "elevation_responses"))


def register_stations(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Append every resolvable geocoding request to the registry and save it as a new snapshot."""
    registry = st.register(tables.stations(spark, data_dir), tables.read_table(spark, data_dir, "geocode_responses"),
                           tables.read_table(spark, data_dir, "elevation_responses"))
    folder = registry_dir or os.path.join(run_folder(spark, "register_stations"), "registry")
    save_registry(registry, folder)
    return load_registry(spark, folder)


def station_registry_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the registry as one JSON file (twice, the second overwriting) and load it back."""
    folder = os.path.join(run_folder(spark, "registry"), "registry")
    registry = tables.stations(spark, data_dir)
    save_registry(registry, folder)
    save_registry(registry, folder)
    return load_registry(spark, folder)


def station_add(spark: SparkSession, data_dir: str, name: str, country: str | None, latitude: float | None,
                longitude: float | None, altitude: float | None) -> DataFrame:
    return st.add_station(spark, tables.stations(spark, data_dir), name, country, latitude, longitude, altitude)


def station_remove(spark: SparkSession, data_dir: str, names: str | list[str]) -> DataFrame:
    return st.remove_stations(tables.stations(spark, data_dir), names)


def station_find(spark: SparkSession, data_dir: str, name: str | None) -> DataFrame:
    return st.find_station(tables.stations(spark, data_dir), name)


# DuckDB statements of the same results, over the tables registered as views; tests compare them.
STATION_LIST_SQL = "SELECT station_id, seq, name, country, latitude, longitude, altitude FROM stations ORDER BY seq"

STATION_BOUNDS_SQL = """
SELECT coalesce(min(latitude), 0.0) AS min_latitude, coalesce(max(latitude), 0.0) AS max_latitude,
       coalesce(min(longitude), 0.0) AS min_longitude, coalesce(max(longitude), 0.0) AS max_longitude,
       count(*) AS n_stations
FROM stations"""

STATION_ENRICH_SQL = """
WITH hits AS (
  SELECT request_id, name, country, results[1].lat AS latitude, results[1].lon AS longitude
  FROM geocode_responses WHERE len(results) > 0
), e AS (
  SELECT latitude, longitude, arg_min_null(results[1].elevation, request_id) AS altitude
  FROM elevation_responses WHERE len(results) > 0 GROUP BY latitude, longitude
)
SELECT h.request_id, h.name, h.country, h.latitude, h.longitude, e.altitude
FROM hits h LEFT JOIN e ON e.latitude = h.latitude AND e.longitude = h.longitude"""

REGISTER_STATIONS_SQL = """
WITH top AS (SELECT coalesce(max(station_id), 0) AS max_id, coalesce(max(seq), -1) AS max_seq FROM stations),
new AS (SELECT *, row_number() OVER (ORDER BY request_id) AS n FROM (""" + STATION_ENRICH_SQL + """))
SELECT station_id, seq, name, country, latitude, longitude, altitude FROM stations
UNION ALL
SELECT top.max_id + n, top.max_seq + n, name, country, latitude, longitude, altitude FROM new, top"""

STATION_REGISTRY_ROUNDTRIP_SQL = "SELECT station_id, seq, name, country, latitude, longitude, altitude FROM stations"
