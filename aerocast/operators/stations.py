"""The station registry: add, remove, find, list, bounds, and enrichment from lookup responses.

The registry is a small dimension table (station_id, seq, name, country, latitude, longitude,
altitude). ``seq`` is the registry position; "first" always means lowest ``seq``, never file order.
Names are compared exactly: case, accents and white space count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators.numbering import number_rows

REGISTRY_COLUMNS = ["station_id", "seq", "name", "country", "latitude", "longitude", "altitude"]
REGISTRY_SCHEMA = ("station_id bigint, seq bigint, name string, country string, latitude double, "
                   "longitude double, altitude double")


def add_stations(registry: DataFrame, new: DataFrame, order: str | None = None) -> DataFrame:
    """Append rows (name, country, latitude, longitude, altitude[, order]) with fresh ids and seqs.

    New rows get station_id and seq values above every existing one, increasing in ``order`` (or
    the given rows' order). Existing rows, including ones of the same name, stay unchanged.
    """
    fields = ["name", "country", "latitude", "longitude", "altitude"]
    tops = registry.agg(F.max("station_id").alias("id"), F.max("seq").alias("seq")).first()
    max_id = tops["id"] if tops["id"] is not None else 0
    max_seq = tops["seq"] if tops["seq"] is not None else -1
    numbered = number_rows(new, [order] if order else None, start=1, name="_n")
    appended = numbered.select((F.lit(max_id) + F.col("_n")).alias("station_id"),
                               (F.lit(max_seq) + F.col("_n")).alias("seq"), *[F.col(f) for f in fields])
    return registry.select(*REGISTRY_COLUMNS).unionByName(appended)


def add_station(spark: SparkSession, registry: DataFrame, name: str, country: str | None, latitude: float | None,
                longitude: float | None, altitude: float | None) -> DataFrame:
    new = spark.createDataFrame([(name, country, latitude, longitude, altitude)],
                                "name string, country string, latitude double, longitude double, altitude double")
    return add_stations(registry, new)


def remove_stations(registry: DataFrame, names: str | list[str] | DataFrame) -> DataFrame:
    """Every row whose name equals none of ``names`` exactly; a null name is never removed."""
    if isinstance(names, DataFrame):
        drop = names.select(F.col(names.columns[0]).alias("name")).where(F.col("name").isNotNull()).distinct()
        return registry.join(drop, "name", "left_anti").select(*REGISTRY_COLUMNS)
    wanted = [names] if isinstance(names, str) else [n for n in names if n is not None]
    if not wanted:
        return registry
    return registry.where(~F.col("name").isin(wanted) | F.col("name").isNull())


def find_station(registry: DataFrame, name: str | None) -> DataFrame:
    """The row with exactly this name and the lowest seq; none when nothing matches."""
    if name is None:
        return registry.where(F.lit(False))
    return registry.where(F.col("name") == F.lit(name)).orderBy("seq").limit(1)


def list_stations(registry: DataFrame) -> DataFrame:
    return registry.select(*REGISTRY_COLUMNS).orderBy("seq")


def bounds(registry: DataFrame) -> DataFrame:
    """Bounding box over non-null coordinates and the number of rows; 0 where there is nothing."""
    return registry.agg(
        F.coalesce(F.min("latitude"), F.lit(0.0)).alias("min_latitude"),
        F.coalesce(F.max("latitude"), F.lit(0.0)).alias("max_latitude"),
        F.coalesce(F.min("longitude"), F.lit(0.0)).alias("min_longitude"),
        F.coalesce(F.max("longitude"), F.lit(0.0)).alias("max_longitude"),
        F.count("*").cast("bigint").alias("n_stations"))


def enrich(geocodes: DataFrame, elevations: DataFrame) -> DataFrame:
    """Each geocoding request with a hit: coordinates of its first hit and the altitude there.

    The altitude is the first elevation of the lowest-request_id elevation response with a
    non-empty result for exactly those coordinates; null if there is none.
    """
    hits = geocodes.where(F.size("results") > 0).select(
        "request_id", "name", "country", F.col("results")[0]["lat"].alias("latitude"),
        F.col("results")[0]["lon"].alias("longitude"))
    elev = elevations.where(F.size("results") > 0).groupBy("latitude", "longitude").agg(
        F.min_by(F.col("results")[0]["elevation"], F.col("request_id")).alias("altitude"))
    return hits.join(elev, ["latitude", "longitude"], "left").select(
        "request_id", "name", "country", "latitude", "longitude", "altitude")


def register(registry: DataFrame, geocodes: DataFrame, elevations: DataFrame) -> DataFrame:
    """Append every resolvable geocoding request, in request_id order, to the registry."""
    return add_stations(registry, enrich(geocodes, elevations), order="request_id")
