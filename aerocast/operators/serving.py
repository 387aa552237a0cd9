"""Documents for the serving tables: typed fields, Celsius temperatures and a geo point.

The current-weather table holds one document per (city, date_unix) and the forecast table one per
(city, date_unix); when several messages share a key the one with the highest offset supplies it,
so replaying messages never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.calendar import parse_iso_instant
from aerocast.functions.weather import kelvin_to_celsius
from aerocast.sources.topics import decode_observations

CURRENT_FLOATS = ["wind_speed", "wind_deg", "2t", "msl", "sp", "humidity", "tcc", "tp", "ssrd"]
CURRENT_COLUMNS = ["timestamp", "date_unix", "city", "location", *CURRENT_FLOATS]
FORECAST_COLUMNS = ["timestamp", "valid_time", "date_unix", "city", "location", "2t_future_1h"]


def geo_point(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    return F.struct(la.cast("double").alias("lat"), lo.cast("double").alias("lon"))


def current_documents(topic: DataFrame) -> DataFrame:
    """Every message whose value is a JSON object, as a typed document with its offset and date_unix.

    Adds ``reject_reason`` (null when the message can be served by key).
    """
    d = decode_observations(topic).where("is_object")
    o = F.col("o")
    fields = {f: (kelvin_to_celsius(o.getField(f)) if f == "2t" else o.getField(f)).cast("float") for f in CURRENT_FLOATS}
    return d.select(
        "offset", parse_iso_instant(o.getField("@timestamp")).alias("timestamp"), "date_unix",
        o.getField("city").alias("city"), geo_point(o.getField("latitude"), o.getField("longitude")).alias("location"),
        *[c.alias(n) for n, c in fields.items()])


def current_rejects(topic: DataFrame) -> DataFrame:
    """Messages the current-weather table cannot hold, with the reason."""
    d = decode_observations(topic)
    reason = (F.when(~F.col("is_object"), F.lit("not a JSON object"))
              .when(F.col("date_unix").isNull(), F.lit("no numeric date_unix")))
    return d.select("offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_by_key(docs: DataFrame, key: list[str], order: str = "offset") -> DataFrame:
    """One row per key: the values of the row highest in ``order``.

    Every value is a ``max_by`` on ``order``; struct columns are reduced field by field and rebuilt,
    so the reduction stays a hash aggregate with map-side partial aggregation and a hot key never
    gathers in one task.
    """
    types = dict(docs.dtypes)
    aggs, rebuild = [], []
    for c in docs.columns:
        if c in key or c == order:
            continue
        if types[c].startswith("struct<"):
            fields = docs.schema[c].dataType.fieldNames()
            aggs += [F.max_by(F.col(f"`{c}`").getField(f), F.col(order)).alias(f"_{c}__{f}") for f in fields]
            rebuild.append(F.struct(*[F.col(f"`_{c}__{f}`").alias(f) for f in fields]).alias(c))
        else:
            aggs.append(F.max_by(F.col(f"`{c}`"), F.col(order)).alias(c))
            rebuild.append(F.col(f"`{c}`"))
    reduced = docs.groupBy(*key).agg(F.max(order).alias(order), *aggs)
    return reduced.select(*[F.col(f"`{k}`") for k in key], order, *rebuild)


def current_table_rows(topic: DataFrame) -> DataFrame:
    """The current-weather rows (plus offset) that the serving table should hold."""
    docs = current_documents(topic).where(F.col("date_unix").isNotNull())
    return latest_by_key(docs, ["city", "date_unix"]).select("offset", *[F.col(f"`{c}`") for c in CURRENT_COLUMNS])


def forecast_documents(forecasts: DataFrame) -> DataFrame:
    """Forecast rows (offset, city, latitude, longitude, date_unix, 2t_future_1h in K) as documents."""
    ts = F.timestamp_seconds("date_unix")
    return forecasts.select(
        "offset", ts.alias("timestamp"), F.timestamp_seconds(F.col("date_unix") + F.lit(3600)).alias("valid_time"),
        "date_unix", "city", geo_point().alias("location"),
        kelvin_to_celsius("2t_future_1h").cast("float").alias("2t_future_1h"))


def forecast_table_rows(forecasts: DataFrame) -> DataFrame:
    docs = forecast_documents(forecasts)
    return latest_by_key(docs, ["city", "date_unix"]).select("offset", *[F.col(f"`{c}`") for c in FORECAST_COLUMNS])
