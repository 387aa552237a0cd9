"""Raw weather-API payloads to observations in the reanalysis names and units.

Every payload is parsed and validated where it lies; copies of a ``payload_id`` are removed only
after that, on the narrow parsed columns, so raw bodies never cross the network except for the
rejects. The station lookup is an equi-join on the requested ``station_id``, never on the
coordinates a response returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.calendar import (
    calendar_columns, epoch_to_instant, format_epoch, local_day_of_year, local_decimal_hour,
)
from aerocast.functions.weather import hpa_to_pa, percent_to_fraction, solar_radiation, total_precipitation
from aerocast.sources.payloads import REQUIRED_FIELDS, parsed_payloads

EXTRACT_COLUMNS = ["lon", "lat", "wind_speed", "wind_deg", "temperature", "sea_level_pressure",
                   "suface_pressure", "humidity", "cloudiness", "rain", "snow", "time_unix_format", "timezone"]
OBSERVATION_COLUMNS = ["longitude", "latitude", "wind_speed", "wind_deg", "2t", "msl", "sp", "humidity",
                       "tcc", "tp", "ssrd", "date_unix"]


STATUSES = ["ok", "empty", "malformed", "missing"]


def _code(value: Column, names: list[str]) -> Column:
    """Index of ``value`` in ``names`` (null stays null)."""
    out = F.lit(None).cast("int")
    for i, n in enumerate(names):
        out = F.when(value == n, F.lit(i)).otherwise(out)
    return out


def _name(code: Column, names: list[str]) -> Column:
    """``names[code]``, null for a null code."""
    return F.when(code.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), code + 1))


def screened(payloads: DataFrame) -> DataFrame:
    """Every payload row parsed once into narrow columns: envelope, status and field codes, the
    thirteen extracted fields, and the body only where the payload is not usable.

    Jobs that need both the valid rows and the rejects persist this frame and derive both from it,
    so the payload table is scanned and parsed once and only bad bodies are kept.
    """
    parsed = parsed_payloads(payloads)
    extract = extract_columns("p")
    return parsed.select("payload_id", "station_id", "received_at",
                         _code(F.col("status"), STATUSES).alias("_status"),
                         _code(F.col("field"), REQUIRED_FIELDS).alias("_field"),
                         *[c.alias(n) for n, c in extract.items()],
                         F.when(F.col("status") != "ok", F.col("body")).alias("_body"))


def validated_of(flat: DataFrame) -> DataFrame:
    """One row per payload_id from a screened frame: envelope, ``status``, ``field``, extracted fields.

    Copies of a payload_id, which are identical, collapse in a hash aggregate keyed by payload_id
    over fixed-width columns, whose map-side partial step removes even a huge block of copies before
    the shuffle. Filters on the status apply to the aggregate's output, so they never pull the JSON
    parse into a filter where it would run once per referenced field.
    """
    extract = list(extract_columns("p"))
    values = ["station_id", "received_at", "_status", "_field", *extract]
    one = flat.groupBy("payload_id").agg(*[F.first(c).alias(c) for c in values])
    return one.select("payload_id", "station_id", "received_at", _name(F.col("_status"), STATUSES).alias("status"),
                      _name(F.col("_field"), REQUIRED_FIELDS).alias("field"), *extract)


def rejects_of(flat: DataFrame) -> DataFrame:
    """Unusable payloads from a screened frame, with body and reason, each payload_id once."""
    bad = flat.where(F.col("_status") != 0).select(
        "payload_id", "station_id", "received_at", F.col("_body").alias("body"),
        _name(F.col("_status"), STATUSES).alias("status"), _name(F.col("_field"), REQUIRED_FIELDS).alias("field"))
    # Rows sharing a payload_id are copies, so whole-row distinct removes them (a hash aggregate).
    return bad.distinct()


def usable_of(flat: DataFrame) -> DataFrame:
    """Usable payloads from a screened frame that holds each payload_id once: envelope and extracted fields."""
    return flat.where(F.col("_status") == 0).select("payload_id", "station_id", "received_at", *extract_columns("p"))


def validated(payloads: DataFrame) -> DataFrame:
    """One row per payload_id: envelope, ``status``, ``field`` and the thirteen extracted fields."""
    return validated_of(screened(payloads).drop("_body"))


def validation_report(payloads: DataFrame) -> DataFrame:
    """payload_id, station_id, status, field."""
    return validated(payloads).select("payload_id", "station_id", "status", "field")


def rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that are not usable, with their body and reason, each payload_id once."""
    return rejects_of(screened(payloads))


def reject_report(payloads: DataFrame) -> DataFrame:
    """Per (station_id, status, field): payload count and first and last landing time."""
    v = validated(payloads)
    return v.groupBy("station_id", "status", "field").agg(
        F.count("*").alias("n"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def extract_columns(p: str = "p") -> dict[str, Column]:
    """The thirteen flat fields of a parsed payload, in the payload's units."""
    def g(path: str) -> Column:
        return F.col(f"{p}.{path}")
    return {
        "lon": g("coord.lon"), "lat": g("coord.lat"), "wind_speed": g("wind.speed"), "wind_deg": g("wind.deg"),
        "temperature": g("main.temp"), "sea_level_pressure": g("main.sea_level"),
        "suface_pressure": g("main.grnd_level"), "humidity": g("main.humidity"), "cloudiness": g("clouds.all"),
        "rain": F.coalesce(g("rain").getField("1h"), F.lit(0.0)),
        "snow": F.coalesce(g("snow").getField("1h"), F.lit(0.0)),
        "time_unix_format": g("dt").try_cast("bigint"), "timezone": g("timezone").try_cast("int"),
    }


def extracted(payloads: DataFrame) -> DataFrame:
    """Valid payloads flattened to the thirteen fields, each payload_id once."""
    return validated(payloads).where(F.col("status") == "ok").drop("status", "field")


def local_time_columns() -> dict[str, Column]:
    """Local day of year and decimal hour of the observation, from dt and the payload's UTC offset."""
    return {"day_of_year": local_day_of_year("time_unix_format", "timezone"),
            "local_hour": local_decimal_hour("time_unix_format", "timezone")}


def ssrd_column() -> Column:
    return solar_radiation("cloudiness", "lat", local_day_of_year("time_unix_format", "timezone"),
                           local_decimal_hour("time_unix_format", "timezone"))


def normalize(extract: DataFrame) -> DataFrame:
    """Reanalysis names and units: Pa, cloud fraction, rain plus snow, estimated solar energy."""
    return extract.select(
        "payload_id", *[c for c in ("station_id", "received_at") if c in extract.columns],
        F.col("lon").alias("longitude"), F.col("lat").alias("latitude"), "wind_speed", "wind_deg",
        F.col("temperature").alias("2t"), hpa_to_pa("sea_level_pressure").alias("msl"),
        hpa_to_pa("suface_pressure").alias("sp"), "humidity", percent_to_fraction("cloudiness").alias("tcc"),
        total_precipitation("rain", "snow").alias("tp"), ssrd_column().alias("ssrd"),
        F.col("time_unix_format").alias("date_unix"),
        format_epoch(F.col("time_unix_format")).alias("acquisition_timestamp"))


def attach_city(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join on station_id: the registry name (``city``) and country exactly as stored.

    station_id is the registry's unique key, so the join never multiplies readings.
    """
    dim = stations.select("station_id", F.col("name").alias("city"), "country")
    return rows.join(dim, "station_id", "left")


def observations(payloads: DataFrame, stations: DataFrame) -> DataFrame:
    """Valid payloads as observations labelled with the requested station's name."""
    return labelled_observations(extracted(payloads), stations)


def labelled_observations(valid: DataFrame, stations: DataFrame) -> DataFrame:
    """Extracted valid payloads normalized and labelled with the requested station's name."""
    labelled = attach_city(normalize(valid), stations)
    return labelled.select("payload_id", "station_id", "city", *[F.col(f"`{c}`") for c in OBSERVATION_COLUMNS],
                           epoch_to_instant("date_unix").alias("timestamp"))


def payload_calendar(payloads: DataFrame) -> DataFrame:
    e = extracted(payloads).select("payload_id", F.col("time_unix_format").alias("date_unix"))
    return e.withColumns(calendar_columns("date_unix")).select(
        "payload_id", "date_unix", "time_of_day", "sine_day", "cosine_day", "time_of_year", "sine_year", "cosine_year")


def payload_times(payloads: DataFrame) -> DataFrame:
    """ISO and clock text of the observation time, in UTC and shifted by the payload's offset."""
    e = extracted(payloads)
    t, z = F.col("time_unix_format"), F.col("timezone").cast("bigint")
    return e.select("payload_id", format_epoch(t).alias("iso_utc"), format_epoch(t, "HH:mm:ss").alias("clock_utc"),
                    format_epoch(t + z).alias("iso_local"))
