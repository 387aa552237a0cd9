"""Parsing raw current-weather API payloads against the nested response schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.sources import files
from aerocast.sources.topics import STRICT_JSON, is_complete_object, with_parsed

# Response groups and fields the jobs read; every leaf is parsed as DOUBLE so that a field holding
# text, a boolean or an object reads as null (not a number). Unknown keys are ignored.
PAYLOAD_PARSE_SCHEMA = (
    "coord struct<lon double, lat double>, wind struct<speed double, deg double>, "
    "main struct<temp double, sea_level double, grnd_level double, humidity double>, "
    "clouds struct<`all` double>, rain struct<`1h` double>, snow struct<`1h` double>, "
    "dt double, timezone double, _corrupt string")

# The required numeric fields, in the order a missing one is reported.
REQUIRED_FIELDS = ["coord.lon", "coord.lat", "wind.speed", "wind.deg", "main.temp", "main.sea_level",
                   "main.grnd_level", "main.humidity", "clouds.all", "dt", "timezone"]

EMPTY_BODY = r"^\s*(\{\s*\})?\s*$"


def parse_body(body: str | Column = "body") -> Column:
    """The body parsed as a struct (null for an empty body)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, PAYLOAD_PARSE_SCHEMA, STRICT_JSON)


def _field(parsed: str, path: str) -> Column:
    group, _, leaf = path.partition(".")
    return F.col(f"{parsed}.{group}").getField(leaf) if leaf else F.col(f"{parsed}.{group}")


def status_columns(parsed: str = "p", body: str = "body", complete: str = "_complete") -> dict[str, Column]:
    """``status`` ('empty', 'malformed', 'missing', 'ok') and ``field`` (the first missing field).

    ``complete`` names the column that tells whether the body is one JSON object and nothing else.
    """
    b = F.col(body)
    malformed = ~F.col(complete)
    first_missing = F.coalesce(*[F.when(_field(parsed, f).isNull(), F.lit(f)) for f in REQUIRED_FIELDS])
    status = (F.when(b.rlike(EMPTY_BODY), F.lit("empty"))
              .when(malformed, F.lit("malformed"))
              .when(first_missing.isNotNull(), F.lit("missing"))
              .otherwise(F.lit("ok")))
    return {"status": status, "field": F.when(status == "missing", first_missing)}


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payload envelope plus the parsed body ``p`` (parsed once per row) and its validation status."""
    # The check for a complete object parses the body too: as a column of its own it runs once, however often the status is used.
    checked = payloads.withColumn("_complete", is_complete_object(F.col("body")))
    with_p = with_parsed(checked, parse_body("body"), "p")
    return with_p.withColumns(status_columns("p", "body")).drop("_complete")


def typed_body_columns(parsed: str = "p") -> dict[str, Column]:
    """The parsed groups in the API's types: numbers as DOUBLE, dt BIGINT, timezone INT."""
    groups = {g: F.col(f"{parsed}.{g}") for g in ["coord", "wind", "main", "clouds", "rain", "snow"]}
    return {**groups, "dt": F.col(f"{parsed}.dt").try_cast("bigint"), "timezone": F.col(f"{parsed}.timezone").try_cast("int")}


def append_new(rows: DataFrame, path: str) -> None:
    """Append the rows whose payload_id isn't in the table at ``path`` yet, so that a job can be run again or go on there.

    Spark puts an append in place only when all its tasks are done: a job that stopped halfway has added nothing.
    """
    spark = rows.sparkSession
    if files.exists(spark, path):
        stored = spark.read.schema("payload_id bigint").parquet(path).withColumnRenamed("payload_id", "_stored")
        rows = rows.join(stored, F.col("payload_id").eqNullSafe(F.col("_stored")), "left_anti")
    rows.write.mode("append").parquet(path)
