"""Topic messages: JSON value schemas, decoding, and a key/value folder standing in for a broker topic.

A topic here is a folder of Parquet files holding ``offset, partition, timestamp, key, value``. Every job that
takes such a folder takes a ``KafkaTopic`` as well, if the connector is on the class path.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.calendar import within_calendar
from aerocast.operators.numbering import number_rows
from aerocast.session import run_folder
from aerocast.sources import files

OBJECT_START = r"^\s*\{"
STRICT_JSON = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Normalized observations as published by the ingest job. Numbers parse as DOUBLE so that text in
# a numeric field reads as null; date_unix is converted to BIGINT afterwards.
OBSERVATION_SCHEMA = (
    "longitude double, latitude double, wind_speed double, wind_deg double, `2t` double, msl double, "
    "sp double, humidity double, tcc double, tp double, ssrd double, date_unix double, city string, "
    "`@timestamp` string, _corrupt string")

# The 15 fields the scorer reads from a lag record.
LAG_RECORD_FIELDS = ["latitude", "longitude", "date_unix", "wind_speed", "msl", "tcc", "ssrd", "sp", "city",
                     "humidity", "2t", "2t_lag_1h", "2t_lag_2h", "2t_lag_3h", "timestamp"]
LAG_RECORD_SCHEMA = (
    "latitude double, longitude double, date_unix double, wind_speed double, msl double, tcc double, "
    "ssrd double, sp double, city string, humidity double, `2t` double, `2t_lag_1h` double, "
    "`2t_lag_2h` double, `2t_lag_3h` double, timestamp string, _corrupt string")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of a Kafka cluster; ``options`` holds at least ``kafka.bootstrap.servers``."""

    name: str
    options: dict[str, str] = field(default_factory=dict)


def parse_object(value: str | Column, schema: str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v, schema, STRICT_JSON)


def is_complete_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    The parser stops behind the first value. As the only element of an array, the whole text has to be that value.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return text.rlike(OBJECT_START) & alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()


def with_parsed(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Adds ``name`` = ``parsed``, evaluated once per row.

    The value is produced by a one-element generator. When Catalyst pushes a filter through a
    projection it substitutes the projected expression at every reference, so a filter on several
    parsed fields would parse the text once per field; a generator's output is a plain attribute
    that filters cannot see through.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def is_json_object(value: str | Column, parsed: str) -> Column:
    """True when the text is a complete JSON object (a type mismatch in a field does not matter)."""
    v = F.col(value) if isinstance(value, str) else value
    return is_complete_object(v) & F.col(parsed).isNotNull()


def decode_observations(topic: DataFrame) -> DataFrame:
    """Topic rows plus ``o`` (the parsed value), ``is_object`` and ``date_unix`` (BIGINT or null)."""
    parsed = with_parsed(topic, parse_object("value", OBSERVATION_SCHEMA), "o")
    return parsed.withColumns({"is_object": is_json_object("value", "o"),
                               "date_unix": within_calendar(F.col("o.date_unix").try_cast("bigint"))})


def decode_lag_records(topic: DataFrame) -> DataFrame:
    """offset plus the 15 lag-record fields; a value that is not a complete JSON object gives nulls."""
    parsed = with_parsed(topic, parse_object("value", LAG_RECORD_SCHEMA), "r")
    ok = is_json_object("value", "r")
    cols = []
    for f in LAG_RECORD_FIELDS:
        c = F.col("r").getField(f)
        if f == "date_unix":
            c = within_calendar(c.try_cast("bigint"))
        cols.append(F.when(ok, c).alias(f))
    return parsed.select("offset", *cols)


def write_topic(records: DataFrame, path: str, order: list[str] | None = None) -> DataFrame:
    """Append ``key, value`` records to a topic folder, numbering offsets in ``order``.

    Offsets continue after the largest one already in the folder; numbering is distributed
    (``number_rows``). Returns the published rows.
    """
    spark = records.sparkSession
    last = spark.read.parquet(path).agg(F.max("offset")).first()[0] if files.exists(spark, path) else None
    start = 0 if last is None else last + 1
    numbered = number_rows(records, order, start=start, name="offset")
    out = numbered.select("offset", F.lit(0).alias("partition"), F.current_timestamp().alias("timestamp"),
                          F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    out.write.mode("append").parquet(path)
    return read_topic(spark, path).where(F.col("offset") >= start)


def read_topic(spark: SparkSession, topic: str | KafkaTopic) -> DataFrame:
    """All messages of a topic from the earliest offset, key and value as text."""
    if isinstance(topic, KafkaTopic):
        rows = spark.read.format("kafka").options(subscribe=topic.name, **topic.options).load()
    else:
        rows = spark.read.parquet(topic)
    return rows.select("offset", "partition", "timestamp", F.col("key").cast("string"), F.col("value").cast("string"))


def publish_batch(records: DataFrame, topic: str | KafkaTopic, batch_id: int) -> bool:
    """Publish the ``key, value`` records of one micro-batch. False if this batch had been published before.

    In a folder, a batch is written aside and then put in place in one step, under its number: readers see all of it or
    nothing, and a batch run again after a failure changes nothing. A folder takes the batches of one job only. Offsets
    are taken from ``records``, if they have any. Kafka has no such step: a batch run again is published twice, and
    readers count a message once per key.
    """
    if isinstance(topic, KafkaTopic):
        records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write.format("kafka").options(
            topic=topic.name, **topic.options).save()
        return True
    spark = records.sparkSession
    place = os.path.join(topic, f"batch={batch_id}")
    if files.exists(spark, place):
        return False
    numbered = records if "offset" in records.columns else number_rows(records, start=batch_id << 32, name="offset")
    aside = os.path.join(run_folder(spark, "publish"), "batch")
    numbered.select("offset", F.lit(0).alias("partition"), F.current_timestamp().alias("timestamp"),
                    F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")).write.parquet(aside)
    return files.move(spark, aside, place)


# A forecast as published: the message's value.
FORECAST_SCHEMA = "latitude double, longitude double, date_unix bigint, city string, timestamp string, `2t_future_1h` double"


def read_forecasts(spark: SparkSession, topic: str | KafkaTopic) -> DataFrame:
    """The forecasts on a topic: offset, the fields of each value, key and value."""
    parsed = with_parsed(read_topic(spark, topic), F.from_json("value", FORECAST_SCHEMA), "f")
    return parsed.select("offset", "f.city", "f.latitude", "f.longitude", "f.date_unix", "f.timestamp", "f.2t_future_1h", "key", "value")
