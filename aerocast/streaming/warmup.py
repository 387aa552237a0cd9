"""The corrected warm-up as a stream: a lag record as soon as a city's fourth consecutive hour arrives.

Readings are grouped by city and a 4-hour window sliding by one hour; each window keeps, per hour
slot, the earliest-arriving reading (by offset). In update mode a window's row is emitted as soon
as all four slots are filled, so the forecast is not held back until the watermark passes. Readings
behind the watermark are dropped. Every micro-batch is upserted by (city, date_unix).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators import warmup
from aerocast.sources.serving import upsert_serving
from aerocast.sources.topics import KafkaTopic
from aerocast.streaming.common import run_available, topic_stream

LATE_AFTER = "1 hour"


def lag_record_stream(topic: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    readings = warmup.counted_readings(topic).withColumn("event_time", F.timestamp_seconds("date_unix"))
    w = F.window("event_time", "4 hours", "1 hour")
    slotted = readings.withWatermark("event_time", late_after).select(
        "*", w.alias("w")).withColumn(
        "slot", (F.col("hour") - F.floor(F.unix_seconds(F.col("w.start")) / 3600)).cast("int"))
    fields = ["date_unix", *warmup.RECORD_FIELDS]

    def slot_pick(k: int, c: str) -> Column:
        hit = F.col("slot") == k
        return F.min_by(F.when(hit, F.col(f"`{c}`")), F.when(hit, F.col("offset")))

    aggs = [F.count_if(F.col("slot") == k).alias(f"_n{k}") for k in range(4)]
    aggs += [slot_pick(3, c).alias(c) for c in fields]
    aggs += [slot_pick(3 - k, "2t").alias(f"2t_lag_{k}h") for k in warmup.LAG_HOURS]
    grouped = slotted.groupBy("city", "w").agg(*aggs)
    full = grouped.where((F.col("_n0") > 0) & (F.col("_n1") > 0) & (F.col("_n2") > 0) & (F.col("_n3") > 0))
    return full.select("city", *[F.col(f"`{c}`") for c in fields],
                       *[F.col(f"`2t_lag_{k}h`") for k in warmup.LAG_HOURS],
                       F.timestamp_seconds("date_unix").alias("timestamp"), F.unix_seconds(F.col("w.end")).alias("order"))


def start_warmup_stream(spark: SparkSession, topic: str | KafkaTopic, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        late_after: str = LATE_AFTER):
    records = lag_record_stream(topic_stream(spark, topic, max_files_per_trigger=max_files_per_trigger), late_after)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_serving(batch.withColumn("order", F.lit(batch_id).cast("bigint")), table, ["city", "date_unix"],
                       order="order")

    writer = records.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def warmup_until_caught_up(spark: SparkSession, topic: str | KafkaTopic, out_dir: str, max_files_per_trigger: int | None = None,
                           late_after: str = LATE_AFTER) -> DataFrame:
    table = os.path.join(out_dir, "lag_records")
    q = start_warmup_stream(spark, topic, table, os.path.join(out_dir, "_checkpoint"), max_files_per_trigger,
                            late_after=late_after)
    run_available(q)
    return spark.read.parquet(table).drop("date", "order")
