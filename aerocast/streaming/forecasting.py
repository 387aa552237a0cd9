"""Forecasts from one topic to another: readings come in, hourly lags are kept as state, forecasts go out.

For each city and hour the state holds the readings that the hour's record needs. It is never closed, so a reading that
arrives days late still completes its own hour and the three after it; the counted reading of an hour is the one with the
lowest offset, wherever the stream is cut. An hour whose readings change is published again with the same key, and
``newest_forecasts`` counts it once.

The state grows with the number of city-hours. For long histories, keep it on disk:
``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.model.store import load_model
from aerocast.operators import scoring, warmup
from aerocast.sources.topics import KafkaTopic, decode_observations, publish_batch, read_forecasts
from aerocast.streaming.common import run_available, topic_stream, write_batch


def unusable_messages(topic: DataFrame) -> DataFrame:
    """Messages that can't become a reading, with the reason."""
    reason = F.when(~F.col("is_object"), "not a complete JSON object").when(F.col("date_unix").isNull(), "no observation time")
    return decode_observations(topic).select("offset", "value", reason.alias("reason")).where("reason is not null")


def start_topic_forecasts(spark: SparkSession, topic: str | KafkaTopic, model_dir: str, forecasts: str | KafkaTopic, rejects: str,
                          checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start the forecasts and, as a second query over the same topic, the list of unusable messages.

    The model is loaded once. Both queries go on from their checkpoints when started again.
    """
    model = load_model(spark, model_dir)
    readings = warmup.counted_readings(topic_stream(spark, topic, max_files_per_trigger))

    def each_records(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("offset", F.lit(None).cast("bigint")).persist()
        try:
            _, unfit = scoring.split_scorable(records)
            write_batch(unfit.select("city", "date_unix", "reason"), os.path.join(rejects, "records"), batch_id)
            publish_batch(scoring.forecasts(model, records).select("key", "value"), forecasts, batch_id)
        finally:
            records.unpersist()

    def each_messages(batch: DataFrame, batch_id: int) -> None:
        write_batch(unusable_messages(batch), os.path.join(rejects, "messages"), batch_id)

    records = warmup.lag_records(readings).drop("timestamp").writeStream.outputMode("update").foreachBatch(each_records)
    messages = topic_stream(spark, topic, max_files_per_trigger).writeStream.foreachBatch(each_messages)
    started = []
    for name, writer in {"records": records, "messages": messages}.items():
        writer = writer.option("checkpointLocation", os.path.join(checkpoint, name))
        started.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return started


def newest_forecasts(spark: SparkSession, topic: str | KafkaTopic) -> DataFrame:
    """One forecast per city and hour of observation: the one published last."""
    fields = ["date_unix", "latitude", "longitude", "2t_future_1h", "key", "value"]
    hour = F.floor(F.col("date_unix") / 3600).alias("hour")
    return read_forecasts(spark, topic).groupBy("city", hour).agg(F.max_by(F.struct(*fields), "offset").alias("f")).select("city", "f.*")


def forecast_topic_until_caught_up(spark: SparkSession, topic: str | KafkaTopic, model_dir: str, out_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Forecast from what ``topic`` holds by now; returns all forecasts of the topic in ``out_dir``."""
    forecasts = os.path.join(out_dir, "forecasts")
    for query in start_topic_forecasts(spark, topic, model_dir, forecasts, os.path.join(out_dir, "rejects"),
                                       os.path.join(out_dir, "_checkpoint"), max_files_per_trigger):
        run_available(query)
    return newest_forecasts(spark, forecasts)
