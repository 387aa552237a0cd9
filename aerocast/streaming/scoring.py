"""The streaming scorer: lag records from a topic -> keyed JSON forecasts on the forecast topic.

The saved model is loaded once when the query starts; every stage is a row-wise native expression,
so scoring runs inside the micro-batch plan with no Python workers. Records that do not parse or
lack a model input are written apart with a reason instead of stopping the query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerocast.model.store import load_model
from aerocast.operators import scoring
from aerocast.sources.topics import KafkaTopic, decode_lag_records, publish_batch, read_forecasts
from aerocast.streaming.common import run_available, topic_stream, write_batch


def start_forecast_stream(spark: SparkSession, topic: str | KafkaTopic, model_dir: str, forecasts: str | KafkaTopic, rejects: str,
                          checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Score each record of ``topic`` with the saved model and publish it to the ``forecasts`` topic under the record's offset."""
    model = load_model(spark, model_dir)
    records = decode_lag_records(topic_stream(spark, topic, max_files_per_trigger=max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(scoring.forecast_rejects(batch), rejects, batch_id)
        publish_batch(scoring.forecasts(model, batch), forecasts, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def forecast_until_caught_up(spark: SparkSession, topic: str | KafkaTopic, model_dir: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Score what ``topic`` holds by now and return all forecasts published so far, read from their topic."""
    forecasts = os.path.join(out_dir, "forecasts")
    run_available(start_forecast_stream(spark, topic, model_dir, forecasts, os.path.join(out_dir, "rejects"),
                                        os.path.join(out_dir, "_checkpoint"), max_files_per_trigger))
    return read_forecasts(spark, forecasts)


def start_console(spark: SparkSession, topic: str | KafkaTopic, checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Print every micro-batch of decoded lag records in full (no row limit, no truncation).

    Spark's console format sends rows to the driver as serialized objects; those of ``show`` come compressed.
    """
    records = decode_lag_records(topic_stream(spark, topic, max_files_per_trigger=max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(2**31 - 1, truncate=False)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
