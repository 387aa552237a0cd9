"""Keeping the current-weather and forecast tables up to date from their streams.

Each micro-batch is upserted by key with the highest offset winning, so a retried or replayed batch
leaves the tables unchanged; rejects are written per batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerocast.operators import serving
from aerocast.sources.serving import upsert_serving
from aerocast.sources.topics import KafkaTopic
from aerocast.streaming.common import run_available, topic_stream, write_batch


def start_serve_current(spark: SparkSession, topic: str | KafkaTopic, table: str, rejects: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = topic_stream(spark, topic, max_files_per_trigger=max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(serving.current_rejects(batch), rejects, batch_id)
        upsert_serving(serving.current_table_rows(batch), table, ["city", "date_unix"])

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def serve_current_until_caught_up(spark: SparkSession, topic: str | KafkaTopic, out_dir: str,
                                  max_files_per_trigger: int | None = None) -> None:
    q = start_serve_current(spark, topic, os.path.join(out_dir, "current"), os.path.join(out_dir, "rejects"),
                            os.path.join(out_dir, "_checkpoint"), max_files_per_trigger)
    run_available(q)
