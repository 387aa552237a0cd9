"""Streams over files landed in several micro-batches, with a restart, equal their batch form."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from aerocast.operators import serving as serving_ops
from aerocast.sources import tables
from aerocast.sources.serving import read_serving
from aerocast.sources.topics import KafkaTopic
from aerocast.streaming import scoring
from aerocast.streaming import serving as serving_stream


def _land(df, folder, order, cuts):
    """Append the rows between successive cut points as separate files."""
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(order) > lo)
        if hi is not None:
            part = part.where(F.col(order) <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_serving_stream_is_idempotent(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    topic = tables.observation_topic(spark, d)
    landing, out = str(tmp_path / "topic"), str(tmp_path / "out")
    lo, hi = topic.agg(F.min("offset"), F.max("offset")).first()
    cut = (lo + hi) // 2
    _land(topic.where(F.col("offset") <= cut), landing, "offset", [])
    serving_stream.serve_current_until_caught_up(spark, landing, out, max_files_per_trigger=1)
    _land(topic.where(F.col("offset") <= cut), landing, "offset", [])  # the same batch delivered again
    _land(topic.where(F.col("offset") > cut), landing, "offset", [])
    serving_stream.serve_current_until_caught_up(spark, landing, out, max_files_per_trigger=1)
    table = read_serving(spark, os.path.join(out, "current"))
    batch = serving_ops.current_table_rows(topic)
    cols = ["city", "date_unix", "2t", "timestamp"]
    assert _rows(table, cols) == _rows(batch, cols)


def test_kafka_topics_need_the_connector(spark):
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        scoring.start_console(spark, KafkaTopic("lags", {"kafka.bootstrap.servers": "nowhere:9092"}), "unused")
