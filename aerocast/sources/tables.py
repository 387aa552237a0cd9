"""Reading the stored tables of a data folder.

Each table lives at ``{data_dir}/{name}.parquet``. Readers select only the columns a job needs so
that Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

HISTORY_COLUMNS = ["date_unix", "latitude", "longitude", "u10", "v10", "t2m", "msl", "sp", "ssrd", "tcc"]
STATION_COLUMNS = ["station_id", "seq", "name", "country", "latitude", "longitude", "altitude"]
TOPIC_COLUMNS = ["offset", "partition", "timestamp", "key", "value"]
PAYLOAD_COLUMNS = ["payload_id", "station_id", "received_at", "body"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide hourly reanalysis table: one row per (date_unix, latitude, longitude)."""
    return read_table(spark, data_dir, "reanalysis_hourly", HISTORY_COLUMNS)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations", STATION_COLUMNS)


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads", PAYLOAD_COLUMNS)


def observation_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_topic", TOPIC_COLUMNS)


def lag_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lag_topic", TOPIC_COLUMNS)


def grid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_messages")
