"""Serving tables: Parquet partitioned by the UTC date of ``date_unix``, upserted by key.

An upsert reads only the dates a batch touches, keeps the highest-offset row per key, checkpoints
the merged dates and overwrites exactly those partitions, so applying a batch twice leaves the
table unchanged and a replayed micro-batch adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators.serving import latest_by_key
from aerocast.session import ensure_checkpoint_dir
from aerocast.sources import files

DATE = "date"


def date_column() -> F.Column:
    return F.date_from_unix_date(F.floor(F.col("date_unix") / 86400).cast("int"))


def read_serving(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if nothing has been written there."""
    return spark.read.parquet(path) if files.subfolders(spark, path) else None


def upsert_serving(rows: DataFrame, path: str, key: list[str], order: str = "offset") -> None:
    """Merge rows (key columns, ``order`` and values) into the table at ``path``."""
    spark = rows.sparkSession
    existing = read_serving(spark, path)
    new = latest_by_key(rows, key, order).withColumn(DATE, date_column())
    if existing is None:
        # Range partitioning on (date, key) splits a heavy date over several writer tasks.
        new.repartitionByRange(DATE, *key).write.mode("overwrite").partitionBy(DATE).parquet(path)
        return
    ensure_checkpoint_dir(spark)
    new = new.checkpoint()
    columns = new.columns
    # As literals the dates prune the scan. There are at most as many as the calendar has.
    dates = [r[DATE] for r in new.select(DATE).distinct().collect()]
    touched = existing.where(F.col(DATE).isin(dates)).select(*columns)
    merged = latest_by_key(touched.unionByName(new), [*key, DATE], order).select(*columns).checkpoint()
    (merged.repartitionByRange(DATE, *key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE).parquet(path))
