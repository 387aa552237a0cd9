"""The stored history table: Parquet partitioned by UTC month, merged in place by key.

Grid data arrive as one file per month (plus occasional corrected re-downloads), so a merge touches
whole months; partitioning by month lets it rewrite only those, with dynamic partition overwrite
replacing exactly their folders, while keeping the file count low. Every write carries the full column set (absent variables
as nulls), so all files share one schema and reads need no schema merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.operators.grids import HISTORY_VARIABLES
from aerocast.session import ensure_checkpoint_dir
from aerocast.sources import files

KEY = ["date_unix", "latitude", "longitude"]
MONTH = "month"


def month_column() -> F.Column:
    """yyyymm of the UTC date of date_unix, independent of the session time zone."""
    d = F.date_from_unix_date(F.floor(F.col("date_unix") / 86400).cast("int"))
    return (F.year(d) * 100 + F.month(d)).cast("int")


def with_all_columns(df: DataFrame) -> DataFrame:
    """The key, every history variable (absent ones as null doubles), then any other columns."""
    extra = [c for c in df.columns if c not in KEY and c not in HISTORY_VARIABLES and c != MONTH]
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("double").alias(c) for c in [*KEY, *HISTORY_VARIABLES]]
    return df.select(*cols, *extra)


def write_history(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write history rows partitioned by month, each month's files ordered by (date_unix, latitude, longitude)."""
    out = with_all_columns(df).withColumn(MONTH, month_column())
    # Range partitioning on (month, key) keeps files in key order and splits a heavy month over tasks.
    (out.repartitionByRange(MONTH, *KEY).sortWithinPartitions(*KEY).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The history at ``path``; None if nothing has been written there."""
    return spark.read.parquet(path).drop(MONTH) if files.subfolders(spark, path) else None


def merge_history(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Upsert: new rows replace every stored row with the same key; other stored rows stay as they are.

    Only the months holding new keys are read and rewritten. The merged months are checkpointed before
    the overwrite, so the write never reads files it is replacing. Running it again with the same new
    rows leaves the table unchanged.
    """
    ensure_checkpoint_dir(spark)
    new = with_all_columns(new_rows).withColumn(MONTH, month_column()).checkpoint()
    months = [r[MONTH] for r in new.select(MONTH).distinct().collect()]
    stored = spark.read.parquet(path)
    columns = list(dict.fromkeys([*stored.columns, *new.columns]))
    affected = stored.where(F.col(MONTH).isin(months))
    kept = affected.join(new.select(*KEY).distinct(), KEY, "left_anti")
    merged = kept.unionByName(new, allowMissingColumns=True).select(*columns).checkpoint()
    (merged.repartitionByRange(MONTH, *KEY).sortWithinPartitions(*KEY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))


def history_columns(df: DataFrame) -> list[str]:
    return [c for c in [*KEY, *HISTORY_VARIABLES] if c in df.columns]
