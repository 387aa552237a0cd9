"""Consecutive row numbers in a given order, computed without sending all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[str | Column] | None = None, start: int = 1,
                name: str = "row_no") -> DataFrame:
    """Adds ``name`` = start, start + 1, ... following ``order`` (or the current row order).

    The rows are sorted (a range-partitioned distributed sort), tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, position in the low bits) and
    checkpointed so that both passes see the same partitions. A prefix sum over the per-partition
    counts, one row per partition, gives each partition its first number.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order) if order else df
    staged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    pid = F.shiftright(F.col("_mid"), 33)
    counts = staged.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    # One row per partition, so the broadcast is bounded by the partition count.
    joined = staged.join(F.broadcast(firsts), pid == F.col("_pid"))
    number = F.lit(start) + F.col("_first") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return joined.withColumn(name, number.cast("bigint")).drop("_mid", "_pid", "_first")


def number_within(df: DataFrame, group: list[str], order: list[str], name: str = "row_no") -> DataFrame:
    """Adds ``name`` = 1, 2, ... within each ``group``, following ``order`` (ties in any order).

    No group is ever gathered into one task: the rows are range-partitioned and sorted on
    (group, order), so a large group spans many partitions. Each (partition, group) slice is counted,
    a window over those slice counts (one row per partition a group touches) gives every slice the
    number of earlier rows of its group, and each row adds its position inside the slice.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [*group, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    staged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    pid = F.shiftright(F.col("_mid"), 33).alias("_pid")
    pos = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    slices = staged.groupBy(pid, *group).agg(F.count("*").alias("_n"), F.min(pos).alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    tagged = staged.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    joined = tagged.join(slices.drop("_n"), ["_pid", *group])
    number = F.col("_before") + (pos - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, number.cast("bigint")).drop("_mid", "_pid", "_first", "_before")
