"""Forecast error metrics computed as single distributed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.operators.timeseries import LABEL, PLACE


def regression_metrics(df: DataFrame, prediction: str = "t2m", label: str = LABEL) -> DataFrame:
    """One row: n, RMSE and R squared of ``prediction`` against ``label`` over rows where both are set.

    Sums of the label are taken around a provisional shift (the first pass's mean is not needed:
    ``sum((y-m)^2) = sum(y^2) - n m^2`` is evaluated on centred values for accuracy).
    """
    p, y = F.col(f"`{prediction}`"), F.col(f"`{label}`")
    rows = df.where(p.isNotNull() & y.isNotNull()).select((y - p).alias("e"), y.alias("y"))
    stats = rows.agg(F.count("*").alias("n"), F.sum(F.col("e") * F.col("e")).alias("sse"),
                     F.avg("y").alias("ybar"), F.var_pop("y").alias("yvar"))
    return stats.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.when((F.col("n") > 0) & (F.col("yvar") * F.col("n") != 0),
               F.lit(1.0) - F.col("sse") / (F.col("yvar") * F.col("n"))).alias("r2"))


def persistence_by_place(frame: DataFrame, prediction: str = "t2m", label: str = LABEL) -> DataFrame:
    """Per place: n, RMSE, MAE and R squared of the same-as-now forecast (or any prediction column)."""
    p, y = F.col(f"`{prediction}`"), F.col(f"`{label}`")
    e = y - p
    stats = frame.groupBy(*PLACE).agg(
        F.count("*").alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"), F.var_pop(y).alias("yvar"))
    return stats.select(
        *PLACE, F.col("n").cast("bigint").alias("n"), F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("yvar") * F.col("n") != 0, F.lit(1.0) - F.col("sse") / (F.col("yvar") * F.col("n"))).alias("r2"))


def band_pairs(left: DataFrame, right: DataFrame, key: list[str], lo: int, hi: int,
               time: str = "date_unix", bucket: int = 3600) -> DataFrame:
    """Pairs (left row, right row) with equal ``key`` and right time in [left time + lo, left time + hi].

    A range condition on top of an equi-join on the key alone would compare every pair of a busy
    key. Instead each left row is copied to the time buckets its band can reach (at most
    (hi - lo) / bucket + 2 of them) and the join is an equi-join on (key, bucket).
    """
    n = (hi - lo) // bucket + 1
    first = F.floor((F.col(time) + F.lit(lo)) / F.lit(bucket))
    buckets = F.sequence(first, F.floor((F.col(time) + F.lit(hi)) / F.lit(bucket)))
    l2 = left.select("*", F.explode(F.slice(buckets, 1, n + 1)).alias("_b"))
    r2 = right.select("*", F.floor(F.col(time) / F.lit(bucket)).alias("_b"))
    l2 = l2.select(*[F.col(f"`{c}`").alias(f"l_{c}") for c in l2.columns])
    r2 = r2.select(*[F.col(f"`{c}`").alias(f"r_{c}") for c in r2.columns])
    cond = [F.col(f"l_{k}").eqNullSafe(F.col(f"r_{k}")) for k in key] + [F.col("l__b") == F.col("r__b")]
    joined = l2.join(r2, cond)
    gap = F.col(f"r_{time}") - F.col(f"l_{time}")
    return joined.where(gap.between(lo, hi)).drop("l__b", "r__b")


def forecast_skill(forecasts: DataFrame, readings: DataFrame, key: list[str] = ["city"]) -> DataFrame:
    """Per key: forecast RMSE and same-as-now RMSE against every reading 45 to 75 minutes later.

    ``forecasts``: key, date_unix, forecast, now. ``readings``: key, date_unix, actual.
    """
    pairs = band_pairs(forecasts, readings, key, 2700, 4500)
    e_model = F.col("r_actual") - F.col("l_forecast")
    e_same = F.col("r_actual") - F.col("l_now")
    stats = pairs.groupBy(*[F.col(f"l_{k}").alias(k) for k in key]).agg(
        F.count("*").alias("n"), F.sqrt(F.avg(e_model * e_model)).alias("rmse"),
        F.sqrt(F.avg(e_same * e_same)).alias("persistence_rmse"))
    return stats.withColumn("skill", F.lit(1.0) - F.col("rmse") / F.col("persistence_rmse"))
