"""Forecasts served from live inputs beat the same-as-now forecast against the next reading."""

import os

import pytest
from pyspark.sql import functions as F


def _skill(forecasts, truth, keys):
    """RMSE of the forecast and of the current temperature against a reading 2700-4500 s later."""
    f = forecasts.alias("f")
    t = truth.alias("t")
    cond = [F.col(f"f.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    cond.append((F.col("t.date_unix") - F.col("f.date_unix")).between(2700, 4500))
    j = f.join(t, cond)
    return j.agg(F.sqrt(F.avg((F.col("f.forecast") - F.col("t.actual")) ** 2)).alias("model"),
                 F.sqrt(F.avg((F.col("f.now") - F.col("t.actual")) ** 2)).alias("same"),
                 F.count("*").alias("n")).first()


def test_band_pairs_match_brute_force(spark):
    from aerocast.operators.metrics import band_pairs
    import random
    rnd = random.Random(5)
    rows = [(rnd.choice(["A", "B", None]), rnd.randint(0, 40000), float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "city string, date_unix long, v double")
    got = sorted((r["l_v"], r["r_v"]) for r in band_pairs(df, df, ["city"], 2700, 4500).collect())
    want = sorted((a[2], b[2]) for a in rows for b in rows if a[0] == b[0] and 2700 <= b[1] - a[1] <= 4500)
    assert got == want
