"""Scoring lag records with the saved model and encoding keyed JSON forecasts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.calendar import calendar_columns, format_epoch
from aerocast.model import temperature as mp

ISO_UTC_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def model_inputs(records: DataFrame) -> DataFrame:
    """Lag records (``2t`` for the current temperature) with the calendar inputs from date_unix."""
    return records.withColumnRenamed("2t", "t2m").withColumns(calendar_columns("date_unix"))


def split_scorable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records holding all 18 inputs, the rest with ``reason``)."""
    x = model_inputs(records)
    ok = mp.features_complete(x)
    rejected = x.where(~ok).withColumn(
        "reason", F.when(F.col("date_unix").isNull() & F.col("city").isNull() & F.col("t2m").isNull(),
                         F.lit("not a complete JSON object")).otherwise(F.lit("missing model input")))
    return x.where(ok), rejected


def forecasts(model: PipelineModel, records: DataFrame) -> DataFrame:
    """One forecast per scorable record: offset, city, place, date_unix, timestamp text, forecast, key, value."""
    scorable, _ = split_scorable(records)
    scored = mp.predict(model, scorable, out="2t_future_1h")
    ts = format_epoch(F.col("date_unix"), ISO_UTC_Z)
    out = scored.select("offset", "city", "latitude", "longitude", "date_unix", ts.alias("timestamp"), "2t_future_1h")
    return out.withColumns({
        "key": F.to_json(F.struct("latitude", "longitude", "date_unix")),
        "value": F.to_json(F.struct("latitude", "longitude", "date_unix", "city", "timestamp", "2t_future_1h"))})


def forecast_rejects(records: DataFrame) -> DataFrame:
    _, rejected = split_scorable(records)
    return rejected.select("offset", "reason")
