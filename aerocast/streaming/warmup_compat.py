"""The compatible warm-up as a stream: the per-(city, window) hourly gate kept in per-city state.

``applyInPandasWithState`` keyed by city holds the city's open hopping windows (280 minutes,
advancing by one hour). Each message, in offset order, is offered to every open window containing
its event time: a window accepts it when its hour of day exceeds the last accepted one, and every
message a window processes while it holds exactly four readings emits a lag record (the newest
reading's fields, lags by list position). A window is closed, and ignores later messages, once the
stream time reaches its end; the stream time is the later of the city's latest event time and the
query's watermark, since other cities' messages in the same micro-batch are not visible to a city's
state. Closed windows are dropped from the state.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from aerocast.operators import warmup
from aerocast.sources.topics import KafkaTopic, decode_observations
from aerocast.streaming.common import run_available, topic_stream, write_batch

WINDOW_S = 280 * 60
HOP_S = 3600
FIELDS = warmup.RECORD_FIELDS
OUTPUT_SCHEMA = ("offset long, city string, window_start long, date_unix long, "
                 + ", ".join(f"`{f}` double" for f in FIELDS)
                 + ", `2t_lag_1h` double, `2t_lag_2h` double, `2t_lag_3h` double")
STATE_SCHEMA = "windows string, stream_time double"


def _gate(key, batches, state):
    """State function: messages of one city, in offset order, through its open windows."""
    (city,) = key
    if state.exists:
        stored = state.get
        windows = json.loads(stored[0])
        stream_time = stored[1]
    else:
        windows, stream_time = {}, float("-inf")
    rows = pd.concat(list(batches), ignore_index=True).sort_values("offset")
    out = []
    for r in rows.itertuples(index=False):
        t = float(r.event_s)
        stream_time = max(stream_time, t, state.getCurrentWatermarkMs() / 1000.0)
        first = int(t // HOP_S) * HOP_S
        for start in range(first - 4 * HOP_S, first + 1, HOP_S):
            if not (start <= t < start + WINDOW_S):
                continue
            key_s = str(start)
            if key_s not in windows and stream_time >= start + WINDOW_S:
                continue
            w = windows.setdefault(key_s, {"last": -1, "list": []})
            hour = int((int(r.date_unix) % 86400) // 3600) if pd.notna(r.date_unix) else -1
            if hour > w["last"]:
                w["last"] = hour
                rec = {"date_unix": int(r.date_unix), **{f: (None if pd.isna(getattr(r, f"f_{i}")) else
                                                           float(getattr(r, f"f_{i}"))) for i, f in enumerate(FIELDS)}}
                w["list"].append(rec)
            if len(w["list"]) == 4:
                newest = w["list"][3]
                out.append({"offset": int(r.offset), "city": city, "window_start": start, **newest,
                            "2t_lag_1h": w["list"][2]["2t"], "2t_lag_2h": w["list"][1]["2t"],
                            "2t_lag_3h": w["list"][0]["2t"]})
        # a window is closed once the stream has reached its end
        windows = {k: v for k, v in windows.items() if int(k) + WINDOW_S > stream_time}
    state.update((json.dumps(windows), stream_time))
    if out:
        yield pd.DataFrame(out)


def compat_record_stream(topic: DataFrame) -> DataFrame:
    decoded = decode_observations(topic).where("is_object")
    event_s = F.coalesce(F.col("date_unix").cast("double"), F.unix_micros("timestamp") / F.lit(1e6))
    readings = decoded.select(
        "offset", warmup.city_key().alias("city"), "date_unix", event_s.alias("event_s"),
        F.timestamp_micros((event_s * 1e6).cast("long")).alias("event_time"),
        *[F.col("o").getField(f).alias(f"f_{i}") for i, f in enumerate(FIELDS)])
    return (readings.withWatermark("event_time", "280 minutes").groupBy("city")
            .applyInPandasWithState(_gate, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))


def start_compat_warmup(spark: SparkSession, topic: str | KafkaTopic, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    records = compat_record_stream(topic_stream(spark, topic, max_files_per_trigger=max_files_per_trigger))
    writer = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_batch(df, out, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def compat_until_caught_up(spark: SparkSession, topic: str | KafkaTopic, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(out_dir, "records")
    run_available(start_compat_warmup(spark, topic, out, os.path.join(out_dir, "_checkpoint"), max_files_per_trigger))
    records = spark.read.parquet(out).drop("batch")
    return records.withColumns({"window_start": F.timestamp_seconds("window_start"),
                                "timestamp": F.timestamp_seconds("date_unix")})
