"""Decoded grid messages to the wide hourly history table.

A message is one variable at one time with parallel latitude, longitude and value arrays. Messages
of a file count in ``message_no`` order up to its first decode failure. Each kept message explodes
to one row per grid point, and a conditional aggregate per (valid time, point) pivots the variables
into columns, the last message in (path, message_no) order winning a cell.

The "last message" order is a number: the rank of the path among the distinct paths (a small table,
one row per file) times 2^31 plus message_no. That keeps the pivot a hash aggregate over fixed-width
buffers with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Grid variable names as the history table names its columns.
RENAMES = {"10u": "u10", "10v": "v10", "2t": "t2m"}
HISTORY_VARIABLES = ["u10", "v10", "t2m", "msl", "sp", "ssrd", "tcc", "q_level_1000"]
MESSAGE_HEADER = ["path", "message_no", "shortName", "level", "dataDate", "dataTime", "stepRange"]


def variable_name(short_name: str = "shortName", level: str = "level") -> Column:
    """The history column of a message: the renamed shortName, suffixed ``_level_L`` when L is set and not 0."""
    base = F.col(short_name)
    for old, new in RENAMES.items():
        base = F.when(F.col(short_name) == old, F.lit(new)).otherwise(base)
    lvl = F.col(level)
    return F.when(lvl.isNotNull() & (lvl != 0), F.concat(base, F.lit("_level_"), lvl.cast("string"))).otherwise(base)


def valid_time(date: str = "dataDate", time: str = "dataTime", step: str = "stepRange", shift_hours: int = 0) -> Column:
    """Epoch seconds of dataDate (yyyymmdd) + dataTime (HHMM, unpadded) + the end of stepRange, in UTC.

    ``shift_hours`` adds whole hours (1 reproduces exports that were one hour late). A date that doesn't exist, or a step
    that is no number, gives null.
    """
    day = F.try_to_timestamp(F.lpad(F.col(date).cast("string"), 8, "0"), F.lit("yyyyMMdd")).cast("date")
    t = F.col(time)
    hours = F.floor(t / 100) + F.substring_index(F.col(step), "-", -1).try_cast("int") + F.lit(shift_hours)
    minutes = F.pmod(t, F.lit(100))
    return (F.unix_date(day).cast("bigint") * 86400 + hours * 3600 + minutes * 60).cast("bigint")


def decode_failures(messages: DataFrame) -> DataFrame:
    """Per path: ``failed_at``, the first message_no with a decode error, or null."""
    err = F.col("decode_error").isNotNull()
    return messages.groupBy("path").agg(F.min(F.when(err, F.col("message_no"))).alias("failed_at"))


def undated_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages whose time can't be told from their header. Their values stand in history rows without a time."""
    return messages.where(F.col("decode_error").isNull() & valid_time().isNull()).select(*MESSAGE_HEADER)


def decode_report(messages: DataFrame) -> DataFrame:
    """Per path: messages kept, where decoding failed, how many were lost after, and the error.

    Counts come from one hash aggregate over (path, message_no, error flag); the error text of the
    failing message is joined back rather than carried through an aggregate.
    """
    fails = decode_failures(messages)
    m = messages.select("path", "message_no", "decode_error").join(fails, "path")
    kept = F.col("decode_error").isNull() & (F.col("failed_at").isNull() | (F.col("message_no") < F.col("failed_at")))
    lost = F.col("failed_at").isNotNull() & (F.col("message_no") > F.col("failed_at"))
    counts = m.groupBy("path").agg(
        F.count_if(kept).alias("n_kept"), F.min("failed_at").alias("failed_at"), F.count_if(lost).alias("n_lost_after"))
    errors = (m.where(F.col("message_no") == F.col("failed_at")).where(F.col("decode_error").isNotNull())
              .select("path", F.col("decode_error").alias("error")).distinct())
    return counts.join(errors, "path", "left").select(
        "path", "n_kept", "failed_at", "n_lost_after", "error")


def kept_messages(messages: DataFrame) -> DataFrame:
    """Messages before the first decode failure of their file."""
    fails = decode_failures(messages).select("path", "failed_at")
    m = messages.join(fails, "path")
    ok = F.col("decode_error").isNull() & (F.col("failed_at").isNull() | (F.col("message_no") < F.col("failed_at")))
    return m.where(ok).drop("failed_at")


def explode_points(messages: DataFrame) -> DataFrame:
    """One row per message and array position, up to the shortest of the three arrays."""
    m = messages.where(F.col("decode_error").isNull() & F.col("latitudes").isNotNull()
                       & F.col("longitudes").isNotNull() & F.col("values").isNotNull())
    n = F.least(F.size("latitudes"), F.size("longitudes"), F.size("values"))
    zipped = F.arrays_zip(F.slice("latitudes", 1, n).alias("latitude"), F.slice("longitudes", 1, n).alias("longitude"),
                          F.slice("values", 1, n).alias("value"))
    return m.select(*MESSAGE_HEADER, F.posexplode(zipped).alias("pos", "pt")).select(
        "path", "message_no", F.col("pos").cast("int").alias("pos"), *MESSAGE_HEADER[2:],
        F.col("pt.latitude").alias("latitude"),
        F.col("pt.longitude").alias("longitude"), F.col("pt.value").alias("value"))


def path_ranks(messages: DataFrame) -> DataFrame:
    """Each distinct path with its rank in byte order (one row per file)."""
    paths = messages.select("path").distinct()
    return paths.select("path", F.row_number().over(Window.orderBy("path")).cast("bigint").alias("path_rank"))


def pivot_points(points: DataFrame, ranks: DataFrame, shift_hours: int = 0) -> DataFrame:
    """Long points to the wide table: one row per (date_unix, latitude, longitude) and variable columns."""
    p = points.join(ranks, "path").select(
        valid_time(shift_hours=shift_hours).alias("date_unix"), "latitude", "longitude",
        variable_name().alias("variable"), "value",
        (F.col("path_rank") * F.lit(1 << 31) + F.col("message_no")).alias("order"))
    aggs = []
    for v in HISTORY_VARIABLES:
        hit = F.col("variable") == v
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("order"))).alias(v))
    return p.groupBy("date_unix", "latitude", "longitude").agg(*aggs)


def build_history(messages: DataFrame, shift_hours: int = 0) -> DataFrame:
    """The wide hourly history from decoded messages (failed files end at their failure)."""
    kept = kept_messages(messages)
    return pivot_points(explode_points(kept), path_ranks(messages), shift_hours)
