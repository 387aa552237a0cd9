"""Watching the live path: daily weather per station, live readings against the reanalysis, forecast quality, and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.calendar import within_calendar
from aerocast.functions.weather import kelvin_to_celsius, total_precipitation, wind_speed
from aerocast.operators.serving import latest_by_key
from aerocast.operators.timeseries import BLOCK, BLOCK_STEPS, HOUR_SECONDS, PLACE, VARIABLES, in_time_blocks, own_block

# The model inputs that live readings and the reanalysis both hold.
COMPARED = ["2t", "wind_speed", "msl", "sp", "ssrd", "tcc"]
GRID_POINTS_PER_DEGREE = 4


def daily_summary(extract: DataFrame) -> DataFrame:
    """Per station and local day: readings, hours with one, temperatures in Celsius, strongest wind and precipitation.

    ``extract`` holds extracted payloads; their own UTC offset gives the local day. Days outside 1970 to 9999 are left out.
    """
    local = F.col("time_unix_format") + F.col("timezone").cast("bigint")
    rows = extract.withColumn("_local", within_calendar(local)).where("_local >= 0").select(
        "station_id", F.date_from_unix_date(F.floor(F.col("_local") / 86400).cast("int")).alias("local_date"),
        F.expr("shiftleft(1, cast(_local % 86400 div 3600 as int))").alias("hour_bit"), kelvin_to_celsius("temperature").alias("celsius"), "wind_speed",
        total_precipitation("rain", "snow").alias("tp"))
    return rows.groupBy("station_id", "local_date").agg(
        F.count("*").alias("n"), F.bit_count(F.bit_or("hour_bit")).cast("bigint").alias("hours_observed"),
        F.min("celsius").alias("2t_min"), F.avg("celsius").alias("2t_mean"), F.max("celsius").alias("2t_max"),
        F.max("wind_speed").alias("wind_speed_max"), F.max("tp").alias("tp_max"))


def _nearest(value: Column, per_unit: int) -> Column:
    """The multiple of 1 / ``per_unit`` nearest to ``value``; halves go up."""
    return F.floor(value * per_unit + 0.5) / F.lit(float(per_unit))


def live_bias(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Per station and variable: pairs, bias and RMSE of live readings against the reanalysis at their grid point and hour.

    Copies of a reanalysis hour count as one, with the mean of each column's values that are neither null nor NaN.
    """
    hour = F.floor((F.col("date_unix") + HOUR_SECONDS // 2) / HOUR_SECONDS) * HOUR_SECONDS
    live = observations.select("station_id", hour.alias("date_unix"), *[_nearest(F.col(c), GRID_POINTS_PER_DEGREE).alias(c) for c in PLACE],
                               *[F.col(f"`{v}`") for v in COMPARED])
    grid = history.groupBy("date_unix", *PLACE).agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in VARIABLES])
    grid = grid.withColumns({"wind_speed": wind_speed(), "2t": F.col("t2m")}).select(
        "date_unix", *PLACE, *[F.col(f"`{v}`").alias(f"grid_{v}") for v in COMPARED])
    errors = live.join(grid, ["date_unix", *PLACE]).select(
        "station_id", *[(F.col(f"`{v}`") - F.col(f"`grid_{v}`")).alias(v) for v in COMPARED])
    measures = errors.groupBy("station_id").agg(*[
        F.struct(F.lit(v).alias("variable"), F.count(e).alias("n"), F.avg(e).alias("bias"), F.sqrt(F.avg(e * e)).alias("rmse")).alias(v)
        for v, e in ((v, F.col(f"`{v}`")) for v in COMPARED)])
    return measures.select("station_id", F.inline(F.array(*[F.col(f"`{v}`") for v in COMPARED]))).where("n > 0")


STATION = ["city", *PLACE]
OUTCOME_SECONDS = (2700, 4500)


def skill_trend(scored: DataFrame) -> DataFrame:
    """Per station and UTC day: RMSE of the forecasts and of the same-as-now forecast against what was read an hour later.

    ``scored``: offset, city, place, date_unix, t2m (the temperature read) and 2t_future_1h (its forecast). Of rows sharing
    a station and time the highest offset counts. A forecast's outcome is the reading closest to an hour later, 45 to 75
    minutes after it; of two as close, the earlier. Forecasts without one aren't scored.
    """
    counted = latest_by_key(scored.select("offset", *STATION, "date_unix", "t2m", "2t_future_1h"), [*STATION, "date_unix"])
    ahead = Window.partitionBy(*STATION, BLOCK).orderBy("date_unix").rangeBetween(*OUTCOME_SECONDS)
    later = in_time_blocks(counted, STATION, "date_unix", HOUR_SECONDS, 0, 2).withColumn(
        "_later", F.collect_list(F.struct("date_unix", "t2m")).over(ahead)).where(own_block("date_unix", HOUR_SECONDS))
    closest = F.array_min(F.transform("_later", lambda r: F.struct(
        F.abs(r.date_unix - F.col("date_unix") - HOUR_SECONDS).alias("off"), r.date_unix.alias("date_unix"), r.t2m.alias("t2m"))))
    pairs = later.withColumn("_actual", closest.getField("t2m")).where(F.col("_actual").isNotNull())
    wrong, wrong_same = F.col("`2t_future_1h`") - F.col("_actual"), F.col("t2m") - F.col("_actual")
    day = F.date_from_unix_date(F.floor(F.col("date_unix") / 86400).cast("int"))
    return pairs.groupBy(*STATION, day.alias("day")).agg(
        F.count("*").alias("n"), F.sqrt(F.avg(wrong * wrong)).alias("rmse"),
        F.sqrt(F.avg(wrong_same * wrong_same)).alias("persistence_rmse")).withColumn(
        "skill", F.when(F.col("persistence_rmse") != 0, 1 - F.col("rmse") / F.col("persistence_rmse")))


def heating_changes(forecasts: DataFrame, threshold: float = 10.0) -> DataFrame:
    """The forecasts at which a city's heating has to change: 'on' below ``threshold`` degrees Celsius, else 'off'.

    ``forecasts`` has one row per (city, date_unix); each is compared with the city's forecast just before it, however old.
    A city's series is cut into blocks of time. Each block takes over the state at the end of the one before, so that no
    task holds a whole series.
    """
    asked = forecasts.select("city", "date_unix", "valid_time", "2t_future_1h",
                             F.coalesce(F.col("`2t_future_1h`") < threshold, F.lit(False)).alias("_on"),
                             F.floor(F.col("date_unix") / (HOUR_SECONDS * BLOCK_STEPS)).alias(BLOCK))
    ends = asked.groupBy("city", BLOCK).agg(F.max_by("_on", "date_unix").alias("_end"))
    carried = ends.select(F.col("city").alias("_city"), F.col(BLOCK).alias("_at"),
                          F.lag("_end").over(Window.partitionBy("city").orderBy(BLOCK)).alias("_carried"))
    within = asked.withColumn("_before", F.lag("_on").over(Window.partitionBy("city", BLOCK).orderBy("date_unix")))
    known = within.join(carried, F.col("city").eqNullSafe(F.col("_city")) & (F.col(BLOCK) == F.col("_at")))
    before = F.coalesce("_before", "_carried")
    return known.where(~before.eqNullSafe(F.col("_on"))).select(
        "city", "date_unix", "valid_time", "2t_future_1h", F.when(F.col("_on"), "on").otherwise("off").alias("switch"))
