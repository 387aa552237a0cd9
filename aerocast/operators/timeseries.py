"""Lags, labels and the labelled feature rows the temperature model trains on.

Two ways to take lags from the hourly history:

- ``exact_hour_lags`` (the default) looks up the value exactly k hours earlier at the same place and
  leaves null when that hour is absent, so gaps never mislabel a lag. Each place's series is cut into
  blocks of time and looked through by windows over one block each; only rows at a block's edge are
  copied. One shuffle serves both the choice among repeated hours and the windows.
- ``row_offset_lags`` takes the k-th previous row of the place, however far back in time, as the
  history export's training step did. Rows are numbered within their place by a distributed
  range sort; each is then copied to the row numbers it is a lag or label for, and grouped by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.calendar import calendar_columns
from aerocast.functions.weather import wind_direction, wind_direction_compat, wind_speed
from aerocast.operators.numbering import number_within

PLACE = ["latitude", "longitude"]
HOUR_SECONDS = 3600
LAG_HOURS = (1, 2, 3)
VARIABLES = ["u10", "v10", "t2m", "msl", "sp", "ssrd", "tcc"]
LABEL = "2t_future_1h"
LAG_NAMES = [f"2t_lag_{k}h" for k in LAG_HOURS]
CALENDAR = ["time_of_day", "sine_day", "cosine_day", "time_of_year", "sine_year", "cosine_year"]

TRAINING_COLUMNS = (["date_unix", *PLACE, *VARIABLES, LABEL, *LAG_NAMES, *CALENDAR, "wind_speed", "wind_deg"])


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows holding a null or NaN in any of ``subset`` (default: every column).

    Idempotent, and the output is a sub-multiset of the input.
    """
    cols = subset if subset is not None else df.columns
    if not cols:
        return df
    types = dict(df.dtypes)
    checks = []
    for c in cols:
        q = F.col(f"`{c}`")
        ok = q.isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(q)
        checks.append(ok)
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return df.where(cond)


# Added to a complete row's value so that it outranks every incomplete copy of the same hour.
COMPLETE_BONUS = 1e4


def copy_preference(value: str = "t2m", variables: list[str] = VARIABLES) -> Column:
    """Which of several rows for one (place, hour) supplies it: a single double, higher wins.

    A complete row (no variable null or NaN) beats an incomplete one, then the larger ``value``;
    a row whose ``value`` is null or NaN ranks last. Being one fixed-width number, it keeps the
    de-duplication a hash aggregate.
    """
    complete = F.lit(True)
    for c in variables:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    v = F.col(value)
    bonus = F.when(complete, F.lit(COMPLETE_BONUS)).otherwise(F.lit(0.0))
    return F.when(v.isNull() | F.isnan(v), F.lit(-1e300)).otherwise(v + bonus)



def exact_hour_lags(history: DataFrame, value: str = "t2m", lags: tuple[int, ...] = LAG_HOURS,
                    lead: int = 1, keys: list[str] = PLACE, time_col: str = "date_unix",
                    step: int = HOUR_SECONDS, carry: list[str] | None = None) -> DataFrame:
    """One row per (place, hour) present, with ``value`` k steps back (``2t_lag_kh``) and ``lead`` ahead.

    Repeated (place, hour) rows count once; ``copy_preference`` picks the row that supplies the
    hour, and the same pick feeds the lags and label of neighbouring hours, so a row's value and
    its use as a lag always agree.
    """
    carry = carry if carry is not None else [c for c in VARIABLES if c != value]
    rows = in_time_blocks(history.withColumn("_pref", copy_preference(value)), keys, time_col, step, max(lags), lead)
    hours = rows.groupBy(*keys, BLOCK, time_col).agg(*[F.max_by(c, "_pref").alias(c) for c in [value, *carry]])
    block = Window.partitionBy(*keys, BLOCK).orderBy(time_col)

    def at(k: int) -> Column:
        return F.max(value).over(block.rangeBetween(k * step, k * step))

    return hours.select("*", *[at(-k).alias(f"2t_lag_{k}h") for k in lags], at(lead).alias(LABEL)).where(
        own_block(time_col, step)).drop(BLOCK)


BLOCK = "_block"
BLOCK_STEPS = 1024


def _block(time_col: str, step: int, shift: int = 0) -> Column:
    return F.floor((F.col(time_col) + F.lit(shift * step)) / F.lit(step * BLOCK_STEPS))


def in_time_blocks(series: DataFrame, keys: list[str], time_col: str, step: int, before: int, after: int) -> DataFrame:
    """Cut each place's series into blocks of time (``BLOCK``), for windows that no long series fills.

    A row near a block's edge is copied to the next one if a row there may look at it, up to ``before`` steps back or
    ``after`` steps ahead. Keep only ``own_block`` rows of what comes out.
    """
    blocks = F.array_distinct(F.array(*[_block(time_col, step, shift) for shift in (0, before, -after)]))
    return series.withColumn(BLOCK, F.explode(blocks)).repartition(*keys, BLOCK)


def own_block(time_col: str, step: int) -> Column:
    return F.col(BLOCK) == _block(time_col, step)


def row_offset_lags(history: DataFrame, value: str = "t2m", lags: tuple[int, ...] = LAG_HOURS,
                    lead: int = 1, keys: list[str] = PLACE, time_col: str = "date_unix") -> DataFrame:
    """Every row, repeats included, with the value of the k-th previous and the next row of its place.

    Rows tied on time are ordered arbitrarily. Lags may be older than their names say. Rows are
    numbered within their place by ``number_within`` (distributed, no place gathered into one task)
    and the offsets are then a shift-and-aggregate on (place, row number).
    """
    numbered = number_within(history, keys, [time_col], name="_rn")
    offsets = [0, *lags, -lead]
    copies = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), (F.col("_rn") + F.lit(k)).alias("target"))
                                 for k in offsets]))
    carry = [c for c in history.columns if c not in keys]
    x = numbered.select(*keys, *carry, copies.alias("c")).select(
        *keys, *carry, F.col("c.k").alias("k"), F.col("c.target").alias("_target"))

    def at(c: str, k: int) -> Column:
        # each (place, row number) holds exactly one row, so any aggregate returns its value
        return F.max_by(F.when(F.col("k") == k, F.col(c)), F.when(F.col("k") == k, F.lit(1)))

    aggs = [F.count_if(F.col("k") == 0).alias("_present")]
    aggs += [at(c, 0).alias(c) for c in carry]
    aggs += [at(value, -lead).alias(LABEL)]
    aggs += [at(value, k).alias(f"2t_lag_{k}h") for k in lags]
    grouped = x.groupBy(*keys, "_target").agg(*aggs)
    return grouped.where(F.col("_present") > 0).select(*history.columns, LABEL, *[f"2t_lag_{k}h" for k in lags])


def add_model_columns(df: DataFrame, compat: bool = False) -> DataFrame:
    """Calendar cycles, wind speed and wind direction (meteorological, or the export's formula)."""
    direction = wind_direction_compat() if compat else wind_direction()
    return df.withColumns({**calendar_columns("date_unix"), "wind_speed": wind_speed(), "wind_deg": direction})


def training_frame(history: DataFrame) -> DataFrame:
    """Labelled feature rows with exact-hour lags; rows with any null or NaN are dropped."""
    lagged = exact_hour_lags(history)
    return drop_incomplete(add_model_columns(lagged).select(*[F.col(f"`{c}`") for c in TRAINING_COLUMNS]))


def training_frame_compat(history: DataFrame) -> DataFrame:
    """Labelled feature rows as the original export built them: row-offset lags, its wind direction."""
    lagged = row_offset_lags(history)
    return drop_incomplete(add_model_columns(lagged, compat=True).select(*[F.col(f"`{c}`") for c in TRAINING_COLUMNS]))


def wind_features(history: DataFrame) -> DataFrame:
    """Wind speed and direction of every history row, in both conventions."""
    return history.select("date_unix", *PLACE, wind_speed().alias("wind_speed"),
                          wind_direction().alias("wind_deg"), wind_direction_compat().alias("wind_deg_compat"))


def gap_report(history: DataFrame) -> DataFrame:
    """Per place: its span, its rows, missing and repeated hours, revised ones, and the hours that gaps cost training.

    An hour is revised if its rows differ in any column. It is lost to gaps if it has a row, but one of the three hours
    before it or the one after has none. The first three hours and the last can't have them all and don't count.
    """
    values = [c for c in history.columns if c not in (*PLACE, "date_unix")]
    changed = F.lit(False)
    for c in values:  # NaN equals NaN and null equals null here
        changed = changed | ~F.min(F.col(f"`{c}`")).eqNullSafe(F.max(F.col(f"`{c}`"))) | ~F.count(F.col(f"`{c}`")).isin(0, F.count("*"))
    hours = history.groupBy(*PLACE, "date_unix").agg(F.count("*").alias("n"), changed.cast("int").alias("revised"))
    block = Window.partitionBy(*PLACE, BLOCK).orderBy("date_unix")
    around = [F.count("*").over(block.rangeBetween(k * HOUR_SECONDS, k * HOUR_SECONDS)) for k in (-3, -2, -1, 1)]
    known = in_time_blocks(hours, PLACE, "date_unix", HOUR_SECONDS, 3, 1).withColumn(
        "short", F.least(*around) == 0).where(own_block("date_unix", HOUR_SECONDS))
    first, last = F.min("date_unix"), F.max("date_unix")
    on_the_hour = known.join(hours.groupBy(*PLACE).agg(first.alias("first_hour"), last.alias("last_hour")), PLACE)
    inside = F.col("date_unix").between(F.col("first_hour") + 3 * HOUR_SECONDS, F.col("last_hour") - HOUR_SECONDS)
    in_step = (F.col("date_unix") - F.col("first_hour")) % HOUR_SECONDS == 0
    return on_the_hour.groupBy(*PLACE, "first_hour", "last_hour").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_hours"), F.count_if(in_step).alias("in_step"),
        F.sum("revised").alias("revised_hours"), F.count_if(inside & F.col("short")).alias("lost_to_gaps")).select(
        *PLACE, "first_hour", "last_hour", "n_rows", "n_hours",
        F.expr(f"(last_hour - first_hour) div {HOUR_SECONDS} + 1 - in_step").alias("missing_hours"),
        (F.col("n_rows") - F.col("n_hours")).alias("repeated_rows"), "revised_hours", "lost_to_gaps")
