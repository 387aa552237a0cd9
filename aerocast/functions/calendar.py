"""Calendar features and local-time fields built from epoch seconds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
# The model's year is 365 days counted from 1970-01-01, so it drifts against the calendar by a
# quarter day per year; the features are defined this way and must not be "corrected".
YEAR_SECONDS = 31_536_000
TWO_PI = 2.0 * math.pi


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cyclic_columns(t: str | Column, period: int, label: str) -> dict[str, Column]:
    """``time_of_X = t mod P`` with ``sine_X`` and ``cosine_X`` of ``2*pi*time_of_X/P``."""
    phase = F.pmod(_col(t), F.lit(period))
    angle = F.lit(TWO_PI) * phase / F.lit(period)
    return {f"time_of_{label}": phase, f"sine_{label}": F.sin(angle), f"cosine_{label}": F.cos(angle)}


def calendar_columns(t: str | Column = "date_unix") -> dict[str, Column]:
    """Daily and yearly cycles of an epoch-seconds column, in the model's column names."""
    return {**cyclic_columns(t, DAY_SECONDS, "day"), **cyclic_columns(t, YEAR_SECONDS, "year")}


def local_instant_seconds(t: str | Column, shift: str | Column | int = 0) -> Column:
    """Epoch seconds shifted by a UTC offset in seconds: the local wall clock read as UTC."""
    shift_col = F.lit(shift) if isinstance(shift, int) else _col(shift)
    return _col(t) + shift_col.cast("bigint")


def local_day_of_year(t: str | Column, shift: str | Column | int = 0) -> Column:
    """Day of year (1 to 366) of the local calendar date."""
    return F.dayofyear(utc_wall_clock(local_instant_seconds(t, shift)))


def local_decimal_hour(t: str | Column, shift: str | Column | int = 0) -> Column:
    """Local time of day in hours: h + m/60 + s/3600."""
    return F.pmod(local_instant_seconds(t, shift), F.lit(DAY_SECONDS)) / F.lit(3600.0)


def within_calendar(seconds: Column) -> Column:
    """Epoch seconds of the years 1 to 9999; null for others, such as milliseconds sent as seconds."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)


def utc_wall_clock(seconds: Column) -> Column:
    """A TIMESTAMP_NTZ holding the UTC wall clock of epoch seconds, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=within_calendar(seconds).cast("decimal(18,6)"))


ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
CLOCK = "HH:mm:ss"


def format_epoch(seconds: Column, pattern: str = ISO_SECONDS) -> Column:
    """Epoch seconds as text in UTC, zero padded, independent of the session time zone."""
    return F.date_format(utc_wall_clock(seconds), pattern)


def epoch_to_instant(seconds: str | Column) -> Column:
    """Epoch seconds as a TIMESTAMP."""
    return F.timestamp_seconds(within_calendar(_col(seconds)))


ISO_8601 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def parse_iso_instant(text: str | Column) -> Column:
    """ISO 8601 text ('yyyy-MM-ddTHH:mm:ss', optional fraction, optional 'Z' or offset) as a TIMESTAMP.

    Text without an offset is read as UTC; anything else gives null.
    """
    c = _col(text)
    utc = F.when(c.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_8601), utc.try_cast("timestamp"))
