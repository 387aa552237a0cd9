"""Physical formulas: wind, estimated solar energy and unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wind_speed(u: str | Column = "u10", v: str | Column = "v10") -> Column:
    """Wind speed from eastward and northward components: sqrt(u^2 + v^2)."""
    u, v = _col(u), _col(v)
    return F.sqrt(u * u + v * v)


def wind_direction(u: str | Column = "u10", v: str | Column = "v10") -> Column:
    """Meteorological direction the wind comes from, degrees in [0, 360): (270 - atan2(v, u)) mod 360."""
    return F.pmod(F.lit(270.0) - F.degrees(F.atan2(_col(v), _col(u))), F.lit(360.0))


def wind_direction_compat(u: str | Column = "u10", v: str | Column = "v10") -> Column:
    """The history export's direction: (atan2(v, u) in degrees + 180) mod 360 (counter-clockwise from east)."""
    return F.pmod(F.degrees(F.atan2(_col(v), _col(u))) + F.lit(180.0), F.lit(360.0))


SOLAR_CONSTANT = 1366.9  # W/m2, as the live estimator uses it
SECONDS_PER_HOUR = 3600.0


def solar_radiation(cloud_percent: str | Column, latitude: str | Column,
                    day_of_year: str | Column, local_hour: str | Column) -> Column:
    """Hourly solar energy (J/m2) estimated from cloud cover (%), latitude, day and local hour.

    declination = 23.45 sin(360/365 (284 + n)); cos_zenith = sin(lat) sin(decl) + cos(lat) cos(decl)
    cos(15 (h - 12)); ssrd = max(0, 1366.9 (1 - 0.75 (c/100)^3) cos_zenith 3600). A null input gives
    null, never 0 (night).
    """
    c, lat, n, h = _col(cloud_percent), _col(latitude), _col(day_of_year), _col(local_hour)
    decl = F.lit(23.45) * F.sin(F.radians(F.lit(360.0 / 365.0) * (F.lit(284.0) + n)))
    cos_zenith = (F.sin(F.radians(lat)) * F.sin(F.radians(decl))
                  + F.cos(F.radians(lat)) * F.cos(F.radians(decl)) * F.cos(F.radians(F.lit(15.0) * (h - F.lit(12.0)))))
    energy = (F.lit(SOLAR_CONSTANT) * (F.lit(1.0) - F.lit(0.75) * F.pow(c / F.lit(100.0), F.lit(3.0)))
              * cos_zenith * F.lit(SECONDS_PER_HOUR))
    return F.when(energy < 0, F.lit(0.0)).otherwise(energy)


def total_precipitation(rain: str | Column, snow: str | Column) -> Column:
    return _col(rain) + _col(snow)


def percent_to_fraction(p: str | Column, divisor: float = 100.0) -> Column:
    return _col(p) / F.lit(divisor)


def hpa_to_pa(p: str | Column) -> Column:
    return _col(p) * F.lit(100.0)


def kelvin_to_celsius(k: str | Column) -> Column:
    return _col(k) - F.lit(273.15)
