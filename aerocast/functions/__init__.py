"""Column builders: every formula is a native Spark expression usable on tables and streams alike."""

from aerocast.functions.calendar import (
    DAY_SECONDS, YEAR_SECONDS, calendar_columns, cyclic_columns, local_day_of_year, local_decimal_hour,
)
from aerocast.functions.weather import (
    hpa_to_pa, kelvin_to_celsius, percent_to_fraction, solar_radiation, total_precipitation,
    wind_direction, wind_direction_compat, wind_speed,
)
